"""Range partitioning of hot keys into segments that are small enough for a single task.

Sampling identifies the keys with more rows than the target segment size and picks evenly spaced
boundaries for them. Boundaries only affect load balancing, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.session import get_partition_count

# Zero for unsplit keys; the segments of a hot key are numbered from one.
SEGMENT_COLUMN = "_segment"
LEAD_IN_COLUMN = "_lead_in"

SEGMENT_ROWS_SETTING = "spark.tallyroll.segmentRows"
DEFAULT_SEGMENT_ROWS = 62_500
SEGMENTS_PER_TASK = 4

# Beyond this many segments per core, larger segments shuffle more efficiently, so the segment size
# scales up by at most a factor of SEGMENT_GROWTH.
SEGMENTS_PER_CORE = 32
SEGMENT_GROWTH = 16

# The segment size increases further if the input would need more boundaries than this. This caps
# the data that is sampled, collected or broadcast here, regardless of input size.
MAX_CUTS = 2**17
SAMPLES_PER_SEGMENT = 16

# Keyed input of up to this many segments is not worth a sampling pass.
SMALL_INPUT_SEGMENTS = 16


@dataclass(frozen=True)
class SegmentPlan:
    """A plan that partitions rows by ``keys`` and splits hot keys into ranges of ``order``.

    ``tasks`` is the target partition count, or None if the input is small.
    ``cuts`` has one row per hot key with its segment boundaries in ascending order, or is None if
    there are no hot keys. ``piled_up`` is true if a single sort key value fills an entire segment,
    as happens with a heavily duplicated record.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    tasks: int | None = None
    cuts: DataFrame | None = None
    most_cuts: int = 0
    piled_up: bool = False

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows: int | None = None,
    ) -> Self:
        """Build a plan by sampling ``df``, which should be cheap to scan (e.g. a stored table).

        Runs a count first, unless ``max_rows`` provides a tight upper bound on the row count.
        """
        spark = df.sparkSession
        keys, order = tuple(keys), tuple(order)
        min_segment_rows = int(
            spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
        )
        total_rows = df.count() if max_rows is None else max_rows
        if total_rows <= min_segment_rows * (SMALL_INPUT_SEGMENTS if keys else 1):
            return cls(keys, order)

        target_rows = total_rows // (
            spark.sparkContext.defaultParallelism * SEGMENTS_PER_CORE
        )
        segment_rows = max(
            min_segment_rows,
            min(target_rows, min_segment_rows * SEGMENT_GROWTH),
            2 * total_rows // MAX_CUTS,
        )
        num_partitions = get_partition_count(
            spark, total_rows // (SEGMENTS_PER_TASK * segment_rows)
        )
        bounds_df = _sample_segment_bounds(df, keys, order, segment_rows)
        bounds_table = bounds_df.toArrow()
        if bounds_table.num_rows == 0:
            return cls(keys, order, num_partitions)
        return cls(
            keys,
            order,
            num_partitions,
            cuts=spark.createDataFrame(bounds_table, bounds_df.schema).select(
                *keys, "_cuts"
            ),
            most_cuts=max(bounds_table["_count"].to_pylist()),
            piled_up=any(bounds_table["_piled_up"].to_pylist()),
        )

    @property
    def split(self) -> bool:
        """Whether any key is split into segments."""
        return self.cuts is not None

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify a segment."""
        return (*self.keys, SEGMENT_COLUMN) if self.split else self.keys

    @property
    def position(self) -> Column:
        """The sort key that orders rows within each key."""
        return F.struct(*self.order)

    def label(self, df: DataFrame, overlap: bool = False) -> DataFrame:
        """Assign a segment ID to each row. A segment's upper bound is inclusive.

        With ``overlap``, boundary rows are also copied to the start of the next segment, where they
        are flagged in ``LEAD_IN_COLUMN``.
        """
        if not self.split:
            return df.withColumn(LEAD_IN_COLUMN, F.lit(False)) if overlap else df
        if self.keys:
            search_df = df.join(F.broadcast(self.cuts), list(self.keys), "left")
        else:
            search_df = df.withColumn("_cuts", self.cuts.scalar())

        # Unroll the binary search into one projection per step to keep it in whole-stage codegen.
        bound_index = F.col("_passed")
        search_df = search_df.withColumn("_passed", F.lit(0))
        for power in reversed(range(self.most_cuts.bit_length())):
            stride = 2**power
            exceeds_bound = F.get("_cuts", bound_index + (stride - 1)) < self.position
            search_df = search_df.withColumn(
                "_passed", bound_index + F.when(exceeds_bound, stride).otherwise(0)
            )

        # Explode even a single segment ID so that Spark does not inline the search in later filters.
        segment_id = bound_index + F.col("_cuts").isNotNull().cast("int")
        if not overlap:
            return search_df.select(
                *df.columns, F.explode(F.array(segment_id)).alias(SEGMENT_COLUMN)
            )
        is_boundary = F.get("_cuts", bound_index) == self.position
        segment_ids = F.when(
            is_boundary, F.array(segment_id, segment_id + 1)
        ).otherwise(F.array(segment_id))
        labeled_df = search_df.select(
            *df.columns, F.posexplode(segment_ids).alias(LEAD_IN_COLUMN, SEGMENT_COLUMN)
        )
        return labeled_df.withColumn(LEAD_IN_COLUMN, F.col(LEAD_IN_COLUMN) == 1)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by key, distributing hot keys across partitions by segment."""
        num_partitions = self.tasks or get_partition_count(df.sparkSession)
        return (
            self.label(df)
            .repartition(num_partitions, *self.partition)
            .drop(SEGMENT_COLUMN)
        )

    def line_up(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Sort unkeyed rows into one partition per segment. ``order`` must extend ``self.order``."""
        partitioned_df = self.label(df).repartitionById(
            self.most_cuts + 1, F.col(SEGMENT_COLUMN) - 1
        )
        return partitioned_df.drop(SEGMENT_COLUMN).sortWithinPartitions(*order)

    def thin(self, df: DataFrame) -> DataFrame:
        """Deduplicate before the shuffle if duplicates fill a segment, as no boundary splits them."""
        return df.distinct() if self.piled_up else df

    def spread(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of ``lookup_df`` to every segment of its key."""
        if not self.split:
            return lookup_df
        counts_df = self.cuts.select(*self.keys, F.size("_cuts").alias("_count"))
        segment_ids = F.coalesce(F.sequence(F.lit(1), F.col("_count") + 1), F.lit([0]))
        return lookup_df.join(F.broadcast(counts_df), list(self.keys), "left").select(
            *lookup_df.columns, F.explode(segment_ids).alias(SEGMENT_COLUMN)
        )


def is_hot_key() -> Column:
    """Check whether a labeled row belongs to a hot key. As a filter, it runs before the shuffle."""
    return F.col(SEGMENT_COLUMN) > 0


def _sample_segment_bounds(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], segment_rows: int
) -> DataFrame:
    stride = min(SAMPLES_PER_SEGMENT, segment_rows)
    bounds = F.sort_array(F.collect_set(F.struct(*order)))
    return (
        df.select(*keys, *order)
        .sample(stride / segment_rows, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(F.col("_rank") % stride == 0)
        .limit(MAX_CUTS)
        .groupBy(*keys)
        .agg(
            bounds.alias("_cuts"),
            F.size(bounds).alias("_count"),
            (F.size(bounds) < F.count("*")).alias("_piled_up"),
        )
        .where(F.col("_count") > 0)
    )
