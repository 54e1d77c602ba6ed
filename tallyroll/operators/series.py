"""Per-key window calculations that stay parallel under data skew.

A plain window sends all rows of a key to one task, and adaptive query execution cannot split it. A
series partitions the window by key and segment instead, then joins each segment of a hot key to one
row that aggregates the other segments. Without hot keys, the plan is a plain window.

An aggregate that depends on a window would make Spark evaluate that window twice. From that point
on, hot key rows are therefore materialized and processed separately from the rest.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyroll.operators.joins import fan_out_join
from tallyroll.operators.segments import (
    LEAD_IN_COLUMN,
    SEGMENT_COLUMN,
    SegmentPlan,
    is_hot_key,
)
from tallyroll.operators.steps import ScanStep
from tallyroll.sources.workspace import (
    is_materialized,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key. Successive scans share one shuffle.

    ``copies`` names the deduplication column, and is set only while duplicates may remain.
    ``apart`` holds the hot key rows once they are materialized; ``rows`` then holds the rest.
    """

    rows: DataFrame
    segments: SegmentPlan
    copies: str | None = None
    shuffled: bool = False
    apart: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        copies: str | None = None,
    ) -> Self:
        """Build a series from a derived DataFrame, materializing it first to make sampling cheap."""
        df, (row_count,) = materialize_with_metrics(df, F.count("*"))
        return cls.over(df, SegmentPlan.measure(df, keys, order, row_count), copies)

    @classmethod
    def over(
        cls, df: DataFrame, segments: SegmentPlan, copies: str | None = None
    ) -> Self:
        """Build a series using the segment plan of data with the same keys, e.g. its source table.

        Rows are deduplicated within each key on the column named by ``copies``.
        """
        return cls(
            segments.label(segments.thin(df) if copies else df), segments, copies
        )

    @classmethod
    def lagged(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        columns: Sequence[str],
        copies: str,
        max_rows: int | None = None,
    ) -> Self:
        """Build a series from stored rows, adding a ``previous_NAME`` lag for each of ``columns``.

        No segment aggregates are needed: the boundaries are sampled from ``df`` itself, so each
        segment can start with the last row of the previous segment.
        """
        segments = SegmentPlan.measure(df, keys, order, max_rows)
        series = cls(segments.label(segments.thin(df), overlap=True), segments, copies)
        window = series._window()
        lags = {f"previous_{column}": F.lag(column).over(window) for column in columns}
        lagged_df = (
            series._windowed(window, lags)
            .rows.where(~F.col(LEAD_IN_COLUMN))
            .drop(LEAD_IN_COLUMN)
        )
        return cls(lagged_df, segments, shuffled=True)

    def scan(self, extra_keys: Sequence[str] = (), **steps: ScanStep) -> Self:
        """Add one column per step. ``extra_keys`` further partitions the rows of each key."""
        if self.copies and any(step.needs_distinct for step in steps.values()):
            return self.scan(extra_keys).scan(extra_keys, **steps)

        window = self._window(extra_keys)
        local = self._windowed(
            window, {name: step.local(window) for name, step in steps.items()}
        )
        if not (self.segments.split and steps):
            return local
        if not self.shuffled and not any(
            step.summarizes_local for step in steps.values()
        ):
            return replace(
                local, rows=self._continued(local.rows, self.rows, extra_keys, steps)
            )
        unsplit_df, hot_df = local.parts()
        stored_df = materialize(hot_df)
        return replace(
            local,
            rows=unsplit_df,
            apart=self._continued(stored_df, stored_df, extra_keys, steps),
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Later scans only see the matching rows."""
        return self._map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns other than the key and sort columns."""
        return self._map(lambda df: df.withColumns(columns))

    def distinct(self) -> Self:
        """Deduplicate the series. Every scan also does this implicitly."""
        return self.scan() if self.copies else self

    def frame(self) -> DataFrame:
        """Return the series as a plain DataFrame."""
        series = self.distinct()
        df = (
            series.rows
            if series.apart is None
            else series.rows.unionByName(series.apart)
        )
        return df.drop(SEGMENT_COLUMN)

    def parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows of unsplit keys and of hot keys. Requires at least one split key."""
        series = self.distinct()
        if series.apart is None:
            return series.rows.where(~is_hot_key()), series.rows.where(is_hot_key())
        return series.rows, series.apart

    def select(self, *columns: Column | str) -> DataFrame:
        """Select columns from :meth:`frame`."""
        return self.frame().select(*columns)

    def roll_up(
        self, aggregate: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate(df, keys)``, which groups the rows of each key.

        Unsplit keys are aggregated in their existing partitions. Only hot keys are shuffled again.
        """
        segments = self.segments
        if not segments.split:
            return aggregate(self.frame(), segments.keys)
        unsplit_df, hot_df = self.parts()
        unsplit_agg_df = aggregate(unsplit_df, segments.partition).drop(SEGMENT_COLUMN)
        return unsplit_agg_df.unionByName(
            aggregate(hot_df.drop(SEGMENT_COLUMN), segments.keys)
        )

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join with ``lookup_df`` on the series keys.

        Lookup rows are replicated to each segment to avoid reshuffling the series. They are
        materialized first so that Spark can decide whether to broadcast them. Both sides are
        shuffled only if a key has so many lookup rows that it needs to be split.
        """
        segments = self.segments
        lookup_df = lookup_df if is_materialized(lookup_df) else materialize(lookup_df)
        replicated_df = segments.spread(lookup_df)
        joined_series = self.distinct()._map(
            lambda df: df.join(replicated_df, list(segments.partition))
        )
        return fan_out_join(
            self.frame(), lookup_df, segments.keys, usual=joined_series.frame()
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        hot_df = None if self.apart is None else transform(self.apart)
        return replace(self, rows=transform(self.rows), apart=hot_df)

    def _window(self, extra_keys: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self.segments.partition, *extra_keys).orderBy(
            *self.segments.order
        )

    def _windowed(self, window: WindowSpec, columns: dict[str, Column]) -> Self:
        """Add the given window columns and drop duplicates that are adjacent in the window."""
        series = replace(self._in_segments(), copies=None, shuffled=True)
        if not self.copies:
            return series.with_columns(**columns)
        is_duplicate = F.lag(self.copies).over(window).eqNullSafe(F.col(self.copies))
        flagged = series.with_columns(**columns, _copy=is_duplicate)
        return flagged._map(lambda df: df.where(~F.col("_copy")).drop("_copy"))

    def _in_segments(self) -> Self:
        # Repartition explicitly, because partitioning by the keys alone would satisfy the window.
        num_partitions = self.segments.tasks
        partition_columns = self.segments.partition
        if self.apart is not None:
            return replace(
                self, apart=self.apart.repartition(num_partitions, *partition_columns)
            )
        if num_partitions and partition_columns and not self.shuffled:
            return replace(
                self, rows=self.rows.repartition(num_partitions, *partition_columns)
            )
        return self

    def _continued(
        self,
        local_df: DataFrame,
        source_df: DataFrame,
        extra_keys: Sequence[str],
        steps: dict[str, ScanStep],
    ) -> DataFrame:
        """Combine each segment's results with the other segments' aggregates from ``source_df``."""
        carries_df = self._carries(source_df, extra_keys, steps)
        results = {
            name: step.combine(F.col(name), F.col("_carry")[name])
            for name, step in steps.items()
        }
        joined_df = local_df.join(
            carries_df, [*self.segments.partition, *extra_keys], "left"
        )
        return joined_df.withColumns(results).select(local_df.columns)

    def _carries(
        self, df: DataFrame, extra_keys: Sequence[str], steps: dict[str, ScanStep]
    ) -> DataFrame:
        """Return one row of carry values per hot key segment.

        The result is materialized so that Spark can decide whether to broadcast it.
        """
        segments = self.segments
        summaries = [
            step.summary(segments.position, F.col(name)).alias(name)
            for name, step in steps.items()
        ]
        segment_window = Window.partitionBy(*extra_keys, *segments.keys).orderBy(
            SEGMENT_COLUMN
        )
        carries = [
            step.carry(name, segment_window).alias(name) for name, step in steps.items()
        ]
        return materialize(
            df.where(is_hot_key())
            .groupBy(*segments.partition, *extra_keys)
            .agg(*summaries)
            .select(
                *segments.partition, *extra_keys, F.struct(*carries).alias("_carry")
            )
        )
