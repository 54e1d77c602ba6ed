"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.segments import SEGMENT_COLUMN, SegmentPlan
from tallyroll.sources.workspace import materialize

# Keys with at most this many facts are joined in a single task, without salting.
HOT_KEY_THRESHOLD = 256


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key just before or after
    the join silently disables this optimization. Adding a hash of the key to the join keys gives
    the join its own partitioning. A side that turns out to be small is still broadcast.
    """
    key_hash = F.hash(*on)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *on], how)
        .drop("_key_hash")
    )


def salted_join(
    df: DataFrame, facts: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table that may contain duplicates to ``facts``, salting its hot keys.

    AQE detects skew by compressed size, so it misses large numbers of identical rows. This finds
    hot keys by sampling instead, then distributes their rows by position in the table.
    """
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    segments = SegmentPlan.measure(salted, on, ["_salt"])
    if not segments.split:
        return skew_join(df, facts, on, how)
    labelled = segments.label(salted).drop("_salt")
    return skew_join(labelled, segments.spread(facts), segments.partition, how).drop(
        SEGMENT_COLUMN
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, along with their ``count``."""
    return df.groupBy(*keys).count().where(F.col("count") > threshold)


def fan_out_join(
    df: DataFrame, facts: DataFrame, on: Sequence[str], usual: DataFrame | None = None
) -> DataFrame:
    """Inner-join to materialized ``facts``, salting keys with a high fan-out.

    Spark sizes tasks by input, so it does not split a key whose few input rows produce many output
    rows. A hot key's n facts are hashed into about sqrt(n) salt buckets, and its rows in ``df``
    are replicated to every bucket. If there are no hot keys, the result is ``usual``, which
    defaults to a :func:`skew_join`.
    """
    hot_keys = find_hot_keys(facts, on, HOT_KEY_THRESHOLD)
    if hot_keys.isEmpty():
        return skew_join(df, facts, on) if usual is None else usual

    hot_keys = materialize(hot_keys)
    n_salts = F.coalesce(F.ceil(F.sqrt("count")), F.lit(1))
    salt = F.pmod(F.xxhash64(*facts.columns), n_salts).alias("_part")
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_part")
    salted_facts = skew_join(facts, hot_keys, on, "left").select(*facts.columns, salt)
    replicated = skew_join(df, hot_keys, on, "left").select(*df.columns, all_salts)
    # Force a sort-merge join: a broadcast would leave all of a key's salt buckets in one task.
    return skew_join(replicated, salted_facts.hint("merge"), [*on, "_part"]).drop(
        "_part"
    )
