"""Range joins between the rows of a series and the validity periods of their key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.numbers import truncating_div
from tallyroll.functions.time import END_OF_TIME
from tallyroll.operators.joins import find_hot_keys, skew_join
from tallyroll.operators.records import union_all
from tallyroll.operators.series import Series
from tallyroll.operators.steps import running_count
from tallyroll.sources.workspace import materialize

# For keys with at most this many periods, each row is compared with every period.
HOT_KEY_PERIOD_THRESHOLD = 16
# Above the threshold, periods are joined to their key's rows in blocks of this size.
BLOCK_ROWS = 64
BLOCKS_PER_TASK = 4_096


def period_end() -> Column:
    """Return ``valid_to``, or ``END_OF_TIME`` for an open period."""
    return F.coalesce("valid_to", F.lit(END_OF_TIME))


def join_periods(
    series: Series, periods: DataFrame, until: str | None = None
) -> DataFrame:
    """Join each row to the periods of its key where valid_from <= ts < valid_to.

    If each row is a state that lasts until the next row, ``until`` names its end time column, and
    a period also matches the state in effect at its start. ``periods`` is read several times, so
    it should be materialized. The cost is linear in the input plus output size, regardless of the
    number of periods per key.
    """
    keys = series.segments.keys
    start = F.col("valid_from")
    start_condition = (
        F.coalesce(until, F.lit(END_OF_TIME)) > start if until else F.col("ts") >= start
    )
    in_period = start_condition & (F.col("ts") < period_end())

    hot_keys = find_hot_keys(periods, keys, HOT_KEY_PERIOD_THRESHOLD)
    if hot_keys.isEmpty():
        return series.join(periods).where(in_period)
    regular_pairs = series.join(skew_join(periods, hot_keys, keys, "anti"))
    hot_key_pairs = _join_by_rank(
        skew_join(series.frame(), hot_keys, keys, "semi"),
        skew_join(periods, hot_keys, keys, "semi"),
        keys,
    )
    return regular_pairs.unionByName(hot_key_pairs).where(in_period)


def _join_by_rank(df: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bin each key's rows into blocks by time rank and join each period to the blocks it spans."""

    def pack_non_key_cols(source_df: DataFrame, alias: str) -> Column:
        return F.struct(
            *(column for column in source_df.columns if column not in keys)
        ).alias(alias)

    boundary_ts = F.explode(F.array("valid_from", period_end())).alias("ts")
    events = union_all(
        [
            df.select(*keys, "ts", pack_non_key_cols(df, "row")),
            periods.select(*keys, boundary_ts, pack_non_key_cols(periods, "period")),
        ]
    ).withColumns(
        {"is_row": F.col("row").isNotNull(), "tie": F.xxhash64("row", "period")}
    )
    binned_events = materialize(
        Series.of(events, keys, ["ts", "is_row", "tie"])
        .scan(number=running_count(F.col("is_row")))
        .select(
            *keys, "row", "period", truncating_div("number", BLOCK_ROWS).alias("block")
        )
    )

    # Explode in two stages so that no single task generates all blocks of a long period.
    chunk_starts = F.sequence("first", "last", F.lit(BLOCKS_PER_TASK))
    block_ids = F.sequence(
        "stretch", F.least("last", F.col("stretch") + BLOCKS_PER_TASK - 1)
    )
    period_blocks = (
        binned_events.where(F.col("period").isNotNull())
        .groupBy(*keys, "period")
        .agg(F.min("block").alias("first"), F.max("block").alias("last"))
        .withColumn("stretch", F.explode(chunk_starts))
        .repartition("period", "stretch")
        .select(*keys, "period.*", F.explode(block_ids).alias("block"))
    )
    binned_rows = binned_events.where(F.col("row").isNotNull()).select(
        *keys, "row.*", "block"
    )
    return skew_join(binned_rows, period_blocks, [*keys, "block"]).drop("block")
