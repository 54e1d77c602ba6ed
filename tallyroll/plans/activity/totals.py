"""Ledger rollups, top-N rankings and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions.numbers import negative_part, positive_part
from tallyroll.functions.time import format_month, utc_day, utc_month
from tallyroll.operators.joins import fan_out_join
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import INSTRUMENT_ID_COLUMNS, union_all
from tallyroll.operators.transactions import (
    get_changes,
    build_ledger_rows,
    transaction_time,
    build_transactions,
)
from tallyroll.sources.feeds import INSTRUMENT_FEEDS
from tallyroll.sources.logs import read_logs
from tallyroll.sources.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
TRAILING_DAYS = 30

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def ledger_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the ledger by instrument type and by day, month and all time.

    A single pass pre-aggregates the ledger into daily totals and a bitmask of active days per
    account, type and month. All six groupings are derived from those, with exact account counts.
    """
    day, all_label = F.col("day"), F.lit("all")
    monthly_keys = ["account_type", "month"]
    daily_keys = [*monthly_keys, "day"]
    preaggregated = materialize(
        build_ledger_rows(read_logs(spark, source))
        .withColumns({"day": F.dayofmonth(utc_day("ts")), "month": utc_month("ts")})
        .withColumn("days", F.expr("shiftleft(1L, day)"))
        .groupingSets(
            [daily_keys, [*monthly_keys, "accountId"]], "accountId", *daily_keys
        )
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum(positive_part("amount")).alias("increases"),
            F.sum(negative_part("amount")).alias("decreases"),
            F.bit_or("days").alias("days"),
        )
    )

    def add_rollup_levels(df: DataFrame) -> DataFrame:
        """Replicate each row for the all-types and all-time (null month) rollup levels."""
        df = df.withColumn(
            "account_type", F.explode(F.array("account_type", all_label))
        )
        return df.withColumn("month", F.explode(F.array("month", F.lit(None))))

    # Day 0 is a sentinel for the monthly or all-time total.
    has_month = F.col("month").isNotNull()
    totals = (
        add_rollup_levels(preaggregated.where(day.isNotNull()))
        .withColumn("day", F.explode(F.array(day, F.lit(0))))
        .where(has_month | (day == 0))
    )
    account_counts = (
        add_rollup_levels(preaggregated.where(day.isNull()).repartition("accountId"))
        .groupBy("accountId", *monthly_keys)
        .agg(F.bit_or("days").alias("days"))
        .withColumn(
            "day",
            F.explode(F.when(has_month, F.lit([*range(32)])).otherwise(F.lit([0]))),
        )
        .where((day == 0) | (F.bit_get("days", day) == 1))
        .groupBy(*daily_keys)
        .agg(F.count("*").alias("n_accounts"))
    )
    day_text = F.when(day > 0, F.lpad(day.cast("string"), 2, "0"))
    period = F.when(
        has_month, F.concat_ws("-", format_month("month"), day_text)
    ).otherwise(all_label)
    measures = ("n_transactions", "n_accounts", "increases", "decreases")
    return (
        union_all([totals, account_counts])
        .groupBy("account_type", period.alias("period"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def largest_transactions(
    spark: SparkSession, source: str, places: int = 3
) -> DataFrame:
    """Return each account's largest transactions per month, across all of its instruments.

    ``place`` ranks by absolute amount, with ties going to the earlier transaction. Spark applies
    the per-group limit before the shuffle, so even high-volume accounts shuffle few rows.
    """
    rank_window = Window.partitionBy("accountId", "month").orderBy(
        F.abs("amount").desc(), "ts", "account_type", "seq"
    )
    return (
        build_ledger_rows(read_logs(spark, source))
        .where(F.col("amount") != 0)
        .withColumn("month", utc_month("ts"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select(
            "accountId",
            format_month("month").alias("month"),
            "place",
            "bank_acc_id",
            "account_type",
            transaction_time(),
            "amount",
        )
    )


def approx_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily and trailing 30-day counts of accounts with transactions.

    Builds one HyperLogLog sketch per day and merges the sketches to get the trailing counts.
    """
    logs = read_logs(spark, source)
    activity = get_changes(logs).select(
        *INSTRUMENT_ID_COLUMNS, utc_day("ts").alias("active_on")
    )
    is_same_day = F.col("day") == F.col("active_on")
    window_end_dates = F.sequence(
        "active_on", F.date_add("active_on", TRAILING_DAYS - 1)
    )
    return (
        fan_out_join(
            activity.distinct(), materialize(owners(logs)), INSTRUMENT_ID_COLUMNS
        )
        .groupBy("active_on")
        .agg(F.hll_sketch_agg(F.xxhash64("accountId"), SKETCH_BITS).alias("accounts"))
        .withColumn("day", F.explode(window_end_dates))
        .groupBy("day")
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("accounts"))).alias(
                "active_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_30d"),
        )
        .where(F.col("active_1d").isNotNull())
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail quantiles of transaction size by type, direction and month.

    Used to set limits and alert thresholds. Each non-zero amount counts once, regardless of
    ownership. ``n`` is exact, and each quantile is an observed amount with at most 0.01% rank error.
    """
    amount = F.col("amount")
    direction = F.when(amount > 0, "increase").otherwise("decrease").alias("direction")
    estimates = F.percentile_approx(
        F.abs(amount), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        build_transactions(read_logs(spark, source, *INSTRUMENT_FEEDS))
        .where(amount != 0)
        .frame()
        .groupBy("account_type", direction, utc_month("ts").alias("month"))
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .withColumn("month", format_month("month"))
    )
