"""Long-term activity patterns: recurring payments, dormant periods and cohort retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero, truncating_div
from tallyroll.functions.time import DAY_MS, format_month, utc_day, utc_month
from tallyroll.operators.calendar import calendar_window
from tallyroll.operators.joins import fan_out_join, skew_join
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    filter_creates,
    is_feed_type,
)
from tallyroll.operators.steps import first_non_null_after
from tallyroll.operators.transactions import latest_change_ts, build_transactions
from tallyroll.sources.feeds import ACCOUNTS, INSTRUMENT_FEEDS
from tallyroll.sources.logs import read_logs
from tallyroll.sources.workspace import materialize


def recurring_payments(
    spark: SparkSession, source: str, least_months: int = 3
) -> DataFrame:
    """Detect amounts that recur exactly once a month, such as wages, rent and subscriptions.

    Returns one row per instrument, signed amount and run of consecutive months. A run ends when the
    amount is missing or repeated in a month. ``usual_day`` is the most frequent day of the month.
    """

    def find_monthly_runs(df: DataFrame, instrument_keys: Sequence[str]) -> DataFrame:
        payment_keys = ["amount", *instrument_keys]
        month = F.col("month")
        month_window = calendar_window(payment_keys, "month")
        # Most amounts never recur, so filter out those with no match in an adjacent month early.
        has_adjacent_month = (F.lag(month).over(month_window) == month - 1) | (
            F.lead(month).over(month_window) == month + 1
        )
        return (
            df.groupBy(*payment_keys, utc_month("ts").alias("month"))
            .agg(F.count("*").alias("n"), F.min("ts").alias("ts"))
            .where(F.col("n") == 1)
            .withColumn("has_neighbour", has_adjacent_month)
            .where(F.col("has_neighbour") | F.lit(least_months <= 1))
            # Gaps and islands: month minus row number is constant across consecutive months.
            .withColumn("run", month - F.row_number().over(month_window))
            .groupBy(*payment_keys, "run")
            .agg(
                format_month(F.min(month)).alias("first_month"),
                format_month(F.max(month)).alias("last_month"),
                F.count("*").cast("int").alias("n_months"),
                F.mode(F.dayofmonth(utc_day("ts")), deterministic=True).alias(
                    "usual_day"
                ),
            )
        )

    output_columns = ("amount", "first_month", "last_month", "n_months", "usual_day")
    return (
        build_transactions(read_logs(spark, source, *INSTRUMENT_FEEDS))
        .where(F.col("amount") != 0)
        .roll_up(find_monthly_runs)
        .where(F.col("n_months") >= least_months)
        .select("account_type", "bank_acc_id", *output_columns)
    )


def dormant_periods(
    spark: SparkSession, source: str, least_days: int = 90
) -> DataFrame:
    """Find each instrument's long inactive periods and the non-zero transactions that ended them.

    An ongoing period is measured up to the latest record in the log for that instrument type.
    """
    logs = read_logs(spark, source, *INSTRUMENT_FEEDS)
    log_end_times = (
        F.when(is_feed_type(feed), log.agg(F.max("ts")).scalar())
        for feed, log in logs.items()
    )
    idle_ms = F.coalesce("woke.ts", *log_end_times) - F.col("ts")
    return (
        build_transactions(logs)
        .where(F.col("amount") != 0)
        .with_columns(activity=F.struct(*RECORD_ORDER, "amount"))
        .scan(woke=first_non_null_after("activity"))
        .select(
            "account_type",
            "bank_acc_id",
            F.col("ts").alias("silent_from"),
            truncating_div(idle_ms, DAY_MS).alias("idle_days"),
            F.col("woke.ts").alias("woke_ts"),
            F.col("woke.amount").alias("woke_amount"),
        )
        .where(F.col("idle_days") >= least_days)
    )


def account_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count the accounts in each monthly cohort with a non-zero transaction in each month.

    An account's cohort is the month of its first create record. Each cohort has a row for every
    month from then until the latest change in the logs, including months with no active accounts.
    """
    logs = read_logs(spark, source)
    cohort, month = F.col("cohort"), F.col("month")
    accounts_df = (
        filter_creates(logs[ACCOUNTS])
        .groupBy(F.col("id").alias("accountId"))
        .agg(utc_month(F.min("ts")).alias("cohort"))
    )
    active_months_df = (
        build_transactions(logs)
        .where(F.col("amount") != 0)
        .select(*INSTRUMENT_ID_COLUMNS, utc_month("ts").alias("month"))
        .distinct()
    )
    owner_cohorts_df = materialize(skew_join(owners(logs), accounts_df, ["accountId"]))
    active_counts_df = (
        fan_out_join(active_months_df, owner_cohorts_df, INSTRUMENT_ID_COLUMNS)
        .groupBy(cohort, month)
        .agg(F.count_distinct("accountId").alias("n_active"))
    )
    return (
        accounts_df.groupBy(cohort)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("last_month", utc_month(latest_change_ts(logs)))
        .where(cohort <= F.col("last_month"))
        .withColumn("month", F.explode(F.sequence(cohort, "last_month")))
        .join(active_counts_df, ["cohort", "month"], "left")
        .select(
            format_month(cohort).alias("cohort_month"),
            (month - cohort).alias("month_offset"),
            "cohort_size",
            or_zero("n_active").alias("n_active"),
        )
    )
