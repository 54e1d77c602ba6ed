"""Gap-filled monthly and daily time series per instrument."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import negative_part, positive_part
from tallyroll.functions.time import format_month, utc_day, utc_month
from tallyroll.operators.calendar import calendar_window, fill_gaps, replace_if_idle
from tallyroll.operators.joins import fan_out_join
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import INSTRUMENT_ID_COLUMNS, last_non_null
from tallyroll.operators.transactions import (
    get_changes,
    build_instrument_series,
    latest_change_ts,
    build_transactions,
)
from tallyroll.sources.exports import export_partitioned
from tallyroll.sources.feeds import SAVINGS
from tallyroll.sources.logs import read_logs
from tallyroll.sources.workspace import materialize, resolve_output_folder, tidy


@tidy
def monthly_statements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write monthly opening balances, movements and closing balances per owner and instrument.

    Statements run from the instrument's first change to the latest change bank-wide, including
    months with no activity. The table is partitioned by month.
    """
    output = resolve_output_folder(spark, source, output)
    logs = read_logs(spark, source)
    net_change = F.col("increases") - F.col("decreases")
    closing_balance = F.col("closing")
    active_months = (
        build_transactions(logs)
        .frame()
        .groupBy(*INSTRUMENT_ID_COLUMNS, utc_month("ts").alias("month"))
        .agg(
            F.sum(positive_part("amount")).alias("increases"),
            F.sum(negative_part("amount")).alias("decreases"),
            F.count("*").alias("n_transactions"),
        )
        .withColumn(
            "closing",
            F.sum(net_change).over(calendar_window(INSTRUMENT_ID_COLUMNS, "month")),
        )
        .withColumn("opening", closing_balance - net_change)
    )
    all_months = fill_gaps(
        active_months, INSTRUMENT_ID_COLUMNS, "month", utc_month(latest_change_ts(logs))
    )
    statements = fan_out_join(
        all_months, materialize(owners(logs)), INSTRUMENT_ID_COLUMNS
    ).select(
        "accountId",
        "account_type",
        "bank_acc_id",
        format_month("month").alias("month"),
        replace_if_idle("opening", closing_balance),
        replace_if_idle("increases"),
        replace_if_idle("decreases"),
        closing_balance,
        replace_if_idle("n_transactions"),
    )
    return export_partitioned(statements, output, by=["month"])


def daily_savings_balances(spark: SparkSession, source: str) -> DataFrame:
    """Expand sparse balance changes into daily closing and minimum balances.

    Each account's series runs from its first change to the latest change in the log. The minimum
    balance, which often determines fees and bonuses, includes the previous day's closing balance.
    """
    logs = read_logs(spark, source, SAVINGS)
    closing_balance = F.col("closing_balance")
    opening_balance = F.lag(closing_balance).over(
        calendar_window(INSTRUMENT_ID_COLUMNS, "day")
    )
    active_days = (
        build_instrument_series(logs, get_changes(logs))
        .frame()
        .groupBy(*INSTRUMENT_ID_COLUMNS, utc_day("ts").alias("day"))
        .agg(
            last_non_null("value").alias("closing_balance"),
            F.min("value").alias("lowest_balance"),
            F.count("*").alias("n_changes"),
        )
        .withColumn("lowest_balance", F.least("lowest_balance", opening_balance))
    )
    return fill_gaps(
        active_days, INSTRUMENT_ID_COLUMNS, "day", utc_day(latest_change_ts(logs))
    ).select(
        "bank_acc_id",
        "day",
        closing_balance,
        replace_if_idle("lowest_balance", closing_balance),
        replace_if_idle("n_changes"),
    )
