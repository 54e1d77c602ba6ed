"""Savings interest accrual and depositor response to rate changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import (
    null_if_non_finite,
    or_zero,
    positive_part,
    sum_if,
)
from tallyroll.functions.time import DAY_MS, month_start_ms, format_month, utc_month
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    assigned_value,
    instrument,
    is_update,
    plan_instrument_segments,
    union_all,
    filter_writes,
)
from tallyroll.operators.series import Series
from tallyroll.operators.steps import (
    first_non_null_after,
    forward_fill,
    last_non_null_before,
)
from tallyroll.operators.transactions import (
    changed_value,
    get_changes,
    build_instrument_series,
    latest_change_ts,
)
from tallyroll.sources.feeds import RATE_FIELD, SAVINGS
from tallyroll.sources.logs import read_logs

YEAR_MS = 365 * DAY_MS


def savings_interest_accrual(spark: SparkSession, source: str) -> DataFrame:
    """Accrue monthly interest from each account's time-weighted balance and variable rate.

    The history is split into intervals of constant balance and rate, then at month boundaries.
    Overdrafts lower the average balance but earn no interest. No compounding or rounding is applied.
    """
    logs = read_logs(spark, source, SAVINGS)
    changes = (
        filter_writes(logs[SAVINGS])
        .select(
            *instrument(SAVINGS),
            *RECORD_ORDER,
            changed_value(SAVINGS).alias("value"),
            _new_rate_column(),
        )
        .dropna(how="all", subset=["value", "new_rate"])
    )
    accrual_end = month_start_ms(utc_month(latest_change_ts(logs)) + 1)
    start = F.col("ts")
    end = F.col("end")
    balance = F.col("balance").cast("double")
    intervals = (
        build_instrument_series(logs, changes)
        .scan(
            balance=forward_fill("value"),
            rate=forward_fill("new_rate"),
            next_ts=first_non_null_after("ts"),
        )
        .with_columns(end=F.least("next_ts", accrual_end))
        .where(balance.isNotNull() & (start < end))
        .frame()
        .withColumn(
            "month", F.explode(F.sequence(utc_month(start), utc_month(end - 1)))
        )
    )
    month_start = month_start_ms("month")
    month_end = month_start_ms(F.col("month") + 1)
    duration_ms = F.least(end, month_end) - F.greatest(start, month_start)
    return (
        intervals.groupBy(*INSTRUMENT_ID_COLUMNS, "month")
        .agg(
            F.sum(balance * duration_ms).alias("held"),
            F.sum(positive_part(balance) * or_zero("rate") * duration_ms).alias(
                "earning"
            ),
        )
        .select(
            "bank_acc_id",
            format_month("month").alias("month"),
            (F.col("held") / (month_end - month_start)).alias("average_balance"),
            (F.col("earning") / (100 * YEAR_MS)).alias("interest"),
        )
    )


def rate_change_response(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Compare each account's net flow in the days before and after its interest rate changes.

    Net flow is the difference between two balances, so each rate change needs three as-of balance
    lookups instead of a range join to the transactions.
    """
    logs = read_logs(spark, source, SAVINGS)
    segments = plan_instrument_segments(logs)
    rates = filter_writes(logs[SAVINGS]).select(
        *instrument(SAVINGS), *RECORD_ORDER, "op", _new_rate_column()
    )
    side = F.col("side")
    # Lookup rows have a null seq, so they sort before, and exclude, changes at the same timestamp.
    lookups = (
        Series.over(rates.where(F.col("new_rate").isNotNull()), segments, copies="seq")
        .scan(old_rate=last_non_null_before("new_rate"))
        .where(is_update() & (F.col("old_rate") != F.col("new_rate")))
        .select(
            *INSTRUMENT_ID_COLUMNS,
            F.struct("seq", "bank_acc_id", "ts", "old_rate", "new_rate").alias("event"),
            F.explode(F.lit([-1, 0, 1])).alias("side"),
        )
        .withColumn("ts", F.col("event.ts") + side.cast("bigint") * (days * DAY_MS))
    )
    start_balance, event_balance, end_balance = (
        sum_if(side == offset, "balance") for offset in (-1, 0, 1)
    )
    return (
        Series.over(union_all([segments.thin(get_changes(logs)), lookups]), segments)
        .scan(balance=forward_fill("value"))
        .where(side.isNotNull())
        .frame()
        .groupBy(*INSTRUMENT_ID_COLUMNS, "event")
        .agg(
            (event_balance - start_balance).alias("flow_before"),
            (end_balance - event_balance).alias("flow_after"),
        )
        .select("event.*", "flow_before", "flow_after")
    )


def _new_rate_column() -> Column:
    return null_if_non_finite(assigned_value(SAVINGS, RATE_FIELD)).alias("new_rate")
