"""Detect suspicious charges. A charge is a card transaction with a positive amount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import truncating_div
from tallyroll.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from tallyroll.operators.records import (
    RECORD_ORDER,
    assigned_value,
    instrument,
    filter_writes,
)
from tallyroll.operators.series import Series
from tallyroll.operators.steps import first_non_null_after, forward_fill, recent
from tallyroll.operators.trailing import with_trailing_sums
from tallyroll.operators.transactions import (
    changed_value,
    build_instrument_series,
    build_transactions,
    with_amounts,
)
from tallyroll.sources.feeds import CARDS
from tallyroll.sources.logs import read_logs

CHARGE_COLUMNS = ("seq", "bank_acc_id", "ts", "amount")

# A charge is unusual if it exceeds 10x the median of the previous 20 (at least 10 are required).
HISTORY_LENGTH = 20
MIN_HISTORY_LENGTH = 10
UNUSUAL_FACTOR = 10

REVERSAL_WINDOW_MS = 30 * DAY_MS
DOUBLE_CHARGE_WINDOW_MS = 2 * MINUTE_MS


def inactive_card_charges(spark: SparkSession, source: str) -> DataFrame:
    """List the charges made while a card was pending, blocked, closed or of unknown status.

    None of them should have been authorised. The status is taken as of the charge's own record,
    inclusive, and ``status_ts`` is when it was set.
    """
    logs = read_logs(spark, source, CARDS)
    card_writes = filter_writes(logs[CARDS]).select(
        *instrument(CARDS),
        *RECORD_ORDER,
        changed_value(CARDS).alias("value"),
        assigned_value(CARDS, "status").alias("new_status"),
    )
    status_update_ts = F.when(F.col("new_status").isNotNull(), F.col("ts"))
    series = build_instrument_series(logs, card_writes)
    return (
        with_amounts(
            series,
            status=forward_fill("new_status"),
            status_ts=forward_fill(status_update_ts),
        )
        .where((F.col("amount") > 0) & ~F.col("status").eqNullSafe("ACTIVE"))
        .select(*CHARGE_COLUMNS, "status", "status_ts")
    )


def card_spend_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Add per-card trailing counts and totals over an hour, a day and 30 days to each charge.

    These features feed most fraud rules. A window includes the charge itself and any others with
    the same timestamp, but excludes a charge that is exactly one window length older.
    """
    one, amount = F.lit(1), F.col("amount")
    window_sums = {
        "n_1h": (one, HOUR_MS),
        "n_24h": (one, DAY_MS),
        "total_24h": (amount, DAY_MS),
        "total_30d": (amount, 30 * DAY_MS),
    }
    return with_trailing_sums(_read_charges(spark, source), **window_sums).select(
        *CHARGE_COLUMNS, *window_sums
    )


def unusual_charges(spark: SparkSession, source: str) -> DataFrame:
    """Flag charges far above the median of the same card's recent charges.

    ``usual_amount`` is the lower median of the previous ``n_history`` charges. A median is used so
    that one earlier outlier does not mask the next.
    """
    amount = F.col("amount")
    n_history = F.size("history")
    lower_median = F.get(
        F.sort_array("history"), truncating_div(n_history - 1, 2).cast("int")
    )
    return (
        _read_charges(spark, source)
        .scan(history=recent(amount, HISTORY_LENGTH))
        .with_columns(usual_amount=lower_median, n_history=n_history)
        .where(
            (n_history >= MIN_HISTORY_LENGTH)
            & (amount > F.col("usual_amount") * UNUSUAL_FACTOR)
        )
        .select(*CHARGE_COLUMNS, "usual_amount", "n_history")
    )


def reversed_and_double_charges(spark: SparkSession, source: str) -> DataFrame:
    """Find charges that were reversed by an equal credit or duplicated shortly afterwards.

    Each charge is compared with the card's next transaction of the same absolute amount.
    """
    amount = F.col("amount")
    gap_ms = F.col("follower.ts") - F.col("ts")
    next_is_credit = F.col("follower.amount") < 0
    kind = F.when(next_is_credit & (gap_ms <= REVERSAL_WINDOW_MS), "reversed").when(
        ~next_is_credit & (gap_ms <= DOUBLE_CHARGE_WINDOW_MS), "double"
    )
    return (
        build_transactions(read_logs(spark, source, CARDS))
        .where(amount != 0)
        .with_columns(size=F.abs(amount), booking=F.struct(*RECORD_ORDER, amount))
        .scan(["size"], follower=first_non_null_after("booking"))
        .with_columns(kind=kind, follower_seq=F.col("follower.seq"), gap_ms=gap_ms)
        .where((amount > 0) & F.col("kind").isNotNull())
        .select(*CHARGE_COLUMNS, "kind", "follower_seq", "gap_ms")
    )


def _read_charges(spark: SparkSession, source: str) -> Series:
    return build_transactions(read_logs(spark, source, CARDS)).where(
        F.col("amount") > 0
    )
