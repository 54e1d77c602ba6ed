"""Derive transactions and ledger rows from running values.

The feeds do not contain transaction amounts. A *change* is an update that sets a card's used credit
or a savings balance; its *amount* is the delta from the instrument's previous change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero
from tallyroll.functions.time import format_utc_timestamp
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    count_instrument_rows,
    instrument,
    get_instrument_logs,
    is_feed_type,
    is_update,
    plan_instrument_segments,
    union_all,
    filter_updates,
)
from tallyroll.operators.series import Series
from tallyroll.operators.steps import ScanStep, last_non_null_before
from tallyroll.sources.feeds import CARDS, SAVINGS, Feed
from tallyroll.sources.logs import Logs

LEDGER_KEY = ("account_type", "seq", "accountId")


def changed_value(feed: Feed) -> Column:
    """Return the new running value if the record is a change, otherwise null."""
    return F.when(is_update(), F.col(f"set.{feed.value_field}"))


def get_changes(logs: Logs, *extra_columns: str) -> DataFrame:
    """Return all instrument changes as (instrument, ts, seq, value), without deduplicating."""
    return union_all(
        filter_updates(log).select(
            *instrument(feed),
            "ts",
            "seq",
            F.col(f"set.{feed.value_field}").alias("value"),
            *extra_columns,
        )
        for feed, log in get_instrument_logs(logs)
    ).where(F.col("value").isNotNull())


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each instrument."""
    latest = F.max(F.struct("ts", "seq", "value")).alias("last")
    return (
        changes_df.groupBy(*INSTRUMENT_ID_COLUMNS)
        .agg(latest)
        .select(*INSTRUMENT_ID_COLUMNS, "last.*")
    )


def latest_change_ts(logs: Logs) -> Column:
    """Return the timestamp of the latest change in the logs as a scalar subquery."""
    return get_changes(logs).agg(F.max("ts")).scalar()


def amount() -> Column:
    """Return ``value`` minus ``previous_value``, using zero before an instrument's first change."""
    return (F.col("value") - or_zero("previous_value")).alias("amount")


def with_amounts(series: Series, **steps: ScanStep) -> Series:
    """Add ``previous_value``, ``amount`` and ``steps`` to a series that may have non-change records."""
    return series.scan(
        previous_value=last_non_null_before("value"), **steps
    ).with_columns(amount=amount())


def build_instrument_series(logs: Logs, df: DataFrame) -> Series:
    """Build a deduplicated series from instrument log rows, keyed by instrument in record order."""
    return Series.over(df, plan_instrument_segments(logs), copies="seq")


def build_transactions(logs: Logs) -> Series:
    """Return deduplicated changes with ``previous_value``, ``previous_ts`` and ``amount``.

    Includes instruments that have no owner.
    """
    max_rows = count_instrument_rows(logs)
    series = Series.lagged(
        get_changes(logs),
        INSTRUMENT_ID_COLUMNS,
        RECORD_ORDER,
        ["value", "ts"],
        "seq",
        max_rows,
    )
    return series.with_columns(amount=amount())


def build_ledger_rows(logs: Logs) -> DataFrame:
    """Join each transaction to every owner of its instrument.

    Amounts are computed before the join, so all owners of an instrument get the same series.
    """
    return build_transactions(logs).join(owners(logs))


def transaction_time() -> Column:
    """Return ``ts`` aliased to the ledger's ``transaction_time`` column."""
    return F.col("ts").alias("transaction_time")


def amount_columns() -> list[Column]:
    """Return one column per instrument type: the amount for the row's type, zero for the other."""
    return [
        F.when(is_feed_type(feed), F.col("amount")).otherwise(0).alias(name)
        for feed, name in ((CARDS, "card_used_diff"), (SAVINGS, "balance_diff"))
    ]


def ledger_columns() -> list[Column]:
    """Return the six columns of the published ledger."""
    return [
        F.col("accountId"),
        F.col("bank_acc_id"),
        transaction_time(),
        format_utc_timestamp("ts").alias("friendly_date"),
        *amount_columns(),
    ]
