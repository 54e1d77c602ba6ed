"""Stricter ledger variants that account for opening values and time-bounded ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators.joins import skew_join
from tallyroll.operators.ownership import (
    BUSINESS_KEY,
    OWNERSHIP_KEY,
    get_business_keys,
    build_link_periods,
    owners,
)
from tallyroll.operators.periods import join_periods, period_end
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    filter_creates,
    first_non_null,
    instrument,
    get_instrument_logs,
    union_all,
)
from tallyroll.operators.transactions import (
    LEDGER_KEY,
    amount,
    amount_columns,
    transaction_time,
    build_transactions,
)
from tallyroll.sources.feeds import ACCOUNTS
from tallyroll.sources.logs import Logs, read_log, read_logs
from tallyroll.sources.workspace import materialize


def ledger_from_opening(spark: SparkSession, source: str) -> DataFrame:
    """Build the ledger from opening values, so that migrated balances do not count as transactions.

    The opening value is the first non-null value in the instrument's create records.
    """
    logs = read_logs(spark, source)
    owners_with_opening = skew_join(
        owners(logs), _get_opening_values(logs), INSTRUMENT_ID_COLUMNS, "left"
    )
    return (
        build_transactions(logs)
        .join(owners_with_opening)
        .withColumn("previous_value", F.coalesce("previous_value", "opening"))
        .withColumn("amount", amount())
        .select(*LEDGER_KEY, "bank_acc_id", transaction_time(), *amount_columns())
    )


def ownership_periods(spark: SparkSession, source: str) -> DataFrame:
    """Build ownership periods per account and instrument key from links, replacements and unlinks.

    An account holds one card key and one savings key at a time, and relinking the same key does
    not start a new period. ``valid_to`` and ``ended_by`` are null for open periods.
    """
    next_key = F.col("next_key")
    ended_by = F.when(next_key == "", "unlink").when(next_key != "", "replacement")
    return (
        build_link_periods(read_log(spark, source, ACCOUNTS))
        .where(F.col("instrument_key") != "")
        .withColumn("ended_by", ended_by)
        .drop("next_key")
    )


def ledger_by_ownership_period(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each transaction only to the accounts that owned the instrument at transaction time.

    A change with no owner produces no row, but still supplies the previous value for the next change.
    """
    logs = read_logs(spark, source)
    non_empty_periods = build_link_periods(logs[ACCOUNTS]).where(
        period_end() > F.col("valid_from")
    )
    instruments = (
        get_business_keys(logs).select(*BUSINESS_KEY, "bank_acc_id").distinct()
    )
    ownership = skew_join(non_empty_periods, instruments, BUSINESS_KEY)
    periods = materialize(ownership.select(*OWNERSHIP_KEY, "valid_from", "valid_to"))
    return join_periods(build_transactions(logs), periods).select(
        *LEDGER_KEY, "bank_acc_id", transaction_time(), "amount"
    )


def _get_opening_values(logs: Logs) -> DataFrame:
    create_values = union_all(
        filter_creates(log).select(
            *instrument(feed),
            *RECORD_ORDER,
            F.col(f"data.{feed.value_field}").alias("stated"),
        )
        for feed, log in get_instrument_logs(logs)
    )
    return create_values.groupBy(*INSTRUMENT_ID_COLUMNS).agg(
        first_non_null("stated").alias("opening")
    )
