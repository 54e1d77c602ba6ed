"""Intermediate stages of the ledger pipeline, for tracing a row back to its source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import format_utc_timestamp
from tallyroll.operators.joins import skew_join
from tallyroll.operators.ownership import (
    BUSINESS_KEY,
    get_business_keys,
    get_link_updates,
    get_instrument_links,
    owners,
)
from tallyroll.operators.transactions import (
    LEDGER_KEY,
    get_changes,
    build_instrument_series,
    build_ledger_rows,
    transaction_time,
)
from tallyroll.sources.feeds import ACCOUNTS, INSTRUMENT_FEEDS
from tallyroll.sources.logs import read_log, read_logs


def account_links(spark: SparkSession, source: str) -> DataFrame:
    """List the account updates that link or unlink a card or savings account."""
    action = F.when(F.col("instrument_key") == "", "unlink").otherwise("link")
    return (
        get_link_updates(read_log(spark, source, ACCOUNTS))
        .select("account_type", "seq", "accountId", "ts", "instrument_key")
        .distinct()
        .withColumn("action", action)
    )


def instrument_openings(spark: SparkSession, source: str) -> DataFrame:
    """List the create records that map an instrument's feed ID to a business key."""
    return (
        get_business_keys(read_logs(spark, source, *INSTRUMENT_FEEDS))
        .select("account_type", "seq", "bank_acc_id", "ts", "instrument_key")
        .distinct()
    )


def instrument_owners(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each account's linked business keys to instrument feed IDs.

    Each account-instrument pair includes its earliest create time, earliest link time and link count.
    """
    logs = read_logs(spark, source)
    links = (
        get_instrument_links(logs[ACCOUNTS])
        .groupBy(*BUSINESS_KEY, "accountId")
        .agg(F.min("ts").alias("link_ts"), F.count_distinct("seq").alias("n_links"))
    )
    instruments = (
        get_business_keys(logs)
        .groupBy(*BUSINESS_KEY, "bank_acc_id")
        .agg(F.min("ts").alias("ts"))
    )
    return (
        skew_join(links, instruments, BUSINESS_KEY)
        .groupBy("account_type", "accountId", "bank_acc_id")
        .agg(
            F.min("ts").alias("ac_ts"),
            F.min("link_ts").alias("first_link_ts"),
            F.sum("n_links").alias("n_links"),
        )
    )


def owned_changes(spark: SparkSession, source: str) -> DataFrame:
    """List each owner's running card and savings values, before conversion to transaction amounts."""
    logs = read_logs(spark, source)
    return (
        build_instrument_series(logs, get_changes(logs))
        .join(owners(logs))
        .select(
            *LEDGER_KEY,
            "bank_acc_id",
            transaction_time(),
            format_utc_timestamp("ts").alias("friendly_date"),
            "value",
        )
    )


def ledger_detail(spark: SparkSession, source: str) -> DataFrame:
    """Return each ledger row with its running value, previous value and resulting amount.

    Unlike the published ledger, this keeps ``seq``, which identifies the source record in the log.
    ``previous_value`` is null for an instrument's first change.
    """
    return build_ledger_rows(read_logs(spark, source)).select(
        *LEDGER_KEY,
        "bank_acc_id",
        transaction_time(),
        "value",
        "previous_value",
        "amount",
    )
