"""Resolve which accounts own each card or savings account.

An account references an instrument by business key, whereas the instrument's own records use its
feed id. Only the instrument's create record contains both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.joins import skew_join
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    filter_creates,
    instrument,
    get_instrument_logs,
    plan_account_segments,
    union_all,
    filter_updates,
)
from tallyroll.operators.series import Series
from tallyroll.operators.steps import first_non_null_after, last_non_null_before
from tallyroll.sources.feeds import ACCOUNTS, INSTRUMENT_FEEDS
from tallyroll.sources.logs import Logs

BUSINESS_KEY = ("instrument_key", "account_type")
OWNERSHIP_KEY = (*INSTRUMENT_ID_COLUMNS, "accountId")


def get_link_updates(account_log: DataFrame) -> DataFrame:
    """Return one row per business key set by an account update. An empty key means an unlink."""
    key_structs = [
        F.struct(
            F.lit(feed.account_type).alias("account_type"),
            F.col(f"set.{feed.key_field}").alias("instrument_key"),
        )
        for feed in INSTRUMENT_FEEDS
    ]
    return (
        filter_updates(account_log)
        .select("id", "ts", "seq", "landed_ts", F.array(*key_structs).alias("keys"))
        .select(
            F.col("id").alias("accountId"), F.inline("keys"), "ts", "seq", "landed_ts"
        )
        .where(F.col("instrument_key").isNotNull())
    )


def get_instrument_links(account_log: DataFrame) -> DataFrame:
    """Return the link updates that reference an instrument, excluding unlinks."""
    return get_link_updates(account_log).where(F.col("instrument_key") != "")


def get_business_keys(logs: Logs) -> DataFrame:
    """Return the non-empty business keys from instrument create records."""
    return union_all(
        filter_creates(log).select(
            *instrument(feed),
            F.col(f"data.{feed.key_field}").alias("instrument_key"),
            "ts",
            "seq",
            "landed_ts",
        )
        for feed, log in get_instrument_logs(logs)
    ).where(F.col("instrument_key") != "")


def resolve_links(links: DataFrame, business_keys: DataFrame) -> DataFrame:
    """Join links to instruments on business key, returning one row per (instrument, account).

    ``known_ts`` is the earliest time at which both a link and its create record had landed. Both
    sides are deduplicated before the join so that duplicates cannot multiply rows.
    """

    def min_landed_ts(alias: str) -> Column:
        return F.min("landed_ts").alias(alias)

    by_account = links.groupBy(*BUSINESS_KEY, "accountId").agg(
        min_landed_ts("link_landed")
    )
    by_instrument = business_keys.groupBy(*BUSINESS_KEY, "bank_acc_id").agg(
        min_landed_ts("key_landed")
    )
    return (
        skew_join(by_account, by_instrument, BUSINESS_KEY)
        .groupBy(*OWNERSHIP_KEY)
        .agg(F.min(F.greatest("link_landed", "key_landed")).alias("known_ts"))
    )


def resolve_dated_owners(logs: Logs) -> DataFrame:
    """Return the owners of each instrument, with ``known_ts``."""
    return resolve_links(get_instrument_links(logs[ACCOUNTS]), get_business_keys(logs))


def owners(logs: Logs) -> DataFrame:
    """Return all accounts ever linked to each instrument, ignoring timing, unlinks and status."""
    return resolve_dated_owners(logs).select(*OWNERSHIP_KEY)


def build_link_periods(account_log: DataFrame) -> DataFrame:
    """Build business key validity periods per account and instrument type, including empty keys.

    ``valid_to`` and ``next_key`` come from the record that closes the period, and are null for
    open periods.
    """
    key = F.col("instrument_key")
    group_cols = ["account_type"]
    link_updates = get_link_updates(account_log).drop("landed_ts")
    return (
        Series.over(link_updates, plan_account_segments(account_log), copies="seq")
        .scan(group_cols, previous_key=last_non_null_before(key))
        .where(~key.eqNullSafe(F.col("previous_key")))
        .scan(
            group_cols,
            valid_to=first_non_null_after("ts"),
            next_key=first_non_null_after("instrument_key"),
        )
        .select(
            "account_type",
            "seq",
            "accountId",
            "instrument_key",
            F.col("ts").alias("valid_from"),
            "valid_to",
            "next_key",
        )
    )
