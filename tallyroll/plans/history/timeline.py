"""Build one timeline per account across all three feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators.joins import skew_join
from tallyroll.operators.ownership import (
    BUSINESS_KEY,
    OWNERSHIP_KEY,
    get_business_keys,
    build_link_periods,
)
from tallyroll.operators.periods import join_periods, period_end
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    is_feed_type,
    union_all,
)
from tallyroll.operators.series import Series
from tallyroll.operators.state import get_account_writes, get_instrument_writes
from tallyroll.operators.steps import first_non_null_after, forward_fill
from tallyroll.operators.transactions import build_instrument_series
from tallyroll.sources.feeds import ACCOUNTS, CARDS, RATE_FIELD, SAVINGS, Feed
from tallyroll.sources.logs import Logs, read_logs
from tallyroll.sources.workspace import materialize

TIMELINE_FIELDS = ("status", "value", RATE_FIELD)


def account_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot each account with its current card and savings account whenever any of them changes.

    If several instruments share the linked business key, the one with the smallest id is used.
    """
    logs = read_logs(spark, source)
    account_events = get_account_writes(logs[ACCOUNTS]).select(
        "accountId", *RECORD_ORDER, "name", "email"
    )
    events = union_all([account_events.distinct(), _build_instrument_events(logs)])
    series = Series.of(events, ["accountId"], RECORD_ORDER)
    return _forward_fill_states(series, "name", "email", "card", "savings").select(
        "accountId",
        "ts",
        "name",
        "email",
        F.col("card.bank_acc_id").alias("card_feed_id"),
        F.col("card.status").alias("card_status"),
        F.col("card.value").alias("credit_used"),
        F.col("savings.bank_acc_id").alias("savings_feed_id"),
        F.col("savings.value").alias("balance"),
        f"savings.{RATE_FIELD}",
    )


def _forward_fill_states(series: Series, *fields: str) -> Series:
    """Forward-fill ``fields`` and keep the last row per key and timestamp.

    ``until`` holds the key's next timestamp.
    """
    return (
        series.scan(
            until=first_non_null_after("ts"),
            **{f"_{field}": forward_fill(field) for field in fields},
        )
        .where(~F.col("until").eqNullSafe(F.col("ts")))
        .with_columns(**{field: F.col(f"_{field}") for field in fields})
    )


def _build_instrument_events(logs: Logs) -> DataFrame:
    """Build the state change events for each account's ``card`` and ``savings``.

    Each link period starts with an empty state, which sorts before the instrument's own states.
    The state already in effect when the period starts has its timestamp clamped to that start.
    """
    min_id = F.min("bank_acc_id").alias("bank_acc_id")
    instrument_lookup = get_business_keys(logs).groupBy(*BUSINESS_KEY).agg(min_id)
    nonempty_periods = build_link_periods(logs[ACCOUNTS]).where(
        period_end() > F.col("valid_from")
    )
    resolved_links = skew_join(
        nonempty_periods, instrument_lookup, BUSINESS_KEY, "left"
    )
    periods = materialize(
        resolved_links.select(*OWNERSHIP_KEY, "valid_from", "valid_to")
    )
    writes = get_instrument_writes(logs).select(
        *INSTRUMENT_ID_COLUMNS, *RECORD_ORDER, *TIMELINE_FIELDS
    )
    states = _forward_fill_states(
        build_instrument_series(logs, writes), *TIMELINE_FIELDS
    )
    linked_states = join_periods(
        states, periods.where(F.col("bank_acc_id").isNotNull()), until="until"
    )

    def build_state_struct(feed: Feed) -> Column:
        return F.when(is_feed_type(feed), F.struct("bank_acc_id", *TIMELINE_FIELDS))

    return union_all([periods, linked_states]).select(
        "accountId",
        F.greatest("ts", "valid_from").alias("ts"),
        F.col("ts").isNotNull().cast("bigint").alias("seq"),
        build_state_struct(CARDS).alias("card"),
        build_state_struct(SAVINGS).alias("savings"),
    )
