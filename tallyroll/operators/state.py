"""Reconstruct state from partial updates by forward filling each field in record order."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.records import (
    RECORD_ORDER,
    assigned_value,
    instrument,
    get_instrument_logs,
    union_all,
    filter_writes,
)
from tallyroll.operators.series import Series
from tallyroll.operators.steps import (
    first_non_null_after,
    last_non_null_before,
    running_count,
)
from tallyroll.sources.feeds import ACCOUNTS
from tallyroll.sources.logs import Logs

ACCOUNT_STATE_COLUMNS = (
    "account_id",
    "name",
    "address",
    "email",
    "phone_number",
    "card_id",
    "savings_account_id",
)
INSTRUMENT_STATE_COLUMNS = (
    "instrument_key",
    "card_number",
    "value",
    "monthly_limit",
    "interest_rate_percent",
    "status",
)


def get_account_writes(account_log: DataFrame) -> DataFrame:
    """Return one row per account create or update, with a column for each field it may set."""
    fields = (
        assigned_value(ACCOUNTS, field).alias(field) for field in ACCOUNT_STATE_COLUMNS
    )
    return filter_writes(account_log).select(
        F.col("id").alias("accountId"), *RECORD_ORDER, *fields
    )


def get_instrument_writes(logs: Logs) -> DataFrame:
    """Return one row per instrument create or update, with a column for each field it may set.

    Each feed's business key and running value are renamed to ``instrument_key`` and ``value``.
    """
    feed_dfs = []
    for feed, log in get_instrument_logs(logs):
        aliases = {feed.key_field: "instrument_key", feed.value_field: "value"}
        fields = (
            assigned_value(feed, field).alias(aliases.get(field, field))
            for field in feed.fields
        )
        feed_dfs.append(
            filter_writes(log).select(*instrument(feed), *RECORD_ORDER, *fields)
        )
    return union_all(feed_dfs)


def build_scd2_history(series: Series, fields: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with the full state and validity period for each state change."""
    keys = sorted(series.segments.keys)
    previous_columns = {field: f"_before_{field}" for field in fields}
    has_changed = reduce(
        or_, (~F.col(f).eqNullSafe(F.col(prev)) for f, prev in previous_columns.items())
    )
    return (
        series.scan(
            **{
                prev: last_non_null_before(field)
                for field, prev in previous_columns.items()
            }
        )
        .with_columns(
            **{
                field: F.coalesce(field, prev)
                for field, prev in previous_columns.items()
            }
        )
        .where(has_changed)
        .scan(version=running_count(), valid_to=first_non_null_after("ts"))
        .select(*keys, "version", F.col("ts").alias("valid_from"), "valid_to", *fields)
    )
