"""Helpers for filtering change log records and extracting their fields."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.numbers import as_column
from tallyroll.operators.segments import SegmentPlan
from tallyroll.sources.feeds import Feed
from tallyroll.sources.logs import Logs

# Records with the same id are ordered by event time, with the sequence number as tiebreaker.
RECORD_ORDER = ("ts", "seq")
# Composite keys list the most selective column first because Spark's sort compares it first.
INSTRUMENT_ID_COLUMNS = ("bank_acc_id", "account_type")


def is_create() -> Column:
    """Return whether the record is a create, which contains the full state of a new id."""
    return F.col("op") == "c"


def is_update() -> Column:
    """Return whether the record is an update, which contains the changed fields."""
    return F.col("op") == "u"


def filter_creates(log: DataFrame) -> DataFrame:
    """Return the create records of a log."""
    return log.where(is_create())


def filter_updates(log: DataFrame) -> DataFrame:
    """Return the update records of a log."""
    return log.where(is_update())


def filter_writes(log: DataFrame) -> DataFrame:
    """Return the records that affect state: creates and updates. Other ops are ignored."""
    return log.where(is_create() | is_update())


def get_contact_updates(account_log: DataFrame) -> DataFrame:
    """Return (accountId, ts, seq) for updates that set an account's email or phone number."""
    sets_contact = (
        F.col("set.email").isNotNull() | F.col("set.phone_number").isNotNull()
    )
    contact_updates = filter_updates(account_log).where(sets_contact)
    return contact_updates.select(F.col("id").alias("accountId"), *RECORD_ORDER)


def assigned_value(feed: Feed, field: str) -> Column:
    """Return the value a record assigns to ``field``, or null if it does not set the field."""
    payload_conditions = {"data": is_create(), "set": is_update()}
    return F.coalesce(
        *(
            F.when(payload_conditions[payload], F.col(f"{payload}.{field}"))
            for payload, fields in feed.payloads.items()
            if field in fields
        )
    )


def last_non_null(column: Column | str) -> Column:
    """Aggregate function: return the last non-null value in record order."""
    column = as_column(column)
    return F.max_by(column, F.when(column.isNotNull(), F.struct(*RECORD_ORDER)))


def first_non_null(column: Column | str) -> Column:
    """Aggregate function: return the first non-null value in record order."""
    column = as_column(column)
    return F.min_by(column, F.when(column.isNotNull(), F.struct(*RECORD_ORDER)))


def feed_name(feed: Feed) -> Column:
    """Return the feed's name as a literal ``feed`` column."""
    return F.lit(feed.name).alias("feed")


def instrument(feed: Feed) -> list[Column]:
    """Return the columns that identify a record's card or savings account."""
    return [
        F.lit(feed.account_type).alias("account_type"),
        F.col("id").alias("bank_acc_id"),
    ]


def is_feed_type(feed: Feed) -> Column:
    """Return whether a row's ``account_type`` matches the feed's."""
    return F.col("account_type") == feed.account_type


def get_instrument_logs(logs: Logs) -> list[tuple[Feed, DataFrame]]:
    """Return the (feed, log) pairs for the card and savings feeds in ``logs``."""
    return [(feed, log) for feed, log in logs.items() if feed.account_type]


def filter_logs(logs: Logs, condition: Column) -> Logs:
    """Filter every log by ``condition``."""
    return {feed: log.where(condition) for feed, log in logs.items()}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_instrument_rows(logs: Logs) -> int:
    """Count the rows in the card and savings logs. This only needs Parquet metadata."""
    return union_all(log.select("seq") for _, log in get_instrument_logs(logs)).count()


def plan_instrument_segments(logs: Logs) -> SegmentPlan:
    """Build a segment plan for data keyed by instrument and sorted in record order."""
    records = union_all(
        log.select(*instrument(feed), *RECORD_ORDER)
        for feed, log in get_instrument_logs(logs)
    )
    return SegmentPlan.measure(records, INSTRUMENT_ID_COLUMNS, RECORD_ORDER)


def plan_account_segments(account_log: DataFrame) -> SegmentPlan:
    """Build a segment plan for data keyed by account and sorted in record order."""
    records = account_log.withColumnRenamed("id", "accountId")
    return SegmentPlan.measure(records, ["accountId"], RECORD_ORDER)
