"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone.

Months are represented as an integer index (``year * 12 + month - 1``) so that they can be
subtracted and enumerated. They are formatted as ``yyyy-MM`` only for output.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.numbers import as_column, floor_div, truncating_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
END_OF_TIME = 2**63 - 1
MAX_TIMESTAMP_MS = END_OF_TIME // 1_000


def midnight_ms(day: str) -> int:
    """Return the start of a ``yyyy-MM-dd`` date in epoch milliseconds."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY_MS


def month_number(month: str) -> int:
    """Convert a ``yyyy-MM`` string to a month index."""
    first_day = date.fromisoformat(f"{month}-01")
    return first_day.year * 12 + first_day.month - 1


def month_bounds_ms(month: str) -> tuple[int, int]:
    """Return the inclusive start and exclusive end of a ``yyyy-MM`` month in epoch milliseconds."""
    year, month_offset = divmod(month_number(month) + 1, 12)
    return midnight_ms(f"{month}-01"), midnight_ms(
        date(year, month_offset + 1, 1).isoformat()
    )


def utc_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return _null_if_out_of_range(
        ms, F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))
    )


def utc_month(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC month index."""
    day = utc_day(ms)
    return F.year(day) * 12 + F.month(day) - 1


def month_start_ms(month: Column | str) -> Column:
    """Convert a month index to the start of that month in epoch milliseconds."""
    return F.unix_date(_first_day_of_month(month)).cast("bigint") * DAY_MS


def format_month(month: Column | str) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return F.substring_index(_first_day_of_month(month).cast("string"), "-", 2)


def format_utc_timestamp(ms: Column | str) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``, truncating toward zero to seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp = F.timestamp_add("SECOND", truncating_div(ms, SECOND_MS), epoch)
    return _null_if_out_of_range(ms, timestamp.cast("string"))


def _null_if_out_of_range(ms: Column | str, value: Column) -> Column:
    """Return null instead of failing on timestamps outside Spark's range, e.g. in nanoseconds."""
    return F.when(as_column(ms).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), value)


def _first_day_of_month(month: Column | str) -> Column:
    return F.make_date(
        truncating_div(month, 12).cast("int"), as_column(month) % 12 + 1, F.lit(1)
    )
