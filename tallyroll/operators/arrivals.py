"""Filter and group records by landing time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.time import DAY_MS
from tallyroll.operators.records import filter_logs, union_all
from tallyroll.sources.logs import Logs


def is_late_arrival() -> Column:
    """Return whether the record landed more than a day after its event time."""
    return F.col("landed_ts") - F.col("ts") > DAY_MS


def filter_landed_through(logs: Logs, through: int) -> Logs:
    """Return the records that landed at or before ``through``."""
    return filter_logs(logs, F.col("landed_ts") <= through)


def list_landing_periods(logs: Logs, period: Column) -> list[tuple[int, object]]:
    """Return (latest landing time, period) for each non-empty calendar period, oldest first."""
    landing_times = union_all(log.select("landed_ts") for log in logs.values())
    latest = landing_times.groupBy(period.alias("period")).agg(
        F.max("landed_ts").alias("last")
    )
    return sorted((row["last"], row["period"]) for row in latest.collect())
