"""Gap filling for daily or monthly aggregates.

Even a hot key has at most one aggregated row per day, so plain windows are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def calendar_window(keys: Sequence[str], period_col: str) -> WindowSpec:
    """Return a window partitioned by key and ordered by calendar period."""
    return Window.partitionBy(*keys).orderBy(period_col)


def fill_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, last: Column
) -> DataFrame:
    """Forward-fill each row until its key's next row, or through ``last`` if there is none.

    ``period_col`` holds a date or a month number. Filled rows are flagged ``idle``.
    """
    fill_end = F.coalesce(
        F.lead(period_col).over(calendar_window(keys, period_col)) - 1, last
    )
    return (
        df.withColumn("_until", fill_end)
        .withColumn("_period", F.explode(F.sequence(period_col, "_until")))
        .withColumns(
            {"idle": F.col("_period") > F.col(period_col), period_col: F.col("_period")}
        )
        .drop("_until", "_period")
    )


def replace_if_idle(column: str, fill_value: Column | int = 0) -> Column:
    """Replace the column's value with ``fill_value`` in gap-filled (``idle``) rows."""
    return F.when(F.col("idle"), fill_value).otherwise(F.col(column)).alias(column)
