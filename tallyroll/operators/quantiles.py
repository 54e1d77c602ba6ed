"""Compute exact quantiles without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.segments import SegmentPlan
from tallyroll.operators.series import Series
from tallyroll.operators.steps import running_sum, total


def exact_quantile(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percent: int,
) -> DataFrame:
    """Return each key's smallest value whose cumulative frequency reaches ``percent`` percent.

    ``histogram`` is a materialized table with one row per key and value, and the number of
    occurrences in ``count_col``.
    """
    cumulative = F.col("_reached")
    threshold = F.col("_items") * percent
    return (
        Series.over(histogram, SegmentPlan.measure(histogram, keys, [value_col]))
        .scan(_reached=running_sum(count_col), _items=total(count_col))
        .where(
            (cumulative * 100 >= threshold)
            & ((cumulative - F.col(count_col)) * 100 < threshold)
        )
        .select(*keys, value_col)
    )
