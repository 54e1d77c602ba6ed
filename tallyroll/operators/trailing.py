"""Rolling sums over a trailing time window, at a cost independent of the window length.

Spark recomputes a sliding frame for every row, which is quadratic for a hot key. This module
computes a trailing sum as the running total minus the values that have left the window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero
from tallyroll.operators.records import union_all
from tallyroll.operators.segments import SEGMENT_COLUMN, SegmentPlan
from tallyroll.operators.series import Series
from tallyroll.operators.steps import running_sum
from tallyroll.sources.workspace import materialize

SumSpecs = dict[str, tuple[Column, int]]


def with_trailing_sums(series: Series, **sums: tuple[Column, int]) -> DataFrame:
    """Add a column for each (value, span) with the per-key sum of the value over (ts - span, ts].

    The series must be ordered by ``ts`` first. Rows with equal ``ts`` are included in each
    other's sums.
    """
    segments = series.segments
    if not segments.split:
        return _sum_by_window_frames(series.frame(), segments, sums)
    unsplit_df, hot_df = series.parts()
    unsplit_sums_df = _sum_by_window_frames(unsplit_df, segments, sums)
    hot_sums_df = _sum_by_expiry_events(
        materialize(hot_df.drop(SEGMENT_COLUMN)), segments, sums
    )
    return unsplit_sums_df.unionByName(hot_sums_df)


def _sum_by_window_frames(
    df: DataFrame, segments: SegmentPlan, sums: SumSpecs
) -> DataFrame:
    """Compute trailing sums for unsplit keys as the difference of two cumulative sums."""
    window = Window.partitionBy(*segments.partition).orderBy("ts")

    def sum_up_to(value: Column, offset: int) -> Column:
        return or_zero(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    totals = {
        name: sum_up_to(value, 0) - sum_up_to(value, -span)
        for name, (value, span) in sums.items()
    }
    return df.withColumns(totals).drop(SEGMENT_COLUMN)


def _sum_by_expiry_events(
    df: DataFrame, segments: SegmentPlan, sums: SumSpecs
) -> DataFrame:
    """Compute trailing sums for hot keys by adding values at ``ts`` and subtracting them on expiry."""
    ts_totals_df = df.groupBy(*segments.keys, "ts").agg(
        *(F.sum(value).alias(name) for name, (value, _) in sums.items())
    )

    def build_delta_event(offset: int) -> Column:
        signs = {
            name: {0: 1, span: -1}.get(offset, 0) for name, (_, span) in sums.items()
        }
        deltas = F.struct(
            *((F.col(name) * sign).alias(name) for name, sign in signs.items())
        )
        return F.struct((F.col("ts") + offset).alias("ts"), deltas.alias("_booked"))

    offsets = sorted({0, *(span for _, span in sums.values())})
    events_df = ts_totals_df.select(
        *segments.keys, F.inline(F.array(*map(build_delta_event, offsets)))
    )
    # Delta events are null in the other sort columns, so they sort before rows with the same ts.
    return (
        Series.over(union_all([df, events_df]), segments)
        .scan(**{name: running_sum(F.col("_booked")[name]) for name in sums})
        .where(F.col("_booked").isNull())
        .select(*df.columns, *sums)
    )
