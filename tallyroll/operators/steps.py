"""Per-key window calculations for :meth:`Series.scan`.

Each step pairs a window function with the logic to carry its result across the segments of a
hot key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallyroll.functions.numbers import as_column, or_zero


@dataclass(frozen=True)
class ScanStep:
    """An ordered window calculation in four phases.

    ``local(window)`` computes the partial result within the row's own segment.
    ``summary(position, local)`` aggregates a segment into the value that other segments need.
    ``carry(summary, window)`` merges, for each segment, the summaries of the other segments.
    ``combine(local, carry)`` computes the final result; the carry is null for unsplit keys.

    ``needs_distinct`` marks a step that needs deduplicated input, because duplicates would make the
    result wrong even for first occurrences. ``summarizes_local`` marks a step whose summary reads
    the local results.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce
    needs_distinct: bool = False
    summarizes_local: bool = False


def last_non_null_before(value: Column | str) -> ScanStep:
    """Find the last non-null value before the current row."""
    return _last_non_null_step(as_column(value), _preceding_frame)


def forward_fill(value: Column | str) -> ScanStep:
    """Find the last non-null value up to and including the current row."""
    return _last_non_null_step(as_column(value), _cumulative_frame)


def first_non_null_after(column: str) -> ScanStep:
    """Find the first non-null value after the current row."""

    def lead_ignore_nulls(name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return ScanStep(
        local=lambda window: lead_ignore_nulls(column, window),
        summary=lambda position, _: _first_non_null_by(F.col(column), position),
        carry=lead_ignore_nulls,
        needs_distinct=True,
    )


def max_before(value: Column | str) -> ScanStep:
    """Find the maximum value before the current row."""
    return ScanStep(
        local=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda *_: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def running_sum(value: Column | str) -> ScanStep:
    """Sum the values up to and including the current row, defaulting to zero if there are none."""
    return ScanStep(
        local=lambda window: or_zero(F.sum(value).over(_cumulative_frame(window))),
        summary=lambda *_: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: local + or_zero(carry),
        needs_distinct=True,
    )


def running_count(condition: Column | None = None) -> ScanStep:
    """Count rows up to and including the current row, optionally only those matching ``condition``."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def total(value: Column | str) -> ScanStep:
    """Sum the values over all rows of the key."""
    return ScanStep(
        local=lambda window: F.sum(value).over(_whole(window)),
        summary=lambda *_: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_whole(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
        needs_distinct=True,
    )


def recent(value: Column | str, count: int) -> ScanStep:
    """Collect the values of up to ``count`` preceding rows, oldest first. Values must not be null."""

    def take_last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    def collect_preceding(values: Column | str, window: WindowSpec) -> Column:
        return F.collect_list(values).over(window.rowsBetween(-count, -1))

    return ScanStep(
        local=lambda window: collect_preceding(value, window),
        summary=lambda position, local: F.max_by(
            F.concat(local, F.array(value)), position
        ),
        carry=lambda summary, window: take_last(
            F.flatten(collect_preceding(summary, window))
        ),
        combine=lambda local, carry: F.when(
            carry.isNotNull() & (F.size(local) < count),
            take_last(F.concat(carry, local)),
        ).otherwise(local),
        needs_distinct=True,
        summarizes_local=True,
    )


def _last_non_null_step(
    value: Column, frame: Callable[[WindowSpec], WindowSpec]
) -> ScanStep:
    return ScanStep(
        local=lambda window: F.last(value, ignorenulls=True).over(frame(window)),
        summary=lambda position, _: F.max_by(
            value, F.when(value.isNotNull(), position)
        ),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def _first_non_null_by(value: Column, position: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), position))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
