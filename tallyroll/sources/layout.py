"""Cluster a stored table's rows for data skipping with Parquet min/max statistics.

Rows are sorted by a coarse time period, then by key hash (the slot), and written in small pages.
Filtering on hash ranges and time then reads a few pages per lookup key, avoiding a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.numbers import truncating_div
from tallyroll.functions.time import DAY_MS

SLOT_COLUMN = "_slot"
NUM_SLOTS = 2**32
PERIOD_MS = 30 * DAY_MS
PAGE_ROWS = 128

# Lookup slots are collected as at most 2**12 ranges, then merged into at most MAX_RANGES to filter.
RANGE_BITS = 12
MAX_RANGES = 128


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout, defined by its lookup ``keys`` and its ``time`` column."""

    keys: Sequence[str] = ()
    time: str | None = None

    @property
    def options(self) -> dict[str, object]:
        """The Parquet writer options for the table."""
        page_options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.enable.dictionary": False,
        }
        # Pages this small compress poorly, but sorted values suit Parquet v2's delta encoding.
        return page_options | {"parquet.writer.version": "v2"} if self.keys else {}

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing. Spark splits large periods and merges small ones."""
        period = truncating_div(self.time, PERIOD_MS) if self.time else F.lit(0)
        df = df.withColumn(SLOT_COLUMN, F.hash(*self.keys)) if self.keys else df
        hash_bucket = F.shiftright(SLOT_COLUMN, 28) if self.keys else F.lit(0)
        sort_cols = [name for name in (SLOT_COLUMN, self.time) if name in df.columns]
        return (
            df.withColumns({"_period": period, "_block": hash_bucket})
            .hint("rebalance", "_period", "_block")
            .sortWithinPartitions("_period", *sort_cols)
            .drop("_period", "_block")
        )

    def reach(self, keys_df: DataFrame, since_col: str | None = None) -> Column:
        """Build a pruning predicate that keeps at least each key's rows from its ``since_col`` on."""
        slot = F.hash(*self.keys)
        buckets = keys_df.groupBy(F.shiftright(slot, 32 - RANGE_BITS))
        bounds = buckets.agg(
            F.min(slot), F.max(slot), F.min(since_col or F.lit(0))
        ).collect()
        ranges = _coalesce_ranges(sorted(row[1:] for row in bounds))
        if not ranges:
            return F.lit(False)
        if (
            not since_col
            and sum(high - low for low, high, _ in ranges) > NUM_SLOTS // 4
        ):
            return F.lit(True)
        in_bounds = F.col(SLOT_COLUMN).between(ranges[0][0], ranges[-1][1])
        return in_bounds & F.expr(
            _binary_search_predicate(ranges, self.time if since_col else None)
        )


def _coalesce_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge sorted (low, high, since) ranges into at most MAX_RANGES, keeping the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(ranges)]
    groups = (
        ranges[start:end] for start, end in zip(splits, splits[1:]) if start < end
    )
    return [
        (group[0][0], group[-1][1], min(since for *_, since in group))
        for group in groups
    ]


def _binary_search_predicate(ranges: list[tuple], time_col: str | None) -> str:
    """Build a SQL predicate that binary searches the slot ranges, using few comparisons per row."""
    if len(ranges) == 1:
        return f"{time_col} >= {ranges[0][2]}" if time_col else "true"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (
        f"({SLOT_COLUMN} <= {lower[-1][1]} AND {_binary_search_predicate(lower, time_col)}"
        f" OR {SLOT_COLUMN} >= {upper[0][0]} AND {_binary_search_predicate(upper, time_col)})"
    )
