"""Plain Parquet tables with idempotent batch writes, so jobs can resume after an interruption.

Each batch is written to its own folder and becomes visible once Spark commits it. An incomplete
batch is ignored and overwritten on retry; a committed batch is immutable. Consecutive older
batches are compacted into folders under ``_merged``, with the same commit and retry semantics.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.functions.sieve import BloomFilter
from tallyroll.sources.filesystem import glob
from tallyroll.sources.layout import SLOT_COLUMN, TableLayout

DELETED_COLUMN = "_deleted"
NEW_KEY_COLUMN = "_new_key"
BATCH_COLUMN = "_batch"

# Compact this many same-level segments into one of the next level, so reads open O(log n) folders.
MERGE_EVERY = 8


class TableSegment(NamedTuple):
    """A folder containing batches ``first`` through ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int = 0


class BatchTable:
    """An append-only, single-writer table with one ``batch=N`` folder per batch.

    Folders are listed once, when the table is opened. The optional ``compact_fn`` reduces the
    rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: TableLayout | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._fold = compact_fn
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = (
            f"{schema}, {SLOT_COLUMN} int" if layout and layout.keys else schema
        )
        self._finished: set[TableSegment] = set()
        for marker in glob(spark, path, "{batch=*,_merged/*}/_SUCCESS"):
            numbers = [
                int(number) for number in re.findall(r"-?\d+", marker.split("/")[-2])
            ]
            self._finished.add(
                TableSegment(*numbers)
                if len(numbers) > 1
                else TableSegment(*numbers, *numbers)
            )

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below ``before``."""
        return sorted(
            {last for _, last, _ in self._finished if before is None or last < before}
        )

    def pieces(self, before: int | None = None) -> list[TableSegment]:
        """Return the fewest segments that cover ``batches(before)``, oldest first."""
        selected: list[TableSegment] = []
        for segment in sorted(
            self._finished, key=lambda segment: (segment.first, -segment.level)
        ):
            is_covered = selected and segment.last <= selected[-1].last
            if not is_covered and (before is None or segment.last < before):
                selected.append(segment)
        return selected

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        segment = TableSegment(batch_id, batch_id)
        if segment not in self._finished:
            self._compact(before=batch_id)
            self._write(segment, df, self.layout)
        return self.read_pieces([segment])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those before a given batch ID."""
        return self.read_pieces(self.pieces(before))

    def look_up(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Read a superset of the rows before a batch that match the layout keys in ``keys_df``."""
        segments = self.pieces(before)
        return self.read_pieces(
            segments, self.layout.reach(keys_df) if segments else None
        )

    def read_pieces(
        self, segments: Sequence[TableSegment], predicate: Column | None = None
    ) -> DataFrame:
        """Read the given segments, optionally filtered by a layout pruning predicate."""
        df = self.spark.read.schema(self._stored_schema).parquet(
            *map(self._folder, segments)
        )
        df = (df if predicate is None else df.where(predicate)).drop(SLOT_COLUMN)
        # limit(0) tells the optimizer the result is empty, so it can eliminate joins against it.
        return df if segments else df.limit(0)

    def _compact(self, before: int) -> None:
        """Merge consecutive same-level segments, except the first, which is often a backfill."""
        while len(segments := self.pieces(before)[1:][-MERGE_EVERY:]) == MERGE_EVERY:
            if segments[0].level != segments[-1].level:
                return
            merged = TableSegment(
                segments[0].first, segments[-1].last, segments[0].level + 1
            )
            df = self.read_pieces(segments)
            self._write(
                merged,
                self._fold(df) if self._fold else df,
                self.layout or TableLayout(),
            )

    def _write(
        self, segment: TableSegment, df: DataFrame, layout: TableLayout | None
    ) -> None:
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        writer = (
            layout.arrange(df).write.options(**layout.options) if layout else df.write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._folder(segment), mode="overwrite")
        self._finished.add(segment)

    def _folder(self, segment: TableSegment) -> str:
        name = (
            "_merged/{}_{}_{}".format(*segment)
            if segment.level
            else f"batch={segment.last}"
        )
        return f"{self.path}/{name}"


class KeyedTable:
    """A merge-on-read table with one current row per key. A batch writes only its changed rows.

    Reads filter out superseded rows, without shuffling the table as long as there are few
    updates. An update must not change the values of a row's layout columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: TableLayout | None = None,
    ):
        self.key = list(key)
        edits_schema = f"{schema}, {BATCH_COLUMN} bigint, {DELETED_COLUMN} boolean, {NEW_KEY_COLUMN} boolean"
        self._edits = BatchTable(
            spark, f"{path}/edits", edits_schema, layout, self._newest
        )

    def batches(self, before: int | None = None) -> list[int]:
        """Return applied batch IDs in ascending order, optionally only those below ``before``."""
        return self._edits.batches(before)

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert a batch with at most one row per key, and return the inserted or updated rows.

        Two boolean columns are optional: ``DELETED_COLUMN`` deletes the row's key, and
        ``NEW_KEY_COLUMN`` is the caller's guarantee that the key is not in the table yet.
        """
        default_flags = {
            flag: F.lit(False)
            for flag in (DELETED_COLUMN, NEW_KEY_COLUMN)
            if flag not in df.columns
        }
        stored_df = self._edits.append(
            batch_id, df.withColumns(default_flags | {BATCH_COLUMN: F.lit(batch_id)})
        )
        return stored_df.where(~F.col(DELETED_COLUMN)).drop(
            BATCH_COLUMN, DELETED_COLUMN
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before a given batch."""
        return self._current(before).drop(BATCH_COLUMN)

    def look_up(
        self,
        keys_df: DataFrame,
        before: int,
        since: str | None = None,
        sieve: BloomFilter | None = None,
    ) -> DataFrame:
        """Read the snapshot before a batch, pruned for ``keys_df`` by :meth:`TableLayout.reach`.

        A lookup with many keys scans most of the table. Pass a Bloom filter as ``sieve`` to drop
        non-matching rows during the scan.
        """
        predicate = (
            self._edits.layout.reach(keys_df, since) if self.batches(before) else None
        )
        return self._current(before, predicate, sieve).drop(BATCH_COLUMN)

    def compare(self, before: int, column: str) -> DataFrame:
        """Return the current rows with ``old_<column>``, the column's value before a given batch.

        The old value is null for new keys. Only rows whose key may have been updated are joined.
        """
        segments = self._edits.pieces()
        updates_df = self._replacing(
            [TableSegment(n, n) for n in self.batches() if n >= before]
        )
        updated_keys = BloomFilter(
            updates_df.union(self._replacing(segments[1:])), self.key
        )
        previous_df = self._current(before, sieve=updated_keys).join(
            updates_df, self.key, "semi"
        )
        insert_only_df = _drop_tombstones(
            updated_keys.others(self._edits.read_pieces(segments))
        )
        old_value = F.when(F.col(BATCH_COLUMN) < before, F.col(column)).otherwise(
            F.col("_was")
        )
        return (
            self._current(sieve=updated_keys)
            .join(
                previous_df.select(*self.key, F.col(column).alias("_was")),
                self.key,
                "left",
            )
            .unionByName(insert_only_df, allowMissingColumns=True)
            .withColumn(f"old_{column}", old_value)
            .drop("_was", BATCH_COLUMN)
        )

    def _replacing(
        self, segments: Sequence[TableSegment], predicate: Column | None = None
    ) -> DataFrame:
        edits_df = self._edits.read_pieces(segments, predicate)
        return edits_df.where(~F.col(NEW_KEY_COLUMN)).select(*self.key, BATCH_COLUMN)

    def _current(
        self,
        before: int | None = None,
        predicate: Column | None = None,
        sieve: BloomFilter | None = None,
    ) -> DataFrame:
        segments = self._edits.pieces(before)
        df, updates_df = self._edits.read_pieces(segments, predicate), self._replacing(
            segments[1:], predicate
        )
        df = sieve.candidates(df) if sieve else df
        is_stale = [df[name] == updates_df[name] for name in self.key]
        is_stale.append(df[BATCH_COLUMN] < updates_df[BATCH_COLUMN])
        return _drop_tombstones(df.join(updates_df, is_stale, "anti"))

    def _newest(self, edits_df: DataFrame) -> DataFrame:
        """Return the latest edit for each key, with the new-key flag of its earliest edit.

        Keys that start out new and end up deleted are dropped without leaving a tombstone.
        """
        value_columns = [
            name for name in edits_df.columns if name not in (*self.key, NEW_KEY_COLUMN)
        ]
        return (
            edits_df.groupBy(self.key)
            .agg(
                F.max_by(F.struct(value_columns), BATCH_COLUMN).alias("_last"),
                F.min_by(NEW_KEY_COLUMN, BATCH_COLUMN),
            )
            .toDF(*self.key, "_last", NEW_KEY_COLUMN)
            .select(*self.key, "_last.*", NEW_KEY_COLUMN)
            .where(~(F.col(DELETED_COLUMN) & F.col(NEW_KEY_COLUMN)))
        )


def _drop_tombstones(edits_df: DataFrame) -> DataFrame:
    return edits_df.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN, NEW_KEY_COLUMN)
