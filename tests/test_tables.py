"""Tests for stored tables, exports and the shared workspace directory."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyroll.functions.time import DAY_MS
from tallyroll.sources.exports import export, export_single_csv
from tallyroll.sources.layout import TableLayout
from tallyroll.sources.tables import (
    DELETED_COLUMN,
    NEW_KEY_COLUMN,
    BatchTable,
    KeyedTable,
)
from tallyroll.sources.workspace import materialize, passing_steps
from tests.support.compare import rows
from tests.support.messy import EDGE_CASE_IDS


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(1, spark.range(1))
    table.append(2, spark.range(5, 7))
    (tmp_path / "batch=2/_SUCCESS").unlink()
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == [(0,)]

    table.append(1, spark.range(8, 9))
    table.append(2, spark.range(9, 10))
    assert rows(table.read()) == [(0,), (9,)]
    assert rows(table.read(before=2)) == [(0,)]


def test_keyed_table_behaves_like_a_dictionary_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyroll.sources.tables.MERGE_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", key=["key"])
    schema = f"key int, value int, {DELETED_COLUMN} boolean, {NEW_KEY_COLUMN} boolean"
    rng, seen_keys, snapshots = Random(0), set(), [{}]
    for batch_id in range(8):
        keys = rng.sample(range(9), 4)
        changes = [
            (key, batch_id, rng.random() < 0.3, key not in seen_keys) for key in keys
        ]
        table.upsert(batch_id, spark.createDataFrame(changes, schema).coalesce(1))
        seen_keys.update(key for key, *_ in changes)
        merged = snapshots[-1] | {
            key: None if deleted else value for key, value, deleted, _ in changes
        }
        snapshots.append(
            {key: value for key, value in merged.items() if value is not None}
        )

    compacted_dirs = {"1_2_1", "3_4_1", "1_4_2", "5_6_1"}
    assert {
        folder.name for folder in tmp_path.glob("edits/_merged/*")
    } == compacted_dirs
    for batch_id, snapshot in enumerate(snapshots):
        assert rows(table.read(before=batch_id)) == sorted(snapshot.items())
    expected = [
        (key, value, snapshots[5].get(key))
        for key, value in sorted(snapshots[-1].items())
    ]
    assert rows(table.compare(5, "value")) == expected


def test_batch_compaction_recovers_from_partial_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyroll.sources.tables.MERGE_EVERY", 3)
    for batch_id in range(11):
        if batch_id == 4:
            # Simulate a truncated file left by an interrupted compaction.
            (tmp_path / "_merged/1_3_1").mkdir(parents=True)
            (tmp_path / "_merged/1_3_1/part-torn.parquet").write_text("PAR1")
            assert BatchTable(spark, str(tmp_path), "id bigint").read().count() == 4
        table = BatchTable(spark, str(tmp_path), "id bigint")
        table.append(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
    assert len(table.read().inputFiles()) == 3
    raw_df = spark.read.parquet(str(tmp_path))
    assert rows(table.read()) == rows(raw_df, "id") == rows(spark.range(11))
    assert rows(table.read(before=5)) == rows(spark.range(5))


def test_lookup_scan_is_bounded_regardless_of_history_length(spark, tmp_path):
    # A lookup reads a few Parquet pages per file, so give both tables the same file count.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def count_scanned_rows(days: int) -> int:
        layout = TableLayout(["key"], time="ts")
        table_path = str(tmp_path / str(days))
        table = KeyedTable(
            spark, table_path, "id long, key long, ts long", ["id"], layout
        )
        history_df = spark.range(days * 1_000).selectExpr(
            "id", "id % 1000 key", "-id * 86400 ts"
        )
        table.upsert(0, history_df)
        keys_df = spark.range(5).selectExpr("id AS key", f"-id * {DAY_MS} AS since")
        result_df = table.look_up(keys_df, before=1, since="since")
        expected_df = (
            history_df.join(keys_df, "key")
            .where("ts >= since")
            .select(history_df.columns)
        )
        assert set(result_df.collect()) >= set(expected_df.collect())
        scans = result_df._jdf.queryExecution().executedPlan().collectLeaves()
        return scans.head().metrics().apply("numOutputRows").value()

    assert count_scanned_rows(days=600) <= min(1.2 * count_scanned_rows(days=60), 6_000)


def test_lookup_returns_all_matches_when_keys_exceed_max_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyroll.sources.layout.MAX_RANGES", 4)
    table = KeyedTable(
        spark, str(tmp_path), "id long, ts long", ["id"], TableLayout(["id"], "ts")
    )
    table.upsert(0, spark.range(3_000).selectExpr("id", "id AS ts"))
    keys_df = spark.range(0, 3_000, 50).selectExpr("id", "id AS ts")
    assert set(rows(table.look_up(keys_df, 1, since="ts"))) >= set(rows(keys_df))
    assert rows(table.look_up(keys_df.limit(0), 1)) == []


def test_single_csv_with_edge_case_strings_is_read_back_in_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyroll.sources.exports.BLOCK_ROWS", 1)
    records = [
        (text, n)
        for n, text in enumerate([*EDGE_CASE_IDS, "\ufeffmark", "a\rb", "#", None])
    ]
    input_df = spark.createDataFrame(records, "text string, n int").orderBy("n")
    exported_df = export_single_csv(input_df, str(tmp_path))
    assert rows(exported_df) == [(n + 1, text, n) for text, n in records]
    assert [file.name for file in tmp_path.glob("part-*")] == ["part-00000.csv"]
    assert exported_df.select(F.spark_partition_id()).distinct().count() > 1


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    records = [
        (text, n) for n, text in enumerate([*EDGE_CASE_IDS, "#hash", "null", "text"])
    ]
    exported_df = export(
        spark.createDataFrame(records, "text string, n int"), str(tmp_path), "csv"
    )
    assert rows(exported_df) == sorted(records)


def test_export_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        export(spark.range(1), str(tmp_path), "xlsx")


def test_materialize_uses_checkpoint_dir_and_only_temporary_steps_are_removed(spark):
    def get_file_path(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).resolve()

    retained_path = get_file_path(materialize(spark.range(1)))
    with passing_steps(spark):
        temporary_path = get_file_path(materialize(spark.range(1)))
        assert temporary_path.exists()
    assert retained_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_path.exists() and not temporary_path.exists()
