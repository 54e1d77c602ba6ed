"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyroll.definitions import load_job_sql
from tallyroll.functions.time import DAY_MS, MINUTE_MS
from tallyroll.jobs import JOBS
from tallyroll.sources.feeds import CARDS, SAVINGS
from tallyroll.sources.workspace import shared_folder
from tallyroll.streaming.alerts import stream_overdraft_alerts
from tallyroll.streaming.feeds import stream_feed_landing, stream_hourly_activity
from tallyroll.streaming.runner import Pace
from tallyroll.streaming.sessions import stream_card_sessions
from tests.support.bank import START_MS
from tests.support.compare import rows

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def test_late_change_merges_two_sessions(spark, bank, tmp_path):
    for minute, value in ((0, 5), (30, 9), (60, 7)):
        bank.change(CARDS, "c", START_MS + minute * MINUTE_MS, value)
    initial_batch, late_batch = bank.deal(2)
    source = initial_batch.write(tmp_path / "in")
    output = str(tmp_path / "out")
    assert stream_card_sessions(spark, source, output).count() == 2

    late_batch.write(tmp_path / "in", part=1)
    merged_session = ("c", START_MS, START_MS + 60 * MINUTE_MS, 3, 9, 7)
    assert rows(stream_card_sessions(spark, source, output)) == [merged_session]


def test_late_change_retracts_alert_and_leaves_no_intermediate_tables(
    spark, bank, tmp_path
):
    bank.values(SAVINGS, "s", 10, -1, -5)
    initial_batch, late_batch = bank.deal(2)
    source = initial_batch.write(tmp_path / "in")
    output = str(tmp_path / "out")
    step_dirs_before = set(Path(shared_folder(spark)).glob("*/step-*"))
    assert rows(stream_overdraft_alerts(spark, source, output), "balance") == [(-5,)]

    late_batch.write(tmp_path / "in", part=1)
    assert rows(stream_overdraft_alerts(spark, source, output), "balance") == [(-1,)]
    assert set(Path(shared_folder(spark)).glob("*/step-*")) == step_dirs_before


def test_records_past_allowed_lateness_are_quarantined(spark, bank, tmp_path):
    bank.change(CARDS, "in time", START_MS, 1, landed=START_MS + DAY_MS)
    bank.change(CARDS, "overdue", START_MS, 1, landed=START_MS + DAY_MS + 1)
    stream_hourly_activity(spark, bank.write(tmp_path / "in"), str(tmp_path / "out"))
    assert rows(spark.read.parquet(str(tmp_path / "out/late_records")), "id") == [
        ("overdue",)
    ]


def test_new_files_are_landed_exactly_once(spark, bank, tmp_path):
    bank.values(CARDS, "c", 1, 2)
    # Simulate truncated and misplaced files.
    bank.file("cards/cut.json", '{"id": "c", ')
    bank.file("cards/old/1.json", {"id": "nested", "op": "u", "ts": START_MS})
    bank.file("cards/2.json.tmp", {"id": "unfinished", "op": "u", "ts": START_MS})
    source = bank.write_folders(tmp_path / "in")
    output = str(tmp_path / "out")
    stream_feed_landing(spark, source, output)

    bank.values(SAVINGS, "s", 3)
    bank.file("cards/_a.json", {"id": "underscore", "op": "u", "ts": START_MS})
    bank.file("cards/.b.json", {"id": "dot", "op": "u", "ts": START_MS})
    bank.file("cards/empty.json", "")
    bank.write_folders(tmp_path / "in")
    landed_df = stream_feed_landing(spark, source, output, Pace(max_files=2))
    counts_df = landed_df.groupBy("folder").sum("n_landed", "n_rejected")
    assert rows(counts_df) == [("cards", 4, 2), ("savings_accounts", 1, 0)]


def test_running_stream_discovers_new_files(spark, bank, tmp_path):
    session = spark.newSession()
    output = tmp_path / "out"
    source = bank.write_folders(tmp_path / "in")
    trigger = Pace(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        landing_future = pool.submit(
            stream_feed_landing, session, source, str(output), trigger
        )
        for batch_id in range(2):
            (tmp_path / f"in/cards/{batch_id}.json").touch()
            deadline = time.monotonic() + 120
            while len(list(output.glob(f"*/batch={batch_id}/_SUCCESS"))) < 4:
                if landing_future.done() or time.monotonic() > deadline:
                    break
                time.sleep(0.2)
        for query in session.streams.active:
            query.processAllAvailable()
            query.stop()
        assert rows(landing_future.result().groupBy().sum("n_rejected")) == [(2,)]
