"""What the batch jobs store, and that running them again, also after a stop, is safe."""

import hmac
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyroll.definitions import load_job_sql
from tallyroll.functions.time import DAY_MS, midnight_ms
from tallyroll.operators.arrivals import filter_landed_through
from tallyroll.plans.balances.statements import monthly_statements
from tallyroll.plans.feeds.delivery import merge_feed_delivery
from tallyroll.plans.feeds.landing import land_feeds
from tallyroll.plans.feeds.pseudonyms import pseudonymised_logs
from tallyroll.plans.feeds.retention import erase_deleted_accounts, log_compaction
from tallyroll.plans.history.current import account_state_upsert
from tallyroll.plans.history.warehouse import require_one_match
from tallyroll.plans.ledger.journal import Journal, ledger_correction_journal
from tallyroll.plans.ledger.publish import transaction_ledger
from tallyroll.plans.ledger.upkeep import (
    ledger_incremental_merge,
    ledger_month_backfill,
)
from tallyroll.sources.exports import replace_partitions
from tallyroll.sources.feeds import ACCOUNTS, CARDS, SAVINGS
from tallyroll.sources.logs import read_log, read_logs
from tests.support.bank import START_MS, as_document
from tests.support.compare import (
    assert_matches_definition,
    assert_same_table,
    rows,
    run_sql,
)
from tests.support.messy import make_messy_bank
from tests.support.stops import WriteFailureInjector


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


@pytest.fixture(scope="module")
def resumed(ahead, spark, messy_source, tmp_path_factory):
    def run(job):
        output = tmp_path_factory.mktemp(job.__name__)
        stops.run_through(lambda: job(spark, messy_source, str(output)), output)
        return output

    with pytest.MonkeyPatch.context() as monkeypatch:
        stops = WriteFailureInjector(monkeypatch)
        yield ahead(test_job_resumes_after_every_stop_and_a_repeat_changes_nothing, run)


@pytest.mark.parametrize(
    "job", [ledger_incremental_merge, ledger_correction_journal, account_state_upsert]
)
def test_job_resumes_after_every_stop_and_a_repeat_changes_nothing(
    job, resumed, spark, messy_source
):
    output = resumed[job,].result()
    written = list_data_files(output)
    assert_matches_definition(
        job(spark, messy_source, str(output)), job.__name__, messy_source
    )
    assert list_data_files(output) == written


def test_merge_takes_in_a_log_that_lags_behind_another(spark, bank, tmp_path):
    bank.open(SAVINGS, "s", "ida")
    bank.change(CARDS, "c", START_MS + 9_000, 1)
    source = bank.write_new(tmp_path / "in")
    output = str(tmp_path / "out")
    ledger_incremental_merge(spark, source, output)

    bank.change(SAVINGS, "s", START_MS + 8_000, 77)
    bank.change(SAVINGS, "s", START_MS + 9_000, 100)
    bank.write_new(tmp_path / "in")
    merged = ledger_incremental_merge(spark, source, output)
    assert rows(merged, "seq", "amount") == [(2, 77), (3, 23)]


@pytest.mark.parametrize("job", [ledger_incremental_merge, account_state_upsert])
def test_records_that_turn_up_in_any_order_give_the_table_of_a_fresh_run(
    job, spark, tmp_path
):
    first, second = make_messy_bank(seed=3).deal(2)
    source = first.write(tmp_path / "in")
    output = str(tmp_path / "out")
    job(spark, source, output)
    newest = max(record["landed_ts"] for record in first.logs[ACCOUNTS])
    second.create(ACCOUNTS, "same millisecond", newest)["seq"] = 10_000
    second.write(tmp_path / "in", part=1)

    table = job(spark, source, output).drop("old_amount", "action").toArrow()
    assert_same_table(
        table, run_sql(load_job_sql(job.__name__), source).select(table.column_names)
    )


def test_journal_keeps_a_month_open_until_the_next_one_has_records(
    spark, bank, tmp_path
):
    def post(day: int, value: int) -> list[tuple]:
        bank.change(CARDS, "c", START_MS + day * DAY_MS, value)
        source = bank.write_new(tmp_path / "in")
        journal = ledger_correction_journal(spark, source, str(tmp_path / "out"))
        return rows(journal, "run_month", "entry", "posted")

    bank.open(CARDS, "c", "ida")
    assert post(5, 10) == [("2024-01", "original", 10)]
    january = [("2024-01", "original", 10), ("2024-01", "original", 20)]
    assert post(20, 30) == january
    assert post(40, 100) == [*january, ("2024-02", "original", 70)]
    # January is finished now, so a record of it that turns up only later is posted in February.
    late = [("2024-02", "correction", -4), ("2024-02", "original", 4)]
    assert post(10, 14) == [*january, *late, ("2024-02", "original", 70)]


def test_journal_never_rewrites_finished_runs(spark, messy_source, tmp_path):
    until_july = filter_landed_through(
        read_logs(spark, messy_source), through=midnight_ms("2024-07-01") - 1
    )
    Journal(spark, str(tmp_path)).post(until_july, close=True)
    finished = list_data_files(tmp_path)
    journal = ledger_correction_journal(spark, messy_source, str(tmp_path))
    assert finished < list_data_files(tmp_path)
    assert_matches_definition(journal, "ledger_correction_journal", messy_source)


def test_backfill_replaces_only_the_files_of_its_month(spark, messy_source, tmp_path):
    ledger_month_backfill(spark, messy_source, str(tmp_path))
    before = list_data_files(tmp_path)
    again = ledger_month_backfill(spark, messy_source, str(tmp_path))
    assert {file.parent.name for file in before ^ list_data_files(tmp_path)} == {
        "month=2024-06"
    }
    assert_matches_definition(again, "ledger_month_backfill", messy_source)


def test_backfill_keeps_other_months_without_markers_and_after_a_stop(
    spark, bank, tmp_path, monkeypatch
):
    bank.open(CARDS, "c", "ida")
    for month in (6, 7):
        bank.charge("c", midnight_ms(f"2024-0{month}-15"), month)
    source = bank.write(tmp_path / "in")
    output = tmp_path / "out"
    ledger_month_backfill(spark, source, str(output), "2024-07")
    for marker in output.rglob("_S*"):
        marker.unlink()
    before = list_data_files(output)

    def failing_write(month_rows, *arguments, **options):
        torn = month_rows.withColumn("amount", F.raise_error("stopped").cast("bigint"))
        replace_partitions(torn, *arguments, **options)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr("tallyroll.plans.ledger.upkeep.replace_partitions", failing_write)
        ledger_month_backfill(spark, source, str(output))
    assert list_data_files(output) == before

    table = ledger_month_backfill(spark, source, str(output))
    assert {file.parent.name for file in before ^ list_data_files(output)} == {
        "month=2024-06"
    }
    assert rows(table, "month", "amount") == [("2024-06", 6), ("2024-07", 7)]


def test_landing_leaves_the_days_alone_that_no_new_file_touches(spark, bank, tmp_path):
    bank.values(CARDS, "c", 1, 2, step=DAY_MS)
    source = bank.write_folders(tmp_path / "in")
    output = tmp_path / "out"
    land_feeds(spark, source, str(output))
    before = list_data_files(output / "records")

    bank.change(CARDS, "c", START_MS + DAY_MS + 1, 3)
    bank.write_folders(tmp_path / "in")
    assert rows(land_feeds(spark, source, str(output)), "credit_used") == [
        (1,),
        (2,),
        (3,),
    ]
    changed = before ^ list_data_files(output / "records")
    assert {file.parent.name for file in changed} == {"day=2024-01-02"}


def test_statements_are_partitioned_by_month(spark, messy_source, tmp_path):
    months = (
        monthly_statements(spark, messy_source, str(tmp_path))
        .select("month")
        .distinct()
    )
    assert {file.parent.name for file in list_data_files(tmp_path)} == {
        f"month={month}" for (month,) in rows(months)
    }


def test_landing_again_doubles_nothing_and_loses_no_file(spark, messy_source, tmp_path):
    land_feeds(spark, messy_source, str(tmp_path))
    records = land_feeds(spark, messy_source, str(tmp_path)).select("path")
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select("path")
    delivered = spark.read.parquet(f"{messy_source}/feed_files.parquet")
    assert rows(records.union(quarantine)) == rows(delivered, "path")
    assert list(tmp_path.glob("records/feed=cards/day=2024-06-01/*.parquet"))


def test_compacting_again_drops_nothing(spark, messy_source, tmp_path):
    once = log_compaction(spark, messy_source, str(tmp_path))
    assert rows(log_compaction(spark, str(tmp_path))) == rows(once)
    for feed, log in read_logs(spark, messy_source).items():
        copy = spark.read.parquet(str(tmp_path / f"{feed.table}.parquet"))
        assert copy.schema == log.schema
        assert copy.exceptAll(log).isEmpty()


def test_erasing_removes_exactly_the_reported_ids(spark, messy_source, tmp_path):
    report = rows(
        erase_deleted_accounts(spark, messy_source, str(tmp_path)), "feed", "id"
    )
    for feed, log in read_logs(spark, messy_source).items():
        kept = log.where(
            ~F.col("id").isin([id_ for name, id_ in report if name == feed.name])
        )
        copy = read_log(spark, str(tmp_path), feed)
        assert copy.count() == kept.count() and copy.exceptAll(kept).isEmpty()
    assert erase_deleted_accounts(spark, str(tmp_path)).isEmpty()


def test_merged_delivery_feeds_the_ledger_and_is_not_merged_twice(
    spark, bank, tmp_path
):
    bank.open(CARDS, "c", "ida")
    known = as_document(bank.change(CARDS, "c", START_MS + 1, 10))
    for name, ts, value in (("b", 2, 10.25), ("a", 3, 12), ("c", 2, 10.25)):
        bank.file(
            f"cards/{name}.json",
            known | {"ts": START_MS + ts, "set": {"credit_used": value}},
        )
    bank.file("cards/d.json", known)
    source = bank.write(tmp_path / "in")
    merged = str(tmp_path / "merged")
    actions = rows(merge_feed_delivery(spark, source, merged), "path", "action")
    assert [action for _, action in actions] == ["insert", "insert", "copy", "known"]

    values = rows(read_log(spark, merged, CARDS), "seq", "set.credit_used")
    assert values == [(1, None), (2, 10), (3, 12), (4, Decimal("10.25"))]
    amounts = rows(transaction_ledger(spark, merged), "card_used_diff")
    assert amounts == [(Decimal("0.25"),), (Decimal("1.75"),), (10,)]
    assert rows(ledger_correction_journal(spark, merged), "posted") == amounts
    again = merge_feed_delivery(spark, merged, delivery=source)
    assert rows(again.select("action").distinct()) == [("known",)]


def test_pseudonymised_logs_give_the_same_ledger_under_tokens(
    spark, messy_source, tmp_path
):
    # The secret is made up for the test, and longer than a block of the hash.
    secret = "ünguessable" * 9

    def token(text: str) -> str:
        return text and hmac.digest(secret.encode(), text.encode(), "sha256").hex()

    pseudonymised_logs(spark, messy_source, str(tmp_path), secret)
    for feed, log in read_logs(spark, messy_source).items():
        copy = spark.read.parquet(str(tmp_path / f"{feed.table}.parquet"))
        assert (copy.schema, copy.count()) == (log.schema, log.count())
        assert not any(
            text in str(copy.collect()) for text in ("Marsh", "Lane", "example", "+999")
        )
    ledger = rows(transaction_ledger(spark, messy_source))
    expected = sorted((token(owner), token(id_), *rest) for owner, id_, *rest in ledger)
    assert rows(transaction_ledger(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("keys", [[1], [1, 2, 2]])
def test_a_fact_without_exactly_one_dimension_row_fails_the_load(spark, keys):
    dimension = spark.range(1).select(F.explode(F.lit(keys)).alias("id"))
    with pytest.raises(ValueError, match="1 values of id"):
        require_one_match(spark.range(1, 3), dimension, "id")
