"""Test the ledger's business rules against hand-calculated amounts."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyroll.functions.time import HOUR_MS
from tallyroll.operators.records import INSTRUMENT_ID_COLUMNS
from tallyroll.operators.segments import DEFAULT_SEGMENT_ROWS, SEGMENT_ROWS_SETTING
from tallyroll.operators.transactions import get_changes, get_latest_changes
from tallyroll.plans.ledger.publish import (
    ledger_from_files,
    ledger_single_csv,
    transaction_ledger,
)
from tallyroll.plans.ledger.stages import ledger_detail
from tallyroll.sources.feeds import ACCOUNTS, CARDS, SAVINGS
from tallyroll.sources.logs import read_logs
from tests.support.bank import START_MS, Bank
from tests.support.compare import assert_matches_definition, rows

HEADER = (
    "accountId,bank_acc_id,transaction_time,friendly_date,card_used_diff,balance_diff"
)


@pytest.fixture(scope="module")
def amounts(spark, tmp_path_factory) -> dict[str, list[int]]:
    """Return each account's amounts in ledger order, with one account per rule."""
    bank = Bank()
    bank.open(SAVINGS, "migrated", "opening value is ignored", balance=500)
    bank.values(SAVINGS, "migrated", 800)
    bank.open(SAVINGS, "tied", "record number breaks a tie")
    bank.values(SAVINGS, "tied", 10, 4, step=0)
    bank.open(SAVINGS, "twice", "linked twice", "linked twice")
    bank.open(SAVINGS, "joint", "first of two owners", "second of two owners")
    bank.open(SAVINGS, "", "empty key links nothing")
    bank.open(SAVINGS, "returned", "unlink does not end ownership")
    bank.link("unlink does not end ownership", SAVINGS, "", START_MS + 1)
    bank.open(SAVINGS, "spare")
    bank.link("keys compare exactly", SAVINGS, "spare")
    bank.link("key of the other type", CARDS, "SPARE")
    bank.add(
        ACCOUNTS,
        "link outside an update",
        "c",
        START_MS,
        set={"savings_account_id": "SPARE"},
    )
    bank.open(SAVINGS, "noisy", "other records are skipped")
    bank.update(SAVINGS, "noisy", START_MS + 1_100, interest_rate_percent=2.0)
    bank.add(SAVINGS, "noisy", "d", START_MS + 1_200, set={"balance": 70})
    bank.add(SAVINGS, "noisy", "U", START_MS + 1_300, set={"balance": 80})
    for savings_id in ("twice", "joint", "", "returned", "spare", "noisy"):
        bank.values(SAVINGS, savings_id, 5, 9)
    bank.open(CARDS, "closed", "closed card still counts", status="CLOSED")
    bank.values(CARDS, "closed", 5, 5, 0)
    bank.open(CARDS, "resent", "late and repeated rows")
    bank.logs[CARDS].append(bank.change(CARDS, "resent", START_MS + 2, 9))
    bank.change(CARDS, "resent", START_MS + 1, 5, landed=START_MS + HOUR_MS)

    amounts_by_account = {record["id"]: [] for record in bank.logs[ACCOUNTS]}
    ledger_df = ledger_single_csv(spark, bank.write(tmp_path_factory.mktemp("rules")))
    for row in ledger_df.orderBy("row_no").collect():
        amounts_by_account[row.accountId].append(row.card_used_diff + row.balance_diff)
    return amounts_by_account


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("opening value is ignored", [800]),
        ("record number breaks a tie", [10, -6]),
        ("linked twice", [5, 4]),
        ("first of two owners", [5, 4]),
        ("second of two owners", [5, 4]),
        ("empty key links nothing", []),
        ("unlink does not end ownership", [5, 4]),
        ("keys compare exactly", []),
        ("key of the other type", []),
        ("link outside an update", []),
        ("other records are skipped", [5, 4]),
        ("closed card still counts", [5, 0, -5]),
        ("late and repeated rows", [5, 4]),
    ],
)
def test_ledger_rule_produces_expected_amounts(amounts, rule, expected):
    assert amounts[rule] == expected


def test_json_folders_are_exported_to_single_csv(spark, bank, tmp_path):
    bank.open(SAVINGS, "nest-egg", "ida")
    bank.open(CARDS, "old-card", "ida")
    bank.link("ida", CARDS, "", START_MS + 4 * HOUR_MS)
    bank.open(CARDS, "new-card", "ida", ts=START_MS + 5 * HOUR_MS)
    bank.change(SAVINGS, "nest-egg", START_MS + HOUR_MS, 900)
    bank.change(CARDS, "old-card", START_MS + 2 * HOUR_MS, 250.5)
    bank.change(CARDS, "old-card", START_MS + 3 * HOUR_MS, 0)
    bank.change(SAVINGS, "nest-egg", START_MS + 3 * HOUR_MS, 649.5)
    bank.change(CARDS, "new-card", START_MS + 6 * HOUR_MS + 999, 40)
    # The truncated file is synthetic test data.
    bank.file("cards/cut.json", '{"id": "old-card", "op"')
    source = bank.write_folders(tmp_path / "in")
    output = tmp_path / "out"

    ledger_from_files(spark, source, str(output), single_file=True)
    (file,) = output.glob("*.csv")
    assert file.read_text().splitlines() == [
        HEADER,
        "ida,nest-egg,1704070800000,2024-01-01 01:00:00,0.00,900.00",
        "ida,old-card,1704074400000,2024-01-01 02:00:00,250.50,0.00",
        "ida,nest-egg,1704078000000,2024-01-01 03:00:00,0.00,-250.50",
        "ida,old-card,1704078000000,2024-01-01 03:00:00,-250.50,0.00",
        "ida,new-card,1704088800999,2024-01-01 06:00:00,40.00,0.00",
    ]
    quarantine_df = spark.read.parquet(str(output / "_quarantine/files"))
    assert rows(quarantine_df, "path", "content") == [
        ("cards/cut.json", '{"id": "old-card", "op"')
    ]


def test_ledger_records_deposits_charges_repayment_and_replacement_card(
    spark, bank, tmp_path
):
    bank.open(SAVINGS, "savings", "ida", balance=0)
    bank.open(CARDS, "first", "ida", credit_used=0)
    bank.link("ida", CARDS, "", START_MS + 7)
    bank.open(CARDS, "second", "ida", ts=START_MS + 8, credit_used=0)
    for offset_ms, balance in ((1, 15_000), (4, 40_000), (5, 21_000), (10, 33_000)):
        bank.change(SAVINGS, "savings", START_MS + offset_ms, balance)
        bank.update(
            SAVINGS,
            "savings",
            START_MS + offset_ms + 1,
            interest_rate_percent=offset_ms / 2,
        )
    for offset_ms, credit_used in ((2, 12_000), (3, 19_000), (5, 0)):
        bank.change(CARDS, "first", START_MS + offset_ms, credit_used)
    bank.update(CARDS, "first", START_MS + 6, status="CLOSED")
    bank.change(CARDS, "second", START_MS + 9, 37_000)

    ledger_df = ledger_from_files(spark, bank.write_folders(tmp_path))
    assert rows(
        ledger_df, "transaction_time", "bank_acc_id", "card_used_diff", "balance_diff"
    ) == [
        (START_MS + 1, "savings", 0, 15_000),
        (START_MS + 2, "first", 12_000, 0),
        (START_MS + 3, "first", 7_000, 0),
        (START_MS + 4, "savings", 0, 25_000),
        (START_MS + 5, "first", -19_000, 0),
        (START_MS + 5, "savings", 0, -19_000),
        (START_MS + 9, "second", 37_000, 0),
        (START_MS + 10, "savings", 0, 12_000),
    ]


def test_empty_feed_is_allowed_and_rerun_overwrites_output(spark, bank, tmp_path):
    bank.open(SAVINGS, "s", "ida")
    bank.values(SAVINGS, "s", 10)
    source = bank.write_folders(tmp_path / "in")
    output = tmp_path / "out"
    ledger_from_files(spark, source, str(output))
    (output / "part-torn.csv").write_text("left by a run that was stopped")
    assert rows(ledger_from_files(spark, source, str(output)), "balance_diff") == [
        (Decimal(10),)
    ]


@pytest.mark.parametrize("segment_rows", [DEFAULT_SEGMENT_ROWS, 200])
def test_output_files_are_globally_sorted_by_time(
    spark, data_dir, tmp_path, segment_rows
):
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, segment_rows)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ledger_df = transaction_ledger(session, str(data_dir / "sf0.001"), str(tmp_path))
    parts = [_read_csv(file) for file in sorted(tmp_path.glob("*.csv"))]
    timestamps = [int(row["transaction_time"]) for part in parts for row in part]
    assert len(parts) > 1
    assert timestamps == sorted(timestamps) and len(timestamps) == ledger_df.count()


def test_single_csv_row_numbers_are_continuous_across_blocks_and_splits(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyroll.sources.exports.BLOCK_ROWS", 40)
    session = spark.newSession()
    source = str(data_dir / "sf0.001")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    ledger_df = ledger_single_csv(session, source, str(tmp_path))
    assert_matches_definition(ledger_df, "ledger_single_csv", source)
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().count(HEADER) == 1


def test_ledger_can_be_published_as_parquet(spark, messy_source, tmp_path):
    ledger_df = transaction_ledger(
        spark, messy_source, str(tmp_path), file_format="parquet"
    )
    assert list(tmp_path.glob("*.parquet"))
    assert_matches_definition(ledger_df, "transaction_ledger", messy_source)


def test_amounts_per_owner_and_instrument_sum_to_latest_value(spark, data_dir):
    source = str(data_dir / "sf0.01")
    totals_df = (
        ledger_detail(spark, source)
        .groupBy("accountId", *INSTRUMENT_ID_COLUMNS)
        .sum("amount")
    )
    joined_df = totals_df.join(
        get_latest_changes(get_changes(read_logs(spark, source))),
        list(INSTRUMENT_ID_COLUMNS),
    )
    assert rows(
        joined_df.select(F.col("sum(amount)") == F.col("value")).distinct()
    ) == [(True,)]


def test_rejects_output_path_overlapping_input(spark, bank, tmp_path):
    source = bank.write(tmp_path / "in")
    for output in (
        source,
        str(tmp_path),
        f"{source}/card_log.parquet",
        f"{source}/cards",
    ):
        with pytest.raises(ValueError, match="input"):
            transaction_ledger(spark, source, output)


def _read_csv(path: Path) -> list[dict]:
    with path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))
