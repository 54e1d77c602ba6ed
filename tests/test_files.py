"""Test reading and validating raw files. All malformed files are synthetic test data."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyroll.functions.documents import ALLOW_DUPLICATE_KEYS_SETTING
from tallyroll.plans.feeds.landing import feed_schema_drift, land_feeds
from tallyroll.plans.ledger.publish import ledger_from_files
from tallyroll.sources.feeds import CARDS
from tallyroll.sources.files import FILES_SCHEMA, validate_files, read_files
from tests.support.bank import START_MS
from tests.support.compare import assert_matches_definition, rows


def record(extra_fields: str = "") -> str:
    return f'{{"id": "c", "op": "u", "ts": 1{extra_fields and ", "}{extra_fields}}}'


CONTENTS_BY_REASON = {
    None: [
        record(),
        f"\r\n {record()} \r\n",
        record('"set": null, "data": {"status": null}'),
        record('"set": {"credit_used": 1.5}'),
        record('"set": {"credit_used": -2e3}'),
        record(
            '"set": {"balance": "of another feed", "card_id": 7}, "note": [{"ts": "x"}]'
        ),
        record('"set.status": 7, "ID": 7'),
        record('"set": {"status": 7, "status": "last one counts"}'),
        record('"set": {"status": "\\u00e9\\n\\"\\ud83d\\udcb3"}'),
    ],
    "empty": [None, "", " \t\r\n"],
    "not_json": [
        record()[:-1],
        record() + record(),
        record() + ", 1",
        record() + "]",
        record() + " // comment",
        f"[{record()}]",
        record().replace('"', "'"),
        record('"set": {"credit_used": NaN}'),
        record('"set": {"credit_used": 007}'),
        record('"set": {},'),
        "null",
        "\ufeff" + record(),
    ],
    "missing_envelope": ["{}", record('"id": null'), '{"id": 7, "op": "u", "TS": 1}'],
    "wrong_type": [
        record('"id": 7'),
        record('"ts": "1"'),
        record('"ts": 1.0'),
        record('"ts": 1e3'),
        record('"set": []'),
        record('"data": "{}"'),
        record('"set": {"status": true}'),
        record('"set": {"credit_used": "5"}'),
        record('"set": {"credit_used": true}'),
        record('"set": {"credit_used": [5]}'),
        record('"set": 0'),
        record('"set": {"credit_used": 1e30}'),
        record('"data": {"card_number": {"last4": "0001"}}'),
    ],
}
INVALID_PATHS = [
    "1.json",
    "Cards/1.json",
    "cards/old/1.json",
    "cards/1.JSON",
    "cards/1.json\n",
]
CASES = [
    ("cards/1.json", content, reason)
    for reason, contents in CONTENTS_BY_REASON.items()
    for content in contents
]
CASES += [(path, record(), "stray_path") for path in INVALID_PATHS]


@pytest.fixture(scope="module")
def reasons(spark) -> dict[int, str | None]:
    files = [(path, content, i) for i, (path, content, _) in enumerate(CASES)]
    validated_df = validate_files(spark.createDataFrame(files, FILES_SCHEMA))
    return dict(rows(validated_df, "landed_ts", "reason"))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_validation_reports_first_matching_rejection_reason(reasons, number):
    path, content, reason = CASES[number]
    assert reasons[number] == reason, (path, content)


def test_parses_only_fields_in_feed_schema(spark):
    content = record(
        '"set": {"balance": 10.255, "status": "ACTIVE", "credit_used": "text"}'
    )
    files_df = spark.createDataFrame(
        [("savings_accounts/1.json", content, 0)], FILES_SCHEMA
    )
    actual = rows(
        validate_files(files_df), "set.balance", "set.status", "set.credit_used", "data"
    )
    assert actual == [(Decimal("10.26"), None, None, None)]


def test_reads_json_files_directly_in_feed_folders_including_empty_and_hidden(
    spark, bank, tmp_path
):
    expected = {
        "cards/a b+c%20d.json": "{\r\n}",
        "cards/e+ f%.json": "",
        "accounts/1.json": "é",
    }
    expected |= {
        "cards/_9.json": "{}",
        "cards/.9.json": "{}",
        "cards/12:00 [a].json": "{}",
    }
    ignored = {
        "cards/accounts/1.json": "{}",
        "cards/1.json.tmp": "{}",
        "loans/1.json": "{}",
    }
    for path, content in (expected | ignored).items():
        bank.file(path, content)
    assert (
        dict(rows(read_files(spark, bank.write_folders(tmp_path)), "path", "content"))
        == expected
    )


def test_ledger_from_folders_matches_ledger_from_archive(
    spark, bank, data_dir, tmp_path
):
    archive = data_dir / "sf0.01"
    for file in pq.read_table(archive / "feed_files.parquet").to_pylist():
        bank.file(file["path"], file["content"] or "")
    ledger_df = ledger_from_files(spark, bank.write_folders(tmp_path))
    assert_matches_definition(ledger_df, "ledger_from_files", str(archive))


def test_missing_feed_folders_read_as_empty_but_missing_root_raises(spark, tmp_path):
    assert read_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        read_files(spark, str(tmp_path / "typo"))


def test_jobs_tolerate_timestamps_in_wrong_unit(spark, bank, tmp_path):
    bank.open(CARDS, "c", "ida")
    timestamps = [-1, START_MS * 1_000, START_MS * 1_000_000]
    for value, ts in enumerate(timestamps):
        bank.change(CARDS, "c", ts, value)
    source = bank.write_folders(tmp_path)
    dates_by_ts = dict(
        rows(ledger_from_files(spark, source), "transaction_time", "friendly_date")
    )
    assert list(dates_by_ts) == timestamps
    assert (dates_by_ts[timestamps[0]], dates_by_ts[timestamps[2]]) == (
        "1970-01-01 00:00:00",
        None,
    )
    assert land_feeds(spark, source).where(F.col("ts").isin(timestamps)).count() == 3


def test_schema_drift_infers_numeric_type_from_json_literal(spark, bank, tmp_path):
    fields = f'"long": {"9" * 50}, "whole": 1.0, "power": 1e2, "twice": 1, "twice": "1"'
    bank.file("cards/1.json", f"{{{fields}}}")
    actual = dict(
        rows(feed_schema_drift(spark, bank.write(tmp_path)), "field", "json_type")
    )
    assert actual == {
        "long": "integer",
        "whole": "fraction",
        "power": "fraction",
        "twice": "string",
    }


def test_schema_drift_counts_each_file_once_and_preserves_session_config(
    spark, bank, tmp_path
):
    bank.file(
        "cards/1.json",
        {"set.status": "A", "set.x": None, "set": {"status": "B", "x": 1}},
    )
    session = spark.newSession()
    drift_df = feed_schema_drift(session, bank.write(tmp_path)).where("field != 'set'")
    expected = [
        ("set.status", "string", 1),
        ("set.x", "integer", 1),
        ("set.x", "null", 1),
    ]
    assert rows(drift_df, "field", "json_type", "n_files") == expected
    assert session.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) == "false"
