"""Tests for the command-line interface."""

import pytest

from tallyroll.cli import build_parser, main
from tallyroll.jobs import JOBS
from tallyroll.sources.feeds import CARDS
from tests.support.bank import Bank
from tests.support.compare import rows


@pytest.fixture
def source(spark, bank, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr("tallyroll.cli.build_session", lambda name: spark)
    bank.open(CARDS, "c", "ida")
    bank.values(CARDS, "c", 5, 30, 20)
    return bank.write(tmp_path / "in")


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_ledger_is_written_in_the_requested_format(spark, source, tmp_path):
    output_dir = str(tmp_path / "out")
    main(["transaction_ledger", source, output_dir, "--file-format", "parquet"])
    assert rows(spark.read.parquet(output_dir), "card_used_diff") == [
        (-10,),
        (5,),
        (25,),
    ]


def test_report_accepts_function_parameters_as_options(spark, source, tmp_path):
    output_dir = str(tmp_path / "out")
    main(
        [
            "largest_transactions",
            source,
            output_dir,
            "--places",
            "1",
            "--file-format",
            "csv",
        ]
    )
    assert rows(spark.read.csv(output_dir, header=True), "amount") == [("25",)]


def test_stream_processes_backlog_and_writes_report(spark, source, tmp_path):
    output_dir = str(tmp_path / "out")
    report_dir = str(tmp_path / "report")
    main(
        [
            "stream_current_balances",
            source,
            output_dir,
            "--max-files",
            "1",
            "--report",
            report_dir,
        ]
    )
    assert rows(spark.read.parquet(report_dir), "value") == [(20,)]


def test_report_cannot_overwrite_job_output_tables(source, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(ValueError, match="would replace"):
        main(["account_history", source, output_dir, "--report", output_dir])


def test_jobs_read_ingested_raw_files_without_extra_config(spark, source, tmp_path):
    raw_bank = Bank()
    raw_bank.open(CARDS, "c", "ida")
    raw_bank.values(CARDS, "c", 5, 7.25)
    logs_dir, ledger_dir, stream_dir, report_dir = (
        str(tmp_path / name) for name in ("logs", "a", "b", "c")
    )
    main(["logs_from_files", raw_bank.write_folders(tmp_path / "raw"), logs_dir])
    main(["transaction_ledger", logs_dir, ledger_dir, "--file-format", "parquet"])
    main(["stream_ledger", logs_dir, stream_dir, "--report", report_dir])
    for output_dir in (ledger_dir, report_dir):
        assert rows(spark.read.parquet(output_dir), "card_used_diff") == [(2.25,), (5,)]


def test_comparison_ignores_formatted_date_and_fails_on_duplicate_row(
    spark, source, tmp_path
):
    old_dir, new_dir, output_dir = (tmp_path / name for name in ("old", "new", "out"))
    main(["ledger_single_csv", source, str(new_dir)])
    text = (
        (new_dir / "part-00000.csv")
        .read_text()
        .replace(" 00:", " 08:")
        .replace(",25,", ",25.00,")
    )
    old_dir.mkdir()
    (old_dir / "ledger.csv").write_text(text)
    main(["compare_ledgers", str(old_dir), str(new_dir), str(output_dir)])

    (old_dir / "ledger.csv").write_text(text + text.splitlines()[-1])
    with pytest.raises(SystemExit, match="disagree on 1 rows"):
        main(["compare_ledgers", str(old_dir), str(new_dir), str(output_dir)])
    differences_df = spark.read.parquet(str(output_dir / "differences"))
    assert rows(differences_df, "card_used_diff", "n_old", "n_new") == [(-10, 2, 1)]
