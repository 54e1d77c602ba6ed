"""Tests for matching facts to dimension versions in the star schema."""

from tallyroll.plans.history.warehouse import warehouse_star_load
from tallyroll.sources.feeds import CARDS
from tests.support.bank import START_MS
from tests.support.compare import rows
from tests.support.costs import track_intermediate_row_counts


def test_facts_join_latest_version_as_of_event_time_and_are_materialized_once(
    spark, bank, tmp_path, monkeypatch
):
    bank.open(CARDS, "c", "ida", status="PENDING")
    for i in range(100):
        bank.change(CARDS, "c", START_MS + i, i)
    for status in ("ACTIVE", "BLOCKED"):
        bank.update(CARDS, "c", START_MS + 60, status=status)

    row_counts = track_intermediate_row_counts(monkeypatch)
    fact_rows = rows(
        warehouse_star_load(spark, bank.write(tmp_path)), "transaction_time", "status"
    )
    assert [status for _, status in fact_rows] == ["PENDING"] * 60 + ["BLOCKED"] * 40
    assert sum(row_count >= 100 for row_count in row_counts) == 1
