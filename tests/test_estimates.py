"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyroll.definitions import with_shared_ctes
from tallyroll.plans.activity.totals import (
    QUANTILES,
    approx_active_accounts,
    approx_amount_quantiles,
)
from tallyroll.plans.feeds.quality import approx_busiest_ids
from tallyroll.sources.feeds import CARDS
from tests.support.bank import START_MS
from tests.support.compare import rows, run_sql


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request, data_dir, messy_source, empty_source) -> str:
    sources = {
        "sample": str(data_dir / "sf0.1"),
        "messy": messy_source,
        "empty": empty_source,
    }
    return sources[request.param]


def run_exact_query(query: str, source: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(query), source).to_pylist()
    ]


def test_active_account_estimates_are_within_five_percent(spark, source):
    query = """
        WITH active AS (SELECT DISTINCT day AS active_on, accountId FROM ledger)
        SELECT day, count(*) FILTER (active_on = day), count(DISTINCT accountId)
        FROM (SELECT DISTINCT active_on AS day FROM active)
        JOIN active ON active_on BETWEEN day - 29 AND day GROUP BY day
    """
    estimates = rows(approx_active_accounts(spark, source))
    for estimate, exact in zip(
        estimates, sorted(run_exact_query(query, source)), strict=True
    ):
        assert estimate[0] == exact[0]
        assert estimate[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_quantile_estimates_are_within_rank_error_bound(spark, source):
    query = """
        SELECT account_type, if(amount > 0, 'increase', 'decrease'), month,
            list_sort(list(abs(amount)))
        FROM transactions WHERE amount <> 0 GROUP BY ALL
    """
    estimates = rows(approx_amount_quantiles(spark, source))
    for estimate, (*group_key, amounts) in zip(
        estimates, sorted(run_exact_query(query, source)), strict=True
    ):
        assert estimate[:4] == (*group_key, len(amounts))
        for amount, quantile in zip(estimate[4:], QUANTILES.values(), strict=True):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= len(amounts) / 1000 + 1
                for rank in ranks
            )


def test_busiest_ids_include_heavy_hitters_and_exclude_infrequent_ids(spark, source):
    _check_busiest_ids(spark, source)


def test_busiest_ids_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, bank, tmp_path
):
    for i in range(60_000):
        bank.change(CARDS, "just busy" if i % 490 == 0 else f"c{i}", START_MS, 0)
    _check_busiest_ids(spark, bank.write(tmp_path))


def _check_busiest_ids(spark, source: str) -> None:
    query = "SELECT feed, id, count(*), sum(count(*)) OVER (PARTITION BY feed) FROM log_rows"
    estimates = {row[:2]: row[2:] for row in rows(approx_busiest_ids(spark, source))}
    for feed, id_, count, total in run_exact_query(
        f"{query} GROUP BY feed, id", source
    ):
        if (feed, id_) in estimates:
            estimate, feed_rows = estimates.pop((feed, id_))
            assert feed_rows == total and abs(estimate - count) <= total / 1000 <= count
        else:
            assert count <= total / 500
    assert not estimates
