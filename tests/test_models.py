"""Test model quality, absence of data leakage, and handling of messy or empty input."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyroll.definitions import with_shared_ctes
from tallyroll.functions.time import DAY_MS, HOUR_MS, midnight_ms
from tallyroll.plans.models.anomalies import transaction_anomaly_scores
from tallyroll.plans.models.cards import card_closure_model, card_spend_forecast
from tallyroll.plans.models.segments import account_segments
from tallyroll.plans.transfers.communities import transfer_communities
from tallyroll.sources.feeds import ACCOUNTS, CARDS
from tests.support.bank import START_MS
from tests.support.compare import assert_same_table, run_sql

# Reference SQL for the observed (non-predicted) columns of each model's output.
REFERENCE_QUERIES = {
    account_segments: """
        SELECT accountId, count(*) FILTER (account_type = 'credit_card') AS n_card,
            count(*) - n_card AS n_savings, sum(greatest(card_used_diff, 0))::BIGINT AS card_spend,
            sum(greatest(balance_diff, 0))::BIGINT AS savings_in,
            sum(greatest(-balance_diff, 0))::BIGINT AS savings_out
        FROM ledger GROUP BY accountId
    """,
    card_closure_model: """
        SELECT bank_acc_id, count(*) FILTER (op = 'u' AND status = 'CLOSED'
            AND epoch_ms(ts)::DATE - DATE '2024-10-01' BETWEEN 0 AND 89) > 0 AS closed
        FROM card_writes GROUP BY bank_acc_id
        HAVING arg_max(status, (ts, seq)) FILTER (ts < epoch_ms(DATE '2024-10-01')) = 'ACTIVE'
    """,
    card_spend_forecast: """
        SELECT bank_acc_id,
            sum(if(month = '2024-11' AND amount > 0, amount, 0))::BIGINT AS previous_spend,
            sum(if(month = '2024-12' AND amount > 0, amount, 0))::BIGINT AS actual_spend
        FROM card_transactions GROUP BY bank_acc_id HAVING min(month) < '2024-12'
    """,
    transaction_anomaly_scores: """
        SELECT account_type, seq, bank_acc_id, ts, amount FROM transactions
    """,
    transfer_communities: """
        SELECT bank_acc_id, count(*) AS n_transfers
        FROM (SELECT unnest([payer_id, payee_id]) AS bank_acc_id FROM transfers) GROUP BY ALL
    """,
}


@pytest.fixture(scope="module")
def outcomes(ahead, spark, as_if_large, data_dir, messy_source, empty_source):
    inputs = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "messy": (as_if_large, messy_source),
        "empty": (spark, empty_source),
    }

    def run_case(case, job):
        session, source = inputs[case]
        return job(session, source).toArrow(), run_sql(
            with_shared_ctes(REFERENCE_QUERIES[job]), source
        )

    return ahead(test_every_row_has_the_right_facts_and_a_finite_prediction, run_case)


@pytest.mark.parametrize(
    ("case", "job"),
    [(case, job) for case in ("messy", "sample", "empty") for job in REFERENCE_QUERIES],
)
def test_every_row_has_the_right_facts_and_a_finite_prediction(outcomes, case, job):
    actual, expected = outcomes[case, job].result()
    assert_same_table(actual.select(expected.column_names), expected)
    assert np.isfinite(actual.to_pandas().select_dtypes("number")).all(axis=None)


def test_segments_are_compact(spark, data_dir):
    accounts_pdf = (
        account_segments(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .set_index("accountId")
    )
    labels = accounts_pdf.pop("segment").to_numpy()
    log_features = np.log1p(accounts_pdf.to_numpy(float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == set(range(5))
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.25 * (
        scaled_features**2
    ).sum()


def test_closure_model_meets_auc_threshold_without_leakage(spark, data_dir, tmp_path):
    sources = _make_full_and_truncated_sources(data_dir, tmp_path, "2024-10-01")
    full_pdf, truncated_pdf = (
        _index_by_card(card_closure_model(spark, source)) for source in sources
    )
    n_closed = full_pdf.closed.sum()
    n_open = (~full_pdf.closed).sum()
    u_statistic = (
        full_pdf.probability.rank()[full_pdf.closed].sum()
        - n_closed * (n_closed + 1) / 2
    )
    assert u_statistic / (n_closed * n_open) >= 0.6
    assert full_pdf.probability.between(0, 1).all()
    assert full_pdf.probability.equals(truncated_pdf.probability)


def test_forecast_beats_previous_month_baseline_without_leakage(
    spark, data_dir, tmp_path
):
    sources = _make_full_and_truncated_sources(data_dir, tmp_path, "2024-12-01")
    full_pdf, truncated_pdf = (
        _index_by_card(card_spend_forecast(spark, source)) for source in sources
    )
    msle = np.log1p(full_pdf).sub(np.log1p(full_pdf.actual_spend), axis=0).pow(2).mean()
    assert msle.forecast < msle.previous_spend
    assert (full_pdf.forecast >= 0).all()
    assert full_pdf.forecast.equals(truncated_pdf.forecast)


def test_large_night_charge_after_email_change_scores_highest(spark, bank, tmp_path):
    for card in range(12):
        bank.open(CARDS, f"c{card}", f"a{card}")
        for day in range(30):
            ts = START_MS + day * DAY_MS + (10 + (card + day) % 6) * HOUR_MS
            bank.charge(f"c{card}", ts, 1_000 + 100 * (card * day % 9))
    night_ts = START_MS + 30 * DAY_MS + 3 * HOUR_MS
    # The email address is synthetic test data.
    bank.update(ACCOUNTS, "a0", night_ts - HOUR_MS, email="new@x.example")
    fraud_record = bank.charge("c0", night_ts, 900_000)

    scores_pdf = (
        transaction_anomaly_scores(spark, bank.write(tmp_path))
        .toPandas()
        .set_index("seq")
    )
    assert set(scores_pdf.filter(like="score").idxmax()) == {fraud_record["seq"]}


def _make_full_and_truncated_sources(
    data_dir, tmp_path, cutoff: str
) -> tuple[str, str]:
    source = data_dir / "sf0.1"
    truncated_log = pq.read_table(
        source / "card_log.parquet", filters=pc.field("ts") < midnight_ms(cutoff)
    )
    pq.write_table(truncated_log, tmp_path / "card_log.parquet")
    return str(source), str(tmp_path)


def _index_by_card(df) -> pd.DataFrame:
    return df.toPandas().set_index("bank_acc_id").sort_index()
