"""Tests for anomaly scoring: intermediate tables and the contact update lookback window."""

import pytest

from tallyroll.functions.time import DAY_MS
from tallyroll.plans.models.anomalies import (
    CONTACT_LOOKBACK_DAYS,
    transaction_anomaly_scores,
)
from tallyroll.sources.feeds import ACCOUNTS, CARDS
from tests.support.bank import START_MS
from tests.support.compare import rows
from tests.support.costs import track_intermediate_row_counts


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_transactions_get_context_scores_within_lookback_and_are_materialized_once(
    request, session, bank, tmp_path, monkeypatch
):
    bank.open(CARDS, "c", "ida", "joe")
    timestamps = [START_MS + day * DAY_MS for day in range(100)]
    for ts in timestamps:
        bank.change(CARDS, "c", ts, 0)
    # The email address is synthetic test data.
    bank.update(ACCOUNTS, "joe", timestamps[50], email="new@x.example")

    row_counts = track_intermediate_row_counts(monkeypatch)
    scores_df = transaction_anomaly_scores(
        request.getfixturevalue(session), bank.write(tmp_path)
    )
    expected = [(ts,) for ts in timestamps[50 : 51 + CONTACT_LOOKBACK_DAYS]]
    assert rows(scores_df.where("context_score > 0"), "ts") == expected
    assert [count for count in row_counts if count >= len(timestamps)] == [
        len(timestamps)
    ]
