"""Test that listing pseudonymised records does not shuffle the full dataset."""

from tallyroll.plans.feeds.pseudonyms import pseudonymised_logs
from tallyroll.sources.feeds import CARDS
from tests.support.costs import count_shuffled_rows


def test_only_duplicate_records_are_shuffled_with_their_tokens(spark, bank, tmp_path):
    bank.values(CARDS, "c", *range(200))
    bank.logs[CARDS] += bank.logs[CARDS][:3]
    pseudonymised_df = pseudonymised_logs(spark, bank.write(tmp_path))
    assert count_shuffled_rows(pseudonymised_df, "id") == 3
    assert pseudonymised_df.count() == pseudonymised_df.distinct().count() == 200
