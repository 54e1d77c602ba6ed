"""Test that the Bloom filter has no false negatives and avoids a full log shuffle in delivery merges."""

import pytest

from tallyroll.functions.sieve import SIEVE_WORDS, BloomFilter
from tallyroll.operators.joins import salted_join
from tallyroll.plans.feeds.delivery import merge_feed_delivery
from tallyroll.sources.feeds import CARDS
from tests.support.bank import START_MS, as_document
from tests.support.compare import rows


@pytest.mark.parametrize("words", [4, SIEVE_WORDS])
def test_bloom_filter_splits_rows_without_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr("tallyroll.functions.sieve.SIEVE_WORDS", words)
    df = spark.range(1_000).selectExpr("nullif(id % 500, 0) AS key")
    keys_df = df.where("key IS NULL OR key % 5 = 0")
    bloom_filter = BloomFilter(keys_df, ["key"])
    assert set(rows(bloom_filter.candidates(df))) >= set(rows(keys_df))
    assert rows(bloom_filter.candidates(df).union(bloom_filter.others(df))) == rows(df)


def test_delivery_merge_joins_only_log_rows_with_matching_timestamps(
    spark, bank, tmp_path, monkeypatch
):
    join_input_counts = []

    def salted_join_spy(log_df, *args):
        join_input_counts.append(log_df.count())
        return salted_join(log_df, *args)

    monkeypatch.setattr("tallyroll.plans.feeds.delivery.salted_join", salted_join_spy)
    records = [bank.change(CARDS, "c", START_MS + i, i) for i in range(200)]
    bank.file("cards/a.json", as_document(records[7]))
    assert rows(merge_feed_delivery(spark, bank.write(tmp_path)), "action") == [
        ("known",)
    ]
    assert sum(join_input_counts) == 1
