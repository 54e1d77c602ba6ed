"""Tests that small upserts and selective lookups avoid shuffling an entire keyed table."""

from pyspark.sql import functions as F

from tallyroll.functions.sieve import BloomFilter
from tallyroll.sources.layout import TableLayout
from tallyroll.sources.tables import KeyedTable
from tests.support.compare import rows
from tests.support.costs import count_shuffled_rows


def test_compare_shuffles_only_updated_rows(as_if_large, tmp_path):
    table = KeyedTable(as_if_large, str(tmp_path), "id long, value int", ["id"])
    for batch_id, row_count in enumerate((1_000, 3)):
        table.upsert(
            batch_id, as_if_large.range(row_count).withColumn("value", F.lit(batch_id))
        )
    comparison_df = table.compare(1, "value")
    assert count_shuffled_rows(comparison_df, "value") < 30
    assert rows(comparison_df) == [(key, int(key < 3), 0) for key in range(1_000)]


def test_bloom_filter_lookup_of_many_keys_excludes_other_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], TableLayout(["id"]))
    table.upsert(0, spark.range(5_000))
    keys_df = spark.range(0, 5_000, 10)
    assert rows(table.look_up(keys_df, 1, sieve=BloomFilter(keys_df, ["id"]))) == rows(
        keys_df
    )
