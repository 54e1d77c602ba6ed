"""Test the physical plan properties that determine the ledger's performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.jobs import JOBS
from tallyroll.operators.joins import salted_join, skew_join
from tallyroll.operators.ownership import owners
from tallyroll.operators.segments import SEGMENT_COLUMN, SEGMENT_ROWS_SETTING
from tallyroll.plans.ledger.publish import build_ledger
from tallyroll.sources.feeds import ACCOUNTS, CARDS
from tallyroll.sources.logs import read_logs
from tests.support.bank import START_MS


def explain_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_ledger_pushes_down_filters_and_prunes_pii_columns(spark, messy_source, capsys):
    logs = read_logs(spark, messy_source)
    # Owners are materialized before the ledger reads them, so their scans are in a separate plan.
    plan = "".join(
        explain_plan(build(logs), capsys, "formatted")
        for build in (owners, build_ledger)
    )
    pushed_filters = re.findall(r"_log\.parquet]\nPushedFilters: (.*)", plan)
    assert len(pushed_filters) == 5 and all(
        "EqualTo(op," in filters for filters in pushed_filters
    )
    assert "IsNotNull(set.credit_used)" in plan and "IsNotNull(set.balance)" in plan
    assert not re.search("address|email|phone_number|card_number|Python", plan)


def test_hot_key_is_segmented_without_extra_shuffle(
    as_if_large, bank, tmp_path, capsys
):
    for card, n_changes in (("busy", 90), ("quiet", 2)):
        bank.open(CARDS, card, "ida")
        bank.values(CARDS, card, *range(n_changes))
    plan = explain_plan(
        build_ledger(read_logs(as_if_large, bank.write(tmp_path))), capsys, "formatted"
    )
    assert SEGMENT_COLUMN in plan
    shuffles = re.findall(
        r"\) Exchange\nInput .*\bseq#.*\nArguments: (\w+)\(.*?(\w+)#", plan
    )
    time_sort_shuffle = ("shufflepartitionidpassthrough", SEGMENT_COLUMN)
    assert shuffles == [("hashpartitioning", "bank_acc_id"), time_sort_shuffle]


@pytest.fixture
def pooled(bank, tmp_path) -> str:
    """Write a skewed source in which one card has 900 owners, and return its path."""
    bank.create(ACCOUNTS, "a0", START_MS)
    for card, n_owners in (("pool", 900), ("private", 1)):
        bank.open(CARDS, card, *(f"a{i}" for i in range(n_owners)))
        bank.values(CARDS, card, 5, 9, 2)
    return bank.write(tmp_path)


def test_card_with_many_owners_is_distributed_across_partitions(spark, pooled):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ledger_df = JOBS["ledger_detail"](session, pooled)
    partition_sizes = [
        count
        for _, count in ledger_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_skew_join_splits_partitions_despite_adjacent_aggregations(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    id_col = F.col("id")
    skewed_key = F.when(id_col % 4 > 0, 0).otherwise(id_col % 97)
    skewed_df = session.range(100_000).withColumn("key", skewed_key)
    counts_df = skewed_df.groupBy("key").count()
    result_df = (
        skew_join(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(id_col * F.col("count")))
    )
    result_df.collect()
    assert "skew=true" in explain_plan(result_df, capsys)


def test_salted_join_distributes_highly_compressible_duplicate_rows(spark):
    session, n_rows = spark.newSession(), 90_000
    session.conf.set(SEGMENT_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    id_col = F.col("id")
    skewed_df = session.range(n_rows).withColumn(
        "id", F.when(id_col % 3 > 0, id_col).otherwise(0)
    )
    joined_df = salted_join(skewed_df, session.range(n_rows), ["id"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < n_rows / 4
