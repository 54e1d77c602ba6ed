"""Community detection on the graph of transfers between savings accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import sum_if
from tallyroll.operators.communities import detect_communities
from tallyroll.operators.joins import skew_join
from tallyroll.operators.transfers import match_transfers
from tallyroll.sources.feeds import SAVINGS
from tallyroll.sources.logs import read_log
from tallyroll.sources.workspace import materialize, passing_steps


def transfer_communities(spark: SparkSession, source: str) -> DataFrame:
    """Split the transfer graph into communities, each identified by its smallest account id.

    Edges are weighted by the number of transfers between two accounts, in either direction. Each
    account's row includes its total transfer count and its intra-community transfer count.
    """
    with passing_steps(spark) as keep_result:
        return keep_result(
            _describe_communities(match_transfers(read_log(spark, source, SAVINGS)))
        )


def _describe_communities(transfers_df: DataFrame) -> DataFrame:
    by_pair = transfers_df.groupBy(
        F.col("payer_id").alias("a"), F.col("payee_id").alias("b")
    )
    edges_df = materialize(by_pair.agg(F.count("*").alias("weight")))
    members_df = materialize(detect_communities(edges_df))
    communities_df = members_df.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    for endpoint in ("a", "b"):
        edges_df = skew_join(
            edges_df, members_df.toDF(endpoint, f"community_{endpoint}"), [endpoint]
        )
    transfer_counts_df = (
        edges_df.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("n_transfers"),
            sum_if(F.col("community_a") == F.col("community_b"), "weight").alias(
                "n_inside"
            ),
        )
    )
    return (
        skew_join(members_df, communities_df, ["community"])
        .join(transfer_counts_df, "node")
        .select(
            F.col("node").alias("bank_acc_id"),
            "community_id",
            "community_size",
            "n_transfers",
            "n_inside",
        )
    )
