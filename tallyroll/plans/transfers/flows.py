"""Transfer matching, funds tracing and account ranking by money flow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import HOUR_MS
from tallyroll.operators.graph import resolve_roots, page_rank
from tallyroll.operators.series import Series
from tallyroll.operators.steps import forward_fill
from tallyroll.operators.transfers import match_transfers
from tallyroll.sources.feeds import SAVINGS
from tallyroll.sources.logs import read_log


def savings_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Infer transfers from unambiguous pairs of simultaneous, opposite balance changes.

    The feed does not link the two sides of a transfer. If a third change has the same timestamp
    and amount, as in a payroll run, the match is ambiguous and no transfer is reported.
    """
    return match_transfers(read_log(spark, source, SAVINGS))


def transfer_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank savings accounts by PageRank on the transfer graph, weighted by amount.

    An account distributes its score to its payees in proportion to the amounts paid, so accounts
    funded by other high-scoring accounts rank highest. The scores sum to 1.
    """
    edges_df = savings_transfers(spark, source).select(
        F.col("payer_id").alias("source"),
        F.col("payee_id").alias("target"),
        F.col("amount").alias("weight"),
    )
    return page_rank(edges_df, iterations, damping).withColumnRenamed(
        "node", "bank_acc_id"
    )


def funds_trace(spark: SparkSession, source: str, hours: int = 48) -> DataFrame:
    """Trace funds forwarded between accounts back to the originating transfer.

    A transfer forwards the payer's latest prior receipt if that receipt is within ``hours`` and at
    least as large. Each such transfer is returned with the first transfer in its chain and the
    number of ``hops`` back to it.
    """
    is_receipt = F.col("side") == 1
    # Payments sort before receipts on timestamp ties, so they match only strictly earlier receipts.
    entries_df = savings_transfers(spark, source).select(
        "*", F.posexplode(F.array("payer_id", "payee_id")).alias("side", "holder")
    )
    forwarded_df = (
        Series.of(entries_df, ["holder"], ["ts", "side", "payer_seq"])
        .with_columns(node=F.struct("payer_seq", "payer_id"))
        .scan(
            receipt=forward_fill(F.when(is_receipt, F.struct("node", "ts", "amount")))
        )
        .where(~is_receipt & (F.col("receipt.amount") >= F.col("amount")))
        .where(F.col("ts") - F.col("receipt.ts") <= hours * HOUR_MS)
        .select("node", "payee_id", F.col("receipt.node").alias("parent"))
    )
    return resolve_roots(forwarded_df).select(
        "node.payer_seq",
        "payee_id",
        F.col("root.payer_seq").alias("origin_seq"),
        F.col("root.payer_id").alias("origin_id"),
        "hops",
    )
