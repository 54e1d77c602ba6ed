"""Detect transfers between savings accounts, which the feed records only as two balance changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.transactions import build_transactions
from tallyroll.sources.feeds import SAVINGS


def match_transfers(savings_log: DataFrame) -> DataFrame:
    """Match pairs of changes with the same timestamp and opposite amounts.

    A pair matches only if no third change has that timestamp and absolute amount. Matching is a
    single aggregation on those two values, so a payroll run that pays many accounts the same amount
    at once is partially aggregated before the shuffle and never expanded into pairs.
    """
    amount = F.col("amount")
    transfer_leg = F.struct("seq", "bank_acc_id")
    return (
        build_transactions({SAVINGS: savings_log})
        .where(amount != 0)
        .frame()
        .groupBy("ts", F.abs(amount).alias("size"))
        .agg(
            F.count("*").alias("n_changes"),
            F.max(F.when(amount < 0, transfer_leg)).alias("payer"),
            F.max(F.when(amount > 0, transfer_leg)).alias("payee"),
        )
        .where(F.col("n_changes") == 2)
        .where(F.col("payer.bank_acc_id") != F.col("payee.bank_acc_id"))
        .select(
            F.col("payer.seq").alias("payer_seq"),
            F.col("payer.bank_acc_id").alias("payer_id"),
            F.col("payee.seq").alias("payee_seq"),
            F.col("payee.bank_acc_id").alias("payee_id"),
            "ts",
            F.col("size").alias("amount"),
        )
    )
