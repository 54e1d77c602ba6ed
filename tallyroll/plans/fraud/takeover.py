"""Detect signs of account takeover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import HOUR_MS
from tallyroll.operators.records import get_contact_updates, union_all
from tallyroll.operators.series import Series
from tallyroll.operators.steps import forward_fill
from tallyroll.operators.trailing import with_trailing_sums
from tallyroll.operators.transactions import build_ledger_rows
from tallyroll.sources.feeds import ACCOUNTS, SAVINGS
from tallyroll.sources.logs import read_logs


def contact_change_withdrawals(
    spark: SparkSession, source: str, least_amount: int = 50_000, hours: int = 48
) -> DataFrame:
    """Flag large savings withdrawals made shortly after an update to the owner's email or phone.

    Updates and withdrawals are unioned into one series per account, avoiding a pairwise join.
    """
    logs = read_logs(spark, source, ACCOUNTS, SAVINGS)
    withdrawal_columns = ["accountId", "seq", "bank_acc_id", "ts", "amount"]
    withdrawals = (
        build_ledger_rows(logs)
        .where(F.col("amount") <= -least_amount)
        .select(*withdrawal_columns)
    )
    contact_updates = get_contact_updates(logs[ACCOUNTS]).distinct()
    is_contact_update = F.col("amount").isNull()
    events = union_all([withdrawals, contact_updates]).withColumn(
        "is_withdrawal", ~is_contact_update
    )
    series = Series.of(events, ["accountId"], ["ts", "is_withdrawal", "seq"]).scan(
        last_contact_ts=forward_fill(F.when(is_contact_update, F.col("ts")))
    )
    # Add one millisecond to make the window's lower bound inclusive.
    return (
        with_trailing_sums(
            series,
            n_contact_updates=(is_contact_update.cast("int"), hours * HOUR_MS + 1),
        )
        .where(~is_contact_update & (F.col("n_contact_updates") > 0))
        .select(*withdrawal_columns, "n_contact_updates", "last_contact_ts")
    )
