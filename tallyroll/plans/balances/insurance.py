"""Deposit insurance payouts per depositor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import positive_part
from tallyroll.operators.joins import skew_join
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import INSTRUMENT_ID_COLUMNS
from tallyroll.operators.series import Series
from tallyroll.operators.steps import running_count, running_sum, total
from tallyroll.operators.transactions import get_changes, get_latest_changes
from tallyroll.sources.exports import export
from tallyroll.sources.feeds import ACCOUNTS, SAVINGS
from tallyroll.sources.logs import read_logs
from tallyroll.sources.workspace import materialize, resolve_output_folder, tidy


@tidy
def deposit_insurance_payout(
    spark: SparkSession, source: str, output: str | None = None, limit: int = 2_000_000
) -> DataFrame:
    """Split joint savings balances among their owners and insure each owner up to ``limit``.

    Remainder minor units go to the owners with the smallest IDs, and each owner's largest shares
    are covered first. Writes ``payouts`` and ``unowned``, which contains the positive balances not
    linked to any account.
    """
    output = resolve_output_folder(spark, source, output)
    logs = read_logs(spark, source, ACCOUNTS, SAVINGS)
    balances = get_latest_changes(get_changes(logs)).select(
        *INSTRUMENT_ID_COLUMNS, F.col("value").alias("balance")
    )
    balances = materialize(balances.where("balance > 0"))
    owned_balances = materialize(
        skew_join(balances, owners(logs), INSTRUMENT_ID_COLUMNS)
    )
    unowned_balances = balances.join(
        owned_balances.select("bank_acc_id").distinct(), "bank_acc_id", "anti"
    )
    export(unowned_balances.select("bank_acc_id", "balance"), f"{output}/unowned")

    remainder_unit = F.least(
        positive_part(F.expr("balance % n_owners - (place - 1)")), F.lit(1)
    )
    shares = (
        Series.of(owned_balances, ["bank_acc_id"], ["accountId"])
        .scan(place=running_count(), n_owners=total(F.lit(1)))
        .with_columns(share=F.expr("balance div n_owners") + remainder_unit)
        .select("accountId", "bank_acc_id", "n_owners", "share")
    )
    share = F.col("share")
    remaining_coverage = positive_part(limit - (F.col("claimed") - share))
    payouts = (
        Series.of(
            shares.withColumn("rank", -share), ["accountId"], ["rank", "bank_acc_id"]
        )
        .scan(claimed=running_sum(share))
        .with_columns(insured=F.least(share, remaining_coverage))
        .select(
            *shares.columns, "insured", (share - F.col("insured")).alias("uninsured")
        )
    )
    return export(payouts, f"{output}/payouts")
