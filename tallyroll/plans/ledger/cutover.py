"""Validate a published ledger against a baseline, such as the output of a legacy job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.operators.records import union_all
from tallyroll.sources.exports import export, read_csv
from tallyroll.sources.workspace import resolve_output_folder, require_no_overlap

COMPARISON_COLUMNS = (
    "accountId",
    "bank_acc_id",
    "transaction_time",
    "card_used_diff",
    "balance_diff",
)


def compare_ledgers(
    spark: SparkSession,
    old: str,
    new: str,
    output: str | None = None,
    money: str = "decimal(38,2)",
) -> DataFrame:
    """Return rows whose occurrence counts differ between two ledger CSV folders, with both counts.

    Row order is ignored, as is ``friendly_date``, which another job may have written in a
    different time zone. Writes the ``differences`` and a one-row ``summary`` whose ``agree``
    column indicates whether the ledgers match.
    """
    output = resolve_output_folder(spark, old, output)
    schema = StructType.fromDDL(
        "accountId string, bank_acc_id string, transaction_time bigint, friendly_date string, "
        f"card_used_diff {money}, balance_diff {money}"
    )
    ledgers = []
    for folder, is_new in ((old, False), (new, True)):
        require_no_overlap(spark, folder, output)
        ledgers.append(
            read_csv(spark, folder, schema).withColumn("is_new", F.lit(is_new))
        )

    n_old = F.count_if(~F.col("is_new")).alias("n_old")
    n_new = F.count_if("is_new").alias("n_new")
    counts = union_all(ledgers).groupBy(*COMPARISON_COLUMNS).agg(n_old, n_new)
    differences = export(counts.where("n_old != n_new"), f"{output}/differences")
    summary = differences.selectExpr(
        "count(*) = 0 AS agree", "count(*) AS n_differences"
    )
    export(summary, f"{output}/summary", "csv")
    return differences
