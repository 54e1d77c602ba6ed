"""Card loss provisioning based on delinquency roll rates."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions.time import utc_month
from tallyroll.operators.calendar import calendar_window, fill_gaps
from tallyroll.operators.records import INSTRUMENT_ID_COLUMNS
from tallyroll.operators.transactions import latest_change_ts, build_transactions
from tallyroll.sources.exports import export
from tallyroll.sources.feeds import CARDS
from tallyroll.sources.logs import Logs, read_logs
from tallyroll.sources.workspace import materialize, resolve_output_folder, tidy

DEFAULT_STAGE = 3


@tidy
def card_loss_provision(
    spark: SparkSession, source: str, output: str | None = None, months: int = 12
) -> DataFrame:
    """Project default probability and expected loss over the next ``months`` for each card in debt.

    A card's delinquency stage counts consecutive months with opening debt and no repayment. Stage 3
    is default, an absorbing state in the projection. Writes the monthly ``roll_rates`` between
    stages, measured across all cards, and the ``provisions``.
    """
    output = resolve_output_folder(spark, source, output)
    monthly_stages = materialize(
        compute_monthly_stages(read_logs(spark, source, CARDS))
    )
    transition_matrix = np.zeros((DEFAULT_STAGE + 1,) * 2)
    for stage, next_stage, rate in export(
        roll_rates(monthly_stages), f"{output}/roll_rates"
    ).collect():
        transition_matrix[stage, next_stage] = rate

    default_prob = F.get(
        F.lit(
            np.linalg.matrix_power(transition_matrix, months)[:, DEFAULT_STAGE].tolist()
        ),
        "stage",
    )
    provisions = monthly_stages.where("next_stage IS NULL AND debt > 0").select(
        "bank_acc_id",
        "debt",
        "stage",
        default_prob.alias("default_probability"),
        (F.col("debt") * default_prob).alias("expected_loss"),
    )
    return export(provisions, f"{output}/provisions")


def compute_monthly_stages(logs: Logs) -> DataFrame:
    """Return each card's monthly ``debt``, ``stage`` and ``next_stage`` since its first change."""
    card_window = calendar_window(INSTRUMENT_ID_COLUMNS, "month")
    active_months = (
        build_transactions(logs)
        .frame()
        .groupBy(*INSTRUMENT_ID_COLUMNS, utc_month("ts").alias("month"))
        .agg(F.sum("amount").alias("net"), (F.min("amount") < 0).alias("repaid"))
        .withColumn("debt", F.sum("net").over(card_window))
    )
    missed_payment = (F.lag("debt", 1, 0).over(card_window) > 0) & (
        F.col("idle") | ~F.col("repaid")
    )
    prior_misses = [
        F.lag("missed", offset, False).over(card_window)
        for offset in range(1, DEFAULT_STAGE)
    ]
    consecutive_misses = (
        F.array_position(F.array("missed", *prior_misses, F.lit(False)), False) - 1
    )
    return (
        fill_gaps(
            active_months,
            INSTRUMENT_ID_COLUMNS,
            "month",
            utc_month(latest_change_ts(logs)),
        )
        .withColumn("missed", missed_payment)
        .withColumn("stage", consecutive_misses.cast("int"))
        .select(
            "bank_acc_id",
            "debt",
            "stage",
            F.lead("stage").over(card_window).alias("next_stage"),
        )
    )


def roll_rates(monthly_stages: DataFrame) -> DataFrame:
    """Return (stage, next_stage, rate) rows. Default and stages with no observed exits are absorbing."""
    all_stages = monthly_stages.sparkSession.range(DEFAULT_STAGE + 1).selectExpr(
        "int(id) AS stage"
    )
    transitions = monthly_stages.where(
        (F.col("stage") < DEFAULT_STAGE) & F.col("next_stage").isNotNull()
    )
    rate = F.col("count") / F.sum("count").over(Window.partitionBy("stage"))
    return all_stages.join(
        transitions.groupBy("stage", "next_stage").count(), "stage", "left"
    ).select(
        "stage",
        F.coalesce("next_stage", "stage").alias("next_stage"),
        F.coalesce(rate, F.lit(1.0)).alias("rate"),
    )
