"""Card lifecycle metrics: activation funnel and status transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions.time import DAY_MS, format_month, utc_month
from tallyroll.operators.joins import skew_join
from tallyroll.operators.quantiles import exact_quantile
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    filter_creates,
    instrument,
)
from tallyroll.operators.state import get_instrument_writes
from tallyroll.operators.steps import last_non_null_before
from tallyroll.operators.transactions import build_instrument_series, build_transactions
from tallyroll.sources.feeds import CARDS
from tallyroll.sources.logs import Logs, read_logs
from tallyroll.sources.workspace import materialize


def card_activation_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the cards in each monthly cohort that reach activation, first charge and first repayment.

    Shows where new customers drop off. A stage counts only if it occurs at or after the previous
    one. The median time to activation is exact, using the lower middle value for even-sized groups.
    """
    stages = ("created", "activated", "used", "repaid")
    cohort_col = "cohort_month"
    delay_col = "median_activation_ms"
    counts_by_delay = materialize(
        _build_milestones(read_logs(spark, source, CARDS))
        .groupBy(
            format_month(utc_month("created")).alias(cohort_col),
            (F.col("activated") - F.col("created")).alias(delay_col),
        )
        .agg(*(F.count(stage).alias(stage) for stage in stages))
    )
    medians = exact_quantile(
        counts_by_delay.dropna(subset=delay_col),
        [cohort_col],
        delay_col,
        "activated",
        percent=50,
    )
    return (
        counts_by_delay.groupBy(cohort_col)
        .agg(*(F.sum(stage).alias(f"n_{stage}") for stage in stages))
        .join(medians, cohort_col, "left")
    )


def card_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count card status transitions and compute the mean time spent in the previous status.

    Consecutive duplicate statuses are ignored. Returns one row per status pair, where ``share`` is
    the pair's fraction of all transitions out of ``from_status``.
    """
    logs = read_logs(spark, source, CARDS)
    status = F.col("status")
    n_transitions = F.col("n_transitions")
    total_outgoing = F.sum(n_transitions).over(Window.partitionBy("from_status"))
    return (
        build_instrument_series(logs, _get_status_updates(logs))
        .scan(from_status=last_non_null_before(status))
        .where(~status.eqNullSafe(F.col("from_status")))
        .scan(since=last_non_null_before("ts"))
        .where(F.col("from_status").isNotNull())
        .frame()
        .groupBy("from_status", status.alias("to_status"))
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("bank_acc_id").alias("n_cards"),
            (F.avg(F.col("ts") - F.col("since")) / DAY_MS).alias("mean_stay_days"),
        )
        .withColumn("share", n_transitions / total_outgoing)
    )


def _get_status_updates(logs: Logs) -> DataFrame:
    return (
        get_instrument_writes(logs)
        .select(*INSTRUMENT_ID_COLUMNS, *RECORD_ORDER, "status")
        .dropna()
    )


def _build_milestones(logs: Logs) -> DataFrame:
    """Return one row per created card, with a timestamp for each funnel stage it has reached."""
    ts, amount = F.col("ts"), F.col("amount")
    created_cards = (
        filter_creates(logs[CARDS])
        .groupBy(*instrument(CARDS))
        .agg(F.min(ts).alias("created"))
    )
    activations = _get_status_updates(logs).where(F.col("status") == "ACTIVE")
    cards = materialize(
        skew_join(activations, created_cards, INSTRUMENT_ID_COLUMNS)
        .where(ts >= F.col("created"))
        .unionByName(created_cards, allowMissingColumns=True)
        .groupBy(*INSTRUMENT_ID_COLUMNS, "created")
        .agg(F.min(ts).alias("activated"))
    )
    first_charge = F.min(F.when(amount > 0, ts))
    last_repayment = F.max(F.when(amount < 0, ts))
    usage = (
        build_transactions(logs)
        .join(cards)
        .where(ts >= F.col("activated"))
        .groupBy(*INSTRUMENT_ID_COLUMNS)
        .agg(
            first_charge.alias("used"),
            F.when(last_repayment >= first_charge, last_repayment).alias("repaid"),
        )
    )
    return cards.join(usage, list(INSTRUMENT_ID_COLUMNS), "left")
