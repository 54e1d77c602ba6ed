"""Per-card prediction models, trained only on data from before the prediction date.

Both models train on point-in-time card snapshots at several past dates with known outcomes, then
score the snapshot at the prediction date. A single aggregation builds all of the snapshots.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero, positive_part, sum_if
from tallyroll.functions.time import (
    DAY_MS,
    midnight_ms,
    month_number,
    month_start_ms,
    utc_month,
)
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    assigned_value,
    instrument,
    is_update,
    filter_writes,
)
from tallyroll.operators.steps import last_non_null_before
from tallyroll.operators.transactions import (
    changed_value,
    build_instrument_series,
    with_amounts,
)
from tallyroll.plans.models.linear import fit_ridge, fit_logistic
from tallyroll.sources.feeds import CARDS
from tallyroll.sources.logs import read_logs
from tallyroll.sources.workspace import materialize

NUM_TRAINING_DATES = 3
CLOSURE_HORIZON_MS = 90 * DAY_MS
RECENT_DAYS = (14, 30, 60)
RECENT_MONTHS = (1, 2, 3)


def card_closure_model(
    spark: SparkSession, source: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Predict which of the cards active at the cutoff will be closed within 90 days.

    The main signal is usage below the card's own historical rate. ``closed`` is the actual
    outcome, returned alongside the predicted ``probability`` for evaluation.
    """
    cutoff_ms = midnight_ms(cutoff)
    training_times = [
        cutoff_ms - CLOSURE_HORIZON_MS - n * 30 * DAY_MS
        for n in range(NUM_TRAINING_DATES)
    ]
    ms_ago = F.col("as_of") - F.col("ts")
    is_charge = F.col("amount") > 0
    is_closure = is_update() & (F.col("status") == "CLOSED")
    snapshots = _build_card_snapshots(
        spark,
        source,
        [F.lit(as_of) for as_of in (cutoff_ms, *training_times)],
        closed=F.count_if(is_closure & (ms_ago <= 0) & (ms_ago > -CLOSURE_HORIZON_MS))
        > 0,
        **{
            f"n_{d}": F.count_if(is_charge & ms_ago.between(1, d * DAY_MS))
            for d in RECENT_DAYS
        },
    ).where("is_active")

    def charge_count_residual(days: int) -> Column:
        expected = F.col("n_charges") * F.least(
            F.lit(days) / F.col("age_days"), F.lit(1)
        )
        return (F.col(f"n_{days}") - expected) / F.sqrt(expected + 1)

    features = [
        *_profile_features(),
        *(F.log1p(f"n_{days}") for days in RECENT_DAYS),
        *(F.asinh(charge_count_residual(days)) for days in RECENT_DAYS),
    ]
    probability = fit_logistic(
        snapshots.where(F.col("as_of") < cutoff_ms), features, F.col("closed")
    )
    return snapshots.where(F.col("as_of") == cutoff_ms).select(
        "bank_acc_id", "closed", probability.alias("probability")
    )


def card_spend_forecast(
    spark: SparkSession, source: str, month: str = "2024-12"
) -> DataFrame:
    """Forecast each card's spend for a month, alongside its previous-month and actual spend.

    The regression is fitted on ln(1 + spend), so a few high-spend cards do not dominate it.
    """
    month_starts = [
        month_start_ms(F.lit(month_number(month) - n))
        for n in range(NUM_TRAINING_DATES + 1)
    ]
    months_ago = utc_month("as_of") - utc_month("ts")
    charge = positive_part("amount")
    snapshots = _build_card_snapshots(
        spark,
        source,
        month_starts,
        n_changes=F.count(_known_as_of("value")),
        spend_ever=sum_if(months_ago > 0, charge),
        **{f"spend_{n}": sum_if(months_ago == n, charge) for n in (0, *RECENT_MONTHS)},
    ).where(F.col("n_changes") > 0)

    history_features = [
        *_profile_features(),
        *(F.log1p(f"spend_{n}") for n in RECENT_MONTHS),
        F.log1p(F.col("spend_ever") / (F.col("age_days") + 1)),
    ]
    # A closed card's history does not predict future spend, so all of its features are zeroed.
    is_open = (~F.col("is_closed")).cast("int")
    features = [is_open, F.col("is_active"), *(is_open * x for x in history_features)]
    is_training = F.col("as_of") < month_starts[0]
    log_spend = fit_ridge(snapshots.where(is_training), features, F.log1p("spend_0"))
    return snapshots.where(~is_training).select(
        "bank_acc_id",
        F.col("spend_1").alias("previous_spend"),
        F.col("spend_0").alias("actual_spend"),
        F.expm1(F.least(positive_part(log_spend), F.lit(math.log(2**63)))).alias(
            "forecast"
        ),
    )


def _build_card_snapshots(
    spark: SparkSession,
    source: str,
    as_of_times: Sequence[Column],
    **aggregations: Column,
) -> DataFrame:
    """Build one row per card and ``as_of`` time, with point-in-time state and the given aggregations.

    Debt and status are computed by summing deltas before ``as_of``, so the aggregation needs no sort.
    """
    logs = read_logs(spark, source, CARDS)
    records = filter_writes(logs[CARDS]).select(
        *instrument(CARDS),
        *RECORD_ORDER,
        "op",
        changed_value(CARDS).alias("value"),
        *(
            assigned_value(CARDS, field).alias(field)
            for field in ("status", "monthly_limit")
        ),
    )

    def status_delta(status: str) -> Column:
        return (F.col("status") == status).cast("int") - F.col("was").eqNullSafe(
            status
        ).cast("int")

    days_ago = (F.col("as_of") - _known_as_of("ts")) / DAY_MS
    days_since_charge = F.when(F.col("amount") > 0, days_ago)
    return materialize(
        with_amounts(
            build_instrument_series(logs, records), was=last_non_null_before("status")
        )
        .with_columns(activating=status_delta("ACTIVE"), closing=status_delta("CLOSED"))
        .frame()
        .withColumn("as_of", F.explode(F.array(*as_of_times)))
        .groupBy(*INSTRUMENT_ID_COLUMNS, "as_of")
        .agg(
            (or_zero(F.sum(_known_as_of("activating"))) > 0).alias("is_active"),
            (or_zero(F.sum(_known_as_of("closing"))) > 0).alias("is_closed"),
            F.sum(_known_as_of("amount")).alias("debt"),
            or_zero(F.max(_known_as_of("monthly_limit"))).alias("credit_limit"),
            F.max(days_ago).alias("age_days"),
            F.coalesce(F.min(days_since_charge), F.max(days_ago)).alias("idle_days"),
            F.count(days_since_charge).alias("n_charges"),
            *(aggregation.alias(name) for name, aggregation in aggregations.items()),
        )
    )


def _known_as_of(column: str) -> Column:
    return F.when(F.col("ts") < F.col("as_of"), F.col(column))


def _profile_features() -> list[Column]:
    columns = ("age_days", "idle_days", "n_charges", "debt", "credit_limit")
    return [F.log1p(positive_part(column)) for column in columns]
