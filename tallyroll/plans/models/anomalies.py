"""Unsupervised anomaly scoring for transactions.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is
discretized into a few dozen bins. The rarer a bin is within the peer group (transactions of the
same type and direction), the more it adds to the score. Building the histograms takes one pass
and no sampling, and the score decomposes into components that show analysts what was anomalous.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import floor_div, or_zero
from tallyroll.functions.time import DAY_MS, HOUR_MS, SECOND_MS
from tallyroll.operators.joins import fan_out_join
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    get_contact_updates,
    is_feed_type,
    union_all,
)
from tallyroll.operators.segments import SegmentPlan
from tallyroll.operators.series import Series
from tallyroll.operators.steps import max_before, last_non_null_before
from tallyroll.operators.transactions import get_changes, with_amounts
from tallyroll.sources.feeds import ACCOUNTS, CARDS
from tallyroll.sources.logs import Logs, read_logs
from tallyroll.sources.workspace import materialize, passing_steps

SCORE_FEATURES = {
    "size_score": ("size", "size_for_instrument"),
    "timing_score": ("hour_of_day", "pause_for_instrument"),
    "context_score": ("share_of_value", "since_contact_update"),
}
FEATURES = [feature for group in SCORE_FEATURES.values() for feature in group]

# Bins span -MAX_BIN_OFFSET to +MAX_BIN_OFFSET, which keeps the histograms under 2,000 rows in total.
MAX_BIN_OFFSET = 24
NUM_BINS = 2 * MAX_BIN_OFFSET + 1
# Two instrument types times three directions (decrease, no change, increase).
NUM_PEER_GROUPS = 6
CONTACT_LOOKBACK_DAYS = 8


def transaction_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every transaction, owned or not, by how anomalous its size, timing and context are.

    Size and time since the previous transaction are also compared with the instrument's own baseline.
    Context covers the amount relative to the running value and how recently an owner's email or phone
    changed. ``score`` is the sum of the three components; zero means typical on every feature.
    """
    with passing_steps(spark) as materialize_step:
        binned = materialize_step(_bin_features(read_logs(spark, source)), "zstd")
    feature_scores = _fit_histogram_scores(binned)
    components = {
        name: sum(feature_scores[feature] for feature in group)
        for name, group in SCORE_FEATURES.items()
    }
    return (
        binned.withColumns(components)
        .select("account_type", "seq", "bank_acc_id", "ts", "amount", *SCORE_FEATURES)
        .withColumn("score", sum(map(F.col, SCORE_FEATURES)))
    )


def _fit_histogram_scores(binned: DataFrame) -> dict[str, Column]:
    """Return a score expression per feature: log(max bin count / row's bin count) in its peer group."""
    bins = binned.select(
        "peers", F.posexplode(F.array(*FEATURES)).alias("trait", "bin")
    )
    counts = np.ones((len(FEATURES), NUM_PEER_GROUPS, NUM_BINS))
    for feature_index, peer_group, bin_index, count in (
        bins.groupBy("trait", "peers", "bin").count().collect()
    ):
        counts[feature_index, peer_group, bin_index] = count
    bin_scores = np.log(counts.max(axis=2, keepdims=True) / counts)
    return {
        feature: F.get(
            F.lit(score_table.ravel()), F.col("peers") * NUM_BINS + F.col(feature)
        )
        for feature, score_table in zip(FEATURES, bin_scores)
    }


def _bin_features(logs: Logs) -> DataFrame:
    amount = F.col("amount")
    peer_group = 3 * is_feed_type(CARDS).cast("int") + F.signum(amount).cast("int") + 1
    transactions = _transactions_with_contact_age(logs).with_columns(peers=peer_group)
    log_scaled = {
        "size": F.log1p(F.abs(amount)),
        "pause": F.log1p((F.col("ts") - F.col("previous_ts")) / SECOND_MS),
    }
    stats = [
        F.struct(F.avg(x).alias("mean"), _smoothed_stddev(x)).alias(name)
        for name, x in log_scaled.items()
    ]

    def compute_baselines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        group_stats = df.groupBy(*keys, "peers").agg(F.struct(*stats).alias("habit"))
        stats_by_peer_group = F.map_from_entries(
            F.collect_list(F.struct("peers", "habit"))
        )
        return group_stats.groupBy(*keys).agg(stats_by_peer_group.alias("habits"))

    def scaled_z_score(name: str) -> Column:
        baseline = F.col("habits")[F.col("peers")][name]
        return 2 * (log_scaled[name] - baseline["mean"]) / baseline["spread"]

    features = {
        "size": log_scaled["size"],
        "size_for_instrument": scaled_z_score("size"),
        "hour_of_day": F.pmod(floor_div("ts", HOUR_MS), F.lit(24)),
        "pause_for_instrument": or_zero(scaled_z_score("pause")),
        "share_of_value": F.abs(amount) / (F.abs("value") + 1.0 + F.abs(amount)) * 10,
        "since_contact_update": F.coalesce(
            F.log1p(F.col("contact_age") / DAY_MS), F.lit(MAX_BIN_OFFSET)
        ),
    }
    # Sorting the changes twice moves less data than materializing them and shuffling for the baseline join.
    return transactions.join(transactions.roll_up(compute_baselines)).select(
        *INSTRUMENT_ID_COLUMNS,
        *RECORD_ORDER,
        amount,
        "peers",
        *(_bin_index(x).alias(n) for n, x in features.items())
    )


def _transactions_with_contact_age(logs: Logs) -> Series:
    """Return transactions with ``contact_age``, the time since an owner's recent contact update, if any.

    Updates are unioned and sorted with each instrument's changes to avoid joining them to transactions.
    """
    ts = F.col("ts")
    last_update = F.col("last_update")
    is_change = F.col("value").isNotNull()
    events = union_all([get_changes(logs), _get_contact_updates(logs)])
    series = Series.over(
        events,
        SegmentPlan.measure(events, INSTRUMENT_ID_COLUMNS, RECORD_ORDER),
        copies="seq",
    )
    steps = {
        "previous_ts": last_non_null_before(F.when(is_change, ts)),
        "last_update": max_before("updated"),
    }
    is_recent = (
        floor_div(ts, DAY_MS) - floor_div(last_update, DAY_MS) <= CONTACT_LOOKBACK_DAYS
    )
    transactions = with_amounts(series, **steps).where(is_change)
    return transactions.with_columns(contact_age=F.when(is_recent, ts - last_update))


def _get_contact_updates(logs: Logs) -> DataFrame:
    """Return owner contact updates per instrument, with event time ``updated`` and effective time ``ts``.

    An account's first update of a day takes effect immediately, and its last at the start of the next
    day. Updates have no ``seq``, so they sort before changes with the same timestamp.
    """
    first_ts, last_ts = F.col("first"), F.col("last")
    daily_updates = (
        get_contact_updates(logs[ACCOUNTS])
        .groupBy("accountId", floor_div("ts", DAY_MS).alias("day"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .withColumn("updated", F.explode(F.array_distinct(F.array(first_ts, last_ts))))
    )
    effective_ts = F.when(F.col("updated") == first_ts, first_ts).otherwise(
        (F.col("day") + 1) * DAY_MS
    )
    account_updates = daily_updates.select(
        "accountId", "updated", effective_ts.alias("ts")
    )
    instrument_updates = fan_out_join(
        account_updates, materialize(owners(logs)), ["accountId"]
    )
    return materialize(instrument_updates.drop("accountId"))


def _smoothed_stddev(value: Column) -> Column:
    """Return the standard deviation, shrunk toward 1 for instruments with few transactions."""
    prior_weight, count = 3, F.count(value)
    return F.sqrt(
        (F.var_pop(value) * count + prior_weight) / (count + prior_weight)
    ).alias("spread")


def _bin_index(value: Column) -> Column:
    """Return the zero-based index of the nearest bin."""
    return F.least(
        F.greatest(F.rint(value) + MAX_BIN_OFFSET, F.lit(0)), F.lit(NUM_BINS - 1)
    ).cast("int")
