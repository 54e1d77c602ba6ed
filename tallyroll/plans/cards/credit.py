"""Card debt: over-limit episodes, aging and repayment matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import (
    negative_part,
    positive_part,
    truncating_div,
    sum_if,
)
from tallyroll.functions.time import DAY_MS
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    assigned_value,
    instrument,
    is_feed_type,
    filter_writes,
)
from tallyroll.operators.series import Series
from tallyroll.operators.steps import (
    last_non_null_before,
    running_count,
    running_sum,
    total,
)
from tallyroll.operators.transactions import (
    changed_value,
    build_instrument_series,
    build_ledger_rows,
    build_transactions,
)
from tallyroll.sources.feeds import CARDS, SAVINGS
from tallyroll.sources.logs import read_logs


def over_limit_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Find episodes of consecutive balance changes that leave a card over its limit.

    The limit is the latest one set by a create record; a card without one is never over limit.
    ``end_ts`` is when the balance returned within the limit, or null for an ongoing episode.
    ``peak_excess`` is the maximum amount over the limit.
    """
    logs = read_logs(spark, source, CARDS)
    card_writes = filter_writes(logs[CARDS]).select(
        *instrument(CARDS),
        *RECORD_ORDER,
        changed_value(CARDS).alias("value"),
        assigned_value(CARDS, "monthly_limit").alias("new_limit"),
    )
    excess = F.col("value") - F.col("limit")
    is_over_limit = F.coalesce(excess > 0, F.lit(False))
    # Gaps and islands: an episode and the change that ends it share a count of prior within-limit changes.
    episode_id = (F.col("n_within") - (~is_over_limit).cast("int")).alias("spell")
    return (
        build_instrument_series(logs, card_writes)
        .scan(limit=last_non_null_before("new_limit"))
        .where(F.col("value").isNotNull())
        .scan(
            n_within=running_count(~is_over_limit),
            was_over=last_non_null_before(is_over_limit),
        )
        .where(is_over_limit | F.col("was_over"))
        .frame()
        .groupBy(*INSTRUMENT_ID_COLUMNS, episode_id)
        .agg(
            F.min(F.struct(*RECORD_ORDER)).alias("start"),
            F.max(F.when(~is_over_limit, F.col("ts"))).alias("end_ts"),
            F.count_if(is_over_limit).alias("n_changes"),
            F.max(excess).alias("peak_excess"),
        )
        .select(
            F.col("start.seq").alias("start_seq"),
            "bank_acc_id",
            F.col("start.ts").alias("start_ts"),
            "end_ts",
            "n_changes",
            "peak_excess",
        )
    )


def card_debt_aging(spark: SparkSession, source: str) -> DataFrame:
    """Bucket each card's debt by age, applying repayments to the oldest charges first (FIFO).

    A charge's unpaid amount is derived from the running total of charges and the total repaid,
    which avoids matching individual repayments to charges.
    """
    logs = read_logs(spark, source, CARDS)
    as_of_ts = logs[CARDS].agg(F.max("ts")).scalar()
    age, unpaid = F.col("age"), F.col("unpaid")
    aging_buckets = {
        "days_0_29": age < 30,
        "days_30_59": age.between(30, 59),
        "days_60_89": age.between(60, 89),
        "days_90_plus": age >= 90,
    }
    return (
        build_transactions(logs)
        .scan(
            charged=running_sum(positive_part("amount")),
            repaid=total(negative_part("amount")),
        )
        .with_columns(unpaid=F.least("amount", F.col("charged") - F.col("repaid")))
        .where(unpaid > 0)
        .frame()
        .withColumn("age", truncating_div(as_of_ts - F.col("ts"), DAY_MS))
        .groupBy("bank_acc_id")
        .agg(
            F.sum(unpaid).alias("debt"),
            *(
                sum_if(in_bucket, unpaid).alias(name)
                for name, in_bucket in aging_buckets.items()
            ),
            F.min("ts").alias("oldest_unpaid_ts"),
        )
    )


def card_repayments_from_savings(spark: SparkSession, source: str) -> DataFrame:
    """Match each card repayment to a savings withdrawal with the same owner, timestamp and amount.

    Multiple candidates are paired in record order, so no withdrawal is matched twice. Unmatched
    repayments are kept with null savings columns.
    """
    match_keys = ["accountId", "ts", "paid"]
    outflows = (
        build_ledger_rows(read_logs(spark, source))
        .where(F.col("amount") < 0)
        .select(
            "accountId",
            "ts",
            (-F.col("amount")).alias("paid"),
            *INSTRUMENT_ID_COLUMNS,
            "seq",
        )
    )
    repayment, withdrawal = (
        F.max(F.when(is_feed_type(feed), F.struct("seq", "bank_acc_id")))
        for feed in (CARDS, SAVINGS)
    )
    return (
        Series.of(outflows, match_keys, ["seq"])
        .scan(["account_type"], turn=running_count())
        .frame()
        .groupBy(*match_keys, "turn")
        .agg(repayment.alias("card"), withdrawal.alias("savings"))
        .where(F.col("card").isNotNull())
        .select(
            "accountId",
            F.col("card.seq").alias("card_seq"),
            F.col("card.bank_acc_id").alias("card_feed_id"),
            "ts",
            "paid",
            F.col("savings.seq").alias("savings_seq"),
            F.col("savings.bank_acc_id").alias("savings_feed_id"),
        )
    )
