"""Account-level and bank-wide deposit and debt positions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions.numbers import (
    negative_part,
    or_zero,
    positive_part,
    truncating_div,
    sum_if,
)
from tallyroll.functions.time import midnight_ms, utc_day
from tallyroll.operators.calendar import calendar_window, fill_gaps
from tallyroll.operators.joins import skew_join
from tallyroll.operators.ownership import resolve_dated_owners
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    is_feed_type,
    last_non_null,
    filter_logs,
)
from tallyroll.operators.segments import SegmentPlan
from tallyroll.operators.series import Series
from tallyroll.operators.steps import (
    first_non_null_after,
    max_before,
    running_count,
    running_sum,
)
from tallyroll.operators.transactions import (
    get_changes,
    get_latest_changes,
    build_ledger_rows,
)
from tallyroll.sources.feeds import CARDS, INSTRUMENT_FEEDS, SAVINGS
from tallyroll.sources.logs import read_logs
from tallyroll.sources.workspace import materialize


def holdings_as_of(
    spark: SparkSession, source: str, closing: str = "2024-10-01"
) -> DataFrame:
    """Report each account's holdings as of a closing date, as known now and as known at the time.

    ``net`` includes late-arriving records that landed after the cutoff; ``net_as_known`` does not.
    """
    cutoff_ts = midnight_ms(closing)
    logs = filter_logs(read_logs(spark, source), F.col("ts") < cutoff_ts)
    known_value = F.when(F.col("landed_ts") < cutoff_ts, F.col("value"))
    balances = (
        get_changes(logs, "landed_ts")
        .groupBy(*INSTRUMENT_ID_COLUMNS)
        .agg(
            last_non_null("value").alias("value"),
            last_non_null(known_value).alias("known_value"),
        )
    )
    sign = F.when(is_feed_type(CARDS), -1).otherwise(1)
    return (
        skew_join(resolve_dated_owners(logs), balances, INSTRUMENT_ID_COLUMNS, "left")
        .groupBy("accountId")
        .agg(
            F.count_if(is_feed_type(CARDS)).alias("n_cards"),
            F.count_if(is_feed_type(SAVINGS)).alias("n_savings"),
            sum_if(is_feed_type(CARDS), "value").alias("card_total"),
            sum_if(is_feed_type(SAVINGS), "value").alias("savings_total"),
            or_zero(F.sum(sign * F.col("value"))).alias("net"),
            sum_if(F.col("known_ts") < cutoff_ts, sign * F.col("known_value")).alias(
                "net_as_known"
            ),
        )
    )


def daily_bank_position(spark: SparkSession, source: str) -> DataFrame:
    """Compute the bank's end-of-day deposits, overdrafts and card debt.

    To avoid expanding every instrument to every day, deltas are computed only for days with
    changes, aggregated to one row per day, and accumulated into running totals.
    """
    value = F.col("value")
    savings_balance = F.when(is_feed_type(SAVINGS), value)
    card_balance = F.when(is_feed_type(CARDS), value)
    measures = {
        "deposits": positive_part(savings_balance),
        "overdrafts": negative_part(savings_balance),
        "n_overdrawn": or_zero((savings_balance < 0).cast("int")),
        "card_debt": positive_part(card_balance),
        "n_cards_in_debt": or_zero((card_balance > 0).cast("int")),
    }
    instrument_window = calendar_window(INSTRUMENT_ID_COLUMNS, "day")
    daily_deltas = (
        get_changes(read_logs(spark, source, *INSTRUMENT_FEEDS))
        .groupBy(*INSTRUMENT_ID_COLUMNS, utc_day("ts").alias("day"))
        .agg(last_non_null(value).alias("value"))
        .withColumns(
            {
                name: expr - F.lag(expr, 1, 0).over(instrument_window)
                for name, expr in measures.items()
            }
        )
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    totals = daily_deltas.withColumns(
        {name: F.sum(name).over(calendar_window([], "day")) for name in measures}
    )
    return fill_gaps(totals, [], "day", last=F.col("day")).select("day", *measures)


def account_net_position(spark: SparkSession, source: str) -> DataFrame:
    """Track each account's net position (savings minus card debt) and drawdown from its running peak.

    Changes with the same timestamp apply together, so a repayment from savings causes no drawdown.
    """
    transactions = build_ledger_rows(read_logs(spark, source)).select(
        "accountId", "ts", "seq", is_feed_type(CARDS).alias("is_card"), "amount"
    )
    net = F.col("net")
    is_card = F.col("is_card")
    amount = F.col("amount")
    return (
        Series.of(transactions, ["accountId"], ["ts", "seq", "is_card"])
        .scan(
            savings_total=running_sum(F.when(~is_card, amount)),
            card_total=running_sum(F.when(is_card, amount)),
            next_ts=first_non_null_after("ts"),
        )
        .where(~F.col("next_ts").eqNullSafe(F.col("ts")))
        .with_columns(net=F.col("savings_total") - F.col("card_total"))
        .scan(peak=max_before(net))
        .with_columns(drawdown=positive_part(F.col("peak") - net))
        .select("accountId", "ts", "savings_total", "card_total", net, "drawdown")
    )


def deposit_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of deposits held by the largest savings accounts, in percentile bands.

    Measures the bank's reliance on a few depositors. Accounts with a positive latest balance are
    ranked by that balance, with the largest in band 1. ``cumulative_share`` increases to 1.
    """
    value = F.col("value")
    deposits = materialize(
        get_latest_changes(get_changes(read_logs(spark, source, SAVINGS)))
        .where(value > 0)
        .select("bank_acc_id", value, (-value).alias("largest_first"))
    )
    band = truncating_div((F.col("place") - 1) * 100, max(deposits.count(), 1)) + 1
    bands = (
        Series.over(
            deposits,
            SegmentPlan.measure(deposits, [], ["largest_first", "bank_acc_id"]),
        )
        .scan(place=running_count())
        .frame()
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_instruments"),
            F.min(value).alias("min_balance"),
            F.sum(value).alias("total_balance"),
        )
    )
    balance_sum = F.sum("total_balance")
    share = balance_sum.over(Window.orderBy("band")).cast("double") / balance_sum.over(
        Window.partitionBy()
    )
    return bands.withColumn("cumulative_share", share)
