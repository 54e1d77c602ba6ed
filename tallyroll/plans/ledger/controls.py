"""Ledger audit controls: record counts per run, reconciliation and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero, truncating_div
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    RECORD_ORDER,
    feed_name,
    instrument,
    get_instrument_logs,
    is_create,
    is_update,
    union_all,
)
from tallyroll.operators.series import Series
from tallyroll.operators.steps import forward_fill, running_sum
from tallyroll.operators.transactions import (
    changed_value,
    build_instrument_series,
    build_transactions,
)
from tallyroll.sources.feeds import INSTRUMENT_FEEDS, Feed
from tallyroll.sources.logs import read_logs


def ledger_run_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count input rows by feed and by their outcome in the ledger job.

    Each row is classified as a duplicate (``repeat``), other op, create, link, unlink, other update,
    or a posted or unowned change. The counts for each feed sum to the row count of its log.
    """
    logs = read_logs(spark, source)
    records = (
        union_all(
            log.select(
                feed_name(feed),
                *instrument(feed),
                "seq",
                _classify_record(feed).alias("kind"),
            )
            for feed, log in logs.items()
        )
        .groupBy("feed", *INSTRUMENT_ID_COLUMNS, "seq", "kind")
        .count()
    )
    counts_by_kind = F.create_map("kind", F.lit(1), F.lit("repeat"), F.col("count") - 1)
    counts_by_id = (
        records.select(
            "feed",
            *INSTRUMENT_ID_COLUMNS,
            F.explode(counts_by_kind).alias("kind", "n_rows"),
        )
        .where(F.col("n_rows") > 0)
        .groupBy("feed", *INSTRUMENT_ID_COLUMNS, "kind")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    owned_instruments = (
        owners(logs)
        .select(*INSTRUMENT_ID_COLUMNS, F.lit("posted").alias("fate"))
        .distinct()
    )
    posting_status = F.coalesce("fate", F.lit("unowned"))
    outcome = F.when(F.col("kind") == "change", posting_status).otherwise(F.col("kind"))
    return (
        counts_by_id.join(owned_instruments, list(INSTRUMENT_ID_COLUMNS), "left")
        .groupBy("feed", outcome.alias("outcome"))
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_ids"))
    )


def ledger_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return source snapshots whose value differs from the running total of the transactions.

    This includes non-zero opening values, which the ledger ignores.
    """
    logs = read_logs(spark, source, *INSTRUMENT_FEEDS)
    records = union_all(
        log.select(
            *instrument(feed),
            *RECORD_ORDER,
            "op",
            changed_value(feed).alias("value"),
            F.col(f"data.{feed.value_field}").alias("stated_value"),
        )
        for feed, log in get_instrument_logs(logs)
    ).dropna(how="all", subset=["value", "stated_value"])
    stated_value = F.col("stated_value")
    ledger_value = or_zero("last_value")
    return (
        build_instrument_series(logs, records)
        .scan(last_value=forward_fill("value"))
        .where(stated_value != ledger_value)
        .select(
            "account_type",
            "seq",
            "bank_acc_id",
            "ts",
            "op",
            stated_value,
            ledger_value.alias("ledger_value"),
            (stated_value - ledger_value).alias("difference"),
        )
    )


def ledger_audit_sample(
    spark: SparkSession, source: str, interval: int = 1_000_000
) -> DataFrame:
    """Draw a deterministic monetary-unit sample, in which larger amounts are more likely to be selected.

    Absolute amounts are accumulated in time order. A transaction gets one hit for each multiple of
    ``interval`` that falls within its part of the cumulative sum.
    """
    abs_amount = F.abs("amount")
    cumulative = F.col("cumulative")
    columns = ["account_type", "seq", "bank_acc_id", "ts", "amount"]
    transactions = build_transactions(
        read_logs(spark, source, *INSTRUMENT_FEEDS)
    ).where(abs_amount > 0)
    return (
        Series.of(
            transactions.select(*columns), keys=[], order=["ts", "account_type", "seq"]
        )
        .scan(cumulative=running_sum(abs_amount))
        .with_columns(
            hits=truncating_div(cumulative, interval)
            - truncating_div(cumulative - abs_amount, interval)
        )
        .where(F.col("hits") > 0)
        .select(*columns, cumulative, "hits")
    )


def _classify_record(feed: Feed) -> Column:
    kind = F.when(is_create(), "create").when(~is_update(), "other_op")
    if feed.value_field:
        return kind.when(changed_value(feed).isNotNull(), "change").otherwise(
            "other_update"
        )
    max_key_length = F.greatest(
        *(F.length(f"set.{linked_feed.key_field}") for linked_feed in INSTRUMENT_FEEDS)
    )
    kind = kind.when(max_key_length > 0, "link").when(max_key_length == 0, "unlink")
    return kind.otherwise("other_update")
