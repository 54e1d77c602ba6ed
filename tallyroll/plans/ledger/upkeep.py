"""Incremental merges and backfills that apply late-arriving records to a stored ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import (
    END_OF_TIME,
    midnight_ms,
    month_bounds_ms,
    format_month,
    utc_month,
)
from tallyroll.operators.arrivals import filter_landed_through
from tallyroll.operators.incremental import LedgerStore, ledger_facts
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import filter_logs
from tallyroll.operators.transactions import (
    LEDGER_KEY,
    get_changes,
    build_instrument_series,
    get_latest_changes,
    build_ledger_rows,
    transaction_time,
    with_amounts,
)
from tallyroll.sources.exports import export, replace_partitions
from tallyroll.sources.feeds import FEEDS
from tallyroll.sources.filesystem import exists, glob, write_file
from tallyroll.sources.logs import Logs, money_type, read_logs
from tallyroll.sources.progress import IngestProgress
from tallyroll.sources.workspace import (
    materialize_with_metrics,
    resolve_output_folder,
    tidy,
)

# Marker file written once the initial full load of a partitioned ledger completes.
STORED_MARKER = "_STORED"


def merge_landed(
    spark: SparkSession, source: str, folder: str, *cutoffs: int
) -> LedgerStore:
    """Merge unprocessed records into the stored ledger in ``folder``.

    If landing-time ``cutoffs`` are given, one run is made up to each and later records stay pending.
    An interrupted run is completed first, using the same input files.
    """
    progress = IngestProgress(spark, folder, source, FEEDS)
    ledger = LedgerStore(spark, folder, money_type(progress.logs))
    for cutoff in cutoffs or [END_OF_TIME]:
        for run, facts in progress.runs(ledger.table.batches(), ledger_facts, cutoff):
            ledger.apply(run, facts)
    return ledger


@tidy
def ledger_incremental_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str = "2024-10-01",
) -> DataFrame:
    """Incrementally update a stored ledger and report what has changed since a given date.

    Any pending records that landed before ``since`` are merged first. Each final row includes its
    amount as of that date and an action: insert, update or keep.
    """
    output = resolve_output_folder(spark, source, output)
    ledger = merge_landed(spark, source, output, midnight_ms(since) - 1, END_OF_TIME)

    old_amount = F.col("old_amount")
    action = (
        F.when(old_amount.isNull(), "insert")
        .when(old_amount != F.col("amount"), "update")
        .otherwise("keep")
    )
    return (
        ledger.table.compare(midnight_ms(since), "amount")
        .select(*LEDGER_KEY, "bank_acc_id", transaction_time(), "amount", old_amount)
        .withColumn("action", action)
    )


def build_ledger_for_month(logs: Logs, month: str) -> DataFrame:
    """Build the ledger rows for one ``yyyy-MM`` month.

    Earlier history is not re-sorted; it is only used to get each instrument's opening value.
    """
    start, end = month_bounds_ms(month)
    ts = F.col("ts")
    month_logs = filter_logs(logs, (ts >= start) & (ts < end))
    opening_values = get_latest_changes(get_changes(filter_logs(logs, ts < start)))
    series = build_instrument_series(
        month_logs, get_changes(month_logs).unionByName(opening_values)
    )
    return with_amounts(series).where(ts >= start).join(owners(logs))


@tidy
def ledger_month_backfill(
    spark: SparkSession, source: str, output: str | None = None, month: str = "2024-06"
) -> DataFrame:
    """Backfill one month partition of the ledger table in ``output``, leaving the others unchanged.

    If the table does not exist yet, an initial load writes it as of the end of that month. That load
    never overwrites existing partitions, and the rebuilt partition is swapped in once complete.
    """
    output = resolve_output_folder(spark, source, output)
    logs = read_logs(spark, source)
    if not exists(spark, f"{output}/{STORED_MARKER}"):
        snapshot = _with_month_partition(
            build_ledger_rows(
                filter_landed_through(logs, through=month_bounds_ms(month)[1] - 1)
            )
        )
        existing_months = [
            folder.rpartition("=")[2] for folder in glob(spark, output, "month=*")
        ]
        partition_exists = F.coalesce(
            F.col("month").isin(existing_months), F.lit(False)
        )
        replace_partitions(snapshot.where(~partition_exists), output, by=["month"])
        write_file(spark, f"{output}/{STORED_MARKER}")

    rebuilt, (n_rows,) = materialize_with_metrics(
        _with_month_partition(build_ledger_for_month(logs, month)), F.count("*")
    )
    if n_rows:
        replace_partitions(rebuilt, output, by=["month"])
    else:
        export(rebuilt.drop("month"), f"{output}/month={month}")
    return spark.read.schema(rebuilt.schema).parquet(output).select(rebuilt.columns)


def _with_month_partition(df: DataFrame) -> DataFrame:
    month = format_month(utc_month("ts")).alias("month")
    return df.select(*LEDGER_KEY, "bank_acc_id", month, transaction_time(), "amount")
