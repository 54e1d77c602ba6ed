"""Log retention: compact superseded records and erase deleted customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import midnight_ms
from tallyroll.operators.joins import salted_join, skew_join
from tallyroll.operators.ownership import owners
from tallyroll.operators.records import (
    INSTRUMENT_ID_COLUMNS,
    assigned_value,
    feed_name,
    is_feed_type,
    last_non_null,
    union_all,
    filter_writes,
)
from tallyroll.sources.exports import export
from tallyroll.sources.feeds import ACCOUNTS, INSTRUMENT_FEEDS, Feed
from tallyroll.sources.logs import Logs, read_logs, write_logs
from tallyroll.sources.workspace import materialize, resolve_output_folder, tidy


def compact(log: DataFrame, feed: Feed, cutoff_ms: int) -> DataFrame:
    """Deduplicate a log and, before the cutoff, keep only the latest write per id and field."""
    is_before_cutoff = F.col("ts") < cutoff_ms
    record = F.struct(*log.columns)
    latest_writes = (
        last_non_null(F.when(assigned_value(feed, f).isNotNull(), record))
        for f in feed.fields
    )
    compacted = (
        filter_writes(log)
        .where(is_before_cutoff)
        .groupBy("id")
        .agg(F.array(*latest_writes).alias("suppliers"))
        .select(F.inline(F.array_distinct(F.array_compact("suppliers"))))
    )
    return log.where(~is_before_cutoff).distinct().unionByName(compacted)


@tidy
def log_compaction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Write compacted copies of the logs, dropping old records that no longer affect any state.

    Every id's state is unchanged from the cutoff onwards. Returns the retained records.
    """
    output, cutoff_ms = resolve_output_folder(spark, source, output), midnight_ms(
        cutoff
    )
    logs = read_logs(spark, source)
    write_logs(spark, lambda feed: compact(logs[feed], feed, cutoff_ms), output)
    reason = (
        F.when(F.col("ts") < cutoff_ms, "state").otherwise("recent").alias("reason")
    )
    return union_all(
        log.select(feed_name(feed), "seq", "id", "op", "ts", reason)
        for feed, log in read_logs(spark, output).items()
    )


def find_ids_to_erase(logs: Logs) -> dict[Feed, DataFrame]:
    """Return the ids to erase from each feed.

    These are the accounts whose latest record is a delete, and the instruments owned only by them.
    """
    deleted_accounts = materialize(
        logs[ACCOUNTS]
        .groupBy(F.col("id").alias("accountId"))
        .agg((last_non_null("op") == "d").alias("deleted"))
        .where("deleted")
    )
    orphaned_instruments = materialize(
        skew_join(owners(logs), deleted_accounts, ["accountId"], "left")
        .groupBy(*INSTRUMENT_ID_COLUMNS)
        .agg(F.every(F.col("deleted").isNotNull()).alias("abandoned"))
        .where("abandoned")
    )
    return {ACCOUNTS: deleted_accounts.select(F.col("accountId").alias("id"))} | {
        feed: orphaned_instruments.where(is_feed_type(feed)).select(
            F.col("bank_acc_id").alias("id")
        )
        for feed in INSTRUMENT_FEEDS
    }


@tidy
def erase_deleted_accounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write copies of the logs without deleted customers, and report removed ids in ``erased``."""
    output = resolve_output_folder(spark, source, output)
    logs = read_logs(spark, source)
    ids_to_erase = find_ids_to_erase(logs)

    def drop_erased_records(feed: Feed) -> DataFrame:
        return salted_join(logs[feed], ids_to_erase[feed], ["id"], "anti").select(
            logs[feed].columns
        )

    write_logs(spark, drop_erased_records, output)
    report = union_all(
        log.groupBy(feed_name(feed), "id")
        .agg(F.count("*").alias("n_rows"), F.max("ts").alias("last_ts"))
        .join(ids_to_erase[feed], "id", "semi")
        for feed, log in logs.items()
    )
    return export(report.select("feed", "id", "n_rows", "last_ts"), f"{output}/erased")
