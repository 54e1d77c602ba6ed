"""Ingestion of raw file deliveries into the feed logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.functions.numbers import or_zero
from tallyroll.functions.sieve import BloomFilter
from tallyroll.operators.joins import salted_join, skew_join
from tallyroll.operators.records import feed_name, union_all
from tallyroll.operators.segments import SegmentPlan
from tallyroll.operators.series import Series
from tallyroll.operators.steps import running_count
from tallyroll.sources.exports import export
from tallyroll.sources.feeds import (
    FEEDS,
    MERGED_MONEY_TYPE,
    RATE_FIELD,
    Feed,
    field_type,
)
from tallyroll.sources.files import (
    ENVELOPE_FIELDS,
    get_feed_records,
    validate_files,
    read_files,
    get_invalid_files,
)
from tallyroll.sources.logs import Logs, read_logs, write_logs
from tallyroll.sources.workspace import materialize, resolve_output_folder, tidy


@tidy
def logs_from_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Bootstrap the three feed logs from raw files for use by downstream jobs.

    Records are deduplicated and numbered from 1 in path order. Monetary values are stored as
    decimals. Returns the envelope of each stored record.
    """
    output = resolve_output_folder(spark, source, output)
    empty_logs = {
        feed: spark.read.schema(feed.log_schema(MERGED_MONEY_TYPE)).parquet()
        for feed in FEEDS
    }
    merge_files(read_files(spark, source), empty_logs, output)
    return union_all(
        log.select(feed_name(feed), "seq", *ENVELOPE_FIELDS, "landed_ts")
        for feed, log in read_logs(spark, output).items()
    )


@tidy
def merge_feed_delivery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge raw files into a copy of the logs, skipping duplicate records.

    Each valid file is classified as ``known`` (already in the log), ``copy`` (a duplicate of a file
    earlier in path order) or ``insert``. Inserts continue the log's sequence numbers in path order.
    Monetary values are stored as decimals. Files are read from ``delivery`` (default: ``source``).
    """
    delivery = delivery or source
    output = resolve_output_folder(
        spark, delivery, resolve_output_folder(spark, source, output)
    )
    return merge_files(read_files(spark, delivery), read_logs(spark, source), output)


def merge_files(raw_files: DataFrame, logs: Logs, output: str) -> DataFrame:
    """Write the merged logs, ``quarantine`` and ``actions``, and return each valid file's action."""
    files = validate_files(raw_files)
    export(get_invalid_files(files), f"{output}/quarantine")

    actions = export(_classify_records(files, logs), f"{output}/actions")
    inserts = actions.where(F.col("action") == "insert").select("feed", "path")
    ordered_inserts = Series.over(inserts, SegmentPlan.measure(inserts, [], ["path"]))
    seq_offsets = materialize(
        ordered_inserts.scan(["feed"], place=running_count()).frame()
    )

    def build_merged_log(feed: Feed) -> DataFrame:
        last_seq = or_zero(logs[feed].agg(F.max("seq")).scalar())
        new_records = get_feed_records(files, feed).join(seq_offsets, "path")
        numbered_records = new_records.withColumn("seq", last_seq + F.col("place"))
        return _cast_to_merged_schema(logs[feed], feed).union(
            _cast_to_merged_schema(numbered_records, feed)
        )

    write_logs(raw_files.sparkSession, build_merged_log, output)
    return actions


def _classify_records(files: DataFrame, logs: Logs) -> DataFrame:
    """Assign merge actions by content hash, comparing only log rows that match an incoming (ts, id)."""
    record_dfs = []
    for feed, log in logs.items():
        incoming = get_feed_records(files, feed)
        incoming_keys = incoming.select("ts", "id")
        candidates = materialize(
            BloomFilter(incoming_keys, incoming_keys.columns).candidates(log)
        )
        existing = salted_join(
            candidates, incoming_keys.distinct(), incoming_keys.columns, "semi"
        )
        record_cols = [feed_name(feed), "id", "ts", _hash_record(feed)]
        record_dfs += [
            incoming.select("path", *record_cols),
            existing.select(*record_cols).distinct(),
        ]
    records = materialize(union_all(record_dfs))
    # Log records have a null path. Coalescing it to "" sorts them before every incoming file.
    first_paths = records.groupBy("digest").agg(
        F.min(F.coalesce("path", F.lit(""))).alias("first")
    )
    action = (
        F.when(F.col("first") == "", "known")
        .when(F.col("first") < F.col("path"), "copy")
        .otherwise("insert")
    )
    return skew_join(
        records.where(F.col("path").isNotNull()), first_paths, ["digest"]
    ).select("path", "feed", "id", "ts", action.alias("action"))


def _hash_record(feed: Feed) -> Column:
    """Return a record's SHA-256 hash, flattening it so a null struct equals a struct of nulls."""

    def normalize_field(payload: str, field: str) -> Column:
        value = F.col(f"{payload}.{field}").cast(field_type(field, MERGED_MONEY_TYPE))
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0 if field == RATE_FIELD else value).alias(
            f"{payload}.{field}"
        )

    fields = (
        normalize_field(payload, f)
        for payload, names in feed.payloads.items()
        for f in names
    )
    record_json = F.to_json(F.struct(feed_name(feed), *ENVELOPE_FIELDS, *fields))
    return F.unhex(F.sha2(record_json, 256)).alias("digest")


def _cast_to_merged_schema(df: DataFrame, feed: Feed) -> DataFrame:
    schema = StructType.fromDDL(feed.log_schema(MERGED_MONEY_TYPE))
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
