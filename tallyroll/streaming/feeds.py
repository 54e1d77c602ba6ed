"""Streaming jobs that ingest raw feed files and count feed records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import floor_to
from tallyroll.functions.time import HOUR_MS, utc_day
from tallyroll.operators.arrivals import is_late_arrival
from tallyroll.operators.incremental import DeduplicationStore
from tallyroll.operators.records import feed_name, is_create, is_update, union_all
from tallyroll.session import run_concurrently
from tallyroll.sources.feeds import FEEDS, FILE_MONEY_TYPE
from tallyroll.sources.files import (
    QUARANTINE_SCHEMA,
    get_feed_records,
    validate_files,
    get_invalid_files,
)
from tallyroll.sources.tables import BatchTable
from tallyroll.sources.workspace import resolve_output_folder
from tallyroll.streaming.runner import (
    CATCH_UP,
    Pace,
    run_file_stream,
    run_stream,
    stream_logs,
)


def stream_feed_landing(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Ingest each incoming file exactly once, into its feed's table or the quarantine table.

    Return counts of the stored files by folder and landing day.
    """
    output = resolve_output_folder(spark, source, output)
    quarantine_table = BatchTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    feed_tables = {
        feed: BatchTable(
            spark,
            f"{output}/{feed.name}",
            f"{feed.record_schema(FILE_MONEY_TYPE)}, path string, landed_ts bigint",
        )
        for feed in FEEDS
    }

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        validated_df = validate_files(batch_df)
        writes = [
            (table, get_feed_records(validated_df, feed))
            for feed, table in feed_tables.items()
        ]
        writes.append((quarantine_table, get_invalid_files(validated_df)))
        run_concurrently(
            spark, *(partial(table.append, batch_id, df) for table, df in writes)
        )

    run_file_stream(spark, source, output, pace, process_batch)
    return (
        union_all(table.read() for table in (*feed_tables.values(), quarantine_table))
        .groupBy(
            F.substring_index("path", "/", 1).alias("folder"),
            utc_day("landed_ts").alias("day"),
        )
        .agg(
            F.count("id").alias("n_landed"),
            F.count("reason").alias("n_rejected"),
            F.count_distinct("id").alias("n_ids"),
            F.max("ts").alias("max_ts"),
        )
    )


def stream_hourly_activity(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Count each feed's records per hour of event time.

    Duplicates are dropped no matter how long after the original they arrive. Records over a day
    late are counted separately and written to ``late_records``.
    """
    output = resolve_output_folder(spark, source, output)
    is_late = is_late_arrival()
    count_conditions = {
        "n_creates": ~is_late & is_create(),
        "n_updates": ~is_late & is_update(),
        "n_other": ~is_late & ~is_create() & ~is_update(),
        "n_late": is_late,
    }
    envelope_schema = (
        "feed string, seq bigint, id string, op string, ts bigint, landed_ts bigint"
    )
    dedup_store = DeduplicationStore(
        spark, output, envelope_schema, key=["seq", "feed"]
    )
    late_records_table = BatchTable(spark, f"{output}/late_records", envelope_schema)
    counts_table = BatchTable(
        spark,
        f"{output}/hourly_counts",
        ", ".join(
            [
                "feed string, hour_start bigint",
                *(f"{name} bigint" for name in count_conditions),
            ]
        ),
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        deduplicated_df = dedup_store.receive(batch_id, batch_df.distinct())
        late_records_table.append(batch_id, deduplicated_df.where(is_late))
        hourly_groups = deduplicated_df.groupBy(
            "feed", floor_to("ts", HOUR_MS).alias("hour_start")
        )
        count_exprs = (
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
        counts_table.append(batch_id, hourly_groups.agg(*count_exprs))

    stream_df = union_all(
        log_df.select(feed_name(feed), "seq", "id", "op", "ts", "landed_ts")
        for feed, log_df in stream_logs(spark, source, pace).items()
    )
    run_stream(stream_df, output, pace, process_batch)
    sum_exprs = (F.sum(name).alias(name) for name in count_conditions)
    return counts_table.read().groupBy("feed", "hour_start").agg(*sum_exprs)
