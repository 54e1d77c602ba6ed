"""Helpers for reading tables as streams and writing their micro-batches to output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyroll.sources.feeds import FEEDS, Feed
from tallyroll.sources.files import (
    FILES_SCHEMA,
    LISTING_SCHEMA,
    list_feed_files,
    repartition_files,
    with_contents,
)
from tallyroll.sources.filesystem import exists, make_folder
from tallyroll.sources.logs import FILES_TABLE, Logs, log_schema, table_path
from tallyroll.sources.workspace import materialize, passing_steps

BatchHandler = Callable[[int, DataFrame], object]


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a stream processes all available data in one batch and stops.

    ``max_files`` limits the files read from each table per batch. With an ``interval`` such as
    ``"1 minute"``, the stream keeps running and triggers a batch at that interval.
    """

    max_files: int | None = None
    interval: str | None = None


CATCH_UP = Pace()


def stream_table(
    spark: SparkSession, source: str, table: str, schema: str, trigger: Pace
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they appear."""
    if not exists(spark, table_path(source, table)):
        raise FileNotFoundError(table_path(source, table))
    # Use a glob pattern so the path can be either a single file or a folder.
    return _create_stream_reader(spark, schema, trigger).parquet(
        table_path(source, f"{{{table}}}")
    )


def stream_logs(spark: SparkSession, source: str, trigger: Pace, *feeds: Feed) -> Logs:
    """Read the logs of the given feeds as streams, defaulting to all feeds."""
    return {
        feed: stream_table(
            spark, source, feed.table, log_schema(spark, source, feed), trigger
        )
        for feed in feeds or FEEDS
    }


def run_stream(
    stream_df: DataFrame,
    output: str,
    trigger: Pace,
    handler: BatchHandler,
    poll: Callable[[], None] | None = None,
) -> None:
    """Call ``handler(batch_id, batch_df)`` with the new or updated rows of each micro-batch.

    On restart, Spark replays the uncommitted batch with the same ID. Output tables skip batches
    they have already committed, which gives exactly-once semantics. A stream with a trigger
    interval also calls ``poll`` once per interval.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_steps(batch_df.sparkSession):
            handler(batch_id, batch_df)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
        .start()
    )
    try:
        if poll and trigger.interval:
            poll_seconds = _interval_to_seconds(
                stream_df.sparkSession, trigger.interval
            )
            while not query.awaitTermination(poll_seconds):
                poll()
        query.awaitTermination()
    finally:
        query.stop()


def run_file_stream(
    spark: SparkSession, source: str, output: str, trigger: Pace, handler: BatchHandler
) -> None:
    """Stream a source's raw files from its archive table if present, or else its feed folders.

    Files must be added to the folders by atomic rename. Folder listings are appended to a
    ``manifest`` table and Spark streams that table, so it does not have to track raw file names.
    """
    if exists(spark, table_path(source, FILES_TABLE)):
        files_df = stream_table(spark, source, FILES_TABLE, FILES_SCHEMA, trigger)
        run_stream(
            files_df,
            output,
            trigger,
            lambda batch_id, df: handler(batch_id, repartition_files(df)),
        )
        return

    def update_manifest() -> None:
        manifest_df = spark.read.schema(LISTING_SCHEMA).parquet(manifest_path)
        with passing_steps(spark):
            new_files_df = materialize(
                list_feed_files(spark, source).join(manifest_df, "path", "anti")
            )
            if not new_files_df.isEmpty():
                writer = new_files_df.write.option(
                    "maxRecordsPerFile", trigger.max_files or 0
                )
                writer.parquet(manifest_path, mode="append")

    def process_batch(batch_id: int, listing_df: DataFrame) -> None:
        handler(batch_id, with_contents(listing_df, source))

    manifest_path = f"{output}/manifest"
    make_folder(spark, manifest_path)
    update_manifest()
    reader = _create_stream_reader(
        spark, LISTING_SCHEMA, Pace(max_files=trigger.max_files and 1)
    )
    run_stream(
        reader.parquet(manifest_path),
        output,
        trigger,
        process_batch,
        poll=update_manifest,
    )


def _interval_to_seconds(spark: SparkSession, interval: str) -> int:
    query = "SELECT unix_seconds(timestamp_seconds(0) + CAST(? AS INTERVAL))"
    return max(1, spark.sql(query, [interval]).first()[0])


def _create_stream_reader(
    spark: SparkSession, schema: str, trigger: Pace
) -> DataStreamReader:
    rate_limit = {"maxFilesPerTrigger": trigger.max_files} if trigger.max_files else {}
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.schema(schema).options(maxFileAge="36500d", **rate_limit)
