"""Ingestion progress tracking for incremental jobs that read the logs.

Progress is tracked per file, so it does not matter whether one log lags another or in what order
records become visible. A rewritten file is treated as new, and its records are reprocessed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.time import END_OF_TIME
from tallyroll.sources.feeds import Feed
from tallyroll.sources.logs import Logs, read_logs, table_path
from tallyroll.sources.tables import BatchTable, TableSegment
from tallyroll.sources.workspace import materialize_with_metrics

FILE_KEY = ["feed", "path", "stamp"]
PROGRESS_SCHEMA = (
    "feed string, path string, stamp bigint, landed_from bigint, landed_through bigint"
)


class IngestProgress:
    """Tracks the log files each run ingested and the landing time range it read from each file."""

    def __init__(
        self, spark: SparkSession, folder: str, source: str, feeds: Sequence[Feed]
    ):
        self.spark, self.source = spark, source
        self.logs = read_logs(spark, source, *feeds)
        self._runs = BatchTable(spark, f"{folder}/runs", PROGRESS_SCHEMA)

    def waiting(self) -> Logs:
        """Return the records that no run has ingested yet."""
        return self._read(self._untaken(END_OF_TIME))

    def runs(
        self,
        applied_run_ids: Sequence[int],
        transform: Callable[[Logs], DataFrame],
        cutoff_ts: int = END_OF_TIME,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and input of each pending run, for the caller to apply in order.

        Runs that were started but are not in ``applied_run_ids`` are replayed first, with their
        original files. A new run then covers anything else that landed up to ``cutoff_ts``. Its ID
        is its latest landing time or the previous run ID plus one, whichever is greater.
        ``transform`` must preserve the ``landed_ts`` column.
        """

        def materialize_input(files: pa.Table) -> tuple[DataFrame, list]:
            transformed_df = transform(self._read(files))
            return materialize_with_metrics(
                transformed_df, F.max("landed_ts"), compression="zstd"
            )

        for run_id in sorted(set(self._runs.batches()) - set(applied_run_ids)):
            run_files_df = self._runs.read_pieces([TableSegment(run_id, run_id)]).join(
                self._files(), FILE_KEY, "semi"
            )
            yield run_id, materialize_input(run_files_df.toArrow())[0]

        files = self._untaken(cutoff_ts)
        input_df, (max_landed_ts,) = (
            materialize_input(files) if files.num_rows else (None, [None])
        )
        if max_landed_ts is not None:
            run_id = max(
                [
                    max_landed_ts,
                    *(previous_id + 1 for previous_id in self._runs.batches()),
                ]
            )
            self._runs.append(run_id, self.spark.createDataFrame(files).coalesce(1))
            yield run_id, input_df

    def _files(self) -> DataFrame:
        """List the current log files, reading only their paths, sizes and modification times."""
        fingerprint = F.xxhash64("length", "modificationTime").alias("stamp")
        listings = (
            self.spark.read.load(
                table_path(self.source, feed.table), "binaryFile"
            ).select(F.lit(feed.name).alias("feed"), "path", fingerprint)
            for feed in self.logs
        )
        return reduce(DataFrame.unionByName, listings)

    def _untaken(self, cutoff_ts: int) -> pa.Table:
        ingested_df = (
            self._runs.read()
            .groupBy(FILE_KEY)
            .agg(F.max("landed_through").alias("taken"))
        )
        return (
            self._files()
            .join(ingested_df, FILE_KEY, "left")
            .where(F.col("taken").isNull() | (F.col("taken") < cutoff_ts))
            .withColumn(
                "landed_from", F.coalesce(F.col("taken") + 1, F.lit(-END_OF_TIME - 1))
            )
            .select(*FILE_KEY, "landed_from", F.lit(cutoff_ts).alias("landed_through"))
            .toArrow()
        )

    def _read(self, files: pa.Table) -> Logs:
        grouped_paths = defaultdict(list)
        for file in files.to_pylist():
            grouped_paths[
                file["feed"], file["landed_from"], file["landed_through"]
            ].append(file["path"])
        logs = {feed.name: log_df.limit(0) for feed, log_df in self.logs.items()}
        for (feed, *landed_range), paths in grouped_paths.items():
            records_df = self.spark.read.schema(logs[feed].schema).parquet(*paths)
            logs[feed] = logs[feed].union(
                records_df.where(F.col("landed_ts").between(*landed_range))
            )
        return {feed: logs[feed.name] for feed in self.logs}
