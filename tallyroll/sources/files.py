"""Read and validate raw feed files: one JSON record per file, in one directory per feed.

Files are represented as rows of (path, content, landed_ts), whether they are read from feed
directories or from an archive table.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.documents import (
    WHITE_SPACE,
    has_json_field,
    is_json_number,
    is_json_string,
    json_type,
    last_name_wins,
    get_json_field,
    with_parsed_object,
)
from tallyroll.session import get_partition_count
from tallyroll.sources.feeds import (
    FEEDS,
    FILE_MONEY_TYPE,
    PAYLOAD_COLUMNS,
    Feed,
    field_type,
    payload_type,
)
from tallyroll.sources.filesystem import (
    exists,
    list_files,
    qualify_path,
    resolve_arrow_path,
)
from tallyroll.sources.logs import FILES_TABLE, table_path
from tallyroll.sources.workspace import materialize

LISTING_SCHEMA = "path string, landed_ts bigint"
FILES_SCHEMA = "path string, content string, landed_ts bigint"
QUARANTINE_SCHEMA = "path string, reason string, content string, landed_ts bigint"

ENVELOPE_FIELDS = {"id": "string", "op": "string", "ts": "bigint"}

FILES_PER_TASK = 20_000
FILES_PER_BATCH = 1_000
# Small-file reads are dominated by I/O latency.
MAX_CONCURRENT_READS = 8


def read_files(
    spark: SparkSession, source: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read raw files from the source's archive table if it exists, else from its feed directories.

    Files whose ``path`` is in ``skip`` are excluded; in feed directories they are never opened.
    """

    def exclude_skipped(files_df: DataFrame) -> DataFrame:
        return files_df if skip is None else files_df.join(skip, "path", "anti")

    archive_path = table_path(source, FILES_TABLE)
    if exists(spark, archive_path):
        return exclude_skipped(
            repartition_files(spark.read.schema(FILES_SCHEMA).parquet(archive_path))
        )
    return with_contents(
        materialize(exclude_skipped(list_feed_files(spark, source))), source
    )


def repartition_files(df: DataFrame) -> DataFrame:
    """Repartition a scan of few row groups across all cores: parsing far outweighs the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, "path")
        if df.rdd.getNumPartitions() <= num_cores
        else df
    )


def list_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``*.json`` files directly inside each feed directory under ``root``, on executors.

    Unlike Spark's own listing, this includes empty files and names that start with ``_`` or ``.``.
    A missing feed directory is treated as an empty feed.
    """
    if not exists(spark, root):
        raise FileNotFoundError(root)
    root = qualify_path(spark, root)
    feed_dirs = [feed.name for feed in FEEDS if exists(spark, f"{root}/{feed.name}")]

    def list_feed_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            {"path": f"{feed_dirs[index]}/{name}", "landed_ts": mtime_ms}
            for batch in batches
            for index in batch["id"].to_pylist()
            for name, mtime_ms in list_files(f"{root}/{feed_dirs[index]}")
            if name.endswith(".json")
        )
        return map(
            pa.RecordBatch.from_pylist, map(list, batched(files, FILES_PER_BATCH))
        )

    return spark.range(0, len(feed_dirs), 1, len(FEEDS)).mapInArrow(
        list_feed_dirs, LISTING_SCHEMA
    )


def with_contents(listing_df: DataFrame, root: str) -> DataFrame:
    """Add ``content`` to a materialized listing: null if a file is missing or access is denied."""
    spark = listing_df.sparkSession
    root = qualify_path(spark, root)

    def fetch_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_path(root)

        def read_content(path: str) -> bytes | None:
            try:
                with filesystem.open_input_file(f"{root_path}/{path}") as file:
                    return file.read()
            except (FileNotFoundError, PermissionError):
                return None

        with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, FILES_PER_BATCH):
                    chunk = batch.slice(offset, FILES_PER_BATCH)
                    contents = list(pool.map(read_content, chunk["path"].to_pylist()))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    return (
        listing_df.repartition(
            get_partition_count(spark, listing_df.count() // FILES_PER_TASK), "path"
        )
        .mapInArrow(fetch_contents, f"{LISTING_SCHEMA}, content binary")
        .select("path", F.col("content").cast("string"), "landed_ts")
    )


def feed_from_path(path: Column) -> Column:
    """Return the feed name from a path, or null if the path does not match ``<feed>/*.json``."""
    feed_pattern = "|".join(feed.name for feed in FEEDS)
    return F.when(
        path.rlike(rf"\A({feed_pattern})/[^/]*\.json\z"),
        F.substring_index(path, "/", 1),
    )


def with_documents(files_df: DataFrame) -> DataFrame:
    """Add each file's ``feed`` and its content as a parsed ``document``, each null if invalid."""
    files_df = files_df.withColumn("feed", feed_from_path(F.col("path")))
    return with_parsed_object(files_df, F.col("content"), "document")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate every file against its feed's declared schema and materialize the results.

    A valid file has a null ``reason`` and its record in id, op, ts, data and set. The payloads
    contain the fields of all feeds, but only those of the file's feed are populated. An invalid
    file keeps its ``content``, and ``reason`` names the first check that failed.
    """
    with last_name_wins(files_df.sparkSession):
        return materialize(_with_validation_results(files_df))


def _with_validation_results(files_df: DataFrame) -> DataFrame:
    document = F.col("document")
    content = F.col("content")
    reason = (
        F.when(F.col("feed").isNull(), "stray_path")
        .when(content.isNull() | content.rlike(rf"\A{WHITE_SPACE}*+\z"), "empty")
        .when(document.isNull() | ~F.is_valid_utf8(content), "not_json")
        .when(_lacks_envelope(document), "missing_envelope")
        .when(_has_wrong_type(document), "wrong_type")
    )
    typed_payloads = {
        payload: get_json_field(
            document, payload, payload_type(_feeds_by_field(payload), FILE_MONEY_TYPE)
        )
        for payload in PAYLOAD_COLUMNS
    }
    return (
        with_documents(files_df)
        .withColumns(typed_payloads)
        .withColumn("reason", reason)
        .select(
            "path",
            "landed_ts",
            "feed",
            "reason",
            F.when(F.col("reason").isNotNull(), content).alias("content"),
            *(
                get_json_field(document, name, sql_type).alias(name)
                for name, sql_type in ENVELOPE_FIELDS.items()
            ),
            *map(_project_feed_fields, PAYLOAD_COLUMNS),
        )
    )


def get_valid_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return validated_df.where(F.col("reason").isNull()).drop("reason", "content")


def get_invalid_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, in the quarantine schema."""
    return validated_df.where(F.col("reason").isNotNull()).select(
        "path", "reason", "content", "landed_ts"
    )


def get_feed_records(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid records in that feed's schema, with their path and landed_ts."""
    payloads = [
        F.when(
            F.col(payload).isNotNull(),
            F.struct(*(f"{payload}.{field}" for field in fields)),
        ).alias(payload)
        for payload, fields in feed.payloads.items()
    ]
    feed_df = get_valid_files(validated_df).where(F.col("feed") == feed.name)
    return feed_df.select(*ENVELOPE_FIELDS, *payloads, "path", "landed_ts")


def _feeds_by_field(payload: str) -> dict[str, list[str]]:
    """Map each field of a payload to the names of the feeds that declare it."""
    fields = sorted({field for feed in FEEDS for field in feed.payloads[payload]})
    return {
        f: [feed.name for feed in FEEDS if f in feed.payloads[payload]] for f in fields
    }


def _project_feed_fields(payload: str) -> Column:
    fields = (
        F.when(F.col("feed").isin(feeds), F.col(payload)[field]).alias(field)
        for field, feeds in _feeds_by_field(payload).items()
    )
    return F.when(F.col(payload).isNotNull(), F.struct(*fields)).alias(payload)


def _lacks_envelope(document: Column) -> Column:
    return reduce(or_, (~has_json_field(document, name) for name in ENVELOPE_FIELDS))


def _has_wrong_type(document: Column) -> Column:
    """Check whether any declared field has the wrong JSON type or overflows its column type."""
    type_errors = [~is_json_string(document, "id"), ~is_json_string(document, "op")]
    type_errors.append(json_type(get_json_field(document, "ts")) != "integer")
    for payload in PAYLOAD_COLUMNS:
        field_errors = []
        for field, feeds in _feeds_by_field(payload).items():
            path = f"{payload}.{field}"
            if field_type(field, FILE_MONEY_TYPE) == "string":
                is_valid = is_json_string(document, path)
            else:
                is_valid = is_json_number(document, path) & F.col(path).isNotNull()
            field_errors.append(
                F.col("feed").isin(feeds) & has_json_field(document, path) & ~is_valid
            )
        has_field_error = F.when(F.col(payload).isNotNull(), reduce(or_, field_errors))
        type_errors.append(has_field_error.otherwise(has_json_field(document, payload)))
    return reduce(or_, type_errors)
