"""Read and write landed logs: one Parquet table per feed in a source directory."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyroll.session import run_concurrently
from tallyroll.sources.feeds import FEEDS, INTEGER_MONEY_TYPE, Feed

Logs = dict[Feed, DataFrame]

# A source directory may also contain an archive table with one row per raw file.
FILES_TABLE = "feed_files"


def table_path(directory: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{directory}/{table}.parquet"


def log_schema(spark: SparkSession, source: str, feed: Feed) -> str:
    """Return a log's declared schema, inferring the money type from its files (default bigint)."""
    if not feed.value_field:
        return feed.log_schema(INTEGER_MONEY_TYPE)
    try:
        log_df = spark.read.parquet(table_path(source, feed.table))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return feed.log_schema(INTEGER_MONEY_TYPE)
    ((_, dtype),) = log_df.select(f"set.{feed.value_field}").dtypes
    return feed.log_schema(
        dtype if dtype.startswith(("decimal", "double")) else INTEGER_MONEY_TYPE
    )


def money_type(logs: Logs) -> str:
    """Return a SQL type wide enough for any instrument value in the logs, or any delta of two."""
    value_dfs = [
        df.select(f"set.{f.value_field}") for f, df in logs.items() if f.value_field
    ]
    union_df = reduce(DataFrame.union, value_dfs).toDF("value")
    return union_df.selectExpr("value - value").dtypes[0][1]


def read_log(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Read a feed's log with an explicit schema, so an empty directory yields an empty log."""
    schema = log_schema(spark, source, feed)
    return spark.read.schema(schema).parquet(table_path(source, feed.table))


def read_logs(spark: SparkSession, source: str, *feeds: Feed) -> Logs:
    """Read the logs of the given feeds, or of all feeds by default."""
    return {feed: read_log(spark, source, feed) for feed in feeds or FEEDS}


def write_logs(
    spark: SparkSession, build_log: Callable[[Feed], DataFrame], output: str
) -> None:
    """Build and write each feed's log, in the layout that :func:`read_logs` expects."""

    def write_log(feed: Feed) -> None:
        build_log(feed).write.parquet(
            table_path(output, feed.table), "overwrite", compression="zstd"
        )

    run_concurrently(spark, *(partial(write_log, feed) for feed in FEEDS))
