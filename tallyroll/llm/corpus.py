"""Shared Spark helpers for reading corpus tables, matching words and filtering documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.sources.filesystem import resolve_hadoop_path
from tallyroll.sources.logs import table_path
from tallyroll.sources.workspace import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Narrow numeric tables are broadcast up to this row count; larger ones use a shuffle join.
BROADCAST_ROWS = 500_000

SMALL_INPUT_BYTES = 64 * 2**20


def read_table(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from a source folder."""
    return spark.read.parquet(table_path(source, table))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and extra columns; repartition small inputs."""
    columns = [F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols]
    return spread(docs.select(*columns), "doc_id")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores if the input is a few small files; otherwise return it as is."""
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if not 0 < len(files) <= parallelism // 2:
        return df
    hadoop_paths = (
        resolve_hadoop_path(spark, spark._jvm.java.net.URI(file)) for file in files
    )
    total_bytes = sum(
        filesystem.getFileStatus(path).getLen() for filesystem, path in hadoop_paths
    )
    return df.repartition(parallelism, key) if total_bytes <= SMALL_INPUT_BYTES else df


def text_hash() -> Column:
    """Hash the text to distinguish rows with a null or duplicate ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table for joining and apply :func:`broadcast_if_small`."""
    return broadcast_if_small(materialize(df))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rejected documents by anti join on ``doc_id`` and ``text_hash``, keeping all columns."""
    rejected_keys = materialize_lookup_table(
        rejected.select("doc_id", "text_hash").distinct()
    ).alias("listed")
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id")) & (
        F.xxhash64(text_or_empty()) == F.col("listed.text_hash")
    )
    return docs.alias("docs").join(rejected_keys, join_condition, "anti")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    The check for duplicates shuffles only the ids.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs_with_id
    sort_key = F.struct(F.col("text"), F.to_json(F.struct("*")))
    return (
        docs_with_id.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )
