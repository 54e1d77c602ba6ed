"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
whatever their names. The first stage drops null and empty texts, long texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyroll.llm.corpus import read_table
from tallyroll.llm.decontamination import decontaminate
from tallyroll.llm.jaccard import drop_near_duplicates
from tallyroll.llm.mixing import mix
from tallyroll.llm.quality_rules import filter_quality
from tallyroll.llm.queries import SOURCE_WEIGHTS, export_tokens
from tallyroll.sources.workspace import materialize, passing_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Duplicate rows get the same result."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per group. Rows with no id or words are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an item from the source folder's benchmark. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving their ids."""
    return mix(docs, SOURCE_WEIGHTS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids, duplicates included; return its location, length and checksum."""
    return export_tokens(docs, output)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on a source folder's documents, materializing each stage as Parquet.

    Token files are written to ``output``, which defaults to a new subfolder of the shared folder.
    Intermediate tables are deleted at the end.
    """
    docs = read_table(spark, sf_dir)
    with passing_steps(spark):
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_tokens(spark, docs, sf_dir, output)
