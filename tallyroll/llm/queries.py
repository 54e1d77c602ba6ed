"""Jobs that run the operators on a source directory with production settings and compact reports."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.classifier import co_train_scores
from tallyroll.llm.corpus import read_table, get_tokenizer_path
from tallyroll.llm.decontamination import flag_contamination
from tallyroll.llm.jaccard import find_near_duplicate_groups
from tallyroll.llm.line_dedup import dedup_lines
from tallyroll.llm.mixing import plan_mix
from tallyroll.llm.quality_rules import evaluate_quality
from tallyroll.llm.secret_scan import BASE_KINDS, scan_secrets
from tallyroll.llm.token_counts import count_tokens
from tallyroll.llm.token_files import read_token_files, write_token_files
from tallyroll.llm.warc import read_warc, resolve_pages, write_warc
from tallyroll.sources.workspace import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(read_table(spark, source), get_tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, source))


def jaccard_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, source))


def warc_archive(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and report on each page."""
    output_dir = output or new_scratch_path(spark, "archive")
    write_warc(read_table(spark, source, "pages"), output_dir)
    return resolve_pages(read_warc(spark, output_dir))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag benchmark contamination and count the benchmark items in each document."""
    return flag_contamination(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities, and flag whether to keep it."""
    docs = read_table(spark, source)
    labels = read_table(spark, source, "labels")
    scores = co_train_scores(docs, labels, targets=("quality", "toxic"))
    return scores.withColumn(
        "kept", F.expr("quality_score >= 0.5 AND toxic_score <= 0.5")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    return plan_mix(read_table(spark, source), SOURCE_WEIGHTS).drop("text_hash")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, source)).drop("text_hash")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the base kinds, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scan_secrets(read_table(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_shards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write token ids to files, then read them back and report on each document."""
    return export_tokens(read_table(spark, source), output)


def export_tokens(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files, then read back each document's location, length and checksum."""
    spark = docs.sparkSession
    output_dir = output or new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, get_tokenizer_path(TOKENIZER), END_ID)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def load_job_sql(name: str) -> str:
    """Load the DuckDB reference SQL for a job, or its exact part, from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
