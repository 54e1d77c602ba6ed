"""Quality rules with adaptive limits per language and source. No Python runs on executors.

Every metric is sketched per language and source in logarithmic buckets (as in Masson, Rim and Lee,
"DDSketch", 2019). Sketches merge by adding counts, so they are independent of partitioning and can
be combined across sources or batches.

Each limit is a multiple of the interquartile range (IQR) beyond a quartile. A quantile cutoff would
instead discard a fixed fraction of even the cleanest source.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.llm.corpus import (
    WORD_PATTERN,
    materialize_lookup_table,
    text_hash,
    texts,
    exclude_documents,
)
from tallyroll.sources.workspace import materialize, passing_steps

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOL_PATTERN = r"[#*$%&|<>]"
ALL_CAPS_PATTERN = r"\p{Lu}{2,}"

# Sketches have at most 1% relative error and treat values below MIN_SKETCH_VALUE as zero.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-4

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A limit on the ratio of two counts.

    ``least_spread`` is a floor on the interquartile range, for metrics where nearly all documents
    have the same value (for example, no symbols).
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio of ``count`` to ``per`` for a document."""
        return F.col(self.count) / F.greatest(F.col(self.per), F.lit(1))

    @property
    def ends(self) -> tuple[str, str]:
        """The column names of the ratio's inclusive lower and upper bounds."""
        return f"{self.name}_low", f"{self.name}_high"


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.025),
    Rule("shouting", "n_shouted", "n_words", 0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def evaluate_quality(
    docs: DataFrame, iqr_factor: float = 4.0, min_group_size: int = 50
) -> DataFrame:
    """Evaluate the quality rules for each row (doc_id, text, lang, source).

    A document fails the base rules if it has under 50 words or over half of them are repeated.
    The rest are sketched and marked ``kept`` unless a metric is more than ``iqr_factor`` IQRs
    beyond the quartiles for its language and source. A source with fewer than ``min_group_size``
    such documents in a language falls back to that language's limits, and a language below the
    same threshold falls back to the corpus-wide limits.

    Returns doc_id, ``COUNT_COLUMNS``, base_failed, kept, broken_rules and text_hash. Null or empty
    texts have no words and fail. Texts are never truncated. A null language or source forms its
    own group. Limits are inclusive. Null ids are preserved, duplicate rows are counted separately,
    and other columns are ignored. Empty input gives empty output.
    """
    with passing_steps(docs.sparkSession) as materialize_result:
        metrics = materialize(measure(docs))
        sketches = materialize(
            build_quantile_sketch(metrics.where(~F.col("base_failed")))
        )
        limits = materialize_lookup_table(
            compute_adaptive_limits(sketches, iqr_factor, min_group_size)
        )
        violations = [
            F.when(~rule.value.between(*map(F.col, rule.ends)), rule.name)
            for rule in RULES
        ]
        return materialize_result(
            metrics.join(limits, ["language", "origin"], "left")
            .withColumn("broken_rules", F.array_compact(F.array(*violations)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .select(
                "doc_id",
                *COUNT_COLUMNS,
                "base_failed",
                "kept",
                "broken_rules",
                "text_hash",
            )
        )


def filter_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, preserving all columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, **options).where(~F.col("kept"))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Compute each document's counts and its language and source hashes, without a shuffle."""
    words, lines = F.col("words"), F.col("lines")
    tokenized = texts(docs, "lang", "source").withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_shouted": F.regexp_count("text", F.lit(ALL_CAPS_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        tokenized.withColumn("windows", _sorted_windows(words))
        .select(
            "doc_id",
            text_hash(),
            F.xxhash64("lang", F.col("lang").isNull()).alias("language"),
            F.xxhash64("source", F.col("source").isNull()).alias("origin"),
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def build_quantile_sketch(metrics: DataFrame) -> DataFrame:
    """Build sketch rows (language, origin, rule, bucket, n). Sketches can be merged by union."""
    values = F.create_map(
        *(expr for rule in RULES for expr in (F.lit(rule.name), rule.value))
    )
    scaled = F.greatest(F.col("value") / MIN_SKETCH_VALUE, F.lit(1.0))
    bucket = F.ceil(F.log(scaled) / math.log(BUCKET_GROWTH)).alias("bucket")
    return (
        metrics.select("language", "origin", F.explode(values).alias("rule", "value"))
        .groupBy("language", "origin", "rule", bucket)
        .agg(F.count("*").alias("n"))
    )


def compute_adaptive_limits(
    sketches: DataFrame, iqr_factor: float, min_group_size: int
) -> DataFrame:
    """Return one row per language and origin, with ``RULE_low`` and ``RULE_high`` for each rule."""
    bounds = materialize(_compute_iqr_bounds(estimate_quartiles(sketches), iqr_factor))
    eligible_limits = F.when(F.col("documents") >= min_group_size, F.col("limits"))
    source_limits = bounds.where("origin IS NOT NULL").select(
        "language", "origin", eligible_limits.alias("own")
    )
    language_limits = bounds.where("origin IS NULL").select(
        "language", eligible_limits.alias("pooled")
    )
    global_limits = bounds.where("language IS NULL").select("limits").scalar()
    return (
        source_limits.join(language_limits, "language", "left")
        .withColumn("limits", F.coalesce("own", "pooled", global_limits))
        .select("language", "origin", "limits.*")
    )


def estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Estimate each rule's quartiles over a rollup of language and origin (null keys are totals)."""
    group_keys = ["language", "origin", "rule"]
    grouping_sets = [["rule", "bucket", *group_keys[:depth]] for depth in range(3)]
    merged = sketches.groupingSets(grouping_sets, *group_keys, "bucket").agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy(*group_keys)
    cumulative_fraction = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )
    midpoint = MIN_SKETCH_VALUE * F.pow(F.lit(BUCKET_GROWTH), F.col("bucket") - 0.5)
    value = F.when(F.col("bucket") > 0, midpoint).otherwise(0.0)
    return (
        merged.withColumn("passed", cumulative_fraction)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("documents"),
            F.min(F.when(F.col("passed") >= 0.25, value)).alias("lower"),
            F.min(F.when(F.col("passed") >= 0.75, value)).alias("upper"),
        )
    )


def _compute_iqr_bounds(quartiles: DataFrame, iqr_factor: float) -> DataFrame:
    limits = []
    for rule in RULES:
        margin = iqr_factor * F.greatest(
            F.col("upper") - F.col("lower"), F.lit(rule.least_spread)
        )
        bounds = (
            F.col("lower") - margin if rule.two_sided else F.lit(0.0),
            F.col("upper") + margin,
        )
        for name, bound in zip(rule.ends, bounds):
            limits.append(F.max(F.when(F.col("rule") == rule.name, bound)).alias(name))
    return quartiles.groupBy("language", "origin").agg(
        F.max("documents").alias("documents"), F.struct(*limits).alias("limits")
    )


def _sorted_windows(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent.

    The leading hash only speeds up comparisons; equality is determined by the words.
    """
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    trigrams = F.arrays_zip(*(F.slice(words, start, n_trigrams) for start in (1, 2, 3)))
    return F.sort_array(
        F.transform(
            trigrams,
            lambda trigram, position: F.struct(
                F.hash(trigram).alias("hash"),
                trigram.alias("words"),
                position.alias("at"),
            ),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by a repeated trigram. ``trigrams`` must be sorted."""

    def get_repeated_positions(current: Column, following: Column) -> Column:
        is_repeat = (current["hash"] == following["hash"]) & (
            current["words"] == following["words"]
        )
        positions = [
            trigram["at"] + i for trigram in (current, following) for i in range(3)
        ]
        return F.when(is_repeat, F.array(*positions))

    repeats = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_repeated_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(repeats))))
