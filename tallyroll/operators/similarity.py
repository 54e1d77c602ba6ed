"""Exact edit distance similarity join that avoids comparing all pairs in a group.

Each string gets a set of signatures such that any two strings within the edit distance threshold
share at least one. Only strings that share a signature are compared.

The signatures of a short string are its deletion variants. A long string is split into
``max_edits + 1`` chunks, at least one of which appears unchanged in any match. If many strings share
a chunk, it is removed and signatures are generated from the remainders in the same way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.numbers import truncating_div
from tallyroll.operators.joins import skew_join
from tallyroll.operators.records import union_all
from tallyroll.session import get_partition_count
from tallyroll.sources.workspace import materialize, materialize_with_metrics

# The number of deletion variants grows quickly, so longer strings are split into chunks.
SHORT_TEXT_LENGTH = 48

# If at most this many strings share a chunk, they are compared pairwise.
FEW_TEXTS = 16


def find_similar_pairs(
    df: DataFrame, group_keys: Sequence[str], text_column: str, max_edits: int
) -> DataFrame:
    """Find pairs of distinct strings in each group with an edit distance of at most ``max_edits``.

    The result contains the group keys, ``left_text`` < ``right_text``, and their ``distance``.
    """
    return (
        generate_candidate_pairs(df, group_keys, text_column, max_edits)
        .withColumn("distance", F.levenshtein("left_text", "right_text", max_edits))
        .where(F.col("distance") >= 0)
        .distinct()
    )


def generate_candidate_pairs(
    df: DataFrame, group_keys: Sequence[str], text_column: str, max_edits: int
) -> DataFrame:
    """Return each group's candidate pairs (``left_text`` < ``right_text``), once per shared signature."""
    length, signatures = F.length("rest"), []
    pending_df = df.select(
        *group_keys,
        text_column,
        F.col(text_column).alias("rest"),
        F.lit(0).alias("signature")
    )
    while True:
        pending_df, (n_long,) = materialize_with_metrics(
            pending_df.distinct(), F.count_if(length > SHORT_TEXT_LENGTH)
        )
        # Strings just over the length limit get both signature types, as a match may be on either side.
        # Repartition because Spark's task sizing ignores the roughly 100 variants per string.
        signatures.append(
            pending_df.where(length <= SHORT_TEXT_LENGTH + max_edits)
            .repartition(get_partition_count(df.sparkSession), text_column, *group_keys)
            .withColumn("rest", F.explode(_deletion_variants(F.col("rest"), max_edits)))
            .withColumn("signature", F.xxhash64("signature", "rest"))
        )
        if not n_long:
            break
        chunks_df = materialize(
            _extend_signatures(pending_df.where(length > SHORT_TEXT_LENGTH), max_edits)
        )
        shared_signatures_df = materialize(
            _find_shared_signatures(chunks_df, group_keys)
        )
        shared_chunks_df = skew_join(
            chunks_df, shared_signatures_df, [*group_keys, "signature"]
        )
        signatures.append(shared_chunks_df.where(F.col("count") <= FEW_TEXTS))
        trimmed_text = F.substring(
            "rest", F.col("head") + 1, length - F.col("head") - F.col("tail")
        )
        frequent_chunks_df = shared_chunks_df.where(F.col("count") > FEW_TEXTS)
        pending_df = frequent_chunks_df.select(
            *group_keys, text_column, trimmed_text.alias("rest"), "signature"
        )

    signatures = materialize(
        union_all(
            part.select(*group_keys, text_column, "signature") for part in signatures
        )
    )
    left_df, right_df = (
        signatures.withColumnRenamed(text_column, side)
        for side in ("left_text", "right_text")
    )
    pairs_df = skew_join(left_df, right_df, [*group_keys, "signature"])
    return pairs_df.where(F.col("left_text") < F.col("right_text")).drop("signature")


def _deletion_variants(text: Column, max_edits: int) -> Column:
    """Return all variants with up to ``max_edits`` deletions. Matching strings share at least one."""

    def delete_one_char(variant: Column) -> Column:
        # The last position is past the end of the string, which preserves the original variant.
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda position: F.overlay(variant, F.lit(""), position, 1)
        )

    variants = F.array(text)
    for _ in range(max_edits):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return variants


def _extend_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Emit one row per candidate chunk, hashing it into the signature and removing it from ``rest``.

    Candidates are substrings that could be a chunk of a string of equal or shorter length. Some
    chunk of the shorter string is unchanged and has, on each side, no more edits than there are
    chunks on that side. This bounds how far it can have shifted.
    """
    alignments = [
        F.struct(*map(F.lit, (length_diff, chunk_index, shift)))
        for length_diff in range(max_edits + 1)
        for chunk_index in range(max_edits + 1)
        for shift in range(-chunk_index, chunk_index + 1)
        if abs(length_diff - shift) <= max_edits - chunk_index
    ]
    length = F.length("rest") - F.col("shorter_by")
    chunk_index = F.col("number")
    start, end = (
        truncating_div(length * i, max_edits + 1).cast("int")
        for i in (chunk_index, chunk_index + 1)
    )
    chunk_span = (start + F.col("shift") + 1, end - start)
    chunk_columns = {
        "signature": F.xxhash64(
            "signature", length, chunk_index, F.substring("rest", *chunk_span)
        ),
        "rest": F.overlay("rest", F.lit(""), *chunk_span),
        "is_own": (F.col("shorter_by") == 0) & (F.col("shift") == 0),
    }
    alignment = F.inline(F.array(*alignments)).alias("shorter_by", "number", "shift")
    return (
        df.select("*", alignment)
        .withColumns(chunk_columns)
        .select(*df.columns, "is_own")
    )


def _find_shared_signatures(
    chunks_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the signatures that can produce a candidate pair.

    ``head`` and ``tail`` are the common prefix and suffix lengths of their ``rest`` values.
    """

    def common_prefix_length(text: Column) -> Column:
        min_max_chars = (
            F.regexp_extract_all(agg(text), F.lit("(?s)."), 0) for agg in (F.min, F.max)
        )
        char_matches = F.array_append(
            F.zip_with(*min_max_chars, lambda a, b: a.eqNullSafe(b)), False
        )
        return (F.array_position(char_matches, False) - 1).cast("int")

    prefix_length = common_prefix_length(F.col("rest"))
    suffix_length = F.least(
        common_prefix_length(F.reverse("rest")), F.min(F.length("rest")) - prefix_length
    )
    return (
        chunks_df.groupBy(*group_keys, "signature")
        .agg(F.count("*"), F.max("is_own"), prefix_length, suffix_length)
        .toDF(*group_keys, "signature", "count", "has_owner", "head", "tail")
        .where("has_owner AND count > 1")
    )
