"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count all shingles (:mod:`postings`) and order them by ascending frequency. Shingles unique to a
   document cannot overlap, so they only add to its set size. This prunes most documents.
2. Deduplicate identical sets.
3. Apply prefix filtering: the first common token of two similar sets is in both prefixes, so all
   sets with a token in their prefix are assigned that token's blocking key (``home``).
4. Match each block's sets using a trie (:mod:`prefix_tree`), in bounded :mod:`tiles`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero
from tallyroll.llm.corpus import broadcast_if_small, deduplicate_by_doc_id, texts
from tallyroll.llm.postings import SetBatch, find_shared_items
from tallyroll.llm.prefix_tree import link_similar
from tallyroll.llm.ragged import (
    split_batches,
    hash_words,
    lengths_to_offsets,
    mix64,
    spans,
)
from tallyroll.llm.tiles import find_spanning_edges
from tallyroll.operators.graph import connected_components
from tallyroll.operators.joins import skew_join
from tallyroll.sources.workspace import materialize, passing_steps

IS_WORD_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r"), invert=True).astype(
    np.uint8
)
BYTES_PER_WORD = 6

# Maximum sets per tile. The token limit reduces this for large sets.
SETS_PER_TILE = 512
TOKENS_PER_TILE = 2**19


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 75, tile_sets: int = SETS_PER_TILE
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    A document is represented by its distinct shingles of ``words`` words, with A-Z lowercased.
    A shorter document forms a single shingle. Two documents are linked if their Jaccard similarity
    is at least ``percent`` / 100, and groups are the resulting connected components. Shingles are
    compared by 64-bit hash.

    Long texts are not truncated. Null or blank texts have no shingles and no links. Rows are
    deduplicated by id, keeping the maximum text, and rows with a null id are dropped. Other
    columns are ignored, and empty input returns an empty result.
    """
    return _compute_groups(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), words, percent, tile_sets
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved, as are rows with a null id.
    """
    unique_docs = deduplicate_by_doc_id(docs)
    with passing_steps(docs.sparkSession) as persist_result:
        groups = _compute_groups(unique_docs, words, percent, SETS_PER_TILE)
        duplicate_ids = persist_result(
            groups.where("doc_id > component_id").select("doc_id")
        )
    deduplicated = unique_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    return docs.where("doc_id IS NULL").unionByName(deduplicated)


def _compute_groups(
    docs: DataFrame, words: int, percent: int, tile_sets: int
) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent between 1 and 100")
    with passing_steps(docs.sparkSession) as persist_result:
        (n_bytes,) = docs.agg(or_zero(F.sum(F.octet_length("text")))).first()
        sorted_docs = texts(docs).sortWithinPartitions("doc_id")
        sizes, shared_tokens = find_shared_items(
            sorted_docs, partial(_extract_shingles, words), n_bytes // BYTES_PER_WORD
        )

        sets = materialize(_build_ordered_sets(shared_tokens, percent))
        duplicate_edges = materialize(_link_exact_duplicates(sets))
        distinct_sets = sets.join(broadcast_if_small(duplicate_edges), "node", "anti")
        members = skew_join(
            _assign_blocking_keys(distinct_sets, percent), sets, ["node"]
        ).select(
            "home",
            "node",
            "indexed",
            "size",
            F.greatest(F.lit(1 / tile_sets), F.size("path") / TOKENS_PER_TILE).alias(
                "share"
            ),
            F.col("path.token").alias("tokens"),
            F.col("path.frequency").alias("frequencies"),
            F.col("path.weight").alias("weights"),
        )
        similarity_edges = find_spanning_edges(members, partial(link_similar, percent))
        components = connected_components(similarity_edges.union(duplicate_edges)).toDF(
            "id", "component"
        )
        return persist_result(
            sizes.join(broadcast_if_small(components), "id", "left").select(
                F.col("id").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "id").alias("component_id"),
            )
        )


def _extract_shingles(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[SetBatch]:
    multipliers = mix64(np.arange(words)) | np.uint64(1)
    for batch in split_batches(batches):
        hashes, offsets = hash_words(batch["text"], IS_WORD_BYTE)
        lengths = np.diff(offsets)
        counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)

        # Zero-pad each text so that a short text still produces one full shingle.
        starts = offsets[:-1] + words * np.arange(len(lengths))
        padded = np.zeros(len(hashes) + words * len(lengths), np.uint64)
        padded[spans(starts, lengths)] = hashes
        windows = np.lib.stride_tricks.sliding_window_view(padded, words)
        shingles = mix64((windows @ multipliers)[spans(starts, counts)])
        yield SetBatch(batch["doc_id"].to_numpy(), shingles, lengths_to_offsets(counts))


def _build_ordered_sets(shared_tokens: DataFrame, percent: int) -> DataFrame:
    """Build the sorted token ``path`` of each set with enough shared tokens to have a prefix.

    A token's ``remaining`` is its own weight plus the weights of all later tokens in the set.
    """
    descending_window = Window.partitionBy("id").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    path_entry = F.struct("frequency", "token", "weight", "remaining")
    return (
        shared_tokens.withColumn("remaining", F.sum("weight").over(descending_window))
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(path_entry)).alias("path"),
            F.sum("weight").alias("shared"),
        )
        .where(100 * F.col("shared") >= percent * F.col("size"))
        .withColumnRenamed("id", "node")
    )


def _link_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Return edges (node, original) from each duplicate to the identical set with the minimum id."""
    tokens = F.col("path.token")
    fingerprints = sets.where("shared = size").select(
        "node",
        "size",
        F.xxhash64(tokens).alias("content"),
        F.hash(tokens).alias("check"),
    )
    join_keys = ["size", "content", "check"]
    originals = fingerprints.groupBy(*join_keys).agg(F.min("node").alias("original"))
    return (
        skew_join(fingerprints, originals, join_keys)
        .where("node > original")
        .select("node", "original")
    )


def _assign_blocking_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Return (home, node, indexed) rows so that similar sets share a block where one is indexed.

    The first common token of two similar sets falls within a shorter prefix of the smaller set,
    its indexing prefix. Any mapping from tokens to blocks gives exact results. Using the minimum
    node within two hops puts a group of near duplicates in one block, which avoids replicating
    large sets across many blocks.
    """
    is_indexed = (100 + percent) * F.col("remaining") >= 2 * percent * F.col("size")
    prefixes = (
        sets.select("node", "size", F.inline("path"))
        .where(100 * F.col("remaining") >= percent * F.col("size"))
        .select("token", "node", is_indexed.alias("indexed"))
    )
    candidate_tokens = (
        prefixes.groupBy("token")
        .agg(
            F.min("node").alias("first"),
            ((F.count("*") > 1) & F.max("indexed")).alias("is_live"),
        )
        .where("is_live")
    )
    min_neighbour = F.min("first").over(Window.partitionBy("node")).alias("nearest")
    candidates = materialize(
        skew_join(prefixes, candidate_tokens, ["token"]).select(
            *prefixes.columns, min_neighbour
        )
    )
    blocking_keys = candidates.groupBy("token").agg(F.min("nearest").alias("home"))
    assignments = skew_join(candidates, blocking_keys, ["token"]).groupBy(
        "home", "node"
    )
    return assignments.agg(F.max("indexed").alias("indexed"))
