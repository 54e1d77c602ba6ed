"""Remove duplicate and near-duplicate lines with a partition-based edit distance join.

Each line is split into ``max_edits + 1`` segments, so a near duplicate contains at least one of them
unchanged and near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments are
indexed by width and position. Each line probes the indexes for compatible lengths with the few
substrings that could be such a segment, and candidates are verified by edit distance.

Candidate generation shuffles only hashes (:mod:`postings`). Lines that share a hash are then
compared by text in bounded :mod:`tiles`.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.numbers import truncating_div
from tallyroll.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    materialize_lookup_table,
    text_hash,
    texts,
)
from tallyroll.llm.edit_distance import (
    MAX_EDITS,
    to_code_points,
    is_within_edit_distance,
)
from tallyroll.llm.postings import SetBatch, find_shared_items
from tallyroll.llm.ragged import is_run_start
from tallyroll.llm.rare_segments import split_oversized_blocks
from tallyroll.llm.tiles import merge, find_spanning_edges
from tallyroll.operators.graph import connected_components
from tallyroll.operators.joins import skew_join
from tallyroll.sources.workspace import materialize, passing_steps

# Round segment widths down to this many significant bits so similar-length lines share an index.
WIDTH_DIGITS = 3

# Maximum lines per tile. The character limit reduces this for long lines.
LINES_PER_TILE = 1024
CHARS_PER_TILE = 2**21

HISTOGRAM_BINS = 64


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_chars: int = 40,
    tile_lines: int = LINES_PER_TILE,
) -> DataFrame:
    """Deduplicate lines corpus-wide, keeping each cluster's first line by document id and position.

    Text is split on line feeds. Identical lines share a cluster, as do lines of at least
    ``min_chars`` characters within ``max_edits`` edits of each other, transitively. Shorter lines
    must match exactly because a few edits change their meaning. Lines with no words are always
    kept. Equality is checked by 64-bit hash.

    Returns one row per input row: doc_id, n_lines, n_removed, the remaining ``text``, and
    ``removed``, which lists each dropped line's zero-based number, its cluster and the document
    retaining that cluster's first line. Null text is treated as empty, and texts and lines are
    never truncated. Null ids sort first. Rows with the same id and text count as one document and
    get the same result. Other columns are ignored, and empty input returns an empty result.
    """
    split_docs = texts(docs, text_hash()).withColumn("lines", F.split("text", "\n"))
    lines = (
        split_docs.select(
            "doc_id", "text_hash", F.posexplode_outer("lines").alias("number", "line")
        )
        .where(F.col("line").rlike(WORD_PATTERN))
        .withColumn("node", F.xxhash64("line"))
    )
    with passing_steps(docs.sparkSession) as persist_result:
        occurrences = materialize(lines.drop("line"))
        clusters = cluster_lines(
            lines, occurrences.count(), max_edits, min_chars, tile_lines
        )
        entry = F.struct("number", "class_id", "kept_in")
        duplicates_by_doc = _find_duplicate_lines(occurrences, clusters).groupBy(
            "doc_id", "text_hash"
        )
        removals = persist_result(
            duplicates_by_doc.agg(F.sort_array(F.collect_set(entry)).alias("removed"))
        )

    empty_array = F.array().cast(removals.schema["removed"].dataType)
    join_conditions = [
        split_docs[name].eqNullSafe(removals[name]) for name in ("doc_id", "text_hash")
    ]
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.number"
    )
    return (
        split_docs.join(removals, join_conditions, "left")
        .withColumn("removed", F.coalesce("removed", empty_array))
        .select(
            split_docs["doc_id"],
            F.size("lines").cast("long").alias("n_lines"),
            F.size("removed").cast("long").alias("n_removed"),
            F.array_join(
                F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
            ).alias("text"),
            "removed",
        )
    )


def cluster_lines(
    lines: DataFrame, n_lines: int, max_edits: int, min_chars: int, tile_lines: int
) -> DataFrame:
    """Cluster (node, line) rows, mapping each non-minimum node to its cluster's minimum, ``component``."""
    if not 0 <= max_edits <= MAX_EDITS or min_chars <= max_edits:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and less than min_chars"
        )
    long_lines = lines.select("node", "line").where(F.length("line") >= min_chars)
    probes = (
        _with_blocking_keys(long_lines, max_edits)
        .select("node", "substrings")
        .sortWithinPartitions("node")
    )
    _, shared_tokens = find_shared_items(
        probes, _extract_substring_sets, n_lines * len(_probe_offsets(max_edits))
    )

    hits = materialize(shared_tokens.select("token", F.col("id").alias("node")))
    blocking_keys = hits.groupBy("token").agg(
        F.min("node").alias("home"), F.max("node").alias("last")
    )
    assignments = skew_join(hits, blocking_keys.where("home < last"), ["token"]).select(
        "home", "node"
    )
    assignments = materialize(assignments.distinct())
    members = skew_join(
        long_lines, broadcast_if_small(assignments), ["node"]
    ).distinct()

    oversized_blocks = materialize_lookup_table(
        assignments.groupBy("home").count().where(F.col("count") > tile_lines)
    )
    if not oversized_blocks.isEmpty():
        members = materialize(members)
        oversized_members = materialize(members.join(oversized_blocks, "home", "semi"))
        line_lookup = oversized_members.select("node", "line").distinct()
        regrouped = split_oversized_blocks(
            oversized_members, max_edits, tile_lines
        ).join(line_lookup, "node")
        members = members.join(oversized_blocks, "home", "anti").unionByName(regrouped)

    tile_fraction = F.greatest(F.lit(1 / tile_lines), F.length("line") / CHARS_PER_TILE)
    members = _with_blocking_keys(members, max_edits).withColumns(
        {"indexed": F.lit(True), "share": tile_fraction}
    )
    return connected_components(
        find_spanning_edges(members, partial(_link_near_duplicates, max_edits))
    )


def _with_blocking_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add each line's index keys (``segments``) and probe keys (``substrings``)."""
    length = F.length("line")
    widths = {"width": length, "least_width": length - max_edits}
    return (
        lines.withColumns(
            {name: _segment_width(value, max_edits) for name, value in widths.items()}
        )
        .withColumns(
            {"segments": _segment_keys(max_edits), "substrings": _probe_keys(max_edits)}
        )
        .drop(*widths)
    )


def _find_duplicate_lines(occurrences: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return all but the first line of each cluster, with the id of the document containing the first."""
    location = F.struct("doc_id", "text_hash", "number")
    clustered = occurrences.join(broadcast_if_small(clusters), "node", "left").select(
        F.coalesce("component", "node").alias("class_id"), location.alias("place")
    )
    duplicate_clusters = (
        clustered.groupBy("class_id").count().where("count > 1").select("class_id")
    )
    clustered = materialize(
        clustered.join(materialize_lookup_table(duplicate_clusters), "class_id", "semi")
    )
    first_occurrences = clustered.groupBy("class_id").agg(F.min("place").alias("first"))
    return (
        skew_join(clustered, first_occurrences, ["class_id"])
        .where("place != first")
        .select("place.*", "class_id", F.col("first.doc_id").alias("kept_in"))
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Compute a line's segment width. Any trailing remainder is not part of a segment."""
    base_width = F.greatest(truncating_div(length, max_edits + 1), F.lit(1))
    dropped_bits = F.greatest(F.length(F.bin(base_width)) - WIDTH_DIGITS, F.lit(0))
    return (base_width - base_width % F.pow(F.lit(2), dropped_bits).cast("long")).cast(
        "int"
    )


def _key(width_col: str, segment_index: int, shift: int) -> Column:
    """Hash a substring together with the segment index it is looked up under."""
    return F.xxhash64(
        F.lit(segment_index),
        F.substring("line", segment_index * F.col(width_col) + (shift + 1), width_col),
    )


def _segment_keys(max_edits: int) -> Column:
    return F.array(*(_key("width", i, 0) for i in range(max_edits + 1)))


def _probe_offsets(max_edits: int) -> list[tuple[int, int]]:
    """Return the (segment index, shift) pairs to probe for lines of equal or shorter length.

    In any match, some segment ``i`` is unchanged, with at most ``i`` edits to its left and the
    remaining edits to its right.
    """
    segment_indices = range(max_edits + 1)
    return [
        (i, shift)
        for i in segment_indices
        for shift in range(-min(i, max_edits - i), i + 1)
    ]


def _probe_keys(max_edits: int) -> Column:
    """Build probe keys for a line's own segment width and, if different, that of shorter lines."""
    own_keys, narrower_keys = (
        F.array(*(_key(width_col, *offset) for offset in _probe_offsets(max_edits)))
        for width_col in ("width", "least_width")
    )
    extra_keys = F.when(F.col("least_width") < F.col("width"), narrower_keys).otherwise(
        F.array()
    )
    return F.concat(own_keys, extra_keys)


def _extract_substring_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[SetBatch]:
    for batch in batches:
        distinct = batch.filter(is_run_start(batch["node"].to_numpy()))
        keys = distinct["substrings"]
        offsets = keys.offsets.to_numpy()
        items = keys.flatten().to_numpy().view(np.uint64)
        yield SetBatch(distinct["node"].to_numpy(), items, offsets - offsets[0])


def _link_near_duplicates(
    max_edits: int, tile: list[tuple], labels: np.ndarray
) -> None:
    """Merge the labels of a tile's near duplicates, probing then indexing each line, shortest first."""
    lines = [to_code_points(row.line) for row in tile]
    histograms = np.array(
        [np.bincount(line % HISTOGRAM_BINS, None, HISTOGRAM_BINS) for line in lines]
    )
    # int8 overflow is safe here: wraparound preserves small differences between counts.
    histograms = histograms.astype(np.int8)
    index = defaultdict(list)
    for row in sorted(range(len(tile)), key=lambda row: len(lines[row])):
        hits = set().union(
            *(index.get(key, ()) for key in tile[row].substrings.tolist())
        )
        if hits:
            # Each edit introduces at most one character, which cheaply prunes most false positives.
            candidates = np.fromiter(hits, np.int64, len(hits))
            added_chars = np.maximum(histograms[row] - histograms[candidates], 0).sum(
                axis=1
            )
            for candidate in candidates[added_chars <= max_edits].tolist():
                if labels[candidate] != labels[row] and is_within_edit_distance(
                    lines[row], lines[candidate], max_edits
                ):
                    merge(labels, [row, candidate])
        for key in tile[row].segments.tolist():
            index[key].append(row)
