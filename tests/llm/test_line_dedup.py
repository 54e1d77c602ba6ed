"""Tests for line deduplication against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyroll.llm.edit_distance import to_code_points, is_within_edit_distance
from tallyroll.llm.line_dedup import dedup_lines
from tallyroll.llm.rare_segments import split_oversized_blocks
from tallyroll.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connected_components,
    random_text,
    split_words,
)
from tests.support.compare import rows


def edit_distances(pairs: list[tuple[str, str]]) -> list[int]:
    """Compute edit distances in DuckDB, which counts bytes, so map each character to one byte."""
    characters = set().union(*(a + b for a, b in pairs))
    byte_map = {ord(character): i + 1 for i, character in enumerate(characters)}
    columns = [[text.translate(byte_map) for text in side] for side in zip(*pairs)]
    distances = duckdb.from_arrow(pa.table(columns, ["a", "b"])).select(
        "levenshtein(a, b)"
    )
    return [distance for (distance,) in distances.fetchall()]


def add_typos(rng: Random, line: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "💳"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def brute_force(texts: list[str | None], max_edits: int, min_chars: int) -> list[tuple]:
    docs = [(text or "").split("\n") for text in texts]
    lines = {line for doc in docs for line in doc if split_words(line)}
    pairs = combinations([line for line in lines if len(line) >= min_chars], 2)
    pairs = [(a, b) for a, b in pairs if abs(len(a) - len(b)) <= max_edits]
    components = connected_components(
        lines, (p for p, n in zip(pairs, edit_distances(pairs)) if n <= max_edits)
    )
    seen, result = set(), []
    for doc_id, doc in enumerate(docs):
        retained_lines = []
        for line in doc:
            if line not in components or components[line] not in seen:
                retained_lines.append(line)
                seen.add(components.get(line))
        result.append(
            (
                doc_id,
                len(doc),
                len(doc) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("edits", [0, 1, 2, 3, 7, 31])
def test_banded_edit_distance_matches_full_levenshtein(edits):
    rng = Random(edits)
    lines = [
        "".join(rng.choices("ab", k=rng.randrange(12 + 4 * edits))) for _ in range(3000)
    ]
    pairs = [
        (line, add_typos(rng, line, rng.randrange(3 * edits + 3))) for line in lines
    ]
    actual = [
        is_within_edit_distance(to_code_points(a), to_code_points(b), edits)
        for a, b in pairs
    ]
    assert actual == [distance <= edits for distance in edit_distances(pairs)]


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "tile_lines"), [(3, 40, 1024), (2, 3, 5)]
)
def test_deduplicated_lines_match_brute_force(
    documents, max_edits, min_chars, tile_lines
):
    rng, lines = Random(0), ["", " ", "", "short", "short", "shorts"]
    for length in [4, *range(36, 84, 2), 127, 128, 160]:
        original = random_text(rng, 99, per_line=99)[:length]
        lines += [add_typos(rng, original, rng.randrange(6)) for _ in range(9)]
    lines += [f"the same long notice on every page, number {n**3}" for n in range(60)]
    for _ in range(20):
        templated_line = " has been sent to the customer ".join(
            rng.randbytes(5).hex() for _ in range(2)
        )
        lines += [add_typos(rng, templated_line, rng.randrange(3)) for _ in range(3)]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)),
    ]
    result_df = dedup_lines(documents(texts), max_edits, min_chars, tile_lines).drop(
        "removed"
    )
    assert rows(result_df) == brute_force(texts, max_edits, min_chars)


def test_block_splitting_limits_candidate_pairs_without_missing_near_duplicates(spark):
    rng = Random(2)
    fields = ((rng.randbytes(4).hex(), rng.randbytes(6).hex()) for _ in range(4_000))
    lines = [
        f"Your order {a} has left our warehouse and can be tracked as {b}"
        for a, b in fields
    ]
    lines += [add_typos(rng, line, 3) for line in lines[:100]]
    members = pa.table(
        {"home": [0] * len(lines), "node": range(len(lines)), "line": lines}
    )
    oversized_block_df = materialize(spark.createDataFrame(members))

    blocks_df = (
        split_oversized_blocks(oversized_block_df, 3, 1024)
        .groupBy("home")
        .agg(F.sort_array(F.collect_set("node")))
    )
    candidate_pairs = {
        pair for _, nodes in blocks_df.collect() for pair in combinations(nodes, 2)
    }
    assert candidate_pairs >= {(i, 4_000 + i) for i in range(100)}
    assert len(candidate_pairs) < 10 * len(lines)


def test_handles_null_ids_duplicate_ids_and_very_long_lines(documents):
    long_line = random_text(Random(1), 30_000, per_line=30_000)
    docs = [
        (None, "first"),
        (1, f"first\n{long_line}"),
        (1, f"first\n{long_line}"),
        (2, f"x{long_line}x\nown"),
    ]
    result_df = dedup_lines(documents(docs))
    actual = rows(result_df, "doc_id", "text", "removed.number", "removed.kept_in")
    assert actual == [
        (None, "first", [], []),
        *[(1, long_line, [0], [None])] * 2,
        (2, "own", [0], [1]),
    ]


def test_empty_input_returns_no_rows(documents):
    assert dedup_lines(documents([])).count() == 0
