"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter, namedtuple
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyroll.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tallyroll.llm.prefix_tree import link_similar
from tallyroll.llm.queries import jaccard_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    connected_components,
    random_text,
    split_words,
)
from tests.support.compare import rows

Member = namedtuple("Member", "size indexed tokens frequencies weights")


def brute_force(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        offsets = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in offsets})
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    )
    component_ids = connected_components(range(len(shingle_sets)), edges)
    return [
        (i, len(shingles), component_ids[i]) for i, shingles in enumerate(shingle_sets)
    ]


def apply_word_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(0)
    unique_words = [f"w{i}" for i in range(44)]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a  B\n",
        "b a",
        "x " * 9,
        "x " * 5,
    ]
    # Sharing 30 of 40 shingles exactly meets the 75% threshold; 22 of those 30 falls below it.
    corpus += [" ".join(unique_words[:n_words]) for n_words in (44, 34, 26)]
    for n_words, n_copies in ((60, 70), (150, 30), (25, 10), (50_000, 2)):
        original = random_text(rng, n_words)
        corpus += [
            apply_word_edits(rng, original, rng.randrange(7)) for _ in range(n_copies)
        ]
    shared_prefix, edited_text = random_text(rng, 80), random_text(rng, 90)
    corpus += [
        f"{shared_prefix} {random_text(rng, rng.randrange(8, 40))}" for _ in range(40)
    ]
    corpus += [edited_text := apply_word_edits(rng, edited_text, 2) for _ in range(15)]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    ("words", "percent", "tile_sets"), [(5, 75, 512), (5, 75, 4), (2, 90, 9)]
)
def test_groups_match_brute_force_across_tile_sizes(
    documents, texts, words, percent, tile_sets, monkeypatch
):
    monkeypatch.setattr("tallyroll.llm.postings.BUCKET_ENTRIES", 1_000 * tile_sets)
    monkeypatch.setattr("tallyroll.llm.postings.MAX_TASKS", 1)
    groups_df = find_near_duplicate_groups(documents(texts), words, percent, tile_sets)
    assert rows(groups_df) == brute_force(texts, words, percent)


@pytest.mark.parametrize("seed", range(60))
def test_prefix_tree_matches_brute_force_on_weighted_sets(seed, monkeypatch):
    monkeypatch.setattr("tallyroll.llm.prefix_tree.TABLE_CELLS", 10 + 7 * seed)
    rng = Random(seed)
    weights = {token: rng.randint(1, 6) for token in range(-5, 5)}
    token_sets = [
        set(rng.sample(list(weights), rng.randint(1, 9))) for _ in range(seed % 25 + 1)
    ]
    token_sets += rng.choices(token_sets, k=4)
    sizes = [sum(map(weights.get, tokens)) + rng.randrange(5) for tokens in token_sets]
    frequency = Counter(token for tokens in token_sets for token in tokens)
    paths = [
        sorted((frequency[token], token, weights[token]) for token in tokens)
        for tokens in token_sets
    ]
    tile = [
        Member(size, True, *np.array(path).T[[1, 0, 2]])
        for size, path in zip(sizes, paths)
    ]
    labels = np.arange(len(tile))
    link_similar(70, tile, labels)

    pairs = combinations(range(len(token_sets)), 2)
    overlaps = {
        (a, b): sum(map(weights.get, token_sets[a] & token_sets[b])) for a, b in pairs
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 70 * (sizes[a] + sizes[b] - n)
    ]
    assert dict(enumerate(labels)) == connected_components(
        range(len(token_sets)), edges
    )


def test_deduplication_keeps_one_row_per_group_and_rows_without_id_or_words(documents):
    text = random_text(Random(1), 80)
    other_text = random_text(Random(2), 80)
    expected = [(None, text), (2, text), (5, None), (6, None), (7, other_text)]
    docs_df = documents(
        [*expected, (2, text), (3, text.upper().replace("É", "é")), (7, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == expected


@pytest.mark.parametrize("few", [[], [None, ""]])
def test_corpus_without_words_has_no_near_duplicates(documents, few):
    assert rows(find_near_duplicate_groups(documents(few))) == brute_force(few, 5, 75)


def test_job_matches_reference_sql(spark, data_dir):
    source = str(data_dir / "sf0.01")
    assert_matches_sql(jaccard_groups(spark, source), "jaccard_groups", source)
