"""Tests for source mixing: hand-computed targets and sampling guarantees."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tallyroll.llm.mixing import mix, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support.compare import rows


def make_sized_documents(**sizes: int) -> list[tuple]:
    return [
        (i, "w " * size, None, source) for i, (source, size) in enumerate(sizes.items())
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(0)
    sources = rng.choices(["big", "Z", "é", "", None], [20, 1, 4, 4, 2], k=600)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randrange(40) for _ in sources)]
    docs = [
        (i, text, None, source) for i, (text, source) in enumerate(zip(texts, sources))
    ]
    return [
        *docs,
        docs[50],
        (None, "no id", None, "big"),
        (999, "w " * 100_000, None, "long"),
    ]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(documents):
    # Of 1,200 words, c is capped at 30. That gives b 780, which is capped at 570; a gets the rest.
    plan_df = plan_mix(documents(make_sized_documents(a=1000, b=190, c=10)), [1, 2, 3])
    assert dict(rows(plan_df, "source", "target")) == pytest.approx(
        {"a": 600, "b": 570, "c": 30}
    )
    assert rows(plan_df, "source", "copies") == [("a", 1), ("b", 3), ("c", 3)]


def test_named_weights_exclude_unlisted_sources_and_max_epochs_caps_mix_size(documents):
    docs_df = documents(
        [*make_sized_documents(a=10, b=1000, empty=0), (3, "w", None, None)]
    )
    plan_df = plan_mix(docs_df, {"a": 1, None: 1, "empty": 5}, max_epochs=2)
    assert rows(plan_df, "source", "taken") == [
        (None, 2),
        ("a", 20),
        ("b", 0),
        ("empty", 0),
    ]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(documents):
    docs_df = documents(
        [*make_sized_documents(b=70, Z=70, é=70), (3, "w " * 70, None, None)]
    )
    targets = dict(rows(plan_mix(docs_df, [1, 2, 3]), "source", "target"))
    assert targets == pytest.approx({"Z": 40, "b": 80, "é": 120, None: 40})


def test_source_totals_are_within_half_a_document_of_targets(
    documents, corpus, as_if_large
):
    docs_df = documents(corpus, files=5)
    plan_df = plan_mix(docs_df, [1, 2, 3])
    by_source = defaultdict(list)
    for row in plan_df.collect():
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        sizes = [
            len(split_words(text))
            for _, text, _, doc_source in corpus
            if doc_source == source
        ]
        assert sorted(row.size for row in source_rows) == sorted(sizes)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(sizes) / 2
        )
        copies = {row.copies for row in source_rows}
        assert max(copies) <= min(3, min(copies) + 1)

    repartitioned_df = as_if_large.read.parquet(*docs_df.inputFiles()).repartition(3)
    assert rows(plan_mix(repartitioned_df, [1, 2, 3])) == rows(plan_df)


def test_mix_replicates_rows_as_planned_and_depends_on_seed(documents, corpus):
    docs_df = documents(corpus[:-1])
    planned_copies = Counter()
    for doc_id, copies in rows(plan_mix(docs_df, [1, 2, 3]), "doc_id", "copies"):
        planned_copies[doc_id] += copies
    mixed_df = mix(docs_df, [1, 2, 3])
    assert mixed_df.columns == docs_df.columns
    assert Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id")) == planned_copies
    assert rows(mix(docs_df, [1, 2, 3], seed=1), "doc_id") != rows(mixed_df, "doc_id")


def test_duplicate_rows_are_distributed_across_tasks(documents, monkeypatch):
    monkeypatch.setattr("tallyroll.llm.mixing.PART_ROWS", 16)
    plan_df = plan_mix(
        documents([*make_sized_documents(a=5, b=7), *[(9, "w", None, "a")] * 1000]),
        {"a": 1},
    )
    assert Counter(rows(plan_df, "doc_id")) == {(0,): 1, (1,): 1, (9,): 1000}
    assert max(n for _, n in rows(plan_df.groupBy("_metadata.file_name").count())) < 300


def test_empty_input_returns_no_rows(documents):
    assert mix(documents([]), [1, 2, 3]).count() == 0
