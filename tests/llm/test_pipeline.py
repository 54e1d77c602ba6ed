"""End-to-end tests for the corpus pipeline."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tallyroll.llm.corpus import read_table
from tallyroll.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.compare import rows

BENCHMARK_ITEM = random_text(Random(0), 30)


@pytest.fixture
def source(documents, table, tmp_path):
    def write_source(docs: list[tuple]) -> str:
        documents(docs).write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = table([(0, BENCHMARK_ITEM)], item_id="int64", text="string")
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_source


def test_each_stage_takes_effect_and_full_run_matches_staged_output(spark, source):
    rng = Random(1)
    clean_docs = [
        (i, random_text(rng, 100), "en", "a" if i < 18 else None) for i in range(20)
    ]
    low_quality_docs = [
        (100 + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, "again and " * 50])
    ]
    duplicates = [
        clean_docs[0],
        (200, clean_docs[1][1]),
        (201, f"{clean_docs[2][1]} and more"),
    ]
    source_dir = source(
        [
            *clean_docs,
            *low_quality_docs,
            *duplicates,
            (300, f"{random_text(rng, 20_000)} {BENCHMARK_ITEM}"),
        ]
    )

    docs_df, ids_by_stage = read_table(spark, source_dir), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_table(spark, source_dir).dtypes
        docs_df = materialize(stage(spark, docs_df, source_dir))
        ids_by_stage.append(Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id")))
    assert ids_by_stage[0] == Counter([*range(20), 0, 200, 201, 300])
    assert ids_by_stage[1] == Counter([*range(20), 300])
    assert ids_by_stage[2] == Counter(range(20))
    # The null source is capped at three epochs (600 words), leaving 1,400 for the other source.
    assert (
        ids_by_stage[3][18],
        ids_by_stage[3][19],
        ids_by_stage[3].total(),
        len(ids_by_stage[3]),
    ) == (3, 3, 20, 16)
    assert ids_by_stage[4] == ids_by_stage[3]
    assert rows(corpus_pipeline.run(spark, source_dir)) == rows(docs_df)


def test_empty_corpus_produces_no_tokens(spark, source):
    assert rows(corpus_pipeline.run(spark, source([]))) == []
