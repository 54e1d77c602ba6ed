"""Tests for co-training, evaluated on held-out accuracy. The spam is synthetic test data."""

from random import Random
from statistics import mean

import numpy as np
import pytest

from tallyroll.llm.classifier import CoTrainingConfig, co_train_scores
from tallyroll.llm.corpus import read_table
from tallyroll.llm.logistic import fit_calibration, sigmoid
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.compare import rows

LABEL_SCHEMA = {"doc_id": "int64", "quality": "int32"}


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    source = str(data_dir / "sf0.1")
    labels_df = read_table(spark, source, "labels")
    targets = ("quality", "toxic")
    scores_df = co_train_scores(
        read_table(spark, source), labels_df.where("doc_id % 3 > 0"), targets
    )
    held_out_df = scores_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    for target in targets:
        pairs = rows(held_out_df, target, f"{target}_score")
        assert mean((score > 0.5) == label for label, score in pairs) > 0.97
        assert abs(mean(score - label for label, score in pairs)) < 0.02

    flags = [
        (toxic, score > 0.5)
        for toxic, score in rows(held_out_df, "toxic", "toxic_score")
    ]
    assert mean(flagged for toxic, flagged in flags if toxic) > 0.87
    assert mean(flagged for toxic, flagged in flags if not toxic) < 0.01


def test_page_view_pseudo_labels_improve_content_view_accuracy(documents, table):
    rng = Random(0)

    def make_text(label: int) -> str:
        return " ".join(f"{'ab'[label]}{rng.randrange(1000, 1600)}" for _ in range(8))

    docs = [(i, make_text(i % 2), "en", ["spam", "books"][i % 2]) for i in range(2000)]
    eval_docs = [(i, make_text(i % 2), "en", "new") for i in range(2000, 2200)]
    docs_df = documents(docs + eval_docs)
    labels_df = table([(i, i % 2) for i in range(80)], **LABEL_SCHEMA)

    def compute_accuracy(rounds: int) -> float:
        config = CoTrainingConfig(rounds=rounds, confidence=0.8)
        scores_df = co_train_scores(docs_df, labels_df, settings=config).where(
            "doc_id >= 2000"
        )
        return mean(
            (p > 0.5) == i % 2 for i, p in rows(scores_df, "doc_id", "quality_content")
        )

    assert compute_accuracy(2) > max(0.99, compute_accuracy(0))


def test_edge_case_scores_are_independent_of_partitioning(documents, table):
    rng = Random(1)
    docs = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 100_000),
        *(random_text(rng, 30) for _ in range(30)),
    ]
    docs += [(None, "no id"), (3, "one")]
    labels = [(i, i % 2) for i in range(30)] + [
        (1, 0),
        (2, 0),
        (31, None),
        (None, 1),
        (99, 1),
    ]
    config = CoTrainingConfig(rounds=1, max_labelled=20, confidence=0.5)
    inputs = [
        (documents(docs, files), table(labels, files, **LABEL_SCHEMA))
        for files in (1, 7)
    ]
    single_file, multi_file = (
        rows(co_train_scores(*tables, settings=config)) for tables in inputs
    )
    assert [row[0] for row in single_file] == [None, *sorted([3, *range(37)])]
    assert all(0 <= score <= 1 for row in single_file for score in row[1:])
    assert np.array(single_file[1:]) == pytest.approx(np.array(multi_file[1:]))
    assert single_file[4] == single_file[5]


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_scores_default_to_one_half_without_labels(documents, table, texts):
    scores_df = co_train_scores(
        documents(texts), table([], **LABEL_SCHEMA), settings=CoTrainingConfig(rounds=1)
    )
    assert rows(scores_df) == [(0, 0.5, 0.5, 0.5)] * len(texts)


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(scores @ [2.0, 0.0] - 1)
    assert fit_calibration(scores, labels) == pytest.approx([2, 0, -1], abs=0.1)
