"""Tests for the quality rules. The low-quality documents are synthetic test data."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyroll.llm.quality_rules import (
    COUNT_COLUMNS,
    filter_quality,
    evaluate_quality,
    measure,
    estimate_quartiles,
    build_quantile_sketch,
)
from tallyroll.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    random_text,
    split_words,
)
from tests.support.compare import rows


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
    n_repeated = len({start + offset for start in starts for offset in range(3)})
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def random_text_with_symbols(rng: Random, symbol_ratio: float) -> str:
    return " ".join(
        f"{w}#" if rng.random() < symbol_ratio else w
        for w in random_text(rng, 200).split()
    )


def test_counts_match_brute_force_at_base_rule_boundaries(documents):
    rng = Random(0)
    distinct_words = [f"w{number}" for number in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\n\n \n \na b\na b\r\na b",
        "ab c d a bc d",
    ]
    texts += [" ".join(distinct_words[:count]) for count in (49, 50)]
    texts += [
        " ".join(distinct_words[:count] + distinct_words[:25]) for count in (74, 75)
    ]
    texts += [" ".join(rng.choices("abc|\n", k=60)) for _ in range(30)]
    texts.append(random_text(rng, 100_000))
    docs_df = documents(texts)
    actual = rows(measure(docs_df), "doc_id", *COUNT_COLUMNS, "base_failed")
    assert actual == [(i, *brute_force(text)) for i, text in enumerate(texts)]
    assert [row[-1] for row in actual[10:14]] == [True, False, True, False]
    assert (
        "Python" not in measure(docs_df)._jdf.queryExecution().executedPlan().toString()
    )


def test_thresholds_are_per_source_with_fallback_for_small_groups(documents):
    rng = Random(1)
    docs = [(i, random_text(rng, 200), "en", "books") for i in range(240)]
    docs += [
        (i, random_text_with_symbols(rng, 0.4), None, None) for i in range(240, 300)
    ]
    symbol_text = random_text_with_symbols(rng, 0.4)
    clean_text = random_text(rng, 200)
    docs += [
        (300, symbol_text, None, None),
        (301, clean_text, "xx", "new"),
        (None, clean_text, "en", "books"),
    ]
    docs.append(docs[0])
    outliers = [
        (400, symbol_text, "en", "books"),
        (401, symbol_text, "en", "new"),
        (None, symbol_text, "xx", "new"),
    ]
    outliers += [(403, clean_text.upper(), "en", "books"), (404, None, "en", "books")]
    outliers.append(
        (405, " ".join(word * 5 for word in clean_text.split()), "en", "books")
    )
    input_df = documents(docs + outliers)

    rejected_df = evaluate_quality(input_df).where("NOT kept AND NOT base_failed")
    reasons = {
        None: "symbols",
        400: "symbols",
        401: "symbols",
        403: "shouting",
        405: "word_length",
    }
    assert dict(rows(rejected_df, "doc_id", "broken_rules")) == {
        k: [v] for k, v in reasons.items()
    }
    filtered_df = filter_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert Counter(rows(filtered_df, "doc_id", "text", "lang", "source")) == Counter(
        docs
    )


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(documents):
    rng = Random(2)
    metrics_df = measure(
        documents([random_text_with_symbols(rng, rng.random()) for _ in range(200)])
    )
    sketches = [
        build_quantile_sketch(metrics_df.where(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged_df = estimate_quartiles(sketches[0].union(sketches[1]))
    assert rows(merged_df) == rows(
        estimate_quartiles(build_quantile_sketch(metrics_df))
    )

    ratios = [
        n_symbols / n_words
        for n_symbols, n_words in rows(metrics_df, "n_symbols", "n_words")
    ]
    (actual,) = rows(
        merged_df.where("language IS NULL AND rule = 'symbols'"), "lower", "upper"
    )
    assert actual == pytest.approx(
        np.quantile(ratios, [0.25, 0.75], method="inverted_cdf"), 0.01
    )


@pytest.mark.parametrize("texts", [[], ["too short"]])
def test_filter_returns_no_rows_when_sketch_is_empty(documents, texts):
    assert filter_quality(documents(texts)).count() == 0


def test_job_matches_sql_definition_and_labels(spark, data_dir):
    source = str(data_dir / "sf0.01")
    verdicts_df = quality_verdicts(spark, source)
    assert_matches_sql(verdicts_df, "quality_counts", source)
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{source}/labels.parquet"), "doc_id"
    )
    outcomes = rows(labelled_df.where("NOT base_failed"), "quality", "kept")
    assert set(outcomes) == {(0, False), (1, True)}
