"""Tests for benchmark decontamination. All questions and names are synthetic test data."""

from random import Random

import pytest

from tallyroll.llm import decontamination
from tallyroll.llm.decontamination import decontaminate, find_leaks, flag_contamination
from tallyroll.llm.queries import benchmark_leaks
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.compare import rows

QUESTION_TEMPLATE = (
    "{0} walks to the market {1} {2} away and meets {3} there. Later that afternoon {4} carries "
    "{5} baskets back home. How many {6} did {7} walk in all?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Mara", 12, "miles", "Tobin", "Mara", "three", "miles", "Mara"
)
REWRITTEN = QUESTION_TEMPLATE.format(
    "Øyvind", "1,250.5", "km", "Li", "Øyvind", 7, "km", "Øyvind"
)
RACE_TEMPLATE = "{} runs {} in {} minutes and {} runs {} in {} minutes. Who is faster?"
PASSAGE = random_text(Random(0), 40).split()
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, " ".join(PASSAGE)),
    (None, "who wrote this poem"),
]
BENCHMARK_ITEMS += [(3, RACE_TEMPLATE.format("Tom", "5 km", 20, "Ann", "3 km", 15))]
BENCHMARK_ITEMS += [(4, "yes"), (5, None), (6, ""), (7, "2 4 8 16 32 64 128 256 512")]

CONTAMINATED_CASES = {
    "verbatim": (ORIGINAL, 1, False),
    "shouted and respaced": (ORIGINAL.upper().replace(" ", " \n"), 1, False),
    "with other parameters": (REWRITTEN, 1, True),
    "mostly slots": (
        RACE_TEMPLATE.format("Bo", "2 miles", 9, "Cy", "7 miles", 40),
        3,
        True,
    ),
    "twice, with different parameters": (f"{REWRITTEN} {ORIGINAL}", 1, True),
    "thirteen of its words": (" ".join(PASSAGE[5:18]), 2, False),
    "with a word put in": (
        " ".join([*PASSAGE[:9], "indeed", *PASSAGE[9:18]]),
        2,
        False,
    ),
    "shorter than a window": ("Who wrote this poem?", None, False),
    "nothing but the same slots": (BENCHMARK_ITEMS[-1][1], 7, False),
    "at the end of a very long text": (
        f"{random_text(Random(1), 100_000)} {ORIGINAL}",
        1,
        False,
    ),
}
CLEAN_CASES = {
    "one name replaced by two": QUESTION_TEMPLATE.format(
        "Al", 12, "miles", "Li", "Bo", 3, "miles", "Cy"
    ),
    "two names replaced by one": QUESTION_TEMPLATE.format(
        "Al", 5, "km", "Al", "Al", 4, "km", "Al"
    ),
    "twelve of its words": " ".join(PASSAGE[5:17]),
    "nothing but other slots": "1 2 3 4 5 6 7 8 9",
    "an item too short to tell": "yes",
}


@pytest.fixture(scope="module")
def items(table):
    return table(BENCHMARK_ITEMS, item_id="int64", text="string")


@pytest.fixture(scope="module")
def found(documents, items) -> dict[str, tuple]:
    cases = {name: leak[0] for name, leak in CONTAMINATED_CASES.items()} | CLEAN_CASES
    docs_df = documents(
        [f"some words before: {text} and some after" for text in cases.values()]
    )
    leaks = rows(find_leaks(docs_df, items), "doc_id", "item_id", "reparameterised")
    assert len(leaks) == len({leak[0] for leak in leaks})
    return {list(cases)[doc_id]: tuple(rest) for doc_id, *rest in leaks}


@pytest.mark.parametrize("case", CONTAMINATED_CASES)
def test_detects_leaked_benchmark_item(found, case):
    assert found[case] == CONTAMINATED_CASES[case][1:]


@pytest.mark.parametrize("case", CLEAN_CASES)
def test_similar_clean_text_is_not_flagged(found, case):
    assert case not in found


def test_flags_edge_case_rows_independently_without_broadcast(
    documents, items, monkeypatch
):
    monkeypatch.setattr("tallyroll.llm.decontamination.BROADCAST_BYTES", -1)
    monkeypatch.setattr("tallyroll.llm.corpus.BROADCAST_ROWS", -1)
    contaminated = [(None, ORIGINAL), (50, REWRITTEN), (50, REWRITTEN)]
    docs_df = documents(
        [*EDGE_CASE_TEXTS, (None, "clean"), (50, "clean"), *contaminated]
    )
    flags_df = flag_contamination(docs_df, items)
    assert flags_df.count() == docs_df.count()
    assert rows(flags_df.where("contaminated")) == [
        (None, True, 1, 0),
        *[(50, True, 1, 1)] * 2,
    ]
    assert rows(decontaminate(docs_df, items)) == [
        r for r in rows(docs_df) if r[:2] not in contaminated
    ]


def test_shared_instruction_prefix_does_not_cause_join_explosion(
    documents, table, monkeypatch
):
    rng = Random(2)
    short_prefix = random_text(rng, 10)
    long_prefix = random_text(rng, 15)
    questions = [f"own{'s' * i} {random_text(rng, 20)}" for i in range(70)]
    prompts = [
        f"{short_prefix if i < 50 else long_prefix} {question}"
        for i, question in enumerate(questions)
    ]
    items_df = table(list(enumerate(prompts)), item_id="int64", text="string")
    excerpts = [" ".join(prompts[7].split()[:length]) for length in (13, 12)]
    docs_df = documents(
        [
            *excerpts,
            long_prefix,
            *(f"{short_prefix} {random_text(rng, 20)}" for _ in range(200)),
        ]
    )

    hit_counts = []
    original_passages = decontamination._passages
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda hits: hit_counts.append(hits.count()) or original_passages(hits),
    )
    leaks = rows(find_leaks(docs_df, items_df), "doc_id", "item_id", "matched_tokens")
    assert leaks == [(0, 7, 13), *((2, item_id, 15) for item_id in range(50, 70))]
    assert hit_counts[0] < 200


def test_handles_empty_corpus_or_benchmark(documents, items, table):
    assert decontaminate(documents([]), items).count() == 0
    assert decontaminate(
        documents([ORIGINAL]), table([], item_id="int64", text="string")
    ).count()


def test_job_matches_substring_search_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    item_texts = [
        text
        for (text,) in rows(spark.read.parquet(f"{source}/benchmark.parquet"), "text")
    ]
    docs = rows(spark.read.parquet(f"{source}/documents.parquet"), "doc_id", "text")

    def normalize(text: str) -> str:
        return "".join(filter(str.isalpha, text.lower()))

    item_texts, docs = list(map(normalize, item_texts)), [
        (doc_id, normalize(text)) for doc_id, text in docs
    ]
    expected = [
        (doc_id, any(item in text for item in item_texts)) for doc_id, text in docs
    ]
    assert rows(benchmark_leaks(spark, source), "doc_id", "contaminated") == expected
