"""Tests for token counts against the tokenizers library."""

from random import Random
from string import ascii_lowercase

import pytest
from tokenizers import Tokenizer

from tallyroll.llm.corpus import get_tokenizer_path
from tallyroll.llm.queries import TOKENIZER, token_counts
from tallyroll.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.compare import rows


def reference_token_counts(texts: list[str | None]) -> list[tuple[int, int]]:
    non_null_texts = [text or "" for text in texts]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    encodings = tokenizer.encode_batch_fast(non_null_texts, add_special_tokens=False)
    return [
        (len(text.encode()), len(encoding.ids))
        for text, encoding in zip(non_null_texts, encodings)
    ]


def test_counts_match_reference_on_edge_case_and_very_long_texts(documents):
    rng = Random(0)
    fragments = [*"aab  \n\t'.0é 　💳", "'s", "the", "<|endoftext|>", "\U000e01f0", "Ᲊ"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("a" * length for length in range(1, 20)),
        "-" * 100_001,
        " " * 5_000,
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        random_text(rng, 100_000),
        "".join(rng.choices(ascii_lowercase, k=50_000)),
    ]
    expected = [(i, *counts) for i, counts in enumerate(reference_token_counts(texts))]
    assert (
        rows(count_tokens(documents(texts), get_tokenizer_path(TOKENIZER))) == expected
    )


def test_preserves_null_ids_and_duplicates_and_handles_empty_input(documents):
    docs_df = documents([(None, "a b"), (1, "a"), (1, "a")])
    assert rows(count_tokens(docs_df, get_tokenizer_path(TOKENIZER))) == [
        (None, 3, 2),
        *[(1, 1, 1)] * 2,
    ]
    assert count_tokens(documents([]), get_tokenizer_path(TOKENIZER)).count() == 0


def test_rejects_non_byte_level_tokenizer(documents):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(["a"]), get_tokenizer_path("word_bpe_49k.json"))


def test_job_counts_tokens_and_flags_documents_over_the_limit(spark, data_dir):
    source = str(data_dir / "sf0.001")
    ids, texts = zip(
        *rows(spark.read.parquet(f"{source}/documents.parquet"), "doc_id", "text")
    )
    expected = [
        (id_, size, n, n > 1024)
        for id_, (size, n) in zip(ids, reference_token_counts(texts))
    ]
    assert rows(token_counts(spark, source)) == expected
