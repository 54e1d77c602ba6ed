"""Token counting with vectorized byte-pair encoding (BPE).

A task holds the distinct pre-tokens of a batch as one ragged array of symbols. In every round,
each sequence merges all occurrences of its own lowest-ranked pair. The number of symbols that
remain is the token count.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallyroll.llm.byte_level import CHUNK_BATCH_BYTES, split_into_chunks, is_byte_level
from tallyroll.llm.corpus import texts
from tallyroll.llm.ragged import (
    is_run_start,
    split_batches,
    lengths_to_offsets,
    row_numbers,
    row_sums,
)

NO_MERGE = np.iinfo(np.int32).max
CHUNKS_PER_BATCH = 20_000


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (in UTF-8) and ``n_tokens`` for each input row.

    Counts match the tokenizers library with ``add_special_tokens=False``; a special token that
    appears in the text counts as one token. The tokenizer file must define a byte-level BPE and
    is read only on the driver. No shuffle is required.

    Null text is treated as empty and has no tokens. Text is never truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    if not is_byte_level(definition):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    merge_table = MergeTable(definition)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=CHUNK_BATCH_BYTES):
            chunk_indices, offsets, chunks = split_into_chunks(batch["text"])
            counts = np.zeros(len(chunks), np.int64)
            for start in range(0, len(chunks), CHUNKS_PER_BATCH):
                chunk_slice = slice(start, start + CHUNKS_PER_BATCH)
                counts[chunk_slice] = merge_table.count(chunks[chunk_slice].to_pylist())
            n_tokens = pa.array(row_sums(counts[chunk_indices], offsets))
            yield batch.select(["doc_id", "n_bytes"]).append_column(
                "n_tokens", n_tokens
            )

    docs_with_size = texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    return docs_with_size.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class MergeTable:
    """BPE merge rules stored as sorted arrays, with pairs encoded as ``left * width + right``."""

    def __init__(self, definition: dict):
        vocabulary, merges = definition["model"]["vocab"], definition["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self.width = max(vocabulary.values()) + 1
        pairs = np.array(
            [vocabulary[a] * self.width + vocabulary[b] for a, b in merges]
        )
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges])

        # The pre-tokenizer maps each byte to one printable character.
        alphabet = [ord(char) for char in ByteLevel.alphabet()]
        self.symbol_of = np.zeros(max(alphabet) + 1, np.int64)
        self.symbol_of[alphabet] = [
            vocabulary[chr(code_point)] for code_point in alphabet
        ]
        self.joinable = np.zeros((len(self.symbol_of),) * 2, bool)
        for left, right in merges:
            self.joinable[ord(left[-1]), ord(right[0])] = True

        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self.special = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

    def count(self, chunks: list[str]) -> np.ndarray:
        """Return the number of tokens in each text chunk."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        pre_tokens, ends, special_counts = [], [0], []
        for text in chunks:
            parts = self.special.split(text)
            pre_tokens += [
                pre_token for part in parts for pre_token, _ in pre_tokenize(part)
            ]
            ends.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(list(map(len, pre_tokens)))

        # Also split between bytes that no merge can join, so very long words take few rounds.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[code_points[:-1], code_points[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_counts = self.survivors(self.symbol_of[code_points], boundaries)
        return (
            row_sums(token_counts, np.searchsorted(boundaries, offsets[ends]))
            + special_counts
        )

    def survivors(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each sequence after applying all merges."""
        counts = np.zeros(len(offsets) - 1, np.int64)
        rows = row_numbers(offsets)
        ranks = self._ranks(symbols, rows, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(is_run_start(rows))
            lengths = np.diff(starts, append=len(rows))
            counts[rows[starts]] = lengths
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            keep_mask = min_ranks != NO_MERGE
            left_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[left_idx] = self.merged[ranks[left_idx]]
            keep_mask[left_idx + 1] = False

            changed_mask = np.zeros(len(symbols), bool)
            changed_mask[left_idx] = changed_mask[left_idx - 1] = True
            symbols = symbols[keep_mask]
            rows = rows[keep_mask]
            ranks = ranks[keep_mask]
            stale_idx = np.flatnonzero(changed_mask[keep_mask])
            ranks[stale_idx] = self._ranks(symbols, rows, stale_idx)
        return counts

    def _ranks(
        self, symbols: np.ndarray, rows: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each given index, or ``NO_MERGE``."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pairs = symbols[left_idx] * self.width + symbols[right_idx]
        pair_idx = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        is_merge = (
            (self.pairs[pair_idx] == pairs)
            & (rows[left_idx] == rows[right_idx])
            & (left_idx < right_idx)
        )
        return np.where(is_merge, self.ranks[pair_idx], NO_MERGE)


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run (as in "aaaa"), starting with the first."""
    positions = np.arange(len(left_idx))
    run_starts = np.maximum.accumulate(
        np.where(is_run_start(left_idx - positions), positions, 0)
    )
    return left_idx[(positions - run_starts) % 2 == 0]
