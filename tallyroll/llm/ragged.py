"""Executor-side helpers for ragged arrays, stored as flat NumPy values and row offsets."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers. Empty rows sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` has at most ``size`` bytes, plus one row of any length."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        bounds = [*np.flatnonzero(is_run_start(starts // size)), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    large_binary = column.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array without copying the values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_slices(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split bytes at ``starts`` and dictionary-encode the slices as (indices, dictionary)."""
    encoded = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(
    column: pa.Array, class_table: np.ndarray, prefix_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's ASCII-lowercased words, with per-text offsets.

    A word is a run of bytes that ``class_table`` maps to the same nonzero class. Each word's hash
    is followed by one prefix hash for each byte length in ``prefix_lengths``.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(column))
    byte_classes = class_table[data]
    is_start = is_run_start(byte_classes)
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    is_word = byte_classes[starts] != 0
    words = (
        to_binary_array(data, np.append(starts, len(data)))
        .filter(is_word)
        .dictionary_encode()
    )
    forms = [
        words.dictionary,
        *(pc.binary_slice(words.dictionary, 0, n) for n in prefix_lengths),
    ]
    hashes = np.column_stack([*map(_hash_values, forms)]).take(
        words.indices.to_numpy(), axis=0
    )
    return hashes.ravel(), np.searchsorted(starts[is_word], offsets) * len(forms)


def _hash_values(column: pa.Array) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
