"""Find items shared between sets, optimized for large inputs where most items are unique.

Items are 64-bit hashes, shuffled in packed blocks. Two optimizations keep frequent items cheap:

- Within a batch, the group of sets containing an item is identified by a single *holder* id. Each
  item therefore emits one posting per batch, even if a third of all sets contain it.
- Items that occur in exactly the same sets, such as the shingles of a copied passage, are collapsed
  into one weighted *token*.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.ragged import (
    is_run_start,
    to_binary_array,
    flatten_bytes,
    row_numbers,
    mix64,
    spans,
)
from tallyroll.operators.joins import skew_join
from tallyroll.session import get_partition_count
from tallyroll.sources.workspace import materialize

# Target entries per hash-range bucket. A task loads one bucket into memory at a time.
BUCKET_ENTRIES = 2_000_000
MAX_TASKS = 2**17

# A holder id is the partition id followed by a task-local counter of this many bits.
HOLDER_BITS = 38

ENTRY_DTYPE = np.dtype([("item", "<u8"), ("holder", "<u4"), ("count", "<u4")])
MEMBER_COLUMNS = ("holder", "id", "size", "alone")
OUTPUT_COLUMNS = (*MEMBER_COLUMNS, "token", "frequency", "weight")


class SetBatch(NamedTuple):
    """A batch of set ids and their items, stored as a ragged array that may contain duplicates."""

    ids: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


Extractor = Callable[[Iterator[pa.RecordBatch]], Iterator[SetBatch]]


def find_shared_items(
    df: DataFrame, extract: Extractor, n_items: int
) -> tuple[DataFrame, DataFrame]:
    """Return all set sizes (id, size) and shared tokens (id, size, token, frequency, weight).

    A token represents ``weight`` items that occur in ``frequency`` sets (at least two). ``extract``
    builds the sets from ``df``, whose row order must be deterministic across task retries.
    ``n_items`` estimates the total size of all sets and affects only the number of tasks.
    """
    min_buckets = max(1, math.ceil(n_items / BUCKET_ENTRIES))
    n_partitions = get_partition_count(df.sparkSession, min(min_buckets, MAX_TASKS))
    scatter = partial(
        _scatter_postings, extract, n_partitions * math.ceil(min_buckets / n_partitions)
    )
    postings = materialize(
        df.mapInArrow(
            scatter, "bucket int, first_holder long, entries binary, members binary"
        )
        .repartitionById(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            _gather_postings, ", ".join(f"{name} long" for name in OUTPUT_COLUMNS)
        ),
        compression="zstd",
    )
    members = postings.where("id IS NOT NULL")
    tokens = (
        postings.where("token IS NOT NULL")
        .groupBy("holder", "token", "frequency")
        .agg(F.sum("weight").alias("weight"))
    )
    shared = skew_join(members.select("holder", "id", "size"), tokens, ["holder"]).drop(
        "holder"
    )
    return members.where("alone = 1").select("id", "size"), shared


def _scatter_postings(
    extract: Extractor, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch, emit one block of entries per bucket and one block of holder members."""
    partition_id = TaskContext.get().partitionId()
    holder_offset = partition_id << HOLDER_BITS
    for sets in extract(batches):
        entries, members = _build_inverted_index(sets)
        bucket_ids = (entries["item"] >> np.uint64(32)) * np.uint64(
            buckets
        ) >> np.uint64(32)
        starts = np.flatnonzero(is_run_start(bucket_ids))
        member_offsets = np.append(np.zeros(len(starts) + 1, np.int64), members.size)
        yield pa.record_batch(
            {
                "bucket": np.append(bucket_ids[starts], partition_id % buckets).astype(
                    np.int32
                ),
                "first_holder": np.full(len(starts) + 1, holder_offset),
                "entries": _pack(entries, np.append(starts, [len(entries)] * 2)),
                "members": to_binary_array(members.ravel(), member_offsets),
            }
        )
        holder_offset += int(members[-1, 0]) + 1


def _build_inverted_index(sets: SetBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per distinct item in ascending order, and the holders' ``MEMBER_COLUMNS``.

    Each set is a singleton holder identified by its index. Multi-set holders are numbered next.
    """
    n_sets = len(sets.ids)
    order = np.argsort(sets.items)
    items = sets.items[order]
    is_new = is_run_start(items)
    pairs = np.sort((np.cumsum(is_new) << 32) | row_numbers(sets.offsets)[order])
    pairs = pairs[is_run_start(pairs)]
    rows = pairs & 0xFFFFFFFF
    starts = np.flatnonzero(is_run_start(pairs >> 32))

    entries = np.empty(len(starts), ENTRY_DTYPE)
    counts = np.diff(starts, append=len(pairs))
    entries["item"], entries["holder"], entries["count"] = (
        items[is_new],
        rows[starts],
        counts,
    )
    shared_indices = np.flatnonzero(counts > 1)
    signatures = np.add.reduceat(mix64(np.arange(n_sets))[rows], starts)[shared_indices]
    _, first_indices, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    entries["holder"][shared_indices] = n_sets + group_ids

    representatives = shared_indices[first_indices]
    members = np.append(
        np.arange(n_sets), rows[spans(starts[representatives], counts[representatives])]
    )
    n_members = np.append(np.ones(n_sets, np.int64), counts[representatives])
    holders = np.repeat(np.arange(len(n_members)), n_members)
    sizes = np.bincount(rows, minlength=n_sets)
    return entries, np.column_stack(
        (holders, sets.ids[members], sizes[members], holders < n_sets)
    )


def _gather_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the holder membership rows and aggregate each bucket's entries into tokens."""
    for _, blocks in groupby(
        _split_by_bucket(batches), lambda block: block["bucket"][0].as_py()
    ):
        entries, holders = [], []
        for block in blocks:
            holder_offsets = block["first_holder"].to_numpy()
            unpacked, lengths = _unpack(block["entries"])
            entries.append(unpacked)
            holders.append(np.repeat(holder_offsets, lengths) + unpacked["holder"])

            data, offsets = flatten_bytes(block["members"])
            members = data.view(np.int64).reshape(-1, len(MEMBER_COLUMNS)).T.copy()
            members[0] += np.repeat(
                holder_offsets, np.diff(offsets) // (8 * len(MEMBER_COLUMNS))
            )
            yield from _to_output_batches(pa.table(dict(zip(MEMBER_COLUMNS, members))))
        entries = np.concatenate(entries)
        holders = np.concatenate(holders)
        yield from _to_output_batches(_build_tokens(entries, holders))


def _split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [
            *np.flatnonzero(is_run_start(batch["bucket"].to_numpy())),
            batch.num_rows,
        ]
        yield from (
            batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )


def _build_tokens(entries: np.ndarray, holders: np.ndarray) -> pa.Table:
    """Build weighted tokens, each keyed by a hash of its holders so ids agree across buckets."""
    order = np.argsort(entries["item"])
    is_new = is_run_start(entries["item"][order])
    is_shared = ~is_new | ~np.roll(is_new, -1) | (entries["count"][order] > 1)
    order = order[is_shared]
    starts = np.flatnonzero(is_new[is_shared])
    lengths = np.diff(starts, append=len(order))
    tokens = np.add.reduceat(mix64(holders[order]), starts).view(np.int64)
    frequencies = np.add.reduceat(entries["count"][order], starts, dtype=np.int64)
    postings = pa.table(
        {
            "holder": holders[order],
            "token": np.repeat(tokens, lengths),
            "frequency": np.repeat(frequencies, lengths),
        }
    )
    counts = postings.group_by(postings.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "weight"}).sort_by("holder")


def _to_output_batches(table: pa.Table) -> list[pa.RecordBatch]:
    nulls = pa.nulls(table.num_rows, pa.int64())
    columns = [
        table[name] if name in table.column_names else nulls for name in OUTPUT_COLUMNS
    ]
    return pa.table(columns, OUTPUT_COLUMNS).to_batches()


def _pack(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each block by byte plane, which lets shuffle compression halve its size."""
    planes = entries.view(np.uint8).reshape(-1, ENTRY_DTYPE.itemsize).T
    packed = np.empty(planes.size, np.uint8)
    for plane, positions in zip(planes, _byte_plane_positions(offsets)):
        packed[positions] = plane
    return to_binary_array(packed, offsets * ENTRY_DTYPE.itemsize)


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed, offsets = flatten_bytes(column)
    offsets = offsets // ENTRY_DTYPE.itemsize
    planes = [packed[positions] for positions in _byte_plane_positions(offsets)]
    return np.column_stack(planes).ravel().view(ENTRY_DTYPE), np.diff(offsets)


def _byte_plane_positions(offsets: np.ndarray) -> Iterator[np.ndarray]:
    lengths = np.diff(offsets)
    positions = spans(offsets[:-1] * ENTRY_DTYPE.itemsize, lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(ENTRY_DTYPE.itemsize):
        yield positions
        positions += strides
