"""Compact binary storage for token ids, sorted by ascending ``doc_id``.

Ids are replaced by their corpus-wide frequency rank, so most take a single byte when encoded with
:mod:`varbyte`. An output folder contains:

- ``ranks.bin``: the id of each rank, as little-endian unsigned 32-bit integers.
- ``shard-N.bin``: a sequence of blocks. Each consists of a ``BLOCK_HEADER``, one
  ``DOCUMENT_DTYPE`` entry per document, the control bytes, and the data bytes.
- ``blocks``: a Parquet index of the blocks, with the number of ids before each. It is written
  last, so a folder without it is incomplete.
"""

import json
import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyroll.functions.numbers import truncating_div
from tallyroll.llm import varbyte
from tallyroll.llm.byte_level import (
    CHUNK_BATCH_BYTES,
    IS_WHITESPACE_END_BYTE,
    split_into_chunks,
    is_byte_level,
)
from tallyroll.llm.corpus import texts
from tallyroll.llm.ragged import (
    is_run_start,
    to_binary_array,
    split_batches,
    flatten_bytes,
    lengths_to_offsets,
)
from tallyroll.llm.storage import create_output_folder, whole_file
from tallyroll.operators.series import Series
from tallyroll.operators.steps import running_sum
from tallyroll.session import get_partition_count
from tallyroll.sources.filesystem import open_file, qualify_path
from tallyroll.sources.workspace import materialize, passing_steps

MAGIC = b"TOK1"
# Magic bytes, counts of documents, control bytes and data bytes, and the CRC-32 of the block body.
BLOCK_HEADER = "<4sIQQI"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("lacks_id", "?")])

# Defines the row order across shards. The last field is only a tiebreaker for duplicate rows.
SORT_KEY_DTYPE = np.dtype(
    [("has_id", "?"), ("doc_id", "<i8"), ("content", "<i8"), ("row", "<i8")]
)

# Shards grow once MAX_SHARDS is reached. Their bounds come from up to about MAX_SAMPLES sort keys.
SHARD_TOKENS = 2**26
MAX_SHARDS = 2**16
SAMPLES_PER_SHARD = 512
MAX_SAMPLES = 2**21

BLOCK_BYTES = 2**20
TOKENIZER_CALL_BYTES = 4096


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document once, append ``end_id``, and write the ids to an empty folder.

    Null or empty text produces only the end id, and text is never truncated. Every row is written,
    including duplicates: null ids sort first, and rows with equal ids are ordered by content hash.
    Shards are roughly balanced by token count, even if most rows share an id. Other columns are
    ignored. Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    with passing_steps(spark):
        encoder = Encoder(tokenizer_path, end_id)
        encoded = materialize(_tokenize_documents(docs, encoder), compression="zstd")
        frequencies = _count_token_frequencies(encoded, encoder)
        ids_by_rank = np.argsort(-frequencies, kind="stable").astype("<u4")
        with whole_file(folder, "ranks.bin") as stream:
            stream.write(ids_by_rank.tobytes())

        n_tokens = int(frequencies.sum())
        n_shards = get_partition_count(
            spark, min(math.ceil(n_tokens / shard_tokens), MAX_SHARDS)
        )
        ranks = np.argsort(ids_by_rank).astype("<u4")
        compress = partial(
            _compress_documents,
            encoder.id_type,
            ranks,
            _sample_shard_bounds(encoded, n_tokens, n_shards),
        )
        blocks = (
            encoded.mapInArrow(
                compress,
                "shard int, doc_id long, content long, n_tokens long, control binary, data binary",
            )
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("doc_id", "content")
            .mapInArrow(
                partial(_write_shard, folder),
                "shard long, offset long, length long, n_tokens long",
            )
        )
        block_index = Series.of(blocks, [], ["shard", "offset"]).scan(
            end=running_sum("n_tokens")
        )
        start = (F.col("end") - F.col("n_tokens")).alias("start")
        block_index.select(*blocks.columns, start).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents, and ``ids`` holds the document's
    token ids as little-endian unsigned 32-bit integers. A corrupt block raises an error.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    n_partitions = get_partition_count(
        spark, blocks.count() * BLOCK_BYTES // SHARD_TOKENS
    )
    return blocks.repartitionByRange(n_partitions, "shard", "offset").mapInArrow(
        partial(_read_blocks, qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class Encoder:
    """Encodes text as token ids using the tokenizers library."""

    def __init__(self, path: str, end_id: int):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.end_id = end_id
        self.n_ids = max(end_id, *vocabulary.values()) + 1
        self.id_type = np.min_scalar_type(self.n_ids - 1)

        self.by_chunks = is_byte_level(definition)
        self.token_bytes = np.zeros(self.n_ids, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in definition["added_tokens"]:
            self.token_bytes[token["id"]] = len(token["content"].encode())

    def encode(self, column: pa.Array) -> pa.Array:
        """Return each text's ids followed by the end id, as the bytes of an ``id_type`` array."""
        ids, offsets = (
            self._by_chunks(column) if self.by_chunks else self._whole(column)
        )
        terminated_ids = np.insert(ids, offsets[1:], self.end_id)
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        rows = [
            np.array(encode([text])[0].ids, self.id_type) for text in column.to_pylist()
        ]
        return np.concatenate([np.empty(0, self.id_type), *rows]), lengths_to_offsets(
            list(map(len, rows))
        )

    def _by_chunks(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct chunk once, in batches, and split the ids by token byte length."""
        chunk_indices, offsets, chunks = split_into_chunks(column)
        data, bounds = flatten_bytes(chunks)
        starts = bounds[:-1]
        can_concat = (data[starts] == ord(" ")) & ~IS_WHITESPACE_END_BYTE[
            data[starts - 1]
        ]
        call_bounds = np.append(
            starts[~can_concat | is_run_start(starts // TOKENIZER_CALL_BYTES)],
            len(data),
        )
        ids, _ = self._whole(to_binary_array(data, call_bounds).cast(pa.string()))
        id_bounds = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), bounds)
        ordered_ids = pa.LargeListArray.from_arrays(id_bounds, ids).take(chunk_indices)
        return ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()[offsets]


def _tokenize_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=CHUNK_BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    derived_columns = {
        "n_tokens": truncating_div(F.length("ids"), encoder.id_type.itemsize),
        "content": F.xxhash64("ids"),
        "row": F.monotonically_increasing_id(),
    }
    return (
        texts(docs)
        .mapInArrow(encode_partition, "doc_id long, ids binary")
        .withColumns(derived_columns)
    )


def _count_token_frequencies(encoded: DataFrame, encoder: Encoder) -> np.ndarray:
    """Count occurrences of each id. The collected result is bounded by the vocabulary size."""
    id_type, n_ids = encoder.id_type, encoder.n_ids

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=n_ids
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(count_ids, "id long, count long")
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    frequencies = np.zeros(n_ids, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return frequencies


def _sample_shard_bounds(
    encoded: DataFrame, n_tokens: int, n_shards: int
) -> np.ndarray:
    """Return the sort keys after which a new shard begins, without reading the token ids.

    Rows are sampled in proportion to their length, and each represents at least ``stride`` tokens.
    """
    stride = n_tokens // min(n_shards * SAMPLES_PER_SHARD, MAX_SAMPLES) + 1
    is_sampled = F.pmod(F.xxhash64("row"), F.lit(stride)) < F.col("n_tokens")
    sample = encoded.where(is_sampled).drop("ids").toArrow()
    sort_keys = _to_sort_keys(sample)
    if not len(sort_keys):
        return sort_keys
    order = np.argsort(sort_keys)
    cum_weights = np.cumsum(np.maximum(sample["n_tokens"].to_numpy(), stride)[order])
    return sort_keys[
        order[
            np.searchsorted(
                cum_weights, np.arange(1, n_shards) / n_shards * cum_weights[-1]
            )
        ]
    ]


def _to_sort_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    sort_keys = np.empty(rows.num_rows, SORT_KEY_DTYPE)
    columns = (
        rows["doc_id"].is_valid(),
        rows["doc_id"].fill_null(0),
        rows["content"],
        rows["row"],
    )
    for name, column in zip(SORT_KEY_DTYPE.names, columns):
        sort_keys[name] = column.to_numpy(zero_copy_only=False)
    return sort_keys


def _compress_documents(
    id_type: np.dtype,
    ranks: np.ndarray,
    bounds: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Varbyte-encode each document before the shuffle to minimize shuffle size."""
    for batch in split_batches(batches, "ids"):
        ids, offsets = flatten_bytes(batch["ids"])
        offsets = offsets // id_type.itemsize
        control, data = varbyte.encode(ranks[ids.view(id_type)], offsets)
        yield pa.record_batch(
            {
                "shard": np.searchsorted(bounds, _to_sort_keys(batch)).astype(np.int32),
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "n_tokens": np.diff(offsets),
                "control": to_binary_array(*control),
                "data": to_binary_array(*data),
            }
        )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _write_shard(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches, "data", BLOCK_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    blocks = []
    with whole_file(folder, _shard_name(shard)) as stream:
        for batch in chain([first_batch], batches):
            block, n_tokens = _block(batch), int(batch["n_tokens"].to_numpy().sum())
            location = {"shard": shard, "offset": stream.tell(), "length": len(block)}
            blocks.append(location | {"n_tokens": n_tokens})
            stream.write(block)
    yield pa.RecordBatch.from_pylist(blocks)


def _block(batch: pa.RecordBatch) -> bytes:
    entries = np.empty(batch.num_rows, DOCUMENT_DTYPE)
    entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    entries["n_tokens"] = batch["n_tokens"].to_numpy()
    entries["lacks_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    control, data = (flatten_bytes(batch[name])[0] for name in ("control", "data"))
    body = b"".join(part.tobytes() for part in (entries, control, data))
    sizes = (len(entries), len(control), len(data))
    return struct.pack(BLOCK_HEADER, MAGIC, *sizes, zlib.crc32(body)) + body


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{folder}/ranks.bin") as stream:
        ids_by_rank = np.frombuffer(stream.read(), "<u4")
    for location in chain.from_iterable(batch.to_pylist() for batch in batches):
        file = f"{folder}/{_shard_name(location['shard'])}"
        with open_file(file) as stream:
            block = stream.read_at(location["length"], location["offset"])
        magic, n_documents, n_control, _, checksum = struct.unpack_from(
            BLOCK_HEADER, block
        )
        body = np.frombuffer(block, np.uint8, offset=struct.calcsize(BLOCK_HEADER))
        if magic != MAGIC or zlib.crc32(body) != checksum:
            raise ValueError(f"damaged block at byte {location['offset']} of {file}")

        section_offsets = np.cumsum([n_documents * DOCUMENT_DTYPE.itemsize, n_control])
        entries, control, data = np.split(body, section_offsets)
        entries = entries.view(DOCUMENT_DTYPE)
        counts = entries["n_tokens"].astype(np.int64)
        offsets = lengths_to_offsets(counts)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["lacks_id"].copy()
                ),
                "start": location["start"] + offsets[:-1],
                "n_tokens": counts,
                "ids": to_binary_array(
                    ids_by_rank[varbyte.decode(control, data, counts)], offsets
                ),
            }
        )
