"""Tests that token files round-trip the output of the tokenizers library exactly."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyroll.llm import varbyte
from tallyroll.llm.corpus import get_tokenizer_path
from tallyroll.llm.queries import TOKENIZER, export_tokens
from tallyroll.llm.ragged import lengths_to_offsets
from tallyroll.llm.storage import whole_file
from tallyroll.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.compare import rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 2**16, 2**24]))
    )
)
def test_varbyte_round_trips_with_minimal_bytes(sequences):
    values = [value for row in sequences for value in row]
    counts = np.array(list(map(len, sequences)), np.int64)
    (control, _), (data, _) = varbyte.encode(
        np.array(values, np.uint32), lengths_to_offsets(counts)
    )
    assert varbyte.decode(control, data, counts).tolist() == values
    assert len(data) == sum(max(1, (value.bit_length() + 7) // 8) for value in values)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_files_contain_reference_token_ids_ordered_by_doc_id(
    name, spark, documents, tmp_path
):
    rng = Random(1)
    fragments = [*"ab  \n'é ", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 60_000),
        *(random_text(rng, 40) for _ in range(40)),
    ]
    texts += ["".join(rng.choices(fragments, k=20)) for _ in range(200)]
    docs = [*zip(rng.sample(range(-900, 900), len(texts)), texts), (2**63 - 1, "last")]
    docs = [(None, "no id"), *sorted([*docs, docs[9]], key=lambda doc: doc[0])]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    output_dir = tmp_path / "a b%20c"
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in docs
    ]

    shuffled_df = documents(rng.sample(docs, len(docs)))
    write_token_files(
        shuffled_df,
        str(output_dir),
        get_tokenizer_path(name),
        end_id=2,
        shard_tokens=20_000,
    )
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in docs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == token_ids
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, token_ids))
    )

    frequency = Counter(id_ for row in token_ids for id_ in row)
    counts_by_rank = [
        frequency[id_] for id_ in np.fromfile(output_dir / "ranks.bin", "<u4").tolist()
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    assert len(list(output_dir.glob("shard-*.bin"))) > 1


@pytest.mark.parametrize("pile", ["null ids", "equal rows", "long texts"])
def test_skewed_input_is_distributed_across_shards(pile, spark, documents, tmp_path):
    rng = Random(2)
    make_skewed_doc = {
        "null ids": lambda _: (None, random_text(rng, 10)),
        "equal rows": lambda _: (7, random_text(Random(0), 10)),
        "long texts": lambda i: (-i, random_text(rng, 200 if i < 50 else 1)),
    }[pile]
    docs = [
        *((i, random_text(rng, 10)) for i in range(1000)),
        *map(make_skewed_doc, range(1000)),
    ]
    actual = rows(
        export_tokens(documents(docs), str(tmp_path)), "start", "n_tokens", "doc_id"
    )
    starts, counts, doc_ids = zip(*actual)
    assert list(starts) == [0, *accumulate(counts)][:-1]
    assert list(doc_ids) == sorted(
        (id_ for id_, _ in docs), key=lambda id_: (id_ is not None, id_)
    )
    shards_df = (
        spark.read.parquet(f"{tmp_path}/blocks").groupBy("shard").sum("n_tokens")
    )
    assert max(n_tokens for _, n_tokens in rows(shards_df)) < sum(counts) / 5


def test_empty_input_exports_no_documents(documents):
    assert rows(export_tokens(documents([]))) == []


def test_detects_corruption_and_rejects_existing_output(spark, documents, tmp_path):
    export_tokens(documents(["some text"]), str(tmp_path))
    with pytest.raises(FileExistsError):
        export_tokens(documents(["other text"]), str(tmp_path))
    # Flip one bit to simulate corruption.
    (shard,) = tmp_path.glob("shard-*.bin")
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 1]))
    with pytest.raises(PythonException, match="damaged block"):
        read_token_files(spark, str(tmp_path)).collect()


def test_interrupted_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(InterruptedError), whole_file(
        f"file:{tmp_path}", "shard"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard").exists()
    with whole_file(f"file:{tmp_path}", "shard") as stream:
        stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]
