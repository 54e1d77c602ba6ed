"""Tests for WARC I/O. The pages and the fake records embedded in them are synthetic test data."""

import gzip
from hashlib import sha256
from random import Random

import pytest
from pyspark.errors import PythonException

from tallyroll.llm.queries import warc_archive
from tallyroll.llm.warc import (
    find_reachable_offsets,
    read_warc,
    resolve_pages,
    write_warc,
)
from tallyroll.llm.warc_format import serialize_record
from tests.llm.support import assert_matches_sql, random_text
from tests.support.compare import rows

PAGE_SCHEMA = {"page_id": "int64", "url": "string", "html": "string"}


def forged(compress: bool) -> bytes:
    return serialize_record({"WARC-Type": "forged"}, b"not a real record", compress)


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_revisits_for_duplicates_of_at_least_100_bytes(
    compress, spark, table, tmp_path
):
    html_100_bytes = "é" * 50
    long_html = random_text(Random(0), 50_000)
    fake_records = forged(False).decode() * 3
    pages = [
        (9, "http://a/\r\nWARC-Type: x é", html_100_bytes),
        (3, None, html_100_bytes),
        (5, "", html_100_bytes),
    ]
    pages += [
        (5, "", html_100_bytes),
        (None, "u", html_100_bytes),
        (1, "u", "x" * 99),
        (2, "u", "x" * 99),
    ]
    pages += [
        (6, "u", None),
        (7, "u", ""),
        (8, "u", long_html),
        (10, "u", fake_records),
    ]
    write_warc(table(pages, **PAGE_SCHEMA), str(tmp_path / "a b"), compress=compress)
    records_df = read_warc(spark, str(tmp_path / "a b"), range_bytes=100_000)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (5, 9) else ("response", None)
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    assert rows(resolve_pages(records_df)) == sorted(
        expected, key=lambda row: row[0] or 0
    )
    assert ("http://a/%0D%0AWARC-Type:%20x%20%C3%A9", b"") in rows(
        records_df, "url", "payload"
    )


def test_records_embedded_in_payloads_are_ignored_regardless_of_split_boundaries(
    spark, tmp_path
):
    expected = []
    for name, compress in (("plain.warc", False), ("packed.warc.gz", True)):
        # An uncompressed fake record that ends with the enclosing payload chains to a real record.
        blocks = [
            (forged(compress) * copies)[: None if compress else -4]
            for copies in range(1, 9)
        ]
        records = [
            serialize_record({"WARC-Type": "resource"}, block, False)
            for block in blocks
        ]
        encoded_records = [
            gzip.compress(record, 0) if compress else record for record in records
        ]
        (tmp_path / name).write_bytes(b"".join(encoded_records))
        expected += [("resource", block) for block in blocks]
    (tmp_path / "empty.warc").touch()
    result_df = read_warc(spark, str(tmp_path), range_bytes=211)
    assert rows(result_df, "record_type", "payload") == sorted(expected)


def test_pointer_jumping_keeps_only_offsets_reachable_from_file_start(spark):
    reachable = [
        ("f", offset, offset + 10 if offset < 100 else None)
        for offset in range(0, 110, 10)
    ]
    unreachable = [("f", 5, 15), ("f", 15, 30), ("g", 7, 9), ("g", 9, None)]
    links_df = spark.createDataFrame(
        reachable + unreachable, "file string, offset long, jump long"
    )
    assert rows(find_reachable_offsets(links_df)) == [link[:2] for link in reachable]


@pytest.mark.parametrize(
    "content", [forged(False) + forged(False)[:-9], b"junk" + forged(False)]
)
def test_broken_record_chain_raises(content, spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(content)
    with pytest.raises(PythonException, match="no record at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, table, tmp_path):
    write_warc(table([], **PAGE_SCHEMA), str(tmp_path))
    assert rows(resolve_pages(read_warc(spark, str(tmp_path)))) == []


def test_job_matches_sql_definition(spark, data_dir):
    source = str(data_dir / "sf0.01")
    assert_matches_sql(warc_archive(spark, source), "warc_archive", source)
