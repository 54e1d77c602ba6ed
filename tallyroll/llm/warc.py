"""Web archives (WARC 1.1): writing pages with revisit records, and reading files in parallel.

A task that starts in the middle of a file cannot distinguish a record from a payload that looks
like one, so reading takes three steps:

1. Each task finds the candidate records in its byte range and the offset of each one's successor.
2. Pointer jumping from offset 0 finds each range's entry point: its first candidate on the file's
   actual record chain. Jumps within a range are resolved by the task that scanned it.
3. Tasks read their ranges from those entry points. Candidates off the chain are never returned.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyroll.llm import warc_format
from tallyroll.llm.corpus import materialize_lookup_table, spread
from tallyroll.llm.ragged import BATCH_BYTES, split_batches
from tallyroll.llm.storage import create_output_folder, whole_file
from tallyroll.operators.joins import skew_join
from tallyroll.session import get_partition_count
from tallyroll.sources.filesystem import open_file
from tallyroll.sources.workspace import materialize, passing_steps

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RANGE_BYTES = 8 * 2**20
RANGES_PER_TASK = 8

RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
CANDIDATES_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "jump": pa.int64()}
)


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
    date: str = UNKNOWN_DATE,
) -> None:
    """Write one record per row (page_id, url, html) to an empty folder, one file per task.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the smallest
    id is written as a response and the others as revisit records. Only digests are shuffled to
    find duplicates. The id is stored in the ``Page-ID`` field, and with ``compress`` each record
    is a separate gzip member.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``, and characters not allowed in a URI are percent-encoded. A row with a null id
    is always a response. Duplicate rows produce duplicate records. Other columns are ignored, and
    empty input produces no files.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = spread(rows, "page_id").withColumn("digest", F.unhex(F.sha2("payload", 256)))
    with passing_steps(spark):
        can_deduplicate = (F.length("payload") >= revisit_bytes) & F.col(
            "page_id"
        ).isNotNull()
        digests = materialize(rows.where(can_deduplicate).select("page_id", "digest"))
        responses = (
            digests.groupBy("digest")
            .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
            .where("refers_to < last")
        )
        revisits = skew_join(digests, responses, ["digest"]).where(
            "page_id > refers_to"
        )
        revisits = materialize_lookup_table(
            revisits.select("page_id", "digest", "refers_to").distinct()
        )
        write = partial(_write_file, folder, compress, date)
        file_sizes = rows.join(revisits, ["page_id", "digest"], "left").mapInArrow(
            write, "n long"
        )
        file_sizes.write.format("noop").mode("overwrite").save()


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files in a folder as ``RECORDS_SCHEMA`` rows.

    ``headers`` holds the record's fields under lowercase names, and ``payload`` holds its block
    without HTTP headers. Compressed files need one gzip member per record. Empty files and folders
    produce no rows. If a record chain breaks before the end of its file, an error reports the
    offset.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}")
    range_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    )
    with passing_steps(spark) as keep:
        files = files.load(folder).where("length > 0")
        ranges = materialize(
            files.select(F.col("path").alias("file"), range_starts.alias("offset"))
        )
        n_partitions = get_partition_count(spark, ranges.count() // RANGES_PER_TASK)
        candidates = ranges.repartition(n_partitions).mapInArrow(
            partial(_find_candidates, range_bytes), from_arrow_schema(CANDIDATES_SCHEMA)
        )
        entry_points = keep(find_reachable_offsets(materialize(candidates)))
    return entry_points.repartition(n_partitions).mapInArrow(
        partial(_read_ranges, range_bytes), from_arrow_schema(RECORDS_SCHEMA)
    )


def find_reachable_offsets(candidates: DataFrame) -> DataFrame:
    """Return the (file, offset) pairs reachable from offset 0 via (file, offset, jump) links.

    Each iteration adds the targets of the offsets reached so far and doubles the length of all
    jumps.
    """
    join_keys = ["file", "offset"]
    target_cols = ["file", F.col("jump").alias("offset")]
    reached = candidates.where("offset = 0").select(*join_keys)
    possible_entries = candidates.select(*target_cols).union(reached).distinct()
    links = materialize(
        candidates.where(F.col("jump").isNotNull()).join(
            possible_entries, join_keys, "semi"
        )
    )
    while not links.where("offset = 0").isEmpty():
        reached = materialize(
            reached.union(links.join(reached, join_keys, "semi").select(*target_cols))
        )
        next_links = links.toDF("file", "jump", "onward")
        two_hop_links = skew_join(links, next_links, ["file", "jump"])
        links = materialize(
            two_hop_links.select(*join_keys, F.col("onward").alias("jump"))
        )
    return reached


def resolve_pages(records: DataFrame) -> DataFrame:
    """Return the page id and the full payload's size and digest for each response or revisit.

    A revisit takes its size and digest from the original response, whose page id is ``refers_to``.
    """
    metadata = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            F.col("headers")["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
            F.col("headers")["warc-refers-to"].alias("response_id"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = metadata.where("record_type = 'response'")
    targets = responses.select(
        F.col("record_id").alias("response_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = metadata.where("record_type = 'revisit'").drop(*payload_cols)
    return (
        skew_join(revisits, targets.distinct(), ["response_id"], "left")
        .unionByName(responses, allowMissingColumns=True)
        .select("page_id", *payload_cols, "record_type", "refers_to")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_file(
    folder: str, compress: bool, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(split_batches(batches, "payload"))
    if (first_page := next(pages, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():07d}.warc{'.gz' if compress else ''}"
    with whole_file(folder, name) as stream:
        for page in chain([first_page], pages):
            stream.write(
                warc_format.serialize_record(*_build_record(page, date), compress)
            )
        size = stream.tell()
    yield pa.record_batch({"n": [size]})


def _build_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for a page."""
    is_revisit = page["refers_to"] is not None
    digest = page["digest"].hex()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    return fields, http_headers if is_revisit else http_headers + page["payload"]


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _find_candidates(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record with the offset at which its chain exits the byte range.

    The exit offset is null if the chain ends or breaks within the range.
    """
    for split in _iter_rows(batches):
        file = split["file"]
        start = split["offset"]
        end = split["offset"] + range_bytes
        with open_file(file) as stream:
            reader = warc_format.WarcRangeReader(stream, file, start, end)
            successors = dict(reader.candidates())
        # A file that does not begin with a record must fail on read rather than appear empty.
        jumps = {0: None} if start == 0 else {}
        for offset, successor in reversed(successors.items()):
            jumps[offset] = (
                successor if end <= successor < reader.size else jumps.get(successor)
            )
        yield pa.record_batch(
            [[file] * len(jumps), [*jumps], [*jumps.values()]], schema=CANDIDATES_SCHEMA
        )


def _read_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry_point in _iter_rows(batches):
        for row in _read_records(
            entry_point["file"], entry_point["offset"], range_bytes
        ):
            rows.append(row)
            buffered_bytes += len(row["payload"]) + sum(
                map(len, row["headers"].values())
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _read_records(file: str, offset: int, range_bytes: int) -> Iterator[dict]:
    """Yield the records from a verified offset to the end of its byte range."""
    end = offset - offset % range_bytes + range_bytes
    with open_file(file) as stream:
        reader = warc_format.WarcRangeReader(stream, file, offset, end)
        while offset < min(end, reader.size):
            fields, block, successor = reader.record(offset)
            yield {
                "file": file,
                "offset": offset,
                "record_type": fields["warc-type"],
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
                "headers": fields,
                "payload": warc_format.payload(fields, block),
            }
            offset = successor
