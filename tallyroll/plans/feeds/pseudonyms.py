"""Pseudonymise the logs for analysts by replacing ids and PII with HMAC tokens."""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.sieve import BloomFilter
from tallyroll.operators.records import feed_name, union_all
from tallyroll.sources.feeds import Feed
from tallyroll.sources.logs import read_logs, write_logs
from tallyroll.sources.workspace import resolve_output_folder

EXAMPLE_SECRET = "example-secret"

RECORD_KEY = ("feed", "seq")
PERSONAL_FIELDS = (
    "account_id",
    "card_id",
    "savings_account_id",
    "name",
    "address",
    "email",
    "phone_number",
    "card_number",
)

# The block size of SHA-256, and the inner and outer pads of HMAC (RFC 2104).
HMAC_BLOCK_BYTES = 64
HMAC_PADS = (0x36, 0x5C)


def pseudonymised_logs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    secret: str = EXAMPLE_SECRET,
) -> DataFrame:
    """Write a copy of the logs with ids and PII replaced by tokens keyed with ``secret``.

    Tokens are deterministic across fields and feeds, so all jobs can run on the copy. No
    intermediate table is written, but Spark's event log would expose the key in the query plan.
    Returns the copied records flattened, with ``set`` fields taking precedence over ``data``.
    """
    if secret == EXAMPLE_SECRET:
        logging.getLogger(__name__).warning(
            "tokens under the example secret protect nobody"
        )
    output, logs = resolve_output_folder(spark, source, output), read_logs(
        spark, source
    )
    write_logs(spark, lambda feed: pseudonymise(logs[feed], feed, secret), output)
    records = union_all(
        _flatten_log(log, feed) for feed, log in read_logs(spark, output).items()
    )
    return _deduplicate(
        records.select(*RECORD_KEY, "id", "op", "ts", *PERSONAL_FIELDS, "value")
    )


def pseudonymise(log: DataFrame, feed: Feed, secret: str) -> DataFrame:
    """Replace a log's id and PII fields with tokens, preserving its schema and rows."""
    replacements = {"id": token(F.col("id"), secret)}
    for payload, fields in feed.payloads.items():
        replacements[payload] = F.col(payload)
        for field in (field for field in fields if field in PERSONAL_FIELDS):
            field_token = token(F.col(payload)[field], secret)
            replacements[payload] = replacements[payload].withField(field, field_token)
    return log.withColumns(replacements)


def token(text: Column, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of ``text``, preserving nulls and empty strings (unlinks)."""
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > HMAC_BLOCK_BYTES else key
    padded_key = key.ljust(HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in HMAC_PADS
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
    return F.when(text == "", text).otherwise(
        F.sha2(F.concat(outer_key, inner_digest), 256)
    )


def _deduplicate(records: DataFrame) -> DataFrame:
    """Drop duplicate rows. Tokens are long, so only rows whose key may repeat are shuffled."""
    duplicate_filter = BloomFilter(
        records.groupBy(*RECORD_KEY).count().where("count > 1"), RECORD_KEY
    )
    return duplicate_filter.others(records).union(
        duplicate_filter.candidates(records).distinct()
    )


def _flatten_log(log: DataFrame, feed: Feed) -> DataFrame:
    def flatten_field(field: str) -> Column:
        payloads = [
            payload for payload in ("set", "data") if field in feed.payloads[payload]
        ]
        name = "value" if field == feed.value_field else field
        return F.coalesce(*(f"{payload}.{field}" for payload in payloads)).alias(name)

    return log.select(
        feed_name(feed), "seq", "id", "op", "ts", *map(flatten_field, feed.fields)
    )
