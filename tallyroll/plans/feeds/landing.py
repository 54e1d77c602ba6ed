"""Ingest raw JSON files into tables and report invalid files and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.documents import (
    json_type,
    last_name_wins,
    get_json_field,
    members,
    truncate_long_numbers,
)
from tallyroll.functions.time import utc_day
from tallyroll.operators.segments import SegmentPlan
from tallyroll.session import run_concurrently
from tallyroll.sources.exports import export
from tallyroll.sources.feeds import FEEDS
from tallyroll.sources.files import (
    ENVELOPE_FIELDS,
    validate_files,
    read_files,
    get_valid_files,
    get_invalid_files,
    with_documents,
)
from tallyroll.sources.filesystem import exists
from tallyroll.sources.workspace import resolve_output_folder, passing_steps, tidy

LANDED_FIELDS = (
    "account_id",
    "name",
    "address",
    "email",
    "phone_number",
    "card_id",
    "card_number",
    "credit_used",
    "monthly_limit",
    "savings_account_id",
    "balance",
    "interest_rate_percent",
    "status",
)


@tidy
def land_feeds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest small JSON files into a compact Parquet table, partitioned by feed and day.

    Nested payloads are written to ``records`` and invalid files to ``quarantine``. Each run parses
    only files not yet ingested, including quarantined ones, and appends to their partitions.
    Returns all ingested records flattened, with ``set`` fields taking precedence over ``data``.
    """
    output = resolve_output_folder(spark, source, output)
    table_path = f"{output}/records"
    ingested_paths = (
        spark.read.schema("path string").parquet(table_path)
        if exists(spark, table_path)
        else None
    )
    files = validate_files(read_files(spark, source, skip=ingested_paths))
    new_records = get_valid_files(files).withColumn("day", utc_day("ts"))
    clustered = SegmentPlan.measure(new_records, ["day", "feed"], ["path"]).cluster(
        new_records
    )
    run_concurrently(
        spark,
        lambda: clustered.write.parquet(
            table_path, mode="append", partitionBy=["feed", "day"]
        ),
        lambda: export(get_invalid_files(files), f"{output}/quarantine"),
    )
    records = spark.read.schema(new_records.schema).parquet(table_path)

    def flatten_field(field: str) -> Column:
        payloads = [
            p for p in ("set", "data") if field in records.schema[p].dataType.names
        ]
        return F.coalesce(*(f"{payload}.{field}" for payload in payloads)).alias(field)

    return records.select(
        "path", "feed", "day", *ENVELOPE_FIELDS, *map(flatten_field, LANDED_FIELDS)
    )


@tidy
def feed_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate every input file and quarantine the invalid ones with a rejection reason.

    The reason is the first of stray_path, empty, not_json, missing_envelope and wrong_type that
    applies. The quarantine table keeps the raw content so that the sender can be shown what went
    wrong; the returned DataFrame includes only its length.
    """
    output = resolve_output_folder(spark, source, output)
    quarantined = export(
        get_invalid_files(validate_files(read_files(spark, source))), output
    )
    n_chars = F.length("content").cast("bigint").alias("n_chars")
    return quarantined.select("path", "reason", n_chars, "landed_ts")


def feed_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report the fields and JSON types observed in each feed, and when each was first seen.

    Covers top-level fields and those in ``data`` and ``set``, including in files with type errors.
    """
    with passing_steps(spark) as persist_result, last_name_wins(spark):
        return persist_result(_count_fields(read_files(spark, source)))


def _count_fields(files: DataFrame) -> DataFrame:
    document = F.col("document")
    levels = {
        "": document,
        "data.": get_json_field(document, "data"),
        "set.": get_json_field(document, "set"),
    }
    objects = F.map_from_arrays(F.lit(list(levels)), F.array(*levels.values()))
    declared_fields = [
        f"{feed.name}/{path}"
        for feed in FEEDS
        for payload, names in feed.payloads.items()
        for path in (
            *ENVELOPE_FIELDS,
            payload,
            *(f"{payload}.{name}" for name in names),
        )
    ]
    # A dotted top-level key can collide with a nested field's path; count the file only once.
    top_level_match = F.when(
        F.col("level") != "", F.try_element_at("top_level", "field")
    )
    is_duplicate = top_level_match.isNotNull() & (
        json_type(top_level_match) == F.col("json_type")
    )
    return (
        with_documents(
            files.withColumn("content", truncate_long_numbers(F.col("content")))
        )
        .where(F.col("feed").isNotNull())
        .withColumn("top_level", members(document))
        .select(
            "feed",
            "landed_ts",
            "top_level",
            F.explode(objects).alias("level", "object"),
        )
        .select("*", F.explode(members(F.col("object"))).alias("name", "value"))
        .withColumns(
            {"field": F.concat("level", "name"), "json_type": json_type(F.col("value"))}
        )
        .where(~is_duplicate)
        .groupBy("feed", "field", "json_type")
        .agg(
            F.count("*").alias("n_files"),
            F.min("landed_ts").alias("first_landed_ts"),
            F.max("landed_ts").alias("last_landed_ts"),
        )
        .withColumn("declared", F.concat_ws("/", "feed", "field").isin(declared_fields))
    )
