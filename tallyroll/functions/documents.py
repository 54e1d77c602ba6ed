"""Strict JSON parsing using Spark's variant type, which preserves each value's JSON type.

Spark's schema-based JSON reader is too permissive for validation: it coerces numbers to strings,
treats an array as multiple records and ignores trailing content after the first object.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t\r\n]"

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_active_parsers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}
_settings_lock = Lock()


@contextmanager
def last_name_wins(spark: SparkSession) -> Iterator[None]:
    """Resolve duplicate JSON keys to their last value in plans built and run in this context.

    Spark only exposes this as a session config, which is restored when the last such context exits.
    """
    with _settings_lock:
        _original_settings.setdefault(
            spark, spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING)
        )
        _active_parsers[spark] += 1
        spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            _active_parsers[spark] -= 1
            if not _active_parsers[spark]:
                del _active_parsers[spark]
                spark.conf.set(
                    ALLOW_DUPLICATE_KEYS_SETTING, _original_settings.pop(spark)
                )


def with_parsed_object(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse the text into a new variant column; null unless it is exactly one JSON object."""
    # The parser stops after the first value. To detect trailing content, wrap the text in an
    # array with its own hash as a sentinel, then check that the sentinel is the second element.
    sentinel = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_fully_parsed = F.try_variant_get("_pair", "$[1]", "bigint") == sentinel
    is_object = text.rlike(rf"\A{WHITE_SPACE}*+\{{")
    document = F.when(
        is_fully_parsed & is_object, F.try_variant_get("_pair", "$[0]", "variant")
    )
    # Exploding prevents the optimizer from re-parsing the text for every use of the result.
    return (
        df.withColumn("_pair", F.explode(F.array(pair)))
        .withColumn(output_col, F.explode(F.array(document)))
        .drop("_pair")
    )


def get_json_field(document: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted path, or null if it is missing or cannot be cast."""
    return F.try_variant_get(document, f"$.{path}", data_type)


def members(document: Column) -> Column:
    """Return a JSON object's fields as a map of key to variant, or null for non-objects."""
    return F.try_variant_get(document, "$", "map<string, variant>")


def has_json_field(document: Column, path: str) -> Column:
    """Check whether the path holds a non-null value."""
    return get_json_field(document, path, "string").isNotNull()


def is_json_string(document: Column, path: str) -> Column:
    """Check whether the path holds a JSON string, the only type that can be cast to binary."""
    return get_json_field(document, path, "binary").isNotNull()


def is_json_number(document: Column, path: str) -> Column:
    """Check whether the path holds a JSON number, excluding castable strings and booleans."""
    is_boolean = get_json_field(document, path, "string").isin("true", "false")
    return (
        get_json_field(document, path, "double").isNotNull()
        & ~is_json_string(document, path)
        & ~is_boolean
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: string, integer, fraction, boolean, object, array or null.

    Missing values count as null, and integers beyond 64 bits as fractions; see
    :func:`truncate_long_numbers`.
    """
    # Keyed by the first three letters of the value's inferred Spark SQL type.
    type_names = {
        "STR": "string",
        "BIG": "integer",
        "DEC": "fraction",
        "DOU": "fraction",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
    }
    lookup = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    sql_type = F.substring(F.schema_of_variant(value), 1, 3)
    return F.coalesce(F.try_element_at(lookup, sql_type), F.lit("null"))


def truncate_long_numbers(text: Column) -> Column:
    """Truncate numbers in JSON text so integers fit in 64 bits, preserving structure and types."""
    string_pattern = r'"(?:[^"\\]++|\\.)*+"?'
    return F.regexp_replace(text, rf"({string_pattern})|(\d{{18}})\d++", "$1$2")
