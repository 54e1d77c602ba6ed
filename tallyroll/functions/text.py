"""Text normalization for matching differently formatted contact details."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def extract_digits(text: Column | str) -> Column:
    """Keep only the digits 0-9, returning null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]", ""))


def normalize_ascii(text: Column | str) -> Column:
    """Trim spaces and lowercase A-Z, returning null if the result is empty."""
    return null_if_empty(F.translate(F.trim(text), UPPER_CASE, UPPER_CASE.lower()))


def normalize_unicode(text: Column | str) -> Column:
    """Apply Unicode NFC, lowercase and collapse whitespace; null if the result is empty."""

    # Spark has no Unicode normalization, and its lowercasing depends on the JVM locale.
    @F.pandas_udf("string")
    def to_nfc_lower(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFC").str.lower()

    return null_if_empty(
        F.trim(F.regexp_replace(to_nfc_lower(text), r"[ \t\r\n]+", " "))
    )
