"""Credential detection in document text.

Three base patterns match values by format. In addition, values in a credential context are scored
by :mod:`guess_cost`, which distinguishes ``strong`` secrets and ``weak`` human passwords from
prose and placeholders.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyroll.llm.corpus import texts
from tallyroll.llm.guess_cost import GuessModel
from tallyroll.llm.ragged import split_batches
from tallyroll.sources.workspace import materialize, passing_steps

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "strong", "weak")

# In every pattern the last matched group is the value. Base patterns set a minimum value length.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KEYWORD_PATTERN = r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access)[_-]?key|\bpass|\bpin)"
VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))"""
CONTEXT_PATTERNS = (
    rf"""(?i){KEYWORD_PATTERN}["']?(?:\x20*(?:=>|[:=])\x20*|\x20is:?\x20+){VALUE_PATTERN}""",
    rf"(?i)--{KEYWORD_PATTERN}\x20+{VALUE_PATTERN}",
    r"://[^\s/:@]+:([^\s/@]+)@",
    r"\bBearer\x20+([A-Za-z0-9._~+/=-]*[A-Za-z0-9=])",
)
PLACEHOLDER_PATTERN = re.compile(r"[$%]?[<{\[(].*[>}\])]s?|\$[A-Z_]+|(.)\1*+|.{,3}")

STRONG_BITS = 60.0
DICTIONARY_SIZE = 20_000
DICTIONARY_WORD_PATTERN = r"^\pL{3,24}$"

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_bits": pa.float64(),
        "patterns": pa.list_(pa.string()),
    }
)
FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(SPAN_TYPE)})


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    strong_bits: float = STRONG_BITS,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row.

    Spans are zero-based, end-exclusive code point ranges, sorted by start and then by kind. For
    base kinds, a span covers the full match, including the name in an assignment. Matches are
    leftmost and non-overlapping, and those whose value is too short are dropped.
    A value in a credential context gets its own span, with its guess cost and matched patterns.
    It is ``strong`` if it costs at least ``strong_bits``. Otherwise it is ``weak``, unless it is a
    placeholder or is purely alphabetic and not a known password.
    ``words`` is the attacker's dictionary, most frequent first. It defaults to the most common
    words in the corpus.

    Null or empty text has no spans, and text is never truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    model = GuessModel(get_most_common_words(docs) if words is None else words)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spans = _find_spans(batch["text"], model, strong_bits)
            yield pa.record_batch([batch["doc_id"], spans], schema=FINDINGS_SCHEMA)

    return texts(docs).mapInArrow(scan_partition, from_arrow_schema(FINDINGS_SCHEMA))


def get_most_common_words(docs: DataFrame, count: int = DICTIONARY_SIZE) -> list[str]:
    """Return the ``count`` most frequent lowercased words, breaking ties by code point order."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = pc.ascii_split_whitespace(pc.utf8_lower(batch["text"])).flatten()
            counts = pc.value_counts(pc.ascii_trim(words, characters="\"'().,:;!?"))
            is_word = pc.match_substring_regex(
                counts.field("values"), DICTIONARY_WORD_PATTERN
            )
            yield pa.RecordBatch.from_struct_array(counts.filter(is_word))

    partial_counts = texts(docs).mapInArrow(count_words, "values string, counts long")
    with passing_steps(docs.sparkSession):
        totals = materialize(
            partial_counts.groupBy("values").agg(F.sum("counts").alias("counts"))
        )
        # Prune low-frequency buckets first, since every task would otherwise send its own top N.
        bucket, min_bucket, n_candidates = F.floor(4 * F.log2("counts")), 0, 0
        for min_bucket, n_words in sorted(
            totals.groupBy(bucket).count().collect(), reverse=True
        ):
            n_candidates += n_words
            if n_candidates >= count:
                break
        candidates = totals.where(bucket >= min_bucket).orderBy(
            F.desc("counts"), "values"
        )
        return [word for word, _ in candidates.take(count)]


def _find_spans(
    column: pa.Array, model: GuessModel, strong_bits: float
) -> list[list[tuple]]:
    findings = [{} for _ in range(len(column))]
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        for row, match in _iter_matches(column, pattern):
            if len(match[match.lastindex]) >= min_length:
                findings[row][match.start(), KINDS.index(kind)] = (
                    kind,
                    *match.span(),
                    None,
                    None,
                )

    for context_pattern in CONTEXT_PATTERNS:
        for row, match in _iter_matches(column, context_pattern):
            start = match.start(match.lastindex)
            value = match[match.lastindex]
            segments = (
                [] if PLACEHOLDER_PATTERN.fullmatch(value) else model.segment(value)
            )
            bits = sum(segment.bits for segment in segments)
            patterns = list(dict.fromkeys(segment.pattern for segment in segments))
            is_prose = value.isalpha() and patterns not in (
                ["password"],
                ["keyboard"],
                ["repeat"],
            )
            if bits >= strong_bits or segments and not is_prose:
                kind = "strong" if bits >= strong_bits else "weak"
                span = (kind, start, start + len(value), bits, patterns)
                findings[row].setdefault((start, KINDS.index(kind)), span)
    return [[spans[key] for key in sorted(spans)] for spans in findings]


def _iter_matches(column: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, decoding only the texts in which Arrow finds a match."""
    has_match = pc.match_substring_regex(column, pattern).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(has_match).tolist():
        for match in re.finditer(pattern, column[row].as_py(), re.ASCII):
            yield row, match
