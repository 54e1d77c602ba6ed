"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

Texts are normalised to templates that replace those *slots* with typed placeholders: "Ana runs 5 km"
and "Bo runs 12 miles" both become "<name> runs <number> <unit>". Documents are joined to the
benchmark on hashes of template windows. Windows with different slot values match only if the
substitutions are consistent. No Python runs on executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.corpus import (
    materialize_lookup_table,
    text_hash,
    texts,
    text_or_empty,
    exclude_documents,
)
from tallyroll.operators.joins import skew_join
from tallyroll.sources.workspace import materialize, passing_steps

# Matches a number, word or unit symbol. Other punctuation and whitespace are ignored.
TOKEN_PATTERN = r"[a-zA-Z\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"
CAPITALISED_PATTERN = r"^\p{Lu}\P{Lu}"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and proportion. Unit words also match with an "s".
UNIT_SIGNS = (
    "mm cm m km ft mph mg g kg lb lbs oz ml l feet inches percent % $ € £ ¥ °".split()
)
UNIT_WORDS = """
    millimeter centimeter meter metre kilometer kilometre inch foot yard mile
    gram kilogram ounce pound ton milliliter liter litre cup pint gallon
    second minute hour day week month year cent dollar euro degree
""".split()
UNITS = [*UNIT_SIGNS, *UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)]

# Words that often start a sentence and should not be treated as names when capitalised.
SENTENCE_STARTERS = """
    after all an and are as at before but by calculate can compute did do does each every explain
    find for from given he her his how if in is it its let no not of on she so solve suppose that
    the their then there these they this to was we were what when where which while who why with you
""".split()

# Broadcast threshold for the benchmark index. Larger indexes use a shuffle join.
BROADCAST_BYTES = 256 * 2**20
TOKEN_OVERHEAD = 40

# A window found in more than this many items is boilerplate, such as a shared instruction.
COMMON_WINDOW_THRESHOLD = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.6,
) -> DataFrame:
    """Find the benchmark items (item_id, text) contained in each document (doc_id, text).

    An item has leaked if matching windows of ``window`` tokens cover at least ``min_tokens`` of
    its tokens or a ``min_share`` fraction of them. A window matches if it is verbatim, ignoring
    case and punctuation. It also matches if only slots differ, provided its passage has at least
    half a window of non-slot tokens and consistent substitutions: each item value has a single
    replacement, and distinct names stay distinct. Items shorter than ``window`` form one window.
    Items shorter than half a window are too short to identify and never match.

    Returns doc_id, text_hash, item_id, matched_tokens, item_tokens and reparameterised. Null and
    empty texts never match, and long texts are not truncated. Ids may be null. Duplicate rows
    produce one row, other columns are ignored, and the result is empty if either input is empty.
    """
    match_threshold = F.least(F.lit(min_tokens), min_share * F.col("item_tokens"))
    with passing_steps(docs.sparkSession) as persist_result:
        index = materialize(_build_benchmark_index(benchmark, window))
        row_bytes = (
            F.octet_length(F.concat_ws("", "item_words", "kinds"))
            + TOKEN_OVERHEAD * window
        )
        widths, index_bytes = index.agg(
            F.collect_set("width"), F.sum(row_bytes)
        ).first()
        use_broadcast = (index_bytes or 0) <= BROADCAST_BYTES

        width_col = F.explode(F.lit(sorted(widths) or [window])).alias("width")
        probes = _explode_windows(
            _build_templates(texts(docs, text_hash())).select("*", width_col)
        )
        hits = _match_windows(
            probes.drop("template", "width"),
            index,
            _find_common_windows(index, match_threshold),
            use_broadcast,
        )
        return persist_result(
            _compute_coverage(_passages(hits)).where(
                F.col("matched_tokens") >= match_threshold
            )
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Summarise :func:`find_leaks` per input row: doc_id, contaminated, n_items, n_reparameterised."""
    leaks = find_leaks(docs, benchmark, **options).groupBy("doc_id", "text_hash")
    counts = {
        "n_items": F.count("*"),
        "n_reparameterised": F.count_if("reparameterised"),
    }
    leaks = materialize_lookup_table(
        leaks.agg(*(count.alias(name) for name, count in counts.items()))
    )
    doc_keys = docs.select(F.col("doc_id").cast("long"), text_hash())
    join_condition = doc_keys["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        doc_keys["text_hash"] == leaks["text_hash"]
    )
    return doc_keys.join(leaks, join_condition, "left").select(
        doc_keys["doc_id"],
        F.col("n_items").isNotNull().alias("contaminated"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **options))


def _build_templates(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase tokens (``words``) and its ``template``."""

    def normalize_token(token: Column, word: Column) -> Column:
        return (
            F.when(word.between("0", ":") | word.isin(NUMBER_WORDS), "<number>")
            .when(word.isin(UNITS), "<unit>")
            .when(
                (token != word)
                & ~word.isin(SENTENCE_STARTERS)
                & token.rlike(CAPITALISED_PATTERN),
                "<name>",
            )
            .otherwise(word)
        )

    return (
        rows.withColumn("tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", normalize_token))
        .drop("text", "tokens")
    )


def _explode_windows(rows: DataFrame) -> DataFrame:
    """Return one row per sliding window of ``width`` tokens, with offset ``at`` and hash ``key``."""
    last_start = F.greatest(F.size("template") - F.col("width"), F.lit(0))
    slices = {
        name: F.slice(name, F.col("at") + 1, F.col("width"))
        for name in ("words", "template")
    }
    # An inner explode would make the optimizer infer a filter that recomputes the template.
    return (
        rows.withColumn("at", F.explode_outer(F.sequence(F.lit(0), last_start)))
        .withColumns(slices)
        .withColumn("key", F.xxhash64("template"))
    )


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Index each item's windows, plus lowercase variants without name slots for single-case copies."""
    variants = F.explode(F.array(text_or_empty(), F.lower(text_or_empty()))).alias(
        "text"
    )
    items = (
        _build_templates(
            benchmark.select("item_id", text_hash().alias("wording"), variants)
        )
        .withColumn("item_tokens", F.size("words"))
        .withColumn("width", F.least("item_tokens", F.lit(window)))
        .withColumn("item", F.xxhash64("item_id", "wording", "item_tokens"))
        .where(2 * F.col("width") >= window)
    )
    column_mapping = {"at": "item_at", "words": "item_words", "template": "kinds"}
    return _explode_windows(items).withColumnsRenamed(column_mapping).distinct()


def _covered_positions() -> Column:
    """Return the item token positions covered by an indexed window."""
    return F.sequence("item_at", F.col("item_at") + F.col("width") - 1)


def _find_common_windows(index: DataFrame, match_threshold: Column) -> DataFrame:
    """Find the boilerplate windows of items whose boilerplate alone is below the match threshold."""
    item_counts = index.groupBy("key").agg(F.count_distinct("item").alias("n_items"))
    common_windows = skew_join(
        index,
        item_counts.where(F.col("n_items") > COMMON_WINDOW_THRESHOLD),
        ["key"],
        "semi",
    )
    coverage = (
        common_windows.withColumn("token", F.explode(_covered_positions()))
        .groupBy("item", "item_tokens")
        .agg(F.count_distinct("token").alias("n_tokens"))
    )
    return common_windows.join(
        coverage.where(F.col("n_tokens") < match_threshold), "item", "semi"
    )


def _match_windows(
    probes: DataFrame, index: DataFrame, common_windows: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Join document windows to the matching windows of items that may have leaked.

    Joining on a boilerplate window would produce the cross product of all documents and items
    containing it. A leak also needs a non-boilerplate match, so boilerplate windows are only
    looked up for the document-item pairs that have one.
    """

    def maybe_broadcast(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if use_broadcast else rows

    if common_windows.isEmpty():
        return probes.join(maybe_broadcast(index), "key")
    common_windows = materialize(common_windows)
    matched_probes = probes.join(
        maybe_broadcast(index.select("key").distinct()), "key"
    ).distinct()
    matched_probes = materialize(
        matched_probes.withColumn("document", F.xxhash64("doc_id", "text_hash"))
    )
    selective_hits = matched_probes.join(
        maybe_broadcast(index.join(common_windows, ["item", "key"], "anti")), "key"
    )
    common_candidates = skew_join(
        selective_hits.select("document", "item").distinct(),
        maybe_broadcast(common_windows),
        ["item"],
    )
    return selective_hits.unionByName(
        matched_probes.join(common_candidates, ["document", "key"])
    )


def _passages(hits: DataFrame) -> DataFrame:
    """Group hits into passages by document, item and alignment offset, and check slot consistency.

    The sizes of the collected sets are bounded by the item length.
    """

    def is_slot(token: Column) -> Column:
        return token["kinds"].startswith("<")

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    slots = F.filter(F.arrays_zip("kinds", "item_words", "words"), is_slot)
    non_slot_positions = F.filter(
        F.arrays_zip("kinds", "covered"), lambda token: ~is_slot(token)
    )["covered"]
    is_verbatim = F.col("words") == F.col("item_words")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    return (
        hits.withColumn("covered", _covered_positions())
        .groupBy("doc_id", "text_hash", "item_id", "wording", "item_tokens", shift)
        .agg(
            collect_union(slots).alias("slots"),
            collect_union(F.col("covered")).alias("alike"),
            collect_union(F.when(is_verbatim, F.col("covered"))).alias("verbatim"),
            (2 * F.size(collect_union(non_slot_positions)) >= F.max("width")).alias(
                "is_worded"
            ),
        )
        .withColumn(
            "consistent",
            F.col("is_worded") & _is_consistent_substitution(F.col("slots")),
        )
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each item value has a single replacement and no two names share a replacement."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    names = F.filter(slots, lambda slot: slot["kinds"] == "<name>")
    return all_distinct(slots["item_words"]) & all_distinct(names["words"])


def _compute_coverage(passages: DataFrame) -> DataFrame:
    """Count the item tokens covered across all passages of each document-item pair."""
    covered = F.when(F.col("consistent"), F.col("alike")).otherwise(F.col("verbatim"))
    is_reparameterised = ~F.array_contains("verbatim", F.col("token"))
    return (
        passages.withColumn("token", F.explode(covered))
        .groupBy("doc_id", "text_hash", "item_id", "wording", "item_tokens")
        .agg(
            F.size(F.collect_set("token")).alias("matched_tokens"),
            F.bool_or(is_reparameterised).alias("reparameterised"),
        )
        .drop("wording")
    )
