"""Mix sources to target weights using capped water-filling and seeded sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero, sum_if
from tallyroll.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    text_hash,
    texts,
    text_or_empty,
)
from tallyroll.operators.joins import skew_join
from tallyroll.operators.series import Series
from tallyroll.operators.steps import running_count
from tallyroll.session import get_partition_count
from tallyroll.sources.workspace import (
    materialize,
    materialize_with_metrics,
    passing_steps,
)

Weights = Mapping[str | None, float] | Sequence[float]

# Each source is sorted in 2**RANGE_BUCKET_BITS range buckets to limit the data per task.
RANGE_BUCKET_BITS = 12
# Duplicate rows are collapsed for planning, then expanded again in chunks of this many rows.
PART_ROWS = 2**16

PLAN_COLUMNS = (
    "doc_id",
    "size",
    "source_size",
    "target",
    "taken",
    "copies",
    "source",
    "text_hash",
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (doc_id, text, source) the mix includes.

    The mix targets ``share`` times the corpus word count. ``weights`` is either a mapping from
    source to weight (omitted sources get zero) or a list assigned round-robin to the sources in
    code point order, nulls last. Each source's target is capped at ``max_epochs`` times its size.
    The excess is redistributed by weight, and the mix is smaller if every source is capped.

    Every document is included once per full epoch. The remaining fraction is sampled in a seeded
    order, so a source misses its target by at most half a document. The result is independent of
    the partitioning.

    Returns ``PLAN_COLUMNS`` for each input row. Sizes are in words and the target is per source.
    Texts are never truncated. Null or empty texts have size 0 and are sampled with their source.
    Null is treated as a separate source. Rows with the same id, text and source all count and are
    sampled together; ids may be null. Other columns are ignored. Empty input gives empty output.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    with passing_steps(docs.sparkSession) as materialize_result:
        unique_docs, (max_row_count,) = materialize_with_metrics(
            texts(docs, "source")
            .groupBy("doc_id", text_hash(), "source", word_count)
            .agg(F.count("*").alias("rows"))
            .withColumns(
                {"words": F.col("size") * F.col("rows"), "source_key": _source_key()}
            )
            .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash")),
            or_zero(F.max("rows")),
        )
        sources = unique_docs.groupBy("source_key", "source").agg(
            F.sum("words").alias("source_size")
        )
        targets = water_fill(
            materialize(_with_weights(sources, weights)), share, max_epochs
        )
        plan = skew_join(
            _with_cumulative_words(unique_docs), targets.drop("source"), ["source_key"]
        )
        copies = _copy_count(max_epochs)
        return materialize_result(
            _replicate_rows(plan, max_row_count)
            .withColumns({"copies": copies, "taken": copies * F.col("size")})
            .select(*PLAN_COLUMNS)
        )


def mix(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Resample documents to the copy counts from :func:`plan_mix`, preserving all columns."""
    with passing_steps(docs.sparkSession) as materialize_result:
        plan = plan_mix(docs, weights, **options).where("copies > 0")
        join_key = F.xxhash64("text_hash", _source_key()).alias("origin")
        copy_counts = materialize_result(
            plan.select("doc_id", join_key, "copies").distinct()
        )
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("plan.doc_id")) & (
        F.xxhash64(F.xxhash64(text_or_empty()), _source_key()) == F.col("plan.origin")
    )
    return (
        docs.alias("docs")
        .join(broadcast_if_small(copy_counts).alias("plan"), join_condition)
        .select(
            F.inline(
                F.array_repeat(F.struct("docs.*"), F.col("plan.copies").cast("int"))
            )
        )
    )


def water_fill(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    Each iteration caps the sources that reach their limit at the current level, then raises the
    level to allocate the remainder to the others. Only global sums are collected to the driver,
    regardless of the number of sources.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            or_zero(F.sum("source_size")),
            sum_if(is_capped, cap),
            sum_if(~is_capped, weight),
        ).first()
        next_level = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _source_key() -> Column:
    """Return a non-null key for the source name that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        keys = ["-" if source is None else f"+{source}" for source in weights]
        weight_map = F.map_from_arrays(F.lit(keys), F.lit(values))
        return sources.withColumn(
            "weight", or_zero(F.try_element_at(weight_map, "source_key"))
        )
    ordered_sources = Series.of(sources, [], ["source_key"])
    weight_index = ((F.col("rank") - 1) % len(values)).cast("int")
    return ordered_sources.scan(rank=running_count()).select(
        *sources.columns, F.get(F.lit(values), weight_index).alias("weight")
    )


def _with_cumulative_words(docs: DataFrame) -> DataFrame:
    """Add ``reached``, the inclusive running word count per source in sampling order."""
    bucket_keys = ["source_key", "stretch"]
    docs = docs.withColumn("stretch", F.shiftright("draw", 64 - RANGE_BUCKET_BITS))
    window = Window.partitionBy("source_key").orderBy("stretch")
    totals = docs.groupBy(bucket_keys).agg(F.sum("words").alias("total"))
    offsets = totals.select(
        *bucket_keys, (F.sum("total").over(window) - F.col("total")).alias("start")
    )
    running_sum = F.sum("words").over(
        Window.partitionBy(bucket_keys).orderBy("draw", "text_hash")
    )
    return docs.join(offsets, bucket_keys).withColumn(
        "reached", F.col("start") + running_sum
    )


def _replicate_rows(docs: DataFrame, max_row_count: int) -> DataFrame:
    """Repeat each row ``rows`` times, repartitioning large duplicate groups first to avoid skew."""
    if max_row_count > PART_ROWS:
        chunk_starts = F.sequence(F.lit(0), F.col("rows") - 1, F.lit(PART_ROWS))
        docs = (
            docs.withColumn("first", F.explode(chunk_starts))
            .withColumn(
                "rows", F.least(F.col("rows") - F.col("first"), F.lit(PART_ROWS))
            )
            .repartition(get_partition_count(docs.sparkSession), "draw", "first")
        )
    return docs.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))


def _copy_count(max_epochs: int) -> Column:
    """Return the full epoch count, plus one if the document's midpoint is in the partial epoch."""
    full_epochs = or_zero(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    midpoint = F.col("reached") - F.col("words") / 2
    return F.least(full_epochs + (midpoint < remainder).cast("long"), F.lit(max_epochs))
