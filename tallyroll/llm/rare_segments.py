"""Split oversized blocks of lines that share a segment only because they use the same template.

Any ``max_edits + 1`` disjoint substrings of a line can serve as its blocking keys, because a near
duplicate must contain at least one. A line with enough substrings that are rare within its block is
therefore removed from the block and compared only with lines containing one of them. Only lines
with little distinctive content remain in the original block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.llm.corpus import materialize_lookup_table
from tallyroll.sources.workspace import materialize

SUBSTRING_WIDTHS = [3, 4, 6, 9]

# Frequency limits as fractions of the tile size, tried in order to prefer the rarest substrings.
RARITY_THRESHOLDS = (1 / 256, 1 / 16, 1)


def split_oversized_blocks(
    blocks: DataFrame, max_edits: int, tile_size: int
) -> DataFrame:
    """Reblock materialized (home, node, line) as (home, node); near duplicates still share a block."""
    substrings = _extract_substrings(blocks)
    hot_keys = materialize_lookup_table(
        substrings.groupBy("key").count().where(F.col("count") > tile_size)
    )
    frequency = F.count("*").over(Window.partitionBy("key"))
    rare_substrings = materialize(
        substrings.join(hot_keys, "key", "anti").withColumn("holders", frequency)
    )

    sorted_by_end = F.sort_array(
        F.collect_list(F.struct("end", "start", "holders", "key"))
    )
    key_choices = (
        _select_disjoint_keys(F.col("by_end"), max_edits + 1, fraction * tile_size)
        for fraction in RARITY_THRESHOLDS
    )
    line_keys = materialize(
        rare_substrings.groupBy("home", "node")
        .agg(sorted_by_end.alias("by_end"))
        .select("home", "node", F.coalesce(*key_choices).alias("segments"))
    )
    reassigned = line_keys.where("segments IS NOT NULL")
    new_keys = reassigned.select(F.explode("segments").alias("key"))
    new_blocks = (
        rare_substrings.where("holders > 1")
        .join(new_keys, "key", "semi")
        .select("key", "node")
    )
    remaining = blocks.select("home", "node").join(reassigned, ["home", "node"], "anti")
    return remaining.union(new_blocks.distinct())


def _extract_substrings(blocks: DataFrame) -> DataFrame:
    start = F.col("end") - F.col("width")
    key = F.xxhash64("home", F.slice("characters", start + 1, "width"))
    return (
        blocks.withColumn("characters", F.split("line", ""))
        .withColumn("width", F.explode(F.lit(SUBSTRING_WIDTHS)))
        .where(F.col("width") <= F.size("characters"))
        .withColumn("end", F.explode(F.sequence("width", F.size("characters"))))
        .select("home", "node", start.alias("start"), "end", key.alias("key"))
    )


def _select_disjoint_keys(
    sorted_by_end: Column, n_keys: int, max_frequency: float
) -> Column:
    """Return the keys of the first ``n_keys`` disjoint rare substrings, or null if too few exist."""

    def append_if_eligible(acc: Column, substring: Column) -> Column:
        last_end = F.coalesce(F.try_element_at(acc, F.lit(-1))["end"], F.lit(0))
        is_eligible = (substring["holders"] <= max_frequency) & (
            substring["start"] >= last_end
        )
        extended = F.concat(acc, F.array(substring))
        return F.when(is_eligible & (F.size(acc) < n_keys), extended).otherwise(acc)

    def extract_keys(acc: Column) -> Column:
        return F.when(F.size(acc) == n_keys, acc["key"])

    return F.aggregate(
        sorted_by_end, F.slice(sorted_by_end, 1, 0), append_if_eligible, extract_keys
    )
