"""Connected components within groups that may be far too large for a single task.

Similarity joins assign each candidate to a few buckets (the ``home`` column), such that any
matching pair shares a bucket. A task compares a *tile*, a bounded subset of a bucket, and emits
only edges that connect separate components.

A small bucket is a single tile. An oversized bucket is hash-partitioned into tiles twice, with
different salts, which connects a large cluster of near duplicates in linear time. Members still
outside its largest component are then compared with all others, one pair of blocks at a time, so
the components are exact.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.numbers import sum_if
from tallyroll.llm.corpus import broadcast_if_small, materialize_lookup_table
from tallyroll.operators.graph import connected_components
from tallyroll.operators.joins import skew_join
from tallyroll.session import get_partition_count
from tallyroll.sources.workspace import materialize

# Takes a tile's rows and their component labels, and calls :func:`merge` on matching rows.
Linker = Callable[[list[tuple], np.ndarray], None]

# Two members can only be a new match if one is indexed and one is outside the largest component.
OUTSIDE_INDEXED, OUTSIDE_PROBING, INSIDE_INDEXED, INSIDE_PROBING = KINDS = range(4)
KINDS_TO_COMPARE = [
    list(KINDS),
    [OUTSIDE_INDEXED, INSIDE_INDEXED],
    [OUTSIDE_INDEXED, OUTSIDE_PROBING],
    [OUTSIDE_INDEXED],
]

LINKS_PER_BATCH = 10_000


def find_spanning_edges(members: DataFrame, link: Linker) -> DataFrame:
    """Return edges (a, b) with the same connected components as all matches within buckets.

    ``members`` has the columns ``home`` (the bucket), ``node``, ``share`` (the fraction of a tile
    that the member fills) and any that the linker reads. Members that are not ``indexed`` need
    not be compared with each other.
    """
    members = materialize(members.withColumn("share", F.least("share", F.lit(1.0))))
    tile_counts = members.groupBy("home").agg(F.ceil(F.sum("share")).alias("tiles"))
    oversized_buckets = materialize(tile_counts.where("tiles > 1"))
    salts = F.when(F.col("tiles").isNull(), F.lit([0])).otherwise(F.lit([0, 1]))
    tile_index = F.pmod(F.xxhash64("node", "deal"), F.coalesce("tiles", F.lit(1)))
    tiled_members = (
        members.join(broadcast_if_small(oversized_buckets), "home", "left")
        .withColumn("deal", F.explode(salts))
        .select(*members.columns, (2 * tile_index + F.col("deal")).alias("tile"))
    )
    edges = _link_tiles(tiled_members.withColumn("component", F.col("node")), link)
    if oversized_buckets.count() == 0:
        return edges

    components = connected_components(edges)
    oversized_bucket_members = materialize(
        members.join(broadcast_if_small(oversized_buckets), "home", "semi")
        .join(broadcast_if_small(components), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    return _link_tiles(_build_pending_tiles(oversized_bucket_members), link).union(
        components
    )


def merge(labels: np.ndarray, members: np.ndarray | list[int]) -> None:
    """Merge the components of the given tile members in place, keeping the smallest label."""
    member_labels = set(labels[members].tolist())
    min_label = min(member_labels)
    for label in member_labels - {min_label}:
        labels[labels == label] = min_label


def _build_pending_tiles(members: DataFrame) -> DataFrame:
    """Split each kind of member into blocks and build a tile per block pair left to compare."""
    largest = members.groupBy("home", "component").count().groupBy("home")
    largest = largest.agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    is_inside = F.col("component") == F.col("largest")
    kind = 2 * is_inside.cast("int") + (~F.col("indexed")).cast("int")
    classified = skew_join(
        members, materialize_lookup_table(largest), ["home"]
    ).withColumn("kind", kind)

    counts = [F.ceil(sum_if(F.col("kind") == kind_id, "share")) for kind_id in KINDS]
    block_counts = materialize_lookup_table(
        classified.groupBy("home").agg(F.array(*counts).alias("blocks"))
    )
    block_id = len(KINDS) * F.pmod(F.xxhash64("node"), F.get("blocks", "kind")) + F.col(
        "kind"
    )
    other_block_id = len(KINDS) * F.col("other_block") + F.col("other_kind")
    tile = F.shiftleft(F.least(block_id, other_block_id), 32) + F.greatest(
        block_id, other_block_id
    )
    n_other_blocks = F.get("blocks", "other_kind")
    return (
        skew_join(classified, block_counts, ["home"])
        .withColumn("other_kind", F.explode(F.get(F.lit(KINDS_TO_COMPARE), "kind")))
        .where(n_other_blocks > 0)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_other_blocks - 1)))
        .select(*members.columns, tile.alias("tile"))
    )


def _link_tiles(tiles: DataFrame, link: Linker) -> DataFrame:
    return (
        tiles.repartition(get_partition_count(tiles.sparkSession), "home", "tile")
        .sortWithinPartitions("home", "tile", "node")
        .mapInPandas(partial(_link_partition, link), "a long, b long")
    )


def _link_partition(
    link: Linker, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    rows = chain.from_iterable(frame.itertuples(index=False) for frame in frames)
    tiles = (list(tile) for _, tile in groupby(rows, attrgetter("home", "tile")))
    edges = chain.from_iterable(_find_new_edges(link, tile) for tile in tiles)
    for batch in batched(edges, LINKS_PER_BATCH):
        yield pd.DataFrame(batch, columns=["a", "b"], dtype="int64")


def _find_new_edges(link: Linker, tile: list[tuple]) -> list[tuple[int, int]]:
    old_labels = [member.component for member in tile]
    labels = np.array(old_labels, np.int64)
    link(tile, labels)
    return [
        (old, new)
        for old, new in dict(zip(old_labels, labels.tolist())).items()
        if old != new
    ]
