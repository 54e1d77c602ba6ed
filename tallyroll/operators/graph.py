"""Iterative graph algorithms implemented with joins and aggregations.

No step collects a node's neighbours: hubs are handled by partial aggregation and skew joins. Each
iteration is materialized to shared storage, which truncates lineage and survives executor loss.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyroll.functions.numbers import or_zero
from tallyroll.operators.joins import skew_join
from tallyroll.session import get_partition_count
from tallyroll.sources.workspace import checkpoint, drop_materialized, materialize

EDGES_PER_PART = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component, given edges (a, b).

    The result (node, component) excludes the smallest nodes themselves. The algorithm alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so a chain converges in O(log n) iterations and the edge count never grows.
    """
    edges = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        drop_materialized(previous_edges)
    return edges.toDF("node", "component")


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root in a forest of (node, parent) edges, preserving other columns.

    The result replaces ``parent`` with ``root`` and ``hops``. Pointer jumping doubles the distance
    covered in each iteration, and only unresolved nodes are processed.
    """
    passthrough_cols = [column for column in edges.columns if column != "parent"]
    is_resolved = F.col("_arrived")
    pending = materialize(
        edges.withColumns({"hops": F.lit(1), "_arrived": F.lit(False)})
    )
    resolved = pending.limit(0)
    while not pending.isEmpty():
        ancestors = resolved.unionByName(pending).select(
            F.col("node").alias("parent"),
            F.struct("parent", "hops", is_resolved).alias("up"),
        )
        updated = materialize(
            skew_join(pending, ancestors, ["parent"], "left").select(
                *passthrough_cols,
                F.coalesce("up.parent", "parent").alias("parent"),
                (F.col("hops") + or_zero("up.hops")).alias("hops"),
                F.coalesce("up._arrived", F.lit(True)).alias("_arrived"),
            )
        )
        resolved = resolved.unionByName(updated.where(is_resolved))
        pending = updated.where(~is_resolved)
    return resolved.select(*passthrough_cols, F.col("parent").alias("root"), "hops")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank (node, score) from edges (source, target, weight).

    Initial scores are uniform, and dangling nodes distribute their score evenly to all nodes.
    Edges are partitioned once, with hubs salted, so each iteration shuffles only the scores.
    """
    join_keys = ["node", "part"]
    transitions = _normalize_edge_weights(edges).repartition(
        get_partition_count(edges.sparkSession), *join_keys
    )
    transitions = transitions.sortWithinPartitions(join_keys).persist()
    self_loops = transitions.where("node = target")
    inflows = checkpoint(self_loops.select("node", "parts", F.lit(0.0).alias("inflow")))
    n_nodes = max(inflows.count(), 1)

    # A score is the damped inflow plus a uniform term that makes all scores sum to 1.
    score = F.lit(1 / n_nodes)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    n_salts = F.max(F.when(F.col("node") == F.col("target"), F.col("parts"))).alias(
        "parts"
    )
    for _ in range(iterations):
        observation = Observation()
        inflows = checkpoint(
            transitions.join(
                inflows.withColumn("part", all_salts).drop("parts"), join_keys
            )
            .groupBy(F.col("target").alias("node"))
            .agg(n_salts, F.sum(F.col("share") * score).alias("inflow"))
            .observe(observation, or_zero(F.sum("inflow")).alias("total"))
        )
        score = (
            F.col("inflow") * damping
            + (1 - damping * observation.get["total"]) / n_nodes
        )
    transitions.unpersist()
    return inflows.select("node", score.alias("score"))


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Normalize edge weights per source, adding zero-weight self-loops so no node is dropped.

    Each source's edges are salted: ``parts`` is the bucket count and ``part`` is the edge's bucket.
    """
    with_loops = (
        "stack(3, source, target, weight, source, source, NULL, target, target, NULL)"
    )
    grouped = edges.selectExpr(f"{with_loops} AS (node, target, weight)").groupBy(
        "node", "target"
    )
    edge_weights = materialize(grouped.agg(F.sum("weight").alias("weight")))
    totals = edge_weights.groupBy("node").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / EDGES_PER_PART).alias("parts"),
    )
    share = or_zero(F.try_divide(F.col("weight").cast("double"), "total")).alias(
        "share"
    )
    salt = F.pmod(F.xxhash64("target"), "parts").alias("part")
    joined = skew_join(edge_weights, totals, ["node"])
    return materialize(joined.select("node", "parts", salt, "target", share))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, _smallest_neighbours(edges), ["high"])
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
        .groupBy("node")
        .agg(((F.min("end") == 0) & (F.count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
