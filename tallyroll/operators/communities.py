"""Community detection by greedy modularity optimization with parallel merges.

Modularity (Newman and Girvan, 2004) is the fraction of edge weight within communities minus the
fraction expected by chance for their sizes, so a hub does not absorb all of its neighbours. In
each iteration, every community proposes a merge with the neighbour that gives the highest gain, a
deterministic subset of the proposals is accepted, and the graph is contracted. This repeats until
no merge improves modularity.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.graph import resolve_roots
from tallyroll.operators.joins import skew_join
from tallyroll.operators.records import union_all
from tallyroll.operators.series import Series
from tallyroll.operators.steps import running_sum
from tallyroll.sources.workspace import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each node a ``community`` (one member's id), given undirected edges (a, b, weight)."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    graph, (total_weight,) = materialize_with_metrics(
        _sum_edge_weights(edges.select(F.inline(F.array(*directions)), "weight")),
        F.sum("weight"),
    )
    nodes = materialize(graph.select("node").distinct())

    all_merges = [graph.select("node", F.col("other").alias("parent")).limit(0)]
    for iteration in count():
        proposals, (n_proposals,) = materialize_with_metrics(
            _propose_merges(graph, total_weight or 1), F.count("*")
        )
        if not n_proposals:
            break
        merges = materialize(_select_merges(proposals, iteration, total_weight))
        all_merges.append(merges)
        contracted = materialize(
            _sum_edge_weights(
                _apply_merges(_apply_merges(graph, merges, "node"), merges, "other")
            )
        )
        drop_materialized(graph, proposals)
        graph = contracted

    members = nodes.join(resolve_roots(union_all(all_merges)), "node", "left")
    return members.select("node", F.coalesce("root", "node").alias("community"))


def _sum_edge_weights(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _propose_merges(graph: DataFrame, total_weight: int) -> DataFrame:
    """Return the best merge target (``parent``) for each community with a positive gain.

    A community's volume is the total weight of its edges.
    """
    volumes = graph.groupBy("node").agg(F.sum("weight").cast("double").alias("volume"))
    pairs = skew_join(graph.where(F.col("node") != F.col("other")), volumes, ["node"])
    pairs = skew_join(pairs, volumes.toDF("other", "other_volume"), ["other"])
    gain = F.col("weight") * float(total_weight) - F.col("volume") * F.col(
        "other_volume"
    )
    proposal = F.struct(
        F.col("other").alias("parent"), "weight", "volume", "other_volume"
    )
    # Break ties by hash so that sequential ids do not produce one long chain of proposals.
    best_proposal = F.max_by(proposal, F.struct(gain, F.xxhash64("other"))).alias(
        "wish"
    )
    return (
        pairs.where(gain > 0)
        .groupBy("node")
        .agg(best_proposal)
        .select("node", "wish.*")
    )


def _select_merges(
    proposals: DataFrame, iteration: int, total_weight: int
) -> DataFrame:
    """Select merges (node, parent) that improve modularity and whose parent is not itself merged.

    A proposed target is retained if its hash exceeds that of its own target, so a mutual proposal
    retains exactly one of the two. It then accepts candidates, most strongly connected first,
    until its volume is too large for a positive gain.
    """
    targets = proposals.select(F.col("parent").alias("node")).distinct()
    has_priority = F.xxhash64("node", F.lit(iteration)) > F.xxhash64(
        "parent", F.lit(iteration)
    )
    parents = proposals.where(has_priority).join(targets, "node", "semi").select("node")
    sources = proposals.join(parents, "node", "anti")
    candidates = skew_join(
        sources, parents.toDF("parent"), ["parent"], "semi"
    ).withColumn("detachment", F.col("volume") / F.col("weight"))
    parent_volume = F.col("other_volume") + (F.col("queued") - F.col("volume"))
    return (
        Series.of(candidates, ["parent"], ["detachment", "node"])
        .scan(queued=running_sum("volume"))
        .where(F.col("weight") * float(total_weight) > F.col("volume") * parent_volume)
        .select("node", "parent")
    )


def _apply_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    """Replace each community id in ``column`` with its merge target, if it has one."""
    joined = skew_join(df, merges.toDF(column, "parent"), [column], "left")
    return joined.withColumn(column, F.coalesce("parent", column)).drop("parent")
