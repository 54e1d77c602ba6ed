"""Test graph and fuzzy matching operators against brute-force results. All names are synthetic."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import duckdb
import numpy as np
import pytest

from tallyroll.operators.communities import detect_communities
from tallyroll.operators.graph import connected_components, resolve_roots, page_rank
from tallyroll.operators.similarity import (
    SHORT_TEXT_LENGTH,
    generate_candidate_pairs,
    find_similar_pairs,
)
from tallyroll.plans.transfers.communities import transfer_communities
from tallyroll.plans.transfers.flows import savings_transfers
from tallyroll.sources.workspace import checkpoint
from tests.support.bank import START_MS
from tests.support.compare import rows


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    chain = Random(0).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((260, leaf) for leaf in range(200, 260)),
        (300, 300),
        (260, 200),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in range(201, 261)
    ]
    assert rows(components_df) == expected


def test_resolves_roots_at_any_depth(spark):
    parents = {node: node - 1 for node in range(1, 40)} | {50: 7, 51: 7, 61: 60}
    expected = []
    for node in parents:
        root, hops = node, 0
        while root in parents:
            root, hops = parents[root], hops + 1
        expected.append((node, root, hops))
    edges_df = spark.createDataFrame(list(parents.items()), "node int, parent int")
    assert rows(resolve_roots(edges_df)) == expected


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_power_iteration(as_if_large, iterations, monkeypatch):
    monkeypatch.setattr("tallyroll.operators.graph.EDGES_PER_PART", 3)
    rng, n_nodes = Random(1), 12
    edges = [
        (rng.randrange(8), rng.randrange(1, n_nodes), i % 9 + 1) for i in range(60)
    ]
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(iterations):
        scores = 0.15 / n_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = as_if_large.createDataFrame(
        edges, "source int, target int, weight bigint"
    )
    assert dict(rows(page_rank(edges_df, iterations, 0.85))) == pytest.approx(
        dict(enumerate(scores))
    )


def test_page_rank_does_not_reshuffle_edges(as_if_large, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().executedPlan().toString())
        return checkpointed_df

    monkeypatch.setattr("tallyroll.operators.graph.checkpoint", checkpoint_spy)
    edges_df = as_if_large.range(9).selectExpr(
        "id AS source", "id % 4 AS target", "1 AS weight"
    )
    page_rank(edges_df, 2, 0.85)
    plan_above_edge_scan = (
        plans[-1].partition("SortMergeJoin")[2].partition("InMemoryTableScan")[0]
    )
    assert plan_above_edge_scan and "Exchange" not in plan_above_edge_scan


def test_detects_cliques_connected_by_shared_hub(spark, bank, tmp_path):
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "abcde"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] * 3
    pairs += [(member, "hub") for clique in cliques for member in clique]
    for i, (payer, payee) in enumerate(pairs):
        bank.transfer(payer, payee, START_MS + i, 100)
    communities_df = transfer_communities(spark, bank.write(tmp_path)).where(
        "bank_acc_id != 'hub'"
    )
    expected = [(member, clique[0]) for clique in cliques for member in clique]
    assert rows(communities_df, "bank_acc_id", "community_id") == expected


@pytest.mark.parametrize(
    ("groups", "size", "tied", "heavy"), [(3, 600, 80, 0), (5, 30, 50, 2e6)]
)
def test_detects_disjoint_communities_despite_high_density_or_weight_skew(
    spark, groups, size, tied, heavy
):
    edges_df = spark.sql(f"""
        SELECT id AS a, b, 1 + pmod(hash(b, id), 3) AS weight
        FROM range({groups * size}), LATERAL explode(sequence(id - id % {size}, id)) others(b)
        WHERE b < id AND pmod(hash(id, b), 100) < {tied}
        UNION ALL SELECT -1, -2, {heavy} WHERE {heavy} > 0
        """)
    assignments = {
        (node // size, community)
        for node, community in rows(detect_communities(edges_df))
        if node >= 0
    }
    assert (
        len(assignments) == len({community for _, community in assignments}) == groups
    )


def test_long_names_with_common_prefix_generate_few_candidate_pairs(spark):
    prefix = "the northern counties mutual building and savings society, branch "
    suffix_expr = "lpad(string(pmod(hash(id), 100000000)), 8, '0')"
    names_df = spark.range(4_000).selectExpr(
        "1 AS tie", f"'{prefix}' || {suffix_expr} AS text"
    )
    assert generate_candidate_pairs(names_df, ["tie"], "text", 2).count() < 4 * 4_000

    suffixes = duckdb.from_arrow(names_df.selectExpr("right(text, 8) AS n").toArrow())
    matches = suffixes.query(
        "t", "FROM t a, t b WHERE a.n < b.n AND levenshtein(a.n, b.n) <= 2"
    )
    expected = sorted((prefix + a, prefix + b) for a, b in set(matches.fetchall()))
    assert (
        rows(
            find_similar_pairs(names_df, ["tie"], "text", 2), "left_text", "right_text"
        )
        == expected
    )


def test_transfer_communities_have_high_coverage_and_modularity(spark, data_dir):
    source = str(data_dir / "sf0.01")
    members = transfer_communities(spark, source).collect()
    community_by_node = {member.bank_acc_id: member.community_id for member in members}
    transfers = rows(savings_transfers(spark, source), "payer_id", "payee_id")
    n_internal = sum(
        community_by_node[payer] == community_by_node[payee]
        for payer, payee in transfers
    )
    volumes = Counter(
        community_by_node[node] for transfer in transfers for node in transfer
    )
    random_baseline = sum(
        (volume / (2 * len(transfers))) ** 2 for volume in volumes.values()
    )

    assert len(members) == len({node for transfer in transfers for node in transfer})
    assert sum(member.n_inside for member in members) == 2 * n_internal
    assert n_internal / len(transfers) > 0.6
    assert n_internal / len(transfers) - random_baseline > 0.4


@pytest.mark.parametrize("few_texts", [2, 16])
def test_similar_pairs_match_brute_force(spark, few_texts, monkeypatch):
    monkeypatch.setattr("tallyroll.operators.similarity.FEW_TEXTS", few_texts)
    rng = Random(2)
    alphabet = "abé \U0001f4b3"
    texts = set()
    for length in (
        1,
        3,
        9,
        SHORT_TEXT_LENGTH - 1,
        SHORT_TEXT_LENGTH + 1,
        SHORT_TEXT_LENGTH + 3,
        90,
    ):
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(9):
            text = original
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + rng.choice(["", *alphabet])
                    + text[pos + rng.randrange(2) :]
                )
            texts.add(text)
    input_rows = [(1, text) for text in texts] + [(2, "ab")]
    texts_df = spark.createDataFrame(input_rows, "tie int, text string")
    all_pairs = (
        (1, a, b, _edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)
    )
    assert rows(find_similar_pairs(texts_df, ["tie"], "text", 2)) == [
        p for p in all_pairs if p[3] <= 2
    ]


def _edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]
