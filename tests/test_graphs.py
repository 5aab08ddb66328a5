"""Test graph jobs against brute-force references, including long chains and hubs that break naive algorithms."""

import math
import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tellerflow.catalog import load_sql
from tellerflow.operators.graph.communities import modularity_communities
from tellerflow.operators.graph.components import connected_components
from tellerflow.operators.graph.contraction import label_groups
from tellerflow.operators.graph.pagerank import pagerank
from tellerflow.operators.graph.trails import earliest_arrivals
from tellerflow.operators.graph.triangles import find_directed_triangles
from tellerflow.plans.network.queries import account_communities, account_rank
from tests.compare import run_sql
from tests.rows import make_df, values


def transfer_pairs(data_dir: str) -> list[tuple[str, str]]:
    return [
        (row["from_account"], row["to_account"])
        for row in run_sql(data_dir, load_sql("transfers")).to_pylist()
    ]


def reference_pagerank(edges: set[tuple], iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_degree)) / len(nodes)
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def modularity(edges: list[tuple], membership: dict) -> float:
    volumes = Counter(membership[node] for edge in edges for node in edge)
    internal_edge_count = sum(membership[a] == membership[b] for a, b in edges)
    return internal_edge_count / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_account_rank_matches_reference_pagerank(spark, request, tables):
    path = request.getfixturevalue(tables)
    edges = set(transfer_pairs(path))
    ranks = account_rank(spark, path).collect()
    assert {row.account: row.score for row in ranks} == pytest.approx(
        reference_pagerank(edges, 20), rel=1e-11
    )
    assert +Counter({row.account: row.in_links for row in ranks}) == Counter(
        dst for _, dst in edges
    )
    assert +Counter({row.account: row.out_links for row in ranks}) == Counter(
        src for src, _ in edges
    )


def test_pagerank_handles_hub_with_many_dangling_nodes(spark):
    edges = {(0, leaf) for leaf in range(1, 200)} | {(1, 0), (500, 0)}
    ranks_df = pagerank(make_df(spark, "src long, dst long", edges), iterations=7)
    assert dict(values(ranks_df, "node", "score")) == pytest.approx(
        reference_pagerank(edges, 7), rel=1e-11
    )


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        [(n + 1, n) for n in range(2000)]
        + [(9999, leaf) for leaf in range(5000, 6000)]
        + [(7000, 7000), (0, 1)]
    )
    components_df = label_groups(
        connected_components(make_df(spark, "src long, dst long", edges))
    )
    assert Counter(values(components_df, "group", "size")) == {
        (0, 2001): 2001,
        (5000, 1001): 1001,
    }


def test_directed_triangles_around_hub_match_brute_force(spark):
    rng = random.Random(1)
    edges = [
        edge for edge in permutations(range(40), 2) if 20 in edge or rng.random() < 0.1
    ]
    weights = {edge: rng.randint(1, 9) for edge in edges}
    edges_df = make_df(
        spark,
        "src long, dst long, weight long",
        [(*edge, w) for edge, w in weights.items()],
    )
    assert values(find_directed_triangles(edges_df), "a", "b", "c", "weight") == [
        (a, b, c, weights[a, b] + weights[b, c] + weights[c, a])
        for a, b, c in permutations(range(40), 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= weights.keys()
    ]


def test_earliest_arrivals_follows_only_time_respecting_paths_of_any_length(spark):
    chain = [(n, n + 1, n + 1) for n in range(500)]
    early_edges = [(250, 900, 250), (250, 901, 7)]
    branch_edges = [(300, 902, 999), (902, 0, 1000)]
    edges_df = make_df(
        spark, "src long, dst long, time long", chain + early_edges + branch_edges
    )
    arrivals_df = earliest_arrivals(
        edges_df, make_df(spark, "node long, arrival long", [(0, 0)]), plain_passes=1
    )
    assert values(arrivals_df, "node", "arrival") == [
        *((n, n) for n in range(501)),
        (902, 999),
    ]


def test_recovers_planted_communities_despite_hub(spark):
    rng = random.Random(2)
    internal_edges = [
        (a, a // 10 * 10 + rng.randrange(10)) for a in range(200) for _ in range(12)
    ]
    edges = [(a, b) for a, b in internal_edges if a != b] + [
        (a, 999) for a in range(200)
    ]
    result_df = modularity_communities(
        make_df(
            spark, "src long, dst long, weight long", [(*edge, 1) for edge in edges]
        )
    )
    planted = {node: node // 10 for edge in edges for node in edge}
    assert modularity(
        edges, dict(values(result_df, "node", "leader"))
    ) >= 0.98 * modularity(edges, planted)


def test_high_weight_edge_does_not_split_other_communities(spark):
    cliques = [
        (a, b, 1)
        for start in range(0, 200, 20)
        for a, b in combinations(range(start, start + 20), 2)
    ]
    edges_df = make_df(
        spark, "src long, dst long, weight long", [*cliques, (1000, 1001, 1_000_000)]
    )
    communities_df = label_groups(modularity_communities(edges_df))
    assert values(communities_df, "node", "group") == [
        (node, node // 20 * 20) for node in (*range(200), 1000, 1001)
    ]


def test_account_communities_have_high_modularity(spark, data_dir):
    edges = transfer_pairs(data_dir)
    rows = account_communities(spark, data_dir).collect()
    membership = {row.account: row.community_id for row in rows}
    assert len(rows) == len(membership) and set(membership) == {
        account for edge in edges for account in edge
    }
    assert Counter(membership.values()) == {
        row.community_id: row.community_size for row in rows
    }
    assert all(
        label <= account and membership[label] == label
        for account, label in membership.items()
    )
    assert modularity(edges, membership) > 0.5
    volumes = Counter(membership[account] for edge in edges for account in edge)
    edge_counts = Counter(
        frozenset(membership[account] for account in edge) for edge in edges
    )
    null_model = {
        pair: math.prod(map(volumes.get, pair)) / 2 / len(edges)
        for pair in edge_counts
        if len(pair) == 2
    }
    assert all(edge_counts[pair] <= expected for pair, expected in null_model.items())
