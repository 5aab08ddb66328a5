"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.graph.contraction import (
    contract_edges,
    add_reverse_edges,
    resolve_final_leaders,
    follow,
)
from tellerflow.sources.scratch import Snapshot, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the ``leader`` that identifies its component.

    Each level merges every node into the lowest-hash node in its neighbourhood, then into that node's
    leader. This removes a constant fraction of the nodes, so even a long chain takes a logarithmic
    number of levels, whereas label propagation would take one per edge.
    """
    graph = Snapshot(_deduplicate_edges(edges), "components")
    levels: list[DataFrame] = []
    while graph.count or not levels:
        leaders = materialize(
            _find_min_hash_neighbours(graph.rows, seed=len(levels)), "leaders"
        )
        levels.append(follow(leaders, "leader", leaders))
        previous_graph = graph
        graph = Snapshot(
            _deduplicate_edges(contract_edges(graph.rows, levels[-1])), "components"
        )
        previous_graph.clear()
    graph.clear()
    return resolve_final_leaders(levels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.filter(F.col("src") != F.col("dst")).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("id"))
        for name in ("src", "dst")
    )
    leader = F.min(F.least(*hashed_endpoints))["id"]
    return (
        add_reverse_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(leader.alias("leader"))
    )
