"""Community detection by parallel greedy modularity maximization (Newman, 2004; Riedy et al., 2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.graph.contraction import (
    add_reverse_edges,
    resolve_final_leaders,
)
from tellerflow.session import SKEW_SETTINGS, apply_defaults
from tellerflow.sources.scratch import Snapshot


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``leader`` that identifies its community. Edges must have a ``weight``.

    Each node starts in its own community. At each level, every community selects the neighbour with the
    highest modularity gain: the edge weight in excess of that expected from their volumes. Accounting for
    volume stops a hub from absorbing the whole graph. Merging ends when no merge increases modularity.
    """
    apply_defaults(edges.sparkSession, SKEW_SETTINGS)
    graph = Snapshot(
        _merge_parallel_edges(add_reverse_edges(edges)),
        "communities",
        F.sum("weight").alias("volume"),
    )
    total_volume = graph.totals["volume"] or 1
    levels: list[DataFrame] = []
    while True:
        volumes = Snapshot(
            graph.rows.groupBy("src").agg(
                F.sum("weight").cast("double").alias("volume")
            ),
            "volumes",
        )
        proposals = Snapshot(
            _propose_merges(graph.rows, volumes.rows, total_volume),
            "wishes",
            F.count("partner").alias("merges"),
        )
        volumes.clear()
        levels.append(_accept_merges(proposals.rows))
        if not proposals.totals["merges"]:
            graph.clear()
            return resolve_final_leaders([level.drop("is_settled") for level in levels])
        previous_graph = graph
        graph = Snapshot(
            _merge_parallel_edges(_contract_active_edges(graph.rows, levels[-1])),
            "communities",
        )
        previous_graph.clear()


def _contract_active_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Contract the edges for the next level, dropping settled communities.

    A community with no positive gain from any neighbour cannot gain from a union of them either, so it is
    safe to drop. Edges pointing to it become self-loops, which preserves the volume of their source.
    """
    for endpoint, how in (("src", "inner"), ("dst", "left")):
        active_leaders = leaders.filter(~F.col("is_settled")).select(
            F.col("node").alias(endpoint), "leader"
        )
        edges = (
            edges.join(active_leaders, endpoint, how)
            .withColumn(endpoint, F.coalesce("leader", "src"))
            .drop("leader")
        )
    return edges


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Sum the weights of parallel edges.

    Self-loops are kept because they hold a community's internal weight, which counts towards its volume.
    """
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _propose_merges(
    edges: DataFrame, volumes: DataFrame, total_volume: float
) -> DataFrame:
    """Propose each community's best merge partner, if the gain is positive and the partner is larger."""
    with_volumes = edges.join(volumes, "src").join(
        volumes.toDF("dst", "dst_volume"), "dst"
    )
    gain = (
        2
        * (F.col("weight") - F.col("volume") * F.col("dst_volume") / total_volume)
        / total_volume
    )
    candidate = F.struct(
        gain.alias("gain"),
        # The tie-breaker is symmetric, so the two communities in the best pair always select each other.
        F.xxhash64("src").bitwiseXOR(F.xxhash64("dst")).alias("draw"),
        F.col("dst"),
        (F.struct("volume", "src") < F.struct("dst_volume", "dst")).alias("is_larger"),
    )
    best_candidates = with_volumes.groupBy(F.col("src").alias("node")).agg(
        F.max(F.when((F.col("src") != F.col("dst")) & (gain > 0), candidate)).alias(
            "best"
        )
    )
    partner = F.when(F.col("best.is_larger"), F.col("best.dst"))
    return best_candidates.select(
        "node", partner.alias("partner"), F.col("best").isNull().alias("is_settled")
    )


def _accept_merges(proposals: DataFrame) -> DataFrame:
    """Accept a merge only if its target proposes none of its own, so merges form stars and never chains."""
    targets = proposals.filter(F.col("partner").isNull()).select(
        F.col("node").alias("host")
    )
    joined = proposals.join(targets, F.col("partner") == F.col("host"), "left")
    return joined.select(
        "node", F.coalesce("host", "node").alias("leader"), "is_settled"
    )
