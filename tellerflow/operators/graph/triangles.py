"""Directed triangle (3-cycle) enumeration that avoids generating pairs of each node's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.sources.scratch import materialize


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle ``a``, ``b``, ``c`` once, smallest node first, with the total ``weight`` of its edges.

    ``edges`` must be distinct, materialized and free of self-loops. Nodes are ranked by degree, and
    adjacency lists hold only higher-ranked neighbours (Chiba and Nishizeki, 1985). With m edges, no node
    has more than sqrt(2m) of those, regardless of its degree. Each cycle is found at the edge opposite
    its highest-ranked node, by intersecting the adjacency lists of that edge's endpoints.
    """
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    degrees = materialize(endpoints.groupBy("node").count(), "degrees")
    with_degrees = edges.join(degrees.toDF("src", "src_degree"), "src").join(
        degrees.toDF("dst", "dst_degree"), "dst"
    )
    dst_ranks_higher = F.struct("src_degree", "src") < F.struct("dst_degree", "dst")
    adjacency = materialize(
        with_degrees.groupBy(
            F.when(dst_ranks_higher, F.col("src")).otherwise(F.col("dst")).alias("node")
        ).agg(
            F.map_from_entries(
                F.collect_list(F.when(dst_ranks_higher, F.struct("dst", "weight")))
            ).alias("onward"),
            F.map_from_entries(
                F.collect_list(F.when(~dst_ranks_higher, F.struct("src", "weight")))
            ).alias("back"),
        ),
        "neighbours",
    )
    out_neighbours = adjacency.filter(F.size("onward") > 0).select(
        F.col("node").alias("dst"), "onward"
    )
    in_neighbours = adjacency.filter(F.size("back") > 0).select(
        F.col("node").alias("src"), "back"
    )
    common_neighbours = F.array_intersect(F.map_keys("onward"), F.map_keys("back"))
    cycles = (
        edges.join(out_neighbours, "dst")
        .join(in_neighbours, "src")
        .withColumn("apex", F.explode(common_neighbours))
    )

    canonical = F.least(
        F.array("src", "dst", "apex"),
        F.array("dst", "apex", "src"),
        F.array("apex", "src", "dst"),
    )
    weight = (
        F.col("weight") + F.col("onward")[F.col("apex")] + F.col("back")[F.col("apex")]
    )
    return cycles.select(
        canonical[0].alias("a"),
        canonical[1].alias("b"),
        canonical[2].alias("c"),
        weight.alias("weight"),
    )
