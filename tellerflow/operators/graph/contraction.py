"""Multilevel graph contraction, where each level merges every ``node`` into its ``leader``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.keyed import lookup_join
from tellerflow.sources.scratch import materialize


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(
        F.inline(both_directions),
        *(name for name in edges.columns if name not in ("src", "dst")),
    )


def follow(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in ``node_col`` with its leader, if it has one."""
    lookup = leaders.select(
        F.col("node").alias(node_col), F.col("leader").alias("_next")
    )
    return (
        lookup_join(df, lookup, node_col)
        .withColumn(node_col, F.coalesce("_next", node_col))
        .select(df.columns)
    )


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map both endpoints to their leaders. The caller must handle parallel edges and self-loops."""
    return follow(follow(edges, "src", leaders), "dst", leaders)


def resolve_final_leaders(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each original node to its final leader. Joins start at the last level, where tables are small."""
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        resolved = follow(level, "leader", resolved)
    return resolved


def label_groups(leaders: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``group`` (the smallest node ID in it) and the group's ``size``.

    A window would process a very large group in a single task; a join lets Spark split it.
    """
    members = materialize(leaders, "members")
    groups = members.groupBy("leader").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return members.join(materialize(groups, "groups"), "leader").select(
        "node", "group", "size"
    )
