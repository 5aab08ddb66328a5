"""Graph analysis of accounts linked by transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.flags import is_suspicious
from tellerflow.functions.payments import is_transfer
from tellerflow.operators.graph.communities import modularity_communities
from tellerflow.operators.graph.contraction import label_groups
from tellerflow.operators.graph.pagerank import pagerank
from tellerflow.operators.graph.trails import earliest_arrivals
from tellerflow.operators.graph.triangles import find_directed_triangles
from tellerflow.sources.scratch import materialize


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Build one edge per transfer, with its ``time`` and ``flagged`` status."""
    return transactions.filter(is_transfer()).select(
        F.col("from_account").alias("src"),
        F.col("to_account").alias("dst"),
        F.unix_micros("timestamp").alias("time"),
        is_suspicious().alias("flagged"),
    )


def build_weighted_edges(transactions: DataFrame) -> DataFrame:
    """Build one edge per (source, destination) account pair, with the transfer count as ``weight``."""
    return materialize(
        build_transfer_edges(transactions)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight")),
        "links",
    )


def find_payment_cycles(transactions: DataFrame) -> DataFrame:
    """Find all directed three-account cycles, with the number of transfers along each."""
    cycles = find_directed_triangles(build_weighted_edges(transactions))
    return cycles.toDF("account_a", "account_b", "account_c", "transfer_count")


def rank_accounts(transactions: DataFrame, iterations: int) -> DataFrame:
    """Compute each account's PageRank over distinct, unweighted edges."""
    return pagerank(
        build_weighted_edges(transactions).drop("weight"), iterations
    ).withColumnRenamed("node", "account")


def trace_flagged_transfers(transactions: DataFrame) -> DataFrame:
    """Return accounts reachable by flagged funds, with the earliest arrival and whether it was direct."""
    transfers = materialize(build_transfer_edges(transactions), "transfers")
    seed_nodes = (
        transfers.filter("flagged")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min("time").alias("arrival"))
    )
    reachable_nodes = earliest_arrivals(transfers, seed_nodes)
    return reachable_nodes.join(
        seed_nodes.withColumnRenamed("arrival", "direct"), "node", "left"
    ).select(
        F.col("node").alias("account"),
        F.timestamp_micros("arrival").alias("reached_at"),
        F.col("direct").eqNullSafe(F.col("arrival")).alias("is_direct"),
    )


def detect_account_communities(transactions: DataFrame) -> DataFrame:
    """Detect communities, weighting edges by transfer count. ``community_id`` is the minimum account ID."""
    edges = build_transfer_edges(transactions).select(
        "src", "dst", F.lit(1).alias("weight")
    )
    return label_groups(modularity_communities(edges)).toDF(
        "account", "community_id", "community_size"
    )
