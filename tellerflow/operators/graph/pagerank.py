"""PageRank by power iteration (repeated sparse matrix-vector multiplication)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.session import get_parallelism
from tellerflow.sources.scratch import Snapshot

DANGLING_POOL_ID = -1
ITERATIONS_PER_SNAPSHOT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``score``, ``in_links`` and ``out_links``. ``edges`` must be distinct and materialized.

    Dangling nodes (no outgoing edges) distribute their score across all nodes. Their total is tracked in
    one virtual pool node (after Ipsen and Selee, 2007). Each iteration is then just a join and a sum, with
    no total to collect in between, so several run as one query and reuse one shuffle of the edges.
    """
    nodes = Snapshot(
        _compute_degrees(edges).withColumn("id", F.monotonically_increasing_id()),
        "nodes",
        F.sum("out_links").alias("links"),
        F.count(F.when(F.col("out_links") == 0, True)).alias("dead_ends"),
    )
    num_nodes = max(nodes.count, 1)
    dangling_pool = edges.sparkSession.range(
        DANGLING_POOL_ID, DANGLING_POOL_ID + 1, numPartitions=1
    ).withColumns(
        {
            "out_links": F.lit(num_nodes),
            "score": F.lit(nodes.totals["dead_ends"] / num_nodes),
        }
    )
    # Salt the edges of high-degree nodes into buckets ("lanes"), each a fraction of one task's workload.
    edges_per_bucket = (nodes.totals["links"] or 0) // (
        4 * get_parallelism(edges.sparkSession)
    ) + 1
    initial_scores = (
        nodes.rows.withColumn("score", F.lit(1 / num_nodes))
        .unionByName(dangling_pool, allowMissingColumns=True)
        .withColumn("lanes", (F.col("out_links") / edges_per_bucket).cast("int") + 1)
    )
    matrix = Snapshot(
        _build_transition_matrix(edges, initial_scores, num_nodes, damping), "matrix"
    )

    scores, temp_snapshots = initial_scores, [matrix]
    for iteration in range(1, iterations + 1):
        scores = _multiply(matrix.rows, scores)
        if iteration % ITERATIONS_PER_SNAPSHOT == 0 and iteration < iterations:
            temp_snapshots.append(Snapshot(scores, "scores"))
            scores = temp_snapshots[-1].rows
    result = Snapshot(nodes.rows.join(scores.select("id", "score"), "id"), "ranks")
    for snapshot in temp_snapshots:
        snapshot.clear()
    return result.rows.select("node", "score", "in_links", "out_links")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 1).alias("in_links"),
        F.count_if(F.col("end") == 0).alias("out_links"),
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the matrix entries. Each adds ``weight`` times the score of ``source``, plus ``bonus``, to node ``id``."""
    sources = nodes.select(
        F.col("node").alias("src"), F.col("id").alias("source"), "out_links", "lanes"
    )
    targets = nodes.filter(F.col("id") != DANGLING_POOL_ID).select(
        F.col("node").alias("dst"),
        F.struct("id", "lanes").alias("target"),
        (F.col("out_links") == 0).alias("is_dead_end"),
    )
    num_pool_buckets = (
        sources.filter(F.col("source") == DANGLING_POOL_ID).select("lanes").scalar()
    )
    pool_entries = targets.withColumns(
        {
            "source": F.lit(DANGLING_POOL_ID),
            "out_links": F.lit(num_nodes),
            "lanes": num_pool_buckets,
        }
    )
    entries = (
        edges.join(sources, "src")
        .join(targets, "dst")
        .drop("src")
        .unionByName(pool_entries)
    )
    # Contributions to a dangling node are also added to the pool.
    pool_target = F.struct(
        F.lit(DANGLING_POOL_ID).cast("long").alias("id"),
        num_pool_buckets.alias("lanes"),
    )
    receivers = F.when(F.col("is_dead_end"), F.array("target", pool_target)).otherwise(
        F.array("target")
    )
    return entries.select(
        "source",
        F.pmod(F.hash("dst"), "lanes").alias("lane"),
        (damping / F.col("out_links")).alias("weight"),
        F.when(F.col("source") == DANGLING_POOL_ID, (1 - damping) / num_nodes)
        .otherwise(0.0)
        .alias("bonus"),
        receivers.alias("receivers"),
    ).select("source", "lane", "weight", "bonus", F.inline("receivers"))


def _multiply(matrix: DataFrame, scores: DataFrame) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    salted_scores = scores.select(
        F.col("id").alias("source"), salt.alias("lane"), "score"
    )
    contribution = F.col("weight") * F.zeroifnull("score") + F.col("bonus")
    return (
        matrix.join(salted_scores, ["source", "lane"], "left")
        .groupBy("id", "lanes")
        .agg(F.sum(contribution).alias("score"))
    )
