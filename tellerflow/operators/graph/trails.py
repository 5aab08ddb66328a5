"""Earliest arrival times in a temporal graph, where each edge can be traversed only at its ``time``."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.history import asof_join
from tellerflow.sources.scratch import Snapshot

SINGLE_HOP_PASSES = 16


def earliest_arrivals(
    edges: DataFrame, origins: DataFrame, plain_passes: int = SINGLE_HOP_PASSES
) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` by a time-respecting path, with its earliest ``arrival``.

    ``origins`` has the same two columns, and times are integers. A path traverses each edge strictly
    after arriving at its ``src``. Each pass expands only the nodes whose arrival improved, until none
    does. Most graphs converge within ``plain_passes`` single-hop passes. Those that don't contain long
    chains, so later passes also follow shortcut edges that double in length each time (path doubling).
    """
    hops = edges.select(
        "src", F.col("time").alias("departure"), "dst", F.col("time").alias("arrival")
    )
    arrivals = _snapshot_best_arrivals(
        origins.withColumn("before", F.lit(None).cast("long"))
    )
    shortcuts = None
    for iteration in count():
        if not arrivals.totals["improved"]:
            return arrivals.rows.select("node", "arrival")
        if iteration >= plain_passes and (shortcuts is None or shortcuts.count):
            previous_shortcuts = shortcuts
            shortcuts = Snapshot(
                _double_hops(shortcuts.rows if shortcuts else hops), "shortcuts"
            )
            if previous_shortcuts:
                previous_shortcuts.clear()
        frontier = arrivals.rows.filter("improved").select(
            F.col("node").alias("src"), F.col("arrival").alias("ready")
        )
        all_hops = hops.unionByName(shortcuts.rows) if shortcuts else hops
        valid_hops = all_hops.join(frontier, "src").filter(
            F.col("departure") > F.col("ready")
        )
        current_best = arrivals.rows.select(
            "node", "arrival", F.col("arrival").alias("before")
        )
        candidates = current_best.unionByName(
            valid_hops.select(F.col("dst").alias("node"), "arrival"),
            allowMissingColumns=True,
        )
        previous_arrivals = arrivals
        arrivals = _snapshot_best_arrivals(candidates)
        previous_arrivals.clear()


def _snapshot_best_arrivals(candidates: DataFrame) -> Snapshot:
    best_arrivals = candidates.groupBy("node").agg(
        F.min("arrival").alias("arrival"),
        (~F.min("before").eqNullSafe(F.min("arrival"))).alias("improved"),
    )
    return Snapshot(
        best_arrivals,
        "arrivals",
        F.count(F.when(F.col("improved"), True)).alias("improved"),
    )


def _double_hops(hops: DataFrame) -> DataFrame:
    """Extend each hop with the first hop departing after it arrives. Never returns more rows than ``hops``."""
    incoming = hops.select(
        "src",
        "departure",
        F.col("dst").alias("via"),
        (-F.col("arrival")).alias("countdown"),
    )
    outgoing = hops.select(
        F.col("src").alias("via"),
        (-F.col("departure")).alias("countdown"),
        "dst",
        "arrival",
    )
    joined = asof_join(incoming, outgoing, ["via"], F.col("countdown"), inclusive=False)
    return joined.filter(F.col("match").isNotNull()).select(
        "src", "departure", "match.dst", "match.arrival"
    )
