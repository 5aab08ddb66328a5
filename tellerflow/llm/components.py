"""Connected components of the document link graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.runtime import Columns, Step, map_groups
from tellerflow.operators.graph.components import connected_components
from tellerflow.operators.graph.contraction import label_groups

# Maximum number of edges that one task holds in memory (16 MB).
TASK_LINKS = 1_000_000


def label_components(links: DataFrame, count: int) -> Step:
    """Label each ``node`` with the smallest node id in its connected ``component``.

    ``links`` holds ``count`` edges from ``src`` to ``dst``. They are hash-partitioned into buckets of bounded size,
    and each bucket is contracted to star graphs. Stars from different buckets can overlap, so with more than one
    bucket they are merged by graph contraction.
    """
    num_buckets = count // TASK_LINKS + 1
    bucketed_df = links.withColumn(
        "share", F.pmod(F.xxhash64("src", "dst"), F.lit(num_buckets))
    )
    stars_df = map_groups(
        bucketed_df, ["share"], _contract_to_stars, "src long, dst long"
    )
    if num_buckets > 1:
        stars_df = label_groups(connected_components(stars_df)).select("node", "group")
    return Step(stars_df.toDF("node", "component"), "components")


def _contract_to_stars(links: pa.RecordBatch) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate([links["src"], links["dst"]]), return_inverse=True
    )
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]
