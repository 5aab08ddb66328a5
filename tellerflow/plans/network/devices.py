"""Graph analysis of customers linked by shared mobile devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.payments import is_from_mobile_device
from tellerflow.operators.graph.components import connected_components
from tellerflow.operators.graph.contraction import label_groups
from tellerflow.sources.scratch import materialize


def find_shared_device_rings(transactions: DataFrame) -> DataFrame:
    """Find connected components of customers sharing devices. ``ring_id`` is the minimum customer ID.

    Each device's users are linked to one representative instead of pairwise. This gives the same
    components with one edge per user, even for a placeholder device ID reported by a third of customers.
    """
    device_users = (
        transactions.filter(is_from_mobile_device())
        .select("device_id", F.col("customer_id").alias("src"))
        .distinct()
    )
    devices = device_users.groupBy("device_id").agg(
        F.min("src").alias("dst"), F.count("*").alias("users")
    )
    shared_devices = materialize(devices.filter(F.col("users") > 1), "shared-phones")
    components = connected_components(
        device_users.join(shared_devices, "device_id").select("src", "dst")
    )
    return label_groups(components).toDF("customer_id", "ring_id", "ring_size")
