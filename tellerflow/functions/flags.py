"""Flag a reproducible random sample of events for manual review."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status and reason values expected by consumers of the scored topic.
SUSPICIOUS = "suspicious"
CLEAN = "clean"
RANDOM_FLAG_REASON = "Simulated: Random chance"


def is_suspicious() -> Column:
    return F.col("fraud_status") == SUSPICIOUS


def activity_counts() -> tuple[Column, Column]:
    """Return the ``txn_count`` and ``suspicious_count`` aggregates used by most reports."""
    return F.count("*").alias("txn_count"), F.count_if(is_suspicious()).alias(
        "suspicious_count"
    )


def rollup_activity_counts() -> tuple[Column, Column]:
    """Roll up pre-aggregated ``activity_counts`` to a coarser grain."""
    return F.sum("txn_count").alias("txn_count"), F.sum("suspicious_count").alias(
        "suspicious_count"
    )


@dataclass(frozen=True)
class ChanceFlag:
    """Flags an event if the hash of its id and ``seed``, scaled to [0, 1), is below ``probability``.

    Unlike ``rand``, the result is deterministic across repartitioning, task retries and redelivery.
    """

    probability: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.probability <= 1:
            raise ValueError(
                f"probability must lie from 0 to 1, not {self.probability}"
            )

    def draw(self) -> Column:
        """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of ``<seed>:<event_id>``."""
        digest = F.md5(F.concat(F.lit(f"{self.seed}:"), "event_id"))
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32

    def columns(self) -> dict[str, Column]:
        """Return the ``fraud_status`` and ``fraud_detection_reason`` expressions. Requires ``event_id``."""
        is_flagged = self.draw() < self.probability
        return {
            "fraud_status": F.when(is_flagged, SUSPICIOUS).otherwise(CLEAN),
            "fraud_detection_reason": F.when(is_flagged, RANDOM_FLAG_REASON),
        }


DEFAULT_FLAG = ChanceFlag()
