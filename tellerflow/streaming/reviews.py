"""Join the stream of flagged transactions with the stream of analyst reviews."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerflow.functions.flags import is_suspicious
from tellerflow.functions.times import WEEK, to_micros
from tellerflow.operators.keyed import lookup_join, union_all
from tellerflow.schemas import (
    FRAUD_REVIEW_SCHEMA,
    TIMESTAMP,
    STRING,
    TableSpec,
    build_schema,
)
from tellerflow.session import cached
from tellerflow.sources.batching import AVAILABLE_NOW, Batching
from tellerflow.sources.folders import Folder
from tellerflow.sources.tables import ParquetTable
from tellerflow.streaming.runner import batch_name, start_foreach_batch

FLAGS = TableSpec(
    "flags",
    build_schema(event_id=STRING, customer_id=STRING, timestamp=TIMESTAMP),
    key=("event_id",),
)
# The lookup key is not unique: an event can have many reviews.
EARLY_REVIEWS = TableSpec("early_reviews", FRAUD_REVIEW_SCHEMA, key=("event_id",))
REVIEW_MATCH_SCHEMA = build_schema(FLAGS.schema, FRAUD_REVIEW_SCHEMA)


@dataclass(frozen=True)
class ReviewMatcher:
    """Joins each flagged transaction to its reviews made within ``deadline``, regardless of arrival order.

    Late data must still match, so no watermark could expire the state of a stream-stream join, and an event with
    many reviews would skew a state partition. State is kept in two tables instead: deduplicated flags, and reviews
    that had no matching flag on arrival. Each batch looks up its events in both, and Spark splits skewed partitions.
    """

    folder: Folder
    deadline: timedelta = WEEK

    def start(
        self,
        transactions: DataFrame,
        reviews: DataFrame,
        batching: Batching = AVAILABLE_NOW,
    ) -> StreamingQuery:
        flags = transactions.filter(is_suspicious()).select(FLAGS.columns)
        return start_foreach_batch(
            union_all([flags, reviews]), self._match, self.folder, batching
        )

    def read(self) -> DataFrame:
        """Return all matches so far, plus unmatched flags with null review columns."""
        flags = self._table(FLAGS).read()
        matches = (self.folder / "matches").read_if_present(REVIEW_MATCH_SCHEMA)
        return union_all(
            [
                matches,
                flags.join(
                    matches.select("event_id").distinct(), "event_id", "left_anti"
                ),
            ]
        )

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        """Publish matches before updating the state tables. A retry may store duplicate reviews, but not flags."""
        stored_flags = self._table(FLAGS)
        early_reviews = self._table(EARLY_REVIEWS)
        with cached(batch):
            flags = batch.filter(F.col("review_id").isNull()).select(FLAGS.columns)
            reviews = batch.filter(F.col("review_id").isNotNull()).select(
                EARLY_REVIEWS.columns
            )
            joined_reviews = lookup_join(
                reviews, stored_flags.matching(reviews).unionByName(flags), "event_id"
            )
            joined_early_reviews = lookup_join(
                early_reviews.matching(flags).distinct(), flags, "event_id"
            )
            delay = F.unix_micros("reviewed_at") - F.unix_micros("timestamp")
            matches = joined_reviews.unionByName(joined_early_reviews).filter(
                delay.between(0, to_micros(self.deadline))
            )
            (self.folder / "matches").publish_once(batch_name(batch_id), matches)
            early_reviews.append(joined_reviews.filter(F.col("timestamp").isNull()))
            stored_flags.insert_absent(flags)

    def _table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.folder / spec.name, spec)
