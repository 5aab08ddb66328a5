"""Topic audits for schema drift, partition health and conflicting duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerflow.functions import wire
from tellerflow.operators.keyed import union_all
from tellerflow.operators.messages import parse
from tellerflow.schemas import SCORED_PAYLOAD_SCHEMA


def profile_payload_fields(
    messages: DataFrame, expected_schema: StructType
) -> DataFrame:
    """Count parseable messages per top-level field and JSON type, with first- and last-seen times.

    There are few distinct payload schemas, so messages are aggregated by schema before exploding fields.
    """
    field_types = F.transform(F.map_values("body"), wire.variant_kind)
    observed_schemas = (
        parse(messages, wire.VARIANT_MAP_SCHEMA)
        .groupBy(F.map_keys("body").alias("field_name"), field_types.alias("kind"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return (
        observed_schemas.select(
            "messages",
            "first",
            "last",
            F.inline(F.array_distinct(F.arrays_zip("field_name", "kind"))),
        )
        .groupBy("field_name", wire.json_type(F.col("kind")).alias("json_type"))
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(expected_schema.fieldNames()))
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute volume, key skew and offset gaps per ``topic`` and partition, without sorting partitions."""
    partition_cols = ["topic", "msg_partition"]
    key_stats = messages.groupBy(*partition_cols, "msg_key").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )
    return (
        union_all([key_stats, _count_contiguous_offset_runs(messages, partition_cols)])
        .groupBy(*partition_cols)
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("runs") - 1).alias("gap_count"),
            F.zeroifnull(F.sum("payload_bytes")).alias("payload_bytes"),
            F.count("msg_key").alias("distinct_keys"),
            F.zeroifnull(
                F.max(F.when(F.col("msg_key").isNotNull(), F.col("messages")))
            ).alias("top_key_messages"),
        )
    )


def _count_contiguous_offset_runs(
    messages: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Return per-block ``runs`` counts that sum to each partition's number of contiguous offset ranges.

    Each block packs 32 offsets into a bitmap, shifted left by one bit to make room for the last offset
    of the previous block. A range starts at each set bit whose next lower bit is unset.
    """
    offset = F.col("msg_offset")
    block_ids = F.sequence(
        F.shiftright(offset, 5),
        F.shiftright(offset, 5) + (offset.bitwiseAND(31) == 31).cast("int"),
    )
    bit_position = (offset - F.shiftleft("block", 5) + 1).cast("int")
    bitmap = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_position))
    run_starts = F.shiftright(bitmap, 1).bitwiseAND(F.bitwise_not(bitmap))
    exploded_df = messages.withColumn("block", F.explode(block_ids))
    return exploded_df.groupBy(*partition_cols, "block").agg(
        F.bit_count(run_starts).alias("runs")
    )


def find_conflicting_duplicates(records: DataFrame) -> DataFrame:
    """Return events received in multiple distinct versions, with the fields that differ."""
    fields = sorted(set(SCORED_PAYLOAD_SCHEMA.fieldNames()) - {"event_id"})
    versions = (
        records.filter(F.col("event_id").isNotNull())
        .groupBy("event_id", *fields)
        .agg(
            F.count("*").alias("copies"),
            F.min("arrival_seq").alias("first"),
            F.max("arrival_seq").alias("last"),
        )
    )
    differing_fields = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in fields
    ]
    events = versions.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_arrival_seq"),
        F.max("last").alias("last_arrival_seq"),
        F.array_compact(F.array(*differing_fields)).alias("differing_fields"),
    )
    return events.filter(F.col("versions") > 1)
