"""The scoring service, which consumes the raw topic and publishes to the scored topic."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerflow.functions import wire
from tellerflow.functions.flags import DEFAULT_FLAG, ChanceFlag, is_suspicious
from tellerflow.operators.constraints import filter_accepted, filter_rejected
from tellerflow.operators.messages import parse
from tellerflow.schemas import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_SCHEMA,
    MONEY,
    REJECTED_MESSAGE_SCHEMA,
    STRING,
    build_schema,
    select_fields,
)
from tellerflow.session import cached, run_concurrently
from tellerflow.sources.batching import AVAILABLE_NOW, Batching
from tellerflow.sources.folders import Folder
from tellerflow.sources.topics import Start, Topic
from tellerflow.streaming.runner import delivery_name, start_foreach_batch

_SCORER_INPUT_SCHEMA = build_schema(event_id=STRING, amount=MONEY, customer_id=STRING)
FLAGGED_SCHEMA = build_schema(
    select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS), _SCORER_INPUT_SCHEMA
)


def score_messages(messages: DataFrame, flag: ChanceFlag) -> DataFrame:
    """Add the fraud flag to each payload and key the message by customer, or set a rejection ``reason``.

    Only ``event_id`` and ``customer_id`` are required, and both must be strings. Existing flags are overwritten;
    all other fields pass through, including unknown ones. Rejected messages keep their original key and payload.
    """
    flags, body = flag.columns(), F.col("body")
    fields = {
        field.name: wire.cast_variant(body[field.name], field.dataType)
        for field in _SCORER_INPUT_SCHEMA
    }
    missing_id_reasons = (
        F.when(F.col(name).isNull(), f"no_text:{name}")
        for name in ("event_id", "customer_id")
    )
    is_rejected = F.col("reason").isNotNull()
    key = F.when(is_rejected, F.col("msg_key")).otherwise(
        F.col("customer_id").cast("binary")
    )
    payload = F.when(is_rejected, F.col("payload")).otherwise(
        _set_payload_fields(list(flags))
    )
    return (
        parse(
            messages,
            wire.variant_struct_schema([*fields, *flags]),
            exact_numbers=["amount"],
        )
        .withColumns(fields)
        .withColumns({**flags, "reason": F.coalesce("unreadable", *missing_id_reasons)})
        .withColumns({"msg_key": key, "payload": payload})
        .drop("body", "unreadable")
    )


def _set_payload_fields(names: list[str]) -> Column:
    """Add the columns in ``names`` to the JSON payload, overwriting existing fields with the same names."""
    payload = F.col("payload")
    has_existing_fields = F.coalesce(
        *(F.col("body")[name] for name in names)
    ).isNotNull()
    base_payload = F.when(
        has_existing_fields, wire.drop_json_fields(payload, names)
    ).otherwise(payload.cast("string"))
    return wire.append_json_fields(
        base_payload, {name: F.col(name) for name in names}
    ).cast("binary")


@dataclass(frozen=True)
class Scorer:
    """Scores messages from ``source`` into ``sink``, and records flagged and rejected messages in ``folder``."""

    source: Topic
    sink: Topic
    folder: Folder
    flag: ChanceFlag = DEFAULT_FLAG

    def start(
        self, batching: Batching = AVAILABLE_NOW, start: Start = Start.EARLIEST
    ) -> StreamingQuery:
        messages = self.source.subscribe(self.folder, batching, start)
        scored = messages.transformed(partial(score_messages, flag=self.flag))
        return start_foreach_batch(scored, self._deliver, self.folder, batching)

    def flagged(self) -> DataFrame:
        """Return the event ID, amount and customer ID of each suspicious message."""
        return (self.folder / "flagged").read_if_present(FLAGGED_SCHEMA)

    def quarantine(self) -> DataFrame:
        return (self.folder / "quarantine").read_if_present(REJECTED_MESSAGE_SCHEMA)

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        name = delivery_name(batch, batch_id)
        with cached(batch):
            # Populate the cache with one write first. Concurrent writes would each score the batch on their own executors.
            self.sink.publish(filter_accepted(batch), name)
            rejected = filter_rejected(batch).select(
                REJECTED_MESSAGE_SCHEMA.fieldNames()
            )
            flagged = (
                filter_accepted(batch)
                .filter(is_suspicious())
                .select(FLAGGED_SCHEMA.fieldNames())
            )
            writes = [
                partial((self.folder / "quarantine").publish_once, name, rejected),
                partial((self.folder / "flagged").publish_once, name, flagged),
            ]
            run_concurrently(batch.sparkSession, call, writes)
