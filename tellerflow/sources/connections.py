"""Credentials and client options, loaded from a file to keep them off the command line.

    store.user = loader
    store.password = ...
    store.connections = 16
    warehouse.user = etl
    source.kafka.security.protocol = SASL_SSL

Each key is prefixed with its role. ``connections`` limits how many tasks access a database concurrently. All
other settings are passed to the JDBC driver or to Spark's Kafka source or sink.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tellerflow.sources.jdbc import Database
from tellerflow.sources.topics import Topic, open_topic

ROLES = ("store", "warehouse", "source", "sink")


@dataclass(frozen=True)
class Connections:
    settings: Mapping[str, Mapping[str, str]] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, path: str) -> Connections:
        """Load settings from a local file, skipping blank lines and lines that start with #."""
        settings: dict[str, dict[str, str]] = {}
        for line_no, line in enumerate(
            Path(path).read_text(encoding="utf-8").splitlines(), start=1
        ):
            key, separator, value = (part.strip() for part in line.partition("="))
            if not key or key.startswith("#"):
                continue
            role, _, option = key.partition(".")
            if role not in ROLES or not option or not separator:
                raise ValueError(
                    f"line {line_no} of {path} is not <role>.<option> = <value>, for a role of {ROLES}"
                )
            settings.setdefault(role, {})[option] = value
        return cls(settings)

    def database(
        self, spark: SparkSession, role: str, url: str, namespace: str | None = None
    ) -> Database:
        properties = dict(self.settings.get(role, {}))
        limit_kwargs = (
            {"connections": int(properties.pop("connections"))}
            if "connections" in properties
            else {}
        )
        return Database(spark, url, properties, namespace=namespace, **limit_kwargs)

    def topic(self, spark: SparkSession, role: str, address: str) -> Topic:
        return open_topic(spark, address, self.settings.get(role, {}))
