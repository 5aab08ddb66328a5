"""Registry of the queries that run on a data folder, and their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tellerflow.plans.audits import queries as audits
from tellerflow.plans.ingest import queries as ingest
from tellerflow.plans.models import queries as models
from tellerflow.plans.network import queries as network
from tellerflow.plans.reports import queries as reports
from tellerflow.plans.signals import queries as signals
from tellerflow.plans.sketches import queries as sketches
from tellerflow.plans.warehouse import queries as warehouse
from tellerflow.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingest,
        streaming,
        warehouse,
        audits,
        reports,
        signals,
        network,
        sketches,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the DuckDB SQL in ``<name>.sql``, recursively replacing each ``{{other}}`` with ``other.sql``."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), sql)
