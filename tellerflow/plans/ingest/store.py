"""Operational tables written by the loader and read by the warehouse jobs."""

from __future__ import annotations

from typing import NamedTuple

from tellerflow.schemas import CUSTOMERS, TRANSACTIONS, TableSpec
from tellerflow.sources.folders import Folder
from tellerflow.sources.jdbc import Database, JdbcTable
from tellerflow.sources.tables import MonthlyTable, ParquetTable, Table


class Store(NamedTuple):
    transactions: Table
    customers: Table

    @classmethod
    def in_folder(
        cls,
        folder: Folder,
        namespace: str | None = None,
        spec: TableSpec = TRANSACTIONS,
    ) -> Store:
        """Return a Parquet store under ``folder``. Transactions follow ``spec`` and are partitioned by UTC month."""
        return cls(
            MonthlyTable(folder / spec.name, spec, namespace=namespace),
            ParquetTable(folder / CUSTOMERS.name, CUSTOMERS, namespace=namespace),
        )

    @classmethod
    def in_database(cls, database: Database, spec: TableSpec = TRANSACTIONS) -> Store:
        """Return a JDBC store with a foreign key from transactions to customers."""
        return cls(
            JdbcTable(database, spec, parent=CUSTOMERS), JdbcTable(database, CUSTOMERS)
        )

    def create(self) -> None:
        """Create the tables if they do not exist. Existing rows are unchanged."""
        self.customers.create()
        self.transactions.create()
