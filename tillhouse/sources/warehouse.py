"""Interfaces that a warehouse storage backend must implement to support loads."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import Table
from tillhouse.sources.database import CONNECTIONS, DatabaseWarehouse
from tillhouse.sources.store import TableStore

USER_ENV_VAR = "TILLHOUSE_DB_USER"
PASSWORD_ENV_VAR = "TILLHOUSE_DB_PASSWORD"


class Warehouse(Protocol):
    """Table operations shared by ``TableStore``, ``DatabaseWarehouse`` and their transactions."""

    def create(self, tables: Iterable[Table]) -> None:
        """Create the given tables if they don't exist."""

    def tables(self) -> Mapping[str, DataFrame]:
        """Return the tables, keyed by name."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Different tables may be written from different threads."""


class TransactionalWarehouse(Warehouse, Protocol):
    """A warehouse that supports transactions, implemented by ``TableStore`` and ``DatabaseWarehouse``."""

    spark: SparkSession

    def transaction(self) -> AbstractContextManager[Warehouse]:
        """Open a transaction whose changes are committed atomically when the block exits."""


def is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def open_warehouse(
    spark: SparkSession, location: str, num_connections: int = CONNECTIONS
) -> TransactionalWarehouse:
    """Open the warehouse at a folder path or JDBC URL. JDBC credentials are read from environment variables."""
    if is_jdbc_url(location):
        user = os.environ.get(USER_ENV_VAR)
        password = os.environ.get(PASSWORD_ENV_VAR)
        return DatabaseWarehouse(spark, location, user, password, num_connections)
    return TableStore(spark, location)
