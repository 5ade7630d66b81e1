"""Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder, ``<table>/<random id>``. A numbered JSON manifest in
``_versions`` lists the folders that make up each table, and readers use the latest manifest.
Creating the manifest commits the transaction. Files orphaned by a failed job are never listed, so
they need no cleanup, and readers keep a consistent snapshot while later loads run.

Fact tables are bucketed by order ID, with one bucket per shuffle partition of the session that created them.
"""

from __future__ import annotations

import bisect
import copy
import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.runtime import get_shuffle_partitions
from tillhouse.schema import FACTS, Table
from tillhouse.sources import files
from tillhouse.sources.buckets import read_buckets, write_buckets

BUCKET_KEY = "order_id"


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer commits first. No changes were committed, so the job is safe to retry."""


@dataclass
class Version:
    """A manifest of the schemas and folders of all tables at one commit.

    ``marks`` lets a job commit its progress, such as a stream's last batch ID, atomically with its data.
    """

    number: int = 0
    marks: dict[str, int] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)


class TableStore:
    """A set of tables under one location, supporting one writer job at a time and any number of readers.

    ``create`` and ``append`` commit immediately. Use ``transaction`` to commit several changes atomically.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._commit_lock = threading.Lock()

    def tables(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables as of ``version``, defaulting to the latest."""
        return Snapshot(
            self,
            self.latest_version() if version is None else self._read_version(version),
        )

    def create(self, tables: Iterable[Table]) -> None:
        with self.transaction() as txn:
            txn.create(tables)

    def append(self, name: str, df: DataFrame) -> None:
        folder = self.write_folder(name, df, self.latest_version())
        with self._commit_lock, self.transaction() as txn:
            txn.include(name, df, [folder])

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically on exit, or discard them if it raises."""
        base_version = self.latest_version()
        txn = Transaction(self, base_version)
        yield txn
        if txn.version == base_version:
            return
        txn.version.number += 1
        try:
            files.create_text_file_atomically(
                self.spark,
                self._version_file(txn.version.number),
                json.dumps(asdict(txn.version)),
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} was changed by another job"
            ) from error

    def latest_version(self) -> Version:
        """Find the latest version by binary search, since version numbers are contiguous and streams create many."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._read_version(
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def write_folder(
        self,
        name: str,
        df: DataFrame,
        version: Version,
        partition_by: str | None = None,
    ) -> str:
        """Write ``df`` to a new, uncommitted folder and return its path relative to the store."""
        folder = f"{name}/{uuid.uuid4().hex}"
        path = files.qualify_path(self.spark, f"{self.location}/{folder}")
        if name in version.buckets:
            write_buckets(df, path, BUCKET_KEY, version.buckets[name], partition_by)
        else:
            df.write.parquet(path, partitionBy=partition_by)
        return folder

    def _read_version(self, version_number: int) -> Version:
        if version_number == 0:
            return Version()
        return Version(
            **json.loads(
                files.read_text(self.spark, self._version_file(version_number))
            )
        )

    def _version_file(self, version_number: int) -> str:
        return f"{self.location}/_versions/{version_number:012d}.json"


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one version, isolated from later commits."""

    def __init__(self, store: TableStore, version: Version):
        self._store = store
        self._version = copy.deepcopy(version)
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table's files with the given schema."""
        paths = [
            f"{self._store.location}/{folder}" for folder in self._version.folders[name]
        ]
        if not paths:
            return self._store.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        return self._store.spark.read.schema(schema).parquet(*paths)

    def by_bucket(self, name: str) -> AbstractContextManager[DataFrame]:
        """Open a table with its bucketing metadata, if any. Run actions on it inside the ``with`` block."""
        spark, version = self._store.spark, self._version
        if name not in version.buckets or not version.folders[name]:
            return nullcontext(self[name])
        root = files.qualify_path(spark, self._store.location)
        paths = [f"{root}/{folder}" for folder in version.folders[name]]
        return read_buckets(
            spark, paths, version.schemas[name], BUCKET_KEY, version.buckets[name]
        )

    def only_appended(self, base_snapshot: Snapshot, name: str) -> bool:
        """Return whether all changes to a table since ``base_snapshot`` were appends."""
        return set(base_snapshot._version.folders.get(name, ())) <= set(
            self._version.folders[name]
        )

    def since(self, base_snapshot: Snapshot) -> Snapshot:
        """Return a snapshot of the rows written after ``base_snapshot``, by comparing manifests rather than rows."""
        new_folders = {
            name: sorted(
                set(folders) - set(base_snapshot._version.folders.get(name, ()))
            )
            for name, folders in self._version.folders.items()
        }
        return Snapshot(
            self._store, Version(schemas=self._version.schemas, folders=new_folders)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.read(name, self._version.schemas[name])
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._version.schemas

    def __iter__(self) -> Iterator[str]:
        return iter(self._version.schemas)

    def __len__(self) -> int:
        return len(self._version.schemas)


class Transaction:
    """A set of uncommitted changes. Different tables may be written from different threads."""

    def __init__(self, store: TableStore, base_version: Version):
        self._store = store
        self.version = copy.deepcopy(base_version)

    def tables(self) -> Snapshot:
        """Return a snapshot that includes this transaction's changes so far."""
        return Snapshot(self._store, self.version)

    def create(self, tables: Iterable[Table]) -> None:
        """Register the tables that don't exist yet."""
        for table in tables:
            if table in FACTS and table.name not in self.version.schemas:
                self.version.buckets[table.name] = get_shuffle_partitions(
                    self._store.spark
                )
            self.version.schemas.setdefault(table.name, table.ddl)
            self.version.folders.setdefault(table.name, [])

    def append(self, name: str, df: DataFrame) -> None:
        self.include(name, df, [self._store.write_folder(name, df, self.version)])

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may be derived from the table's current contents."""
        folder = self._store.write_folder(name, df, self.version)
        self.version.folders[name] = []
        self.include(name, df, [folder])

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> None:
        """Write ``df`` partitioned by ``partition_column``, overwriting only the partitions it contains."""
        folder = self._store.write_folder(
            name, df.withColumn("part", df[partition_column]), self.version, "part"
        )
        partitions = set(
            files.list_names(
                self._store.spark, f"{self._store.location}/{folder}", "part=*"
            )
        )
        self.version.folders[name] = [
            existing
            for existing in self.version.folders.get(name, ())
            if existing.rpartition("/")[2] not in partitions
        ]
        self.include(
            name, df, [f"{folder}/{partition}" for partition in sorted(partitions)]
        )

    def merge_small_folders(
        self, name: str, threshold_bytes: int, max_small_folders: int
    ) -> bool:
        """Compact a table's small folders into one if there are more than ``max_small_folders``. Skips partitions."""
        folders = self.version.folders[name]
        small_folders = [
            folder
            for folder in folders
            if "/part=" not in folder
            and files.get_total_bytes(
                self._store.spark, f"{self._store.location}/{folder}"
            )
            < threshold_bytes
        ]
        if len(small_folders) <= max_small_folders:
            return False
        df = Snapshot(
            self._store,
            Version(schemas=self.version.schemas, folders={name: small_folders}),
        )[name]
        compacted_folder = self._store.write_folder(
            name, df.hint("rebalance"), self.version
        )
        self.version.folders[name] = [
            *sorted(set(folders) - set(small_folders)),
            compacted_folder,
        ]
        return True

    def include(self, name: str, df: DataFrame, folders: list[str]) -> None:
        """Add folders written from ``df`` to a table. An unregistered table takes its schema from ``df``."""
        table_schema = StructType.fromDDL(
            self.version.schemas.setdefault(name, df.schema.toNullable().toDDL())
        )
        missing_fields = {
            (column.name, column.dataType.simpleString()) for column in table_schema
        } - set(df.dtypes)
        if missing_fields:
            raise TypeError(
                f"rows for {name} lack {', '.join(map(' '.join, sorted(missing_fields)))}"
            )
        self.version.folders.setdefault(name, []).extend(folders)
