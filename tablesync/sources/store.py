"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the old data if the job fails, and cannot update
several tables atomically. Instead, each write goes to a new directory, and a versioned JSON
manifest then records which directories make up each table, along with the job's progress metadata.
Existing files are never modified or deleted. A store supports only one writer at a time.
"""

import copy
import functools
import itertools
import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.session import run_concurrently
from tablesync.sources.filesystem import Folder
from tablesync.sources.scratch import observe_metrics, new_scratch_path
from tablesync.sources.tables import empty_table

DEFAULT_BUCKETS = 64

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "_piece"
_UNPARTITIONED = ""
_WRITE_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class TableWrite:
    """Rows to write to a stored table, and how to write them.

    Attributes:
        piece: Partition expression. Each partition can be read and overwritten independently.
        replaces: Partitions to overwrite, or ``None`` to overwrite all of them.
        rebalance: Shuffle rows by partition first. Not needed if read from the same partitions.
        order: Columns to sort each file by, enabling data skipping for filters on them.
    """

    rows: DataFrame
    piece: Column | None = None
    replaces: Collection[str] | None = None
    rebalance: bool = True
    order: Sequence[str] = ()


def append(rows: DataFrame, partition_expr: Column | None = None) -> TableWrite:
    """Build a write that appends ``rows`` to a table without rewriting existing files."""
    return TableWrite(rows, partition_expr, replaces=())


def build_partition_name(*columns: Column) -> Column:
    """Build a partition name from low-cardinality columns, such as log database and date."""
    encoded_values = [
        F.coalesce(F.url_encode(column.cast("string")), F.lit("(null)"))
        for column in columns
    ]
    # The trailing separator prevents an empty name, which Spark would treat as null.
    return F.concat_ws("~", *encoded_values, F.lit(""))


def parse_partition_values(partition: str) -> list[str]:
    """Decode a name produced by ``build_partition_name`` into its string values."""
    return [unquote_plus(value) for value in partition.split("~")[:-1]]


def build_bucket_name(buckets: int, *columns: Column | str) -> Column:
    """Build a partition name by hash-bucketing high-cardinality columns, such as database names."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("string")


class TableStore:
    """The versioned tables that one job stores under ``root``.

    ``buckets`` is fixed when the store is first written.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._in_update = False
        manifests = [
            name for name in self._folder.names(_VERSIONS_DIR) if name.endswith(".json")
        ]
        self._state = self._load(
            int(manifests[-1].removesuffix(".json")) if manifests else 0
        )
        self._state.setdefault("buckets", buckets or DEFAULT_BUCKETS)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty session-scoped store with one bucket per core."""
        return cls(
            spark,
            new_scratch_path(spark, "store"),
            spark.sparkContext.defaultParallelism,
        )

    @property
    def root(self) -> str:
        """The fully qualified URL of the store's root directory."""
        return self._folder.url

    @property
    def buckets(self) -> int:
        """The number of hash buckets used by ``bucket``."""
        return self._state["buckets"]

    @property
    def progress(self) -> dict:
        """Small JSON-serializable progress metadata, committed together with the tables."""
        return self._state["progress"]

    @property
    def is_complete(self) -> bool:
        """Whether the latest version is published; False partway through a multi-step job."""
        return self._state["published"] == self._state["version"]

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def published(self) -> "TableStore":
        """Return a snapshot for readers, as of the last completed job."""
        snapshot = copy.copy(self)
        snapshot._state = self._load(self._state["published"])
        return snapshot

    def bucket(self, *columns: Column | str) -> Column:
        """Build a partition name by hashing ``columns`` into this store's buckets."""
        return build_bucket_name(self.buckets, *columns)

    def pieces(self, table: str) -> list[str]:
        """Return the sorted partition names of a table."""
        return sorted(self._folders(table))

    def read(
        self,
        table: str,
        fallback_schema: StructType | str | None = None,
        pieces: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, or only the partitions listed in ``pieces``.

        A missing table reads as empty if ``fallback_schema`` is given, else raises ``KeyError``.
        """
        if table not in self:
            if fallback_schema is None:
                raise KeyError(f"{self.root} holds no table {table}")
            return empty_table(self.spark, fallback_schema)
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        partition_dirs = self._folders(table)
        selected_partitions = partition_dirs if pieces is None else pieces
        paths = [
            f"{self.root}/{path}"
            for partition in selected_partitions
            for path in partition_dirs.get(partition, ())
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def salvage(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, skipping missing or corrupt files. A missing table reads as empty."""
        referenced_paths = itertools.chain.from_iterable(self._folders(table).values())
        paths = [
            f"{self.root}/{path}" for path in referenced_paths if self._folder.has(path)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("ignoreCorruptFiles", True)
            .parquet(*paths)
        )

    def write(self, tables: Mapping[str, DataFrame | TableWrite]) -> None:
        """Write tables concurrently and commit atomically. A DataFrame overwrites its table."""
        jobs = [
            functools.partial(
                self._write,
                table,
                rows if isinstance(rows, TableWrite) else TableWrite(rows),
            )
            for table, rows in tables.items()
        ]
        with self.atomically():
            self._state["tables"].update(
                zip(tables, run_concurrently(self.spark, *jobs))
            )

    def save(self, table: str, rows: DataFrame | TableWrite) -> DataFrame:
        """Write one table and read it back."""
        self.write({table: rows})
        return self.read(table)

    def save_measured(
        self, table: str, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``save``, but also return aggregate metrics computed in the same pass."""
        rows, observation = observe_metrics(rows, metrics)
        return self.save(table, rows), observation.get

    def truncate(self, schemas: Mapping[str, str]) -> None:
        """Reset the tables to empty with the given schemas, creating any that do not exist."""
        with self.atomically():
            for table, ddl in schemas.items():
                schema = StructType.fromDDL(ddl).jsonValue()
                self._state["tables"][table] = {"schema": schema, "folders": {}}

    @contextmanager
    def atomically(self, complete: bool = True) -> Iterator[None]:
        """Commit the block's writes and progress metadata on exit, or roll back on failure.

        With ``complete=False``, the commit is kept for restarts but excluded from ``published``.
        Nested blocks join the outer transaction.
        """
        if self._in_update:
            yield
            return
        previous_state = copy.deepcopy(self._state)
        self._in_update = True
        try:
            yield
            self._state["version"] += 1
            if complete:
                self._state["published"] = self._state["version"]
            self._folder.create_text(
                _version_file_path(self._state["version"]), json.dumps(self._state)
            )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_update = False

    def discard_unfinished(self) -> None:
        """Discard unpublished commits by restoring the state of the last completed job."""
        published_state = self.published()._state
        with self.atomically():
            self._state.update(
                tables=published_state["tables"], progress=published_state["progress"]
            )

    def superseded_paths(self) -> list[str]:
        """List obsolete data directories and manifests for cleanup between jobs."""
        referenced_paths = set()
        for state in (self._state, self.published()._state):
            referenced_paths.add(_version_file_path(state["version"]))
            for table in state["tables"].values():
                paths = itertools.chain.from_iterable(table["folders"].values())
                referenced_paths.update(
                    path.partition(f"/{_PARTITION_COLUMN}=")[0] for path in paths
                )
        parent_dirs = [*self._state["tables"], _VERSIONS_DIR]
        existing_paths = [
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in self._folder.names(parent)
        ]
        return [
            f"{self.root}/{path}"
            for path in existing_paths
            if path not in referenced_paths
        ]

    def _load(self, version: int) -> dict:
        if version == 0:
            return {"version": 0, "published": 0, "progress": {}, "tables": {}}
        return json.loads(self._folder.read_text(_version_file_path(version)))

    def _folders(self, table: str) -> dict[str, list[str]]:
        return self._state["tables"][table]["folders"] if table in self else {}

    def _write(self, table: str, write: TableWrite) -> dict:
        existing_dirs = self._folders(table)
        retained_partitions = existing_dirs.keys() - set(
            existing_dirs if write.replaces is None else write.replaces
        )
        if retained_partitions and (write.piece is None) != (
            _UNPARTITIONED in retained_partitions
        ):
            raise ValueError(
                f"{table} is split into pieces in another way than these rows"
            )
        partition_dirs = {
            partition: list(existing_dirs[partition])
            for partition in sorted(retained_partitions)
        }
        for partition, path in self._write_files(
            f"{table}/{uuid.uuid4().hex}", write
        ).items():
            partition_dirs.setdefault(partition, []).append(path)
        return {"schema": write.rows.schema.jsonValue(), "folders": partition_dirs}

    def _write_files(self, path: str, write: TableWrite) -> dict[str, str]:
        if write.piece is None:
            write.rows.write.options(**_WRITE_OPTIONS).parquet(f"{self.root}/{path}")
            return {_UNPARTITIONED: path}
        rows = write.rows.withColumn(_PARTITION_COLUMN, write.piece)
        if write.rebalance:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            rows = rows.hint("rebalance", _PARTITION_COLUMN)
        if write.order:
            rows = rows.sortWithinPartitions(_PARTITION_COLUMN, *write.order)
        rows.write.options(**_WRITE_OPTIONS).partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.root}/{path}"
        )
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): f"{path}/{name}"
            for name in self._folder.names(path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }


class PartitionScope:
    """The store partitions affected by one load.

    Limiting reads and overwrites to them keeps a small load cheap regardless of table size.
    """

    def __init__(self, store: TableStore, partition_expr: Column, load: DataFrame):
        self.store = store
        self.piece = partition_expr
        self._load = load

    @functools.cached_property
    def names(self) -> list[str]:
        """The affected partition names. The collect is bounded by a table's partition count."""
        return [row[0] for row in self._load.select(self.piece).distinct().collect()]

    def names_in(self, table: str) -> list[str]:
        """Return the partitions to read and overwrite. A new table has none, so no Spark job runs."""
        return self.names if table in self.store else []

    def read(
        self, table: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table's affected partitions, including rows whose keys are not in the load."""
        return self.store.read(table, fallback_schema, self.names_in(table))

    def write(
        self, tables: Mapping[str, DataFrame | TableWrite], rebalance: bool = True
    ) -> None:
        """Like ``TableStore.write``, but a DataFrame overwrites only the affected partitions."""
        writes = dict(tables)
        for table, rows in tables.items():
            if isinstance(rows, DataFrame):
                writes[table] = TableWrite(
                    rows, self.piece, self.names_in(table), rebalance
                )
        self.store.write(writes)


def _version_file_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:012d}.json"
