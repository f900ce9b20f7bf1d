"""Raw catalog rows as delivered by the scanners.

A *scan* is a full metadata snapshot of one database. Only completed scans are listed in ``scans``;
an aborted scan leaves orphaned rows. Rows may be delivered more than once.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.packing import PackingSpec
from tablesync.functions.values import any_null
from tablesync.operators.keys import last_per_key, latest_times, previous_times
from tablesync.operators.shares import SHARE, Shares
from tablesync.operators.snapshots import (
    COUNT,
    NUMBER,
    PRESENCE_COLUMNS,
    Snapshots,
    build_snapshot_calendar,
    assign_rows_to_snapshots,
)
from tablesync.sources.store import PartitionScope, TableStore
from tablesync.sources.tables import read_table

SERVER = ["server_name"]
DATABASE = [*SERVER, "database_name"]
TABLE = [*DATABASE, "table_schema", "table_name"]
COLUMN = [*TABLE, "column_name"]
SCAN = [*DATABASE, "scanned_at"]
SCANNED_TABLE = [*SCAN, "table_schema", "table_name"]
SCANNED_COLUMN = [*SCANNED_TABLE, "column_name"]
SCAN_ORDER = ["scanned_at", "scan_id"]
_STORED_COLUMN = PackingSpec(
    ["ordinal_position", "char_max_length"],
    ["primary_key", "is_nullable", "data_type", "column_name"],
    leading=1,
)
# Co-locate all rows describing the same table, across scans and raw tables.
TABLE_PARTITIONING = Shares(
    DATABASE, ["table_schema", "table_name"], packing=_STORED_COLUMN
)


@dataclass(frozen=True)
class RawCatalog:
    """The completed scans and the four raw metadata tables that scans produce."""

    scans: DataFrame
    tables: DataFrame
    columns: DataFrame
    constraints: DataFrame
    key_columns: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        reader: Callable[[SparkSession, str, str], DataFrame] = read_table,
    ) -> "RawCatalog":
        """Read the five ``catalog_*`` tables from a data directory."""
        return cls(
            *[reader(spark, data_dir, f"catalog_{field.name}") for field in fields(cls)]
        )

    @property
    def row_tables(self) -> dict[str, DataFrame]:
        """The four raw metadata tables, keyed by name."""
        return {
            f"catalog_{field.name}": getattr(self, field.name)
            for field in fields(self)[1:]
        }

    @functools.cached_property
    def shares(self) -> Shares:
        """The table partitioning, with split and task counts sized to the raw columns table."""
        return TABLE_PARTITIONING.fitted_to(self.columns)

    def valid(self, df: DataFrame) -> DataFrame:
        """Filter to rows from completed scans with non-null names. Duplicates are retained."""
        return self.gathered(df).drop(SHARE)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Return the same rows as ``valid``, including their ``SHARE`` partition key."""
        return self.snapshots(df, self.scan_times).rows.drop(*PRESENCE_COLUMNS)

    @functools.cached_property
    def scan_times(self) -> DataFrame:
        """A calendar of scan timestamps only, which needs one shuffle and is not materialized."""
        database_window = Window.partitionBy(*DATABASE)
        scan_number = (
            F.row_number().over(database_window.orderBy("scanned_at")).cast("long")
        )
        distinct_scans = self.scans.select(*SCAN).repartition(*DATABASE).distinct()
        return distinct_scans.withColumns(
            {NUMBER: scan_number, COUNT: F.count("*").over(database_window)}
        )

    @functools.cached_property
    def calendar(self) -> DataFrame:
        """The deduplicated scans, numbered within each database."""
        # Each partition needs all scans of its database anyway, so all steps can reuse one shuffle.
        by_database = self.scans.select(*SCAN, "scan_id").repartition(*DATABASE)
        distinct_scans = by_database.groupBy(*SCAN).agg(
            F.min("scan_id").alias("scan_id")
        )
        return build_snapshot_calendar(distinct_scans, DATABASE, ["scanned_at"])

    def snapshots(self, df: DataFrame, calendar: DataFrame | None = None) -> Snapshots:
        """Assign valid rows to database snapshots, for all scans or only those in ``calendar``."""
        return self.placed(df.where(~has_null_name(df)), calendar)

    def placed(self, df: DataFrame, calendar: DataFrame | None = None) -> Snapshots:
        """Assign rows to snapshots like ``snapshots``, without filtering out null names."""
        calendar = self.calendar if calendar is None else calendar
        return assign_rows_to_snapshots(
            calendar, df, DATABASE, ["scanned_at"], self.shares
        )

    def where(self, condition: Column) -> "RawCatalog":
        """Filter all five tables by server, database or scan time, before any join."""
        return RawCatalog(
            *[getattr(self, field.name).where(condition) for field in fields(self)]
        )

    def with_scans(self, scans: DataFrame) -> "RawCatalog":
        """Return a copy that treats only the given scans as completed."""
        return replace(self, scans=scans)

    def latest(self) -> "RawCatalog":
        """Keep the latest scan of each database."""
        return self._by_times(latest_times, "left_semi")

    def previous(self) -> "RawCatalog":
        """Keep the second most recent scan of each database."""
        return self._by_times(previous_times, "left_semi")

    def without_latest(self) -> "RawCatalog":
        """Exclude the latest scan of each database."""
        return self._by_times(latest_times, "left_anti")

    def _by_times(
        self, select_times: Callable[..., DataFrame], how: str
    ) -> "RawCatalog":
        scan_keys = select_times(self.scans, DATABASE, "scanned_at")
        return self.with_scans(self.scans.join(scan_keys, SCAN, how))


def has_null_name(df: DataFrame) -> Column:
    """Return a predicate for rows with an incomplete key: a null schema or column name."""
    return any_null(
        [name for name in ("table_schema", "column_name") if name in df.columns]
    )


def is_database(server_name: str, database_name: str) -> Column:
    """Return a predicate for rows of the given database."""
    return (F.col("server_name") == server_name) & (
        F.col("database_name") == database_name
    )


def latest_server_scans(scans: DataFrame) -> DataFrame:
    """Return the latest scan of each server, which holds its current database list."""
    return last_per_key(scans, SERVER, SCAN_ORDER)


def database_partitions(store: TableStore, databases: DataFrame) -> PartitionScope:
    """Return the partitions of the stored tables and columns that contain the given databases."""
    return PartitionScope(store, store.bucket(*DATABASE), databases)


def server_partitions(store: TableStore, servers: DataFrame) -> PartitionScope:
    """Return the partitions of the stored servers and databases that contain the given servers."""
    return PartitionScope(store, store.bucket(*SERVER), servers)
