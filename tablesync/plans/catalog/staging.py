"""Staging tables that hold only the inventories of the current load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.shares import SHARE
from tablesync.operators.snapshots import FOLDED_WEIGHT, Snapshots
from tablesync.plans.catalog import inventory
from tablesync.plans.catalog.raw import (
    DATABASE,
    SCAN,
    SERVER,
    TABLE_PARTITIONING,
    RawCatalog,
)
from tablesync.session import run_concurrently
from tablesync.sources.store import TableStore

STAGED_DATABASES = "dim_database"
STAGED_TABLES = "dim_table"
STAGED_COLUMNS = "dim_column"

SCHEMAS = {
    STAGED_DATABASES: """
        scan_id bigint, scanned_at timestamp_ntz, server_name string, database_name string,
        database_create_date date, change_tracking_enabled string, row_data_source string""",
    STAGED_TABLES: """
        server_name string, database_name string, scanned_at timestamp_ntz, table_schema string,
        table_name string, table_type string, has_identity string, has_primary_key string,
        row_data_source string""",
    STAGED_COLUMNS: """
        server_name string, database_name string, scanned_at timestamp_ntz, table_schema string,
        table_name string, column_name string, ordinal_position int, is_nullable string,
        data_type string, char_max_length int, primary_key string, row_data_source string""",
}
_SERVER_CALENDAR = "staged_server_calendar"
_DATABASE_CALENDAR = "staged_database_calendar"


def empty_staging(store: TableStore) -> None:
    """Create the staging tables, or truncate them if they exist."""
    store.truncate(SCHEMAS)


def load_staging(store: TableStore, catalog: RawCatalog) -> None:
    """Atomically truncate the staging tables and load the inventories of ``catalog``."""
    inventories = {
        STAGED_COLUMNS: inventory.columns(catalog),
        STAGED_TABLES: inventory.tables(catalog),
        STAGED_DATABASES: inventory.databases(catalog.scans),
    }
    conformed = {
        name: df.to(StructType.fromDDL(SCHEMAS[name]))
        for name, df in inventories.items()
    }
    with store.atomically():
        empty_staging(store)
        store.write(conformed)


def stage_snapshots(store: TableStore, catalog: RawCatalog) -> None:
    """Like ``load_staging``, but stage deduplicated rows with a scan bitmask, as merges expect."""

    def stage_databases() -> None:
        databases = inventory.database_snapshots(catalog.scans)
        store.write(
            {STAGED_DATABASES: databases.rows, _SERVER_CALENDAR: databases.calendar}
        )

    def stage_tables_and_columns() -> None:
        snapshot_rows = {
            STAGED_COLUMNS: inventory.column_snapshots(catalog).rows.drop(SHARE),
            STAGED_TABLES: inventory.table_snapshots(catalog).rows.drop(SHARE),
        }
        store.write({**snapshot_rows, _DATABASE_CALENDAR: catalog.calendar})

    with store.atomically():
        empty_staging(store)
        run_concurrently(store.spark, stage_tables_and_columns, stage_databases)


def staged_snapshots(store: TableStore, table: str) -> Snapshots:
    """Read a staging table as ``Snapshots`` for use as a merge source."""
    if table == STAGED_DATABASES:
        return Snapshots(SERVER, store.read(_SERVER_CALENDAR), store.read(table))
    calendar = store.read(_DATABASE_CALENDAR)
    rows = store.read(table)
    return Snapshots(
        DATABASE,
        calendar,
        rows,
        shares=TABLE_PARTITIONING.fitted_to(rows, FOLDED_WEIGHT),
    )


def audit_staging(
    store: TableStore, expected_scans: DataFrame, all_scans: DataFrame
) -> DataFrame:
    """Count staged rows from each database's expected scan and leftovers from its other scans."""
    scans = all_scans.select("scan_id", *DATABASE)
    staged = (
        store.read(STAGED_DATABASES).groupBy("scan_id").count().join(scans, "scan_id")
    )
    staged = staged.withColumn("staging_table", F.lit(STAGED_DATABASES))
    for name in (STAGED_TABLES, STAGED_COLUMNS):
        counts = (
            store.read(name)
            .groupBy(*SCAN)
            .count()
            .withColumn("staging_table", F.lit(name))
        )
        staged = staged.unionByName(counts, allowMissingColumns=True)
    staged = staged.withColumnsRenamed(
        {"scan_id": "staged_id", "scanned_at": "staged_at"}
    )

    staging_table_col = F.explode(F.lit(list(SCHEMAS))).alias("staging_table")
    is_expected = "staged_id <=> scan_id OR staged_at <=> scanned_at"
    return (
        expected_scans.select("scan_id", *SCAN, staging_table_col)
        .join(staged, [*DATABASE, "staging_table"], "left")
        .groupBy("scan_id", "staging_table")
        .agg(
            F.expr(f"sum(if({is_expected}, count, 0)) AS row_count"),
            F.expr(f"coalesce(sum(if({is_expected}, 0, count)), 0) AS leftover_rows"),
        )
    )
