"""Entry points for the catalog jobs and reports, each run against a data directory.

Jobs that persist tables start from an empty temporary store here. To keep tables between runs,
call the underlying functions with your own store, or use the command line.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.values import timestamp
from tablesync.operators.dimension import assign_surrogate_keys, dimension_as_of
from tablesync.operators.keys import first_per_key, last_per_key
from tablesync.operators.merge import action_counts, delete_where, filter_scope
from tablesync.operators.snapshots import (
    Snapshots,
    last_two_snapshots,
    compute_snapshot_changes,
)
from tablesync.plans.catalog import (
    current,
    drift,
    history,
    inventory,
    landed_views,
    live,
    naming,
    refresh,
    reports,
    staging,
    validation,
    warehouse_dimension,
)
from tablesync.plans.catalog.current import (
    COLUMNS,
    DATABASES,
    SERVERS,
    TABLES,
    CurrentTable,
)
from tablesync.plans.catalog.history import COLUMN_HISTORY, TABLE_HISTORY, HistorySpec
from tablesync.plans.catalog.raw import (
    COLUMN,
    DATABASE,
    SCAN,
    SCAN_ORDER,
    TABLE,
    RawCatalog,
    database_partitions,
    is_database,
)
from tablesync.plans.projects.objects import registered_connections
from tablesync.sources.scratch import SMALL_FILE_OPTIONS, materialize
from tablesync.sources.store import TableStore
from tablesync.sources.tables import empty_table, read_checked_table, read_table
from tablesync.sources.warehouse import temporary_database

MONTH_ENDS = (date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31))


def metadata_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the whole catalog from all scans and return stored row counts per database."""
    store = TableStore.temporary(spark)
    refresh.refresh_catalog(store, RawCatalog.read(spark, data_dir))
    return refresh.stored_counts(store)


def metadata_refresh_one_database(
    spark: SparkSession,
    data_dir: str,
    server_name: str = "hub-erp-prod",
    database_name: str = "erp_core",
) -> DataFrame:
    """Apply one database's latest scan to a catalog of all other scans; count each step's rows."""
    store = TableStore.temporary(spark)
    catalog = RawCatalog.read(spark, data_dir)
    latest_scan = (
        catalog.where(is_database(server_name, database_name))
        .latest()
        .scans.select(*SCAN)
    )
    refresh.refresh_catalog(
        store, catalog.with_scans(delete_where(catalog.scans, latest_scan))
    )
    return refresh.refresh_database(store, catalog, server_name, database_name)


def metadata_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    first_load_until: datetime = datetime(2024, 2, 1),
    second_load_until: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Simulate recovery: run three loads, interrupt the second, and reconcile each column."""
    store = TableStore.temporary(spark)
    catalog = RawCatalog.read(spark, data_dir)
    in_first_load = F.col("scanned_at") < timestamp(first_load_until)
    in_first_two_loads = F.col("scanned_at") < timestamp(second_load_until)
    refresh.refresh_catalog(store, catalog.where(in_first_load))
    refresh.stage_load(store, catalog.where(in_first_two_loads & ~in_first_load))
    refresh.merge_current_state(store)

    reopened_store = TableStore(spark, store.root)
    refresh.refresh_catalog(reopened_store, catalog.where(~in_first_two_loads))
    return refresh.reconcile_columns(reopened_store)


def refresh_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per scan for each current-state table."""
    catalog = RawCatalog.read(spark, data_dir)
    empty_servers = empty_table(spark, current.SERVERS_SCHEMA)
    database_snapshots = inventory.database_snapshots(catalog.scans)
    changes = {
        SERVERS: current.server_changes(
            current.insert_scanned_servers(empty_servers, catalog.scans)
        ),
        DATABASES.name: compute_snapshot_changes(database_snapshots, DATABASES.spec),
        TABLES.name: compute_snapshot_changes(
            inventory.table_snapshots(catalog), TABLES.spec
        ),
        COLUMNS.name: compute_snapshot_changes(
            inventory.column_snapshots(catalog), COLUMNS.spec
        ),
    }
    return current.count_changes(catalog.scans, changes, current.ROW_COUNTS)


def database_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the server's databases for each scan, with creation date and change tracking flag."""
    return inventory.databases(read_table(spark, data_dir, "catalog_scans")).drop(
        "scanned_at"
    )


def identity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that have an identity column in each scan."""
    return inventory.identity_tables(RawCatalog.read(spark, data_dir))


def primary_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary key columns in each scan."""
    return inventory.primary_key_columns(RawCatalog.read(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each scan's base tables and views with their identity and primary key flags."""
    return inventory.tables(RawCatalog.read(spark, data_dir))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each scan's columns with their definition and primary key flag."""
    return inventory.columns(RawCatalog.read(spark, data_dir))


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each database's earliest scan, then its latest, and audit that only the latest stays."""
    store = TableStore.temporary(spark)
    catalog = RawCatalog.read(spark, data_dir)
    earliest_scans = first_per_key(catalog.scans, DATABASE, SCAN_ORDER)
    latest_scans = last_per_key(catalog.scans, DATABASE, SCAN_ORDER)
    staging.load_staging(store, catalog.with_scans(earliest_scans))
    staging.load_staging(store, catalog.with_scans(latest_scans))
    return staging.audit_staging(store, latest_scans, catalog.scans)


def catalog_live_read(
    spark: SparkSession, data_dir: str, scanned_at: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Stage the system views of every connected database and report each one's outcome."""
    return live.stage_scan(
        TableStore.temporary(spark), _live_scan(spark, data_dir, scanned_at)
    )


def live_column_drift(
    spark: SparkSession, data_dir: str, scanned_at: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """List columns added, changed or dropped in connected databases since their latest scan."""
    baseline = inventory.columns(RawCatalog.read(spark, data_dir).latest())
    live_snapshots = inventory.column_snapshots(
        _live_scan(spark, data_dir, scanned_at).catalog
    )
    return current.preview_column_merge(
        live_snapshots, materialize(baseline, SMALL_FILE_OPTIONS)
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables' types and rows, quarantine invalid rows, and count the findings."""
    catalog = RawCatalog.read(spark, data_dir, read_checked_table)
    return validation.validate_catalog(TableStore.temporary(spark), catalog)


def server_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the server table: one row per scanned server, with the scan that added it."""
    store = TableStore.temporary(spark)
    current.register_servers(store, read_table(spark, data_dir, "catalog_scans"))
    return store.read(SERVERS)


def database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scans into the database table, applying inserts and deletes but no updates."""
    scans = read_table(spark, data_dir, "catalog_scans")
    return _merge_into_temp_store(spark, DATABASES, inventory.database_snapshots(scans))


def table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scans and return the current tables with their insert and update times."""
    return _merge_into_temp_store(
        spark, TABLES, inventory.table_snapshots(RawCatalog.read(spark, data_dir))
    )


def column_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scans into the current columns, ignoring changes that are only to or from null."""
    return _merge_into_temp_store(
        spark, COLUMNS, inventory.column_snapshots(RawCatalog.read(spark, data_dir))
    )


def column_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the columns added, changed or dropped since each database's previous scan."""
    catalog = RawCatalog.read(spark, data_dir)
    snapshots = inventory.column_snapshots(
        catalog, last_two_snapshots(catalog.calendar)
    )
    return current.preview_column_merge(snapshots)


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count columns added, changed and dropped in each changed database since its previous scan."""
    return (
        column_merge_preview(spark, data_dir).groupBy(*DATABASE).agg(*action_counts())
    )


def stale_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored columns that differ from their latest scan because the merge is not null-safe."""
    latest_snapshots = inventory.column_snapshots(
        RawCatalog.read(spark, data_dir).latest()
    )
    stale_columns = current.preview_column_merge(
        latest_snapshots, column_merge(spark, data_dir)
    )
    return stale_columns.select(*COLUMN, "changed_columns")


def column_merge_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each database's last two scans case-insensitively and flag name collisions."""
    catalog = RawCatalog.read(spark, data_dir)
    target = inventory.columns(catalog.previous())
    source = inventory.columns(catalog.latest())
    return current.merge_columns_ignoring_case(
        TableStore.temporary(spark), target, source
    )


def database_flag_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the database table, then update and list its stale dates and change tracking flags."""
    store = TableStore.temporary(spark)
    scans = read_table(spark, data_dir, "catalog_scans")
    current.merge_current(store, DATABASES, inventory.database_snapshots(scans))
    return current.update_database_attributes(store, scans)


def dropped_database_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest columns of all databases, then purge those of dropped databases."""
    store = TableStore.temporary(spark)
    catalog = RawCatalog.read(spark, data_dir)
    columns = catalog.latest().valid(catalog.columns).distinct()
    database_partitions(store, catalog.scans).write({"latest_columns": columns})
    return current.purge_dropped_databases(store, "latest_columns", catalog.scans)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table dimension from all scans, versioned on table type."""
    return _history_of_all_scans(spark, data_dir, TABLE_HISTORY)


def column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 column dimension, versioned on nullability, type and length."""
    return _history_of_all_scans(spark, data_dir, COLUMN_HISTORY)


def column_history_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column history changes from a nightly load of each database's latest scan."""
    store = TableStore.temporary(spark)
    catalog = RawCatalog.read(spark, data_dir)
    history.load_history(store, COLUMN_HISTORY, catalog.without_latest())
    changes = history.load_history(store, COLUMN_HISTORY, catalog.latest())
    return changes.selectExpr(
        "key.*", "action", "change_date", "bigint(version) AS versions"
    )


def late_scan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time scans, backfill late ones, and return the affected databases' table history."""
    store = TableStore.temporary(spark)
    catalog = RawCatalog.read(spark, data_dir)
    late_scans = store.save("late_scans", history.late_arriving_scans(catalog.scans))
    on_time_scans = delete_where(catalog.scans, late_scans.select("scan_id"))
    history.load_history(store, TABLE_HISTORY, catalog.with_scans(on_time_scans))
    version_cols = ["table_type", "row_effective_date", "row_expiration_date"]
    before_backfill = (
        store.read(TABLE_HISTORY.name).groupBy(*TABLE, *version_cols).count()
    )

    history.backfill_late_scans(store, [TABLE_HISTORY], catalog)
    return (
        filter_scope(store.read(TABLE_HISTORY.name), late_scans.select(*DATABASE))
        .join(before_backfill, [*TABLE, *version_cols], "left")
        .select(
            *TABLE, "version", *version_cols, F.isnotnull("count").alias("was_stored")
        )
    )


def expire_dropped_columns(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 4, 1)
) -> DataFrame:
    """Build a dimension of every column ever scanned, expiring dropped columns on ``as_of``."""
    store = TableStore.temporary(spark)
    catalog = RawCatalog.read(spark, data_dir)
    dimension = history.build_first_seen_dimension(catalog)
    current_keys = catalog.latest().valid(catalog.columns).select(*COLUMN)
    history.expire_and_save_dimension(
        store, "column_lifetimes", dimension, current_keys, as_of
    )
    return store.read("column_lifetimes")


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable, consecutive surrogate keys to all columns, by first load date and name."""
    first_load_dates = history.column_first_load_dates(RawCatalog.read(spark, data_dir))
    return assign_surrogate_keys(
        first_load_dates, "column_sk", ["first_load_date", *COLUMN]
    )


def columns_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return point-in-time column definitions for each of the given dates."""
    effective_versions = dimension_as_of(
        COLUMN_HISTORY.versions(RawCatalog.read(spark, data_dir)), dates
    )
    versioned_cols = COLUMN_HISTORY.dimension.versioned
    return effective_versions.select(
        "as_of_date", *COLUMN, *versioned_cols, "row_effective_date"
    )


def create_column_dimension(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Create the warehouse column dimension if it does not exist, and load the latest scans.

    If ``schema`` is omitted, a temporary schema replaces STG. Creation must be idempotent: it runs
    again after the load, as it would in the next deployment, and must preserve existing rows.
    """
    schema = schema or temporary_database(spark, warehouse_dimension.DEFAULT_SCHEMA)
    catalog = RawCatalog.read(spark, data_dir).latest()
    table = warehouse_dimension.create_dimension(spark, schema)
    warehouse_dimension.append_columns(
        table, inventory.columns(catalog), catalog.shares
    )
    return spark.table(warehouse_dimension.create_dimension(spark, schema))


def schema_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns added, dropped and redefined per server and week."""
    return drift.weekly_drift(RawCatalog.read(spark, data_dir))


def breaking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema changes that can break loads: drops, type changes, shorter lengths, NOT NULL."""
    return drift.breaking_changes(RawCatalog.read(spark, data_dir))


def column_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely column renames, which the merges record as a delete and an unrelated insert."""
    return drift.rename_candidates(RawCatalog.read(spark, data_dir))


def environment_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between databases of the same name on different servers."""
    return reports.environment_differences(RawCatalog.read(spark, data_dir))


def scan_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Report scan freshness for every database listed by its server."""
    return reports.scan_coverage(read_table(spark, data_dir, "catalog_scans"), as_of)


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current catalog by schema, database and server, with a grand total."""
    return reports.rollup(RawCatalog.read(spark, data_dir))


def table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current table's column, key and attribute lists for use in a dimension merge."""
    return reports.table_definitions(RawCatalog.read(spark, data_dir))


def similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables within a database that have nearly the same columns, such as leftover copies."""
    return reports.similar_tables(RawCatalog.read(spark, data_dir))


def approx_catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tables, columns and column names for sizing the dimensions."""
    return reports.estimated_sizes(read_table(spark, data_dir, "catalog_columns"))


def column_type_suggestion(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Suggest a type for each column added since ``cutoff``, based on earlier naming patterns."""
    catalog = RawCatalog.read(spark, data_dir)
    return naming.train_and_suggest(TableStore.temporary(spark), catalog, cutoff)


def _live_scan(
    spark: SparkSession, data_dir: str, scanned_at: datetime
) -> live.LiveScan:
    connections = registered_connections(read_table(spark, data_dir, "shared_objects"))
    table_names = ("live_servers", "live_objects", "live_tables")
    views = [read_table(spark, data_dir, name) for name in table_names]
    return landed_views.scan_landed_views(connections, *views, scanned_at)


def _merge_into_temp_store(
    spark: SparkSession, table: CurrentTable, snapshots: Snapshots
) -> DataFrame:
    store = TableStore.temporary(spark)
    current.merge_current(store, table, snapshots)
    return store.read(table.name)


def _history_of_all_scans(
    spark: SparkSession, data_dir: str, target: HistorySpec
) -> DataFrame:
    store = TableStore.temporary(spark)
    history.merge_history(
        store, target, target.snapshots(RawCatalog.read(spark, data_dir))
    )
    return store.read(target.name)
