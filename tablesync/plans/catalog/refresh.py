"""Refresh the catalog's four current-state tables and two history tables from raw scans.

A load has three steps: stage, merge the current state, merge the history. Each step commits its
tables together with a checkpoint, so an interrupted load can resume from stored data alone.
Only the last step publishes, so readers never see a current state that is ahead of its history.
"""

import functools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import is_validation_error
from tablesync.operators.dimension import EXPIRED, is_current_version
from tablesync.operators.shares import SHARE
from tablesync.plans.catalog import current, history, staging
from tablesync.plans.catalog.current import COLUMNS, DATABASES, SERVERS, TABLES
from tablesync.plans.catalog.history import COLUMN_HISTORY, TABLE_HISTORY
from tablesync.plans.catalog.raw import (
    COLUMN,
    DATABASE,
    SCAN,
    TABLE_PARTITIONING,
    RawCatalog,
    is_database,
)
from tablesync.plans.catalog.staging import (
    STAGED_COLUMNS,
    STAGED_DATABASES,
    STAGED_TABLES,
)
from tablesync.plans.catalog.validation import (
    QUARANTINE,
    invalid_rows,
    with_quarantined_rows,
)
from tablesync.session import run_concurrently
from tablesync.sources.store import TableStore, append

logger = logging.getLogger(__name__)

STAGED_SCANS = "staged_scans"
AUDIT_TRAIL = "row_counts"

_CURRENT_STATE_MERGED = "current state merged"
_AUDITED_COUNTS = {
    **current.ROW_COUNTS,
    "tables_expired": (TABLE_HISTORY.name, EXPIRED),
    "columns_expired": (COLUMN_HISTORY.name, EXPIRED),
}
# The row count reported by each load step, as a SQL expression over the audit trail.
_STEP_COUNTS = {
    "server": "servers_inserted",
    "databases": "databases_inserted",
    "table_merge": "tables_inserted + tables_updated + tables_deleted",
    "column_merge": "columns_inserted + columns_updated + columns_deleted",
    "table_expiry": "tables_expired",
    "column_expiry": "columns_expired",
}


def refresh_catalog(store: TableStore, catalog: RawCatalog) -> DataFrame:
    """Apply unprocessed scans and return the number of rows affected by each step.

    An interrupted load is finished first. A late scan superseded by a newer one is not merged into
    the current tables and columns; it backfills its database's history and its server's databases.
    """
    finish_load(store)
    late_scans = history.superseded_scans(store, catalog.scans)
    if not late_scans.isEmpty():
        with store.atomically():
            history_specs = [TABLE_HISTORY, COLUMN_HISTORY]
            history.backfill_late_scans(
                store, history_specs, with_quarantined_rows(catalog, store)
            )
            current.sync_database_lists(store, late_scans)
    stage_load(store, catalog)
    finish_load(store)
    return step_counts(store)


def refresh_database(
    store: TableStore, catalog: RawCatalog, server_name: str, database_name: str
) -> DataFrame:
    """Run ``refresh_catalog`` for one database, rewriting only the partitions that contain it."""
    return refresh_catalog(
        store, catalog.where(is_database(server_name, database_name))
    )


def stage_load(store: TableStore, catalog: RawCatalog) -> None:
    """Step 1: reload staging with the unprocessed scans and update the quarantine table.

    Quarantined rows are deduplicated across loads. Rows that arrived before their scan was listed
    are released from quarantine and staged once it is.
    """
    if not store.is_complete:
        raise RuntimeError(
            "The previous load must be finished before another is staged"
        )
    with store.atomically(complete=False):
        scans = store.save(STAGED_SCANS, history.unapplied_scans(store, catalog.scans))
        catalog, new_scan_keys = with_quarantined_rows(catalog, store), scans.select(
            *SCAN
        )
        full_catalog = catalog.with_scans(
            store.read(history.APPLIED_SCANS, new_scan_keys.schema).union(new_scan_keys)
        )
        pruned_catalog = history.prune_catalog_to_new_scans(store, catalog, scans)
        run_concurrently(
            store.spark,
            lambda: staging.stage_snapshots(store, pruned_catalog.with_scans(scans)),
            lambda: store.write({QUARANTINE: invalid_rows(full_catalog).distinct()}),
        )
        store.progress[_CURRENT_STATE_MERGED] = False


def merge_current_state(store: TableStore) -> None:
    """Step 2: merge staging into the servers, databases, tables and columns, if not done yet."""
    if store.progress[_CURRENT_STATE_MERGED]:
        return
    read_staged = functools.partial(staging.staged_snapshots, store)

    def sync_databases() -> None:
        current.merge_current(store, DATABASES, read_staged(STAGED_DATABASES))
        current.sync_database_lists(store, store.read(STAGED_SCANS))

    with store.atomically(complete=False):
        run_concurrently(
            store.spark,
            lambda: current.merge_current(store, COLUMNS, read_staged(STAGED_COLUMNS)),
            lambda: current.merge_current(store, TABLES, read_staged(STAGED_TABLES)),
            sync_databases,
            lambda: current.register_servers(store, store.read(STAGED_SCANS)),
        )
        store.progress[_CURRENT_STATE_MERGED] = True


def finish_load(store: TableStore) -> None:
    """Step 3: merge staging into both history tables, append to the audit trail, and publish.

    Step 2 runs concurrently if it is still pending. This is a no-op without a staged load. A load
    that fails merge validation is discarded so that it cannot block a corrected one.
    """
    if store.is_complete:
        return
    try:
        _publish_load(store)
    except Exception as error:
        if is_validation_error(error):
            store.discard_unfinished()
        raise
    logger.info("Published a catalog load in %s", store.root)


def step_counts(store: TableStore) -> DataFrame:
    """Return the ``row_count`` for each ``step`` of the latest load."""
    load_audit = store.read(AUDIT_TRAIL).join(
        store.read(STAGED_SCANS), "scan_id", "left_semi"
    )
    total_exprs = [
        f"coalesce(sum({count}), 0) AS {step}" for step, count in _STEP_COUNTS.items()
    ]
    return load_audit.selectExpr(*total_exprs).unpivot(
        [], list(_STEP_COUNTS), "step", "row_count"
    )


def stored_counts(store: TableStore) -> DataFrame:
    """Return each scanned database's row counts per stored table and whether it is still listed."""
    published = store.published()

    def read_tagged(table: str, is_closed: Column | bool = False) -> DataFrame:
        tags = [F.lit(table).alias("stored_in"), F.lit(is_closed).alias("closed")]
        return published.read(table).select(*DATABASE, *tags)

    def count_rows(table: str, alias: str, condition: str = "true") -> Column:
        return F.expr(f"count_if(stored_in = '{table}' AND {condition}) AS {alias}")

    unversioned_tables = (
        history.APPLIED_SCANS,
        DATABASES.name,
        TABLES.name,
        COLUMNS.name,
    )
    tagged_dfs = [read_tagged(table) for table in unversioned_tables]
    tagged_dfs += [
        read_tagged(table.name, ~is_current_version())
        for table in (TABLE_HISTORY, COLUMN_HISTORY)
    ]
    return (
        functools.reduce(DataFrame.union, tagged_dfs)
        .groupBy(*DATABASE)
        .agg(
            F.expr(f"any(stored_in = '{history.APPLIED_SCANS}') AS scanned"),
            F.expr(f"any(stored_in = '{DATABASES.name}') AS listed"),
            count_rows(TABLES.name, "table_rows"),
            count_rows(COLUMNS.name, "column_rows"),
            count_rows(TABLE_HISTORY.name, "table_versions"),
            count_rows(COLUMN_HISTORY.name, "column_versions"),
            count_rows(TABLE_HISTORY.name, "closed_table_versions", "closed"),
            count_rows(COLUMN_HISTORY.name, "closed_column_versions", "closed"),
        )
        .where("scanned")
        .drop("scanned")
    )


def reconcile_columns(store: TableStore) -> DataFrame:
    """Reconcile history with the current state: a column is current iff it has an open version."""
    published = store.published()
    date_cols = ["row_effective_date", "row_expiration_date", "row_update_date"]
    versions = published.read(COLUMN_HISTORY.name).select(*COLUMN, *date_cols)
    current_columns = published.read(COLUMNS.name).select(
        *COLUMN, F.lit(True).alias("exists")
    )
    combined = versions.unionByName(current_columns, allowMissingColumns=True)
    by_column = (
        TABLE_PARTITIONING.fitted_to(combined).gather(combined).groupBy(SHARE, *COLUMN)
    )
    summary = by_column.agg(
        (F.count("exists") > 0).alias("in_current"),
        F.count_if(F.isnull("exists")).alias("versions"),
        F.count_if(is_current_version()).alias("open_versions"),
        F.min("row_effective_date").alias("first_effective_date"),
        F.max("row_update_date").alias("last_update_date"),
    )
    return summary.where("versions > 0").drop(SHARE)


def _publish_load(store: TableStore) -> None:
    scans, changes = store.read(STAGED_SCANS), {}
    read_staged = functools.partial(staging.staged_snapshots, store)
    with store.atomically():
        changes[COLUMN_HISTORY.name], changes[TABLE_HISTORY.name], *_ = (
            run_concurrently(
                store.spark,
                lambda: history.merge_history(
                    store, COLUMN_HISTORY, read_staged(STAGED_COLUMNS)
                ),
                lambda: history.merge_history(
                    store, TABLE_HISTORY, read_staged(STAGED_TABLES)
                ),
                lambda: merge_current_state(store),
                lambda: history.mark_scans_applied(store, scans),
            )
        )
        changes |= {
            table.name: store.read(table.changes)
            for table in (DATABASES, TABLES, COLUMNS)
        }
        changes[SERVERS] = current.server_changes(store.read(SERVERS))
        store.write(
            {
                AUDIT_TRAIL: append(
                    current.count_changes(scans, changes, _AUDITED_COUNTS)
                )
            }
        )
