"""SCD Type 2 dimensions that track every version of each table and column."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablesync.operators.dimension import (
    END_OF_TIME,
    EXPIRED,
    DimensionSpec,
    DimensionLoad,
    expire_missing,
    is_current_version,
    apply_dimension_changes,
    build_versions,
)
from tablesync.operators.joins import look_up
from tablesync.operators.keys import latest_times, since_earliest
from tablesync.operators.merge import filter_scope, replace_where
from tablesync.operators.ordering import with_preceding_totals
from tablesync.operators.snapshots import Snapshots, compute_snapshot_changes
from tablesync.plans.catalog import inventory
from tablesync.plans.catalog.inventory import COLUMN_ATTRIBUTES, TABLE_ATTRIBUTES
from tablesync.plans.catalog.raw import (
    COLUMN,
    DATABASE,
    SCAN,
    TABLE,
    TABLE_PARTITIONING,
    RawCatalog,
    database_partitions,
)
from tablesync.session import run_concurrently
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore, TableWrite, append

logger = logging.getLogger(__name__)

APPLIED_SCANS = "applied_scans"
_APPLIED_SCANS_SCHEMA = (
    "server_name string, database_name string, scanned_at timestamp_ntz"
)
_CLOSED_SUFFIX = "-closed"


@dataclass(frozen=True)
class HistorySpec:
    """A stored dimension and the function that builds its source snapshots."""

    name: str
    dimension: DimensionSpec
    snapshots: Callable[[RawCatalog], Snapshots]

    def versions(self, catalog: RawCatalog) -> DataFrame:
        """Compute the dimension's versions from the scans in ``catalog`` without storing them."""
        snapshots = self.snapshots(catalog)
        dimension = _align_partitioning(snapshots, self.dimension)
        changes = compute_snapshot_changes(snapshots, dimension.merge_spec)
        return build_versions(changes, dimension, "scanned_at")


TABLE_HISTORY = HistorySpec(
    "table_history",
    DimensionSpec(
        "table_sk",
        TABLE,
        TABLE_ATTRIBUTES,
        versioned=["table_type"],
        shares=TABLE_PARTITIONING,
    ),
    inventory.table_snapshots,
)
COLUMN_HISTORY = HistorySpec(
    "column_history",
    DimensionSpec(
        "column_sk",
        COLUMN,
        COLUMN_ATTRIBUTES,
        versioned=["is_nullable", "data_type", "char_max_length"],
        shares=TABLE_PARTITIONING,
    ),
    inventory.column_snapshots,
)


def merge_history(
    store: TableStore, history: HistorySpec, snapshots: Snapshots
) -> DataFrame:
    """Merge snapshots into a stored dimension, expire missing keys, and return the changes.

    Closed versions are appended to separate partitions, so a load's write volume does not grow with
    the length of the history.
    """
    open_partitions = database_partitions(store, snapshots.calendar).names_in(
        history.name
    )
    target = _read_versions(store, history, snapshots, open_partitions)
    snapshots = snapshots.fitted_to(target)
    rebalance = not (snapshots.shares and snapshots.shares.fill(store.buckets))
    with store.atomically():
        result = _load(store, history.dimension, target, snapshots)
        store.write(
            {
                history.name: TableWrite(
                    result.rewritten, _partition_key(store), open_partitions, rebalance
                )
            }
        )
    return result.changes


def rebuild_history(
    store: TableStore, history: HistorySpec, catalog: RawCatalog
) -> None:
    """Rebuild and overwrite the full history of the catalog's databases from their scans."""
    snapshots = history.snapshots(catalog)
    open_partitions = database_partitions(store, catalog.scans).names_in(history.name)
    target = _read_versions(store, history, snapshots, open_partitions)
    with store.atomically():
        rebuilt = _load(store, history.dimension, target.limit(0), snapshots).state
        versions = replace_where(target, rebuilt, catalog.scans.select(*DATABASE))
        store.write(
            {
                history.name: TableWrite(
                    versions,
                    _partition_key(store),
                    _with_closed_partitions(open_partitions),
                )
            }
        )


def load_history(
    store: TableStore, history: HistorySpec, catalog: RawCatalog
) -> DataFrame:
    """Incrementally load a store that holds a single history dimension, and return the changes.

    Already applied scans are skipped. A scan older than its database's last applied scan raises
    ``ValueError``; use ``backfill_late_scans`` to load those.
    """
    new_scans = materialize(
        unapplied_scans(store, catalog.scans).select("scan_id", *SCAN)
    )
    late_scan = superseded_scans(store, new_scans).first()
    if late_scan:
        raise ValueError(
            f"A newer scan of this database was applied already: {late_scan}"
        )
    snapshots = history.snapshots(
        prune_catalog_to_new_scans(store, catalog, new_scans).with_scans(new_scans)
    )
    with store.atomically():
        changes, _ = run_concurrently(
            store.spark,
            lambda: merge_history(store, history, snapshots),
            lambda: mark_scans_applied(store, new_scans),
        )
    return changes


def backfill_late_scans(
    store: TableStore, histories: Sequence[HistorySpec], catalog: RawCatalog
) -> None:
    """Rebuild the histories of databases with an unapplied scan older than their last applied one.

    ``catalog`` must still contain all applied scans of those databases. Other databases keep their
    rows and surrogate keys.
    """
    late_scans = superseded_scans(store, catalog.scans)
    if late_scans.isEmpty():
        return
    late_scans = materialize(late_scans.select(*SCAN))
    applied_scans = filter_scope(
        store.read(APPLIED_SCANS), late_scans.select(*DATABASE)
    )
    missing_scan = applied_scans.join(catalog.scans, SCAN, "left_anti").first()
    if missing_scan:
        raise ValueError(
            f"A history cannot be rebuilt without its applied scan {missing_scan}"
        )
    scans = materialize(
        filter_scope(
            catalog.scans.select("scan_id", *SCAN), applied_scans.union(late_scans)
        )
    )
    backfill_catalog = catalog.with_scans(scans)
    rebuild_tasks = [
        partial(rebuild_history, store, history, backfill_catalog)
        for history in histories
    ]
    with store.atomically():
        run_concurrently(store.spark, *rebuild_tasks)
        mark_scans_applied(store, late_scans)


def unapplied_scans(store: TableStore, scans: DataFrame) -> DataFrame:
    """Return the scans that have not been applied to the store."""
    return scans.join(
        store.read(APPLIED_SCANS, _APPLIED_SCANS_SCHEMA), SCAN, "left_anti"
    )


def prune_catalog_to_new_scans(
    store: TableStore, catalog: RawCatalog, new_scans: DataFrame
) -> RawCatalog:
    """Filter out rows older than the earliest new scan, so that staging skips them early."""
    if APPLIED_SCANS not in store:
        return catalog
    return catalog.where(since_earliest(new_scans, "scanned_at"))


def superseded_scans(store: TableStore, scans: DataFrame) -> DataFrame:
    """Return the unapplied scans that are older than their database's last applied scan."""
    watermarks = latest_times(
        store.read(APPLIED_SCANS, _APPLIED_SCANS_SCHEMA), DATABASE, "scanned_at"
    )
    watermarks = watermarks.withColumnRenamed("scanned_at", "applied_until")
    scans_with_watermark = look_up(unapplied_scans(store, scans), watermarks, DATABASE)
    return scans_with_watermark.where("scanned_at < applied_until").drop(
        "applied_until"
    )


def mark_scans_applied(store: TableStore, scans: DataFrame) -> None:
    """Record the scans as applied, so that a rerun skips them."""
    store.write({APPLIED_SCANS: append(scans.select(*SCAN))})


def late_arriving_scans(scans: DataFrame) -> DataFrame:
    """Return the scans that were received after a newer scan of the same database."""
    # Sort newest first, so the rows preceding a scan are the newer scans. Break ties by latest
    # received first, so scans with the same timestamp do not mark each other as late.
    with_newer_arrival = with_preceding_totals(
        scans.select("scan_id", *SCAN, "received_at"),
        DATABASE,
        block=-F.unix_date(F.to_date("scanned_at")),
        order_by=[F.desc("scanned_at"), F.desc("received_at")],
        totals={"newer_received_at": (F.min, F.col("received_at"))},
    )
    return with_newer_arrival.where("newer_received_at < received_at").drop(
        "newer_received_at"
    )


def column_first_load_dates(catalog: RawCatalog) -> DataFrame:
    """Return every column seen in any scan, with its earliest scan date as ``first_load_date``."""
    first_load_date = F.to_date(F.min("scanned_at")).alias("first_load_date")
    return catalog.valid(catalog.columns).groupBy(*COLUMN).agg(first_load_date)


def build_first_seen_dimension(catalog: RawCatalog) -> DataFrame:
    """Build a key-only dimension: one current row per column, effective from its first scan date."""
    return column_first_load_dates(catalog).selectExpr(
        *COLUMN,
        "'Y' AS row_is_current",
        "first_load_date AS row_effective_date",
        f"DATE '{END_OF_TIME}' AS row_expiration_date",
        "first_load_date AS row_update_date",
    )


def expire_and_save_dimension(
    store: TableStore,
    table: str,
    dimension: DataFrame,
    current_keys: DataFrame,
    as_of: date,
) -> int:
    """Expire rows missing from ``current_keys``, save the dimension and return the expired count."""
    metrics = Observation()
    updated = expire_missing(dimension, current_keys, current_keys.columns, as_of)
    store.write(
        {
            table: updated.observe(metrics, F.count_if(EXPIRED).alias(EXPIRED)).drop(
                EXPIRED
            )
        }
    )
    logger.info("Expired %d rows of %s", metrics.get[EXPIRED], table)
    return metrics.get[EXPIRED]


def _partition_key(store: TableStore) -> Column:
    return F.concat(
        store.bucket(*DATABASE),
        F.when(is_current_version(), "").otherwise(_CLOSED_SUFFIX),
    )


def _with_closed_partitions(open_partitions: Sequence[str]) -> list[str]:
    return [
        *open_partitions,
        *[partition + _CLOSED_SUFFIX for partition in open_partitions],
    ]


def _read_versions(
    store: TableStore,
    history: HistorySpec,
    snapshots: Snapshots,
    open_partitions: Sequence[str],
) -> DataFrame:
    schema = history.dimension.empty(snapshots.rows).schema
    return store.read(history.name, schema, _with_closed_partitions(open_partitions))


def _align_partitioning(
    snapshots: Snapshots, dimension: DimensionSpec
) -> DimensionSpec:
    return replace(dimension, shares=snapshots.shares_like(dimension.shares))


def _load(
    store: TableStore, dimension: DimensionSpec, target: DataFrame, snapshots: Snapshots
) -> DimensionLoad:
    # Track the maximum surrogate key to avoid scanning partitions that this load does not touch.
    progress_key = f"last {dimension.surrogate_key}"
    dimension = _align_partitioning(snapshots, dimension)
    changes = compute_snapshot_changes(
        snapshots, dimension.merge_spec, target.where(is_current_version())
    )
    result = apply_dimension_changes(
        target, changes, dimension, "scanned_at", store.progress.get(progress_key, 0)
    )
    store.progress[progress_key] = result.last_key
    return result
