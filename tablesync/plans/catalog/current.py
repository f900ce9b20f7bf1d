"""Current-state tables: one row per existing server, database, table and column."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablesync.functions.values import differs, normalize_name
from tablesync.operators.changes import apply_changes, materialize_and_apply_changes
from tablesync.operators.merge import (
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    MergeSpec,
    action_counts,
    delete_where,
    filter_scope,
    insert_if_absent,
    merge_snapshot,
    replace_where,
)
from tablesync.operators.shares import SHARE
from tablesync.operators.snapshots import NUMBER, Snapshots, compute_snapshot_changes
from tablesync.plans.catalog import inventory
from tablesync.plans.catalog.inventory import (
    COLUMN_ATTRIBUTES,
    DATABASE_ATTRIBUTES,
    TABLE_ATTRIBUTES,
)
from tablesync.plans.catalog.raw import (
    COLUMN,
    DATABASE,
    SCAN_ORDER,
    SERVER,
    TABLE,
    TABLE_PARTITIONING,
    database_partitions,
    latest_server_scans,
    server_partitions,
)
from tablesync.sources.scratch import materialize
from tablesync.sources.store import PartitionScope, TableStore, TableWrite, append

logger = logging.getLogger(__name__)

SERVER_TYPE = "SQL Server"
SERVERS = "servers"
SERVERS_SCHEMA = "server_name string, server_type string, added_by_scan bigint"
DATABASE_LISTS = "database_lists"
CASELESS_COLUMNS = "columns_ignoring_case"
COLLIDING_COLUMNS = "colliding_columns"


@dataclass(frozen=True)
class CurrentTable:
    """The name, schema and merge rules of a stored table that is synced from snapshots."""

    name: str
    schema: str
    spec: MergeSpec

    @property
    def changes(self) -> str:
        """The name of the stored table that holds the change feed of the last load."""
        return f"{self.name}_changes"


DATABASES = CurrentTable(
    "databases",
    """server_name string, database_name string, database_create_date date,
       change_tracking_enabled string, flag_1 string, flag_2 string, inserted_by_scan bigint""",
    MergeSpec(
        DATABASE,
        DATABASE_ATTRIBUTES,
        update=False,
        on_insert={"flag_1": "'N'", "flag_2": "'N'", "inserted_by_scan": "scan_id"},
    ),
)
TABLES = CurrentTable(
    "tables",
    """server_name string, database_name string, table_schema string, table_name string,
       table_type string, has_identity string, has_primary_key string,
       enable_change_tracking string, inserted_at timestamp_ntz, updated_at timestamp_ntz""",
    MergeSpec(
        TABLE,
        TABLE_ATTRIBUTES,
        on_insert={"enable_change_tracking": "'N'", "inserted_at": "scanned_at"},
        on_update={"updated_at": "scanned_at"},
        shares=TABLE_PARTITIONING,
    ),
)
# Deliberately not null-safe, so a value the scanner fails to read once does not erase the stored one.
COLUMNS = CurrentTable(
    "columns",
    """server_name string, database_name string, table_schema string, table_name string,
       column_name string, ordinal_position int, is_nullable string, data_type string,
       char_max_length int, primary_key string""",
    MergeSpec(COLUMN, COLUMN_ATTRIBUTES, null_safe=False, shares=TABLE_PARTITIONING),
)

# Maps each row count in the refresh audit trail to the table and action it counts.
ROW_COUNTS = {
    "servers_inserted": (SERVERS, INSERT),
    "databases_inserted": (DATABASES.name, INSERT),
    "databases_deleted": (DATABASES.name, DELETE),
    "tables_inserted": (TABLES.name, INSERT),
    "tables_updated": (TABLES.name, UPDATE),
    "tables_deleted": (TABLES.name, DELETE),
    "columns_inserted": (COLUMNS.name, INSERT),
    "columns_updated": (COLUMNS.name, UPDATE),
    "columns_deleted": (COLUMNS.name, DELETE),
}


def insert_scanned_servers(servers: DataFrame, scans: DataFrame) -> DataFrame:
    """Insert scanned servers missing from ``servers``, attributing each to its earliest scan."""
    candidates = scans.select(*SERVER, *SCAN_ORDER).withColumns(
        {"server_type": F.lit(SERVER_TYPE), "added_by_scan": F.col("scan_id")}
    )
    return insert_if_absent(servers, candidates, SERVER, SCAN_ORDER)


def server_changes(servers: DataFrame) -> DataFrame:
    """Return one insert record per server, with the ID of the scan that added it."""
    return servers.select(
        F.col("added_by_scan").alias("scan_id"), F.lit(INSERT).alias("action")
    )


def register_servers(store: TableStore, scans: DataFrame) -> None:
    """Add newly scanned servers to the stored servers table."""
    partitions = server_partitions(store, scans)
    partitions.write(
        {
            SERVERS: insert_scanned_servers(
                partitions.read(SERVERS, SERVERS_SCHEMA), scans
            )
        }
    )


def merge_current(store: TableStore, table: CurrentTable, snapshots: Snapshots) -> None:
    """Merge snapshots into a stored table, write its change feed, and log the action counts."""
    partitions = PartitionScope(
        store, store.bucket(*snapshots.scope), snapshots.calendar
    )
    target = partitions.read(table.name, table.schema)
    snapshots = snapshots.fitted_to(target)
    metrics = Observation()
    spec = replace(table.spec, shares=snapshots.shares_like(table.spec.shares))
    changes = compute_snapshot_changes(snapshots, spec, target)
    changes, state = materialize_and_apply_changes(target, changes, spec, NUMBER)
    writes = {
        table.changes: TableWrite(changes.observe(metrics, *action_counts())),
        table.name: state,
    }
    partitions.write(
        writes, rebalance=not (spec.shares and spec.shares.fill(store.buckets))
    )
    logger.info("Merged %s: %s", table.name, metrics.get)


def sync_database_lists(store: TableStore, scans: DataFrame) -> None:
    """Append the database lists of new scans and resync servers with an out-of-order list.

    A list covers the whole server, so a scan of any of its databases can deliver a stale one.
    Replaying all of that server's lists in scan order makes the result independent of arrival order.
    """
    new_lists = scans.select(
        *SERVER, *SCAN_ORDER, "server_databases", "tracked_database_ids"
    )
    partitions = server_partitions(store, new_lists)
    sort_key = F.struct(*SCAN_ORDER)
    existing_lists = partitions.read(DATABASE_LISTS, new_lists.schema)
    store.write({DATABASE_LISTS: append(new_lists, partitions.piece)})
    servers_to_replay = (
        existing_lists.groupBy(*SERVER)
        .agg(F.max(sort_key).alias("applied"))
        .join(new_lists.groupBy(*SERVER).agg(F.min(sort_key).alias("arrived")), SERVER)
        .where("arrived < applied")
        .select(*SERVER)
    )
    if servers_to_replay.isEmpty():
        return
    servers_to_replay = materialize(servers_to_replay)
    partitions = server_partitions(store, servers_to_replay)
    target = partitions.read(DATABASES.name)
    snapshots = inventory.database_snapshots(
        filter_scope(partitions.read(DATABASE_LISTS), servers_to_replay)
    )
    changes = materialize(compute_snapshot_changes(snapshots, DATABASES.spec))
    rebuilt = apply_changes(target.limit(0), changes, DATABASES.spec, NUMBER)
    partitions.write(
        {DATABASES.name: replace_where(target, rebuilt, servers_to_replay)}
    )


def count_changes(
    scans: DataFrame,
    changes: Mapping[str, DataFrame],
    count_specs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Return one row per scan, counting its changes per table and action in ``count_specs``."""
    actions = scans.selectExpr(
        "scan_id", "'scans' AS changed", "string(NULL) AS action"
    )
    for name, df in changes.items():
        actions = actions.unionByName(
            df.selectExpr("scan_id", f"'{name}' AS changed", "action")
        )
    count_exprs = [
        F.expr(f"count_if(changed = '{table}' AND action = '{action}') AS {name}")
        for name, (table, action) in count_specs.items()
    ]
    per_scan = actions.groupBy("scan_id").agg(
        F.expr("any(changed = 'scans') AS wanted"), *count_exprs
    )
    return per_scan.where("wanted").drop("wanted")


def update_database_attributes(store: TableStore, scans: DataFrame) -> DataFrame:
    """Refresh dates and tracking flags left stale by the insert-only sync; return the updates."""
    partitions = server_partitions(store, scans)
    latest_databases = inventory.databases(latest_server_scans(scans))
    result = merge_snapshot(
        partitions.read(DATABASES.name),
        latest_databases,
        replace(DATABASES.spec, update=True),
    )
    partitions.write({DATABASES.name: result.state})
    return result.rows.where(F.col("action") == UPDATE).selectExpr(
        *DATABASE,
        "before.database_create_date AS old_create_date",
        "database_create_date AS new_create_date",
        "before.change_tracking_enabled AS old_tracking",
        "change_tracking_enabled AS new_tracking",
    )


def purge_dropped_databases(
    store: TableStore, table: str, scans: DataFrame
) -> DataFrame:
    """Delete a stored table's rows for databases that their server no longer lists.

    A dropped database is never scanned again, so no merge would remove its rows. Returns each
    scanned database with ``dropped``, ``deleted_rows`` and ``kept_rows``.
    """
    latest_databases = inventory.databases(latest_server_scans(scans)).select(
        *DATABASE, "scan_id"
    )
    database_status = (
        scans.select(*DATABASE)
        .distinct()
        .join(latest_databases, DATABASE, "left")
        .select(*DATABASE, F.isnull("scan_id").alias("dropped"))
        .transform(materialize)
    )
    dropped = database_status.where("dropped").drop("dropped")
    partitions = database_partitions(store, dropped)
    target = partitions.read(table)
    partitions.write({table: delete_where(target, dropped)})

    def count_by_database(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*DATABASE).agg(F.count("*").alias(count_col))

    return (
        database_status.join(
            count_by_database(filter_scope(target, dropped), "deleted_rows"),
            DATABASE,
            "left",
        )
        .join(count_by_database(store.read(table), "kept_rows"), DATABASE, "left")
        .fillna(0)
    )


def preview_column_merge(
    snapshots: Snapshots, target: DataFrame | None = None
) -> DataFrame:
    """Return the changes that a null-safe merge of column snapshots would make.

    For an update, ``changed_columns`` lists the attributes that differ, and ``null_only`` is true if
    the refresh's non-null-safe merge would ignore it. ``target`` is read twice, first to count it.
    """
    snapshots = snapshots if target is None else snapshots.fitted_to(target)
    changes = compute_snapshot_changes(
        snapshots, replace(COLUMNS.spec, null_safe=True), target
    )
    old, new = F.col("before"), F.col("after")
    changed_names = [
        F.when(differs(old, new, [name]), name) for name in COLUMN_ATTRIBUTES
    ]
    null_only = ~differs(old, new, COLUMN_ATTRIBUTES, null_safe=False)
    is_update = F.col("action") == UPDATE
    return changes.select(
        "key.*",
        "action",
        F.when(is_update, F.concat_ws(",", *changed_names)).alias("changed_columns"),
        F.when(is_update, null_only).alias("null_only"),
    )


def merge_columns_ignoring_case(
    store: TableStore, target: DataFrame, source: DataFrame
) -> DataFrame:
    """Merge two column snapshots of the same databases as a case-insensitive server would.

    Matched names keep the target's spelling. If several rows on one side normalize to the same key,
    the target rows are left unchanged and all rows with that key go to a quarantine table. Returns
    each normalized key with its target and source row counts and the ``action``.
    """
    normalized_keys = [
        *DATABASE,
        *[normalize_name(name).alias(name) for name in COLUMN[len(DATABASE) :]],
    ]
    row_struct = F.struct(*COLUMN, *COLUMN_ATTRIBUTES)
    combined = target.select(*normalized_keys, row_struct.alias("old")).unionByName(
        source.select(*normalized_keys, row_struct.alias("new")),
        allowMissingColumns=True,
    )
    combined = materialize(combined)
    action = (
        F.when(F.expr("target_rows > 1 OR source_rows > 1"), "conflict")
        .when(F.isnull("old"), INSERT)
        .when(F.isnull("new"), DELETE)
        .when(differs(F.col("old"), F.col("new"), COLUMN_ATTRIBUTES), UPDATE)
        .otherwise(UNCHANGED)
    )
    matches = (
        TABLE_PARTITIONING.sized_for(combined)
        .gather(combined)
        .groupBy(SHARE, *COLUMN)
        .agg(
            F.count("old").alias("target_rows"),
            F.count("new").alias("source_rows"),
            F.max("old").alias("old"),
            F.max("new").alias("new"),
            F.collect_list(F.struct("old", "new")).alias("rivals"),
        )
    )
    outcome_cols = {
        "action": action,
        "rivals": F.when(action == "conflict", F.col("rivals")),
    }
    matches = materialize(matches.withColumns(outcome_cols).drop(SHARE))

    conflicts = matches.select(*COLUMN, F.inline("rivals"))
    merged = matches.where(F.col("action").isin(INSERT, UPDATE, UNCHANGED)).selectExpr(
        *[f"coalesce(old.{name}, new.{name}) AS {name}" for name in COLUMN],
        *[f"new.{name}" for name in COLUMN_ATTRIBUTES],
    )
    unmerged = conflicts.where("old IS NOT NULL").select("old.*")
    store.write(
        {CASELESS_COLUMNS: merged.unionByName(unmerged), COLLIDING_COLUMNS: conflicts}
    )
    return matches.drop("old", "new", "rivals")
