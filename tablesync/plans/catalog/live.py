"""Scan the system views of live SQL Server databases into raw catalog rows."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import timestamp
from tablesync.operators.joins import look_up
from tablesync.operators.keys import first_per_key
from tablesync.plans.catalog import staging
from tablesync.plans.catalog.raw import DATABASE, SCAN, SCANNED_TABLE, RawCatalog
from tablesync.sources.databases import Connect, read_database_views
from tablesync.sources.store import TableStore

HOST = ["host_name"]
# The system views read by a scan, mapped to the schema of the selected columns.
SYSTEM_VIEWS = {
    "sys.databases": "database_id bigint, name string, create_date timestamp_ntz",
    "sys.change_tracking_databases": "database_id bigint",
    "sys.schemas": "schema_id bigint, name string",
    "sys.objects": "object_id bigint, schema_id bigint, name string",
    "sys.columns": "object_id bigint, name string, is_identity boolean",
    "INFORMATION_SCHEMA.TABLES": "TABLE_SCHEMA string, TABLE_NAME string, TABLE_TYPE string",
    "INFORMATION_SCHEMA.COLUMNS": """
        TABLE_SCHEMA string, TABLE_NAME string, COLUMN_NAME string, ORDINAL_POSITION int,
        IS_NULLABLE string, DATA_TYPE string, CHARACTER_MAXIMUM_LENGTH int""",
    "INFORMATION_SCHEMA.TABLE_CONSTRAINTS": """
        TABLE_SCHEMA string, TABLE_NAME string, CONSTRAINT_NAME string, CONSTRAINT_TYPE string""",
    "INFORMATION_SCHEMA.CONSTRAINT_COLUMN_USAGE": """
        TABLE_SCHEMA string, TABLE_NAME string, CONSTRAINT_NAME string, COLUMN_NAME string""",
}


class LiveScan(NamedTuple):
    """The scanned catalog and per-database outcomes, whose ``error`` is null on success."""

    catalog: RawCatalog
    outcomes: DataFrame


def scan_databases(
    connections: DataFrame,
    connect: Connect,
    scanned_at: datetime,
    friendly_names: DataFrame | None = None,
) -> LiveScan:
    """Scan each distinct database referenced by the registered connections.

    ``connect`` runs on the executors with ``host_name``, ``database_name`` and ``provider``.
    A host's ``friendly_name`` is used as its server name if ``friendly_names`` provides one.
    """
    targets = connected_databases(connections, scanned_at)
    targets = targets.withColumn("server_name", F.col("host_name"))
    if friendly_names is not None:
        joined = look_up(
            targets, friendly_names.select(*HOST, "friendly_name"), HOST, "left"
        )
        targets = joined.withColumn(
            "server_name", F.coalesce("friendly_name", "server_name")
        )
    targets = first_per_key(targets.select(*HOST, *SCAN, "provider"), DATABASE, HOST)
    outcomes, views = read_database_views(targets, connect, SYSTEM_VIEWS)
    return build_live_scan(
        outcomes, {name: df.drop(*HOST, "provider") for name, df in views.items()}
    )


def connected_databases(connections: DataFrame, scanned_at: datetime) -> DataFrame:
    """Return one scan target per lowercased ``host_name`` and ``database_name``."""
    return (
        connections.dropna(subset=DATABASE)
        .groupBy(F.lower("server_name").alias("host_name"), "database_name")
        .agg(
            timestamp(scanned_at).alias("scanned_at"),
            F.max("provider").alias("provider"),
        )
    )


def build_live_scan(outcomes: DataFrame, views: dict[str, DataFrame]) -> LiveScan:
    """Join the ``SYSTEM_VIEWS``, each prefixed with the scan key columns, into a raw catalog.

    Failed scans are excluded from ``scans`` so that merges do not treat missing rows as deletes.
    """
    outcomes = outcomes.withColumn("scan_id", F.xxhash64(*SCAN))
    objects = views["sys.objects"].withColumnRenamed("name", "table_name")
    schemas = views["sys.schemas"].withColumnRenamed("name", "table_schema")
    object_ids = objects.join(schemas, [*SCAN, "schema_id"]).drop("schema_id")
    identity_flags = views["sys.columns"].withColumnRenamed("name", "column_name")
    columns = views["INFORMATION_SCHEMA.COLUMNS"].join(
        object_ids, SCANNED_TABLE, "left"
    )
    catalog = RawCatalog(
        scans=_completed_scans(outcomes, views),
        tables=views["INFORMATION_SCHEMA.TABLES"].join(
            object_ids, SCANNED_TABLE, "left"
        ),
        columns=columns.join(
            identity_flags, [*SCAN, "object_id", "column_name"], "left"
        ),
        constraints=views["INFORMATION_SCHEMA.TABLE_CONSTRAINTS"],
        key_columns=views["INFORMATION_SCHEMA.CONSTRAINT_COLUMN_USAGE"],
    )
    return LiveScan(catalog, outcomes)


def stage_scan(store: TableStore, scan: LiveScan) -> DataFrame:
    """Load a scan into staging and return each database's ``error`` and staged row counts."""
    catalog, outcomes = scan
    staging.load_staging(store, catalog)
    audit_by_scan = staging.audit_staging(store, outcomes, outcomes).groupBy("scan_id")
    counts = audit_by_scan.pivot("staging_table", list(staging.SCHEMAS)).sum(
        "row_count"
    )
    return outcomes.join(counts, "scan_id").selectExpr(
        *HOST,
        *DATABASE,
        "error",
        *[f"{table} AS {table}_rows" for table in staging.SCHEMAS],
    )


def _completed_scans(outcomes: DataFrame, views: dict[str, DataFrame]) -> DataFrame:
    """Return successful scans with their database lists, which SQL Server caps at 32,767."""
    database_list = F.sort_array(
        F.collect_list(F.struct("database_id", "name", "create_date"))
    )
    databases_by_scan = views["sys.databases"].groupBy(*SCAN)
    tracked_by_scan = views["sys.change_tracking_databases"].groupBy(*SCAN)
    return (
        outcomes.where("error IS NULL")
        .selectExpr("scan_id", *SCAN, "scanned_at AS received_at")
        .join(
            databases_by_scan.agg(database_list.alias("server_databases")), SCAN, "left"
        )
        .join(
            tracked_by_scan.agg(
                F.collect_set("database_id").alias("tracked_database_ids")
            ),
            SCAN,
            "left",
        )
    )
