"""Scan databases from system views that a collector has landed as tables.

The nine views arrive as three tables (servers, objects and tables), with the remaining views
nested inside them. Only databases referenced by a connection are included.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.joins import look_up
from tablesync.operators.keys import first_per_key
from tablesync.plans.catalog.live import (
    HOST,
    SYSTEM_VIEWS,
    LiveScan,
    build_live_scan,
    connected_databases,
)
from tablesync.plans.catalog.raw import DATABASE, SCAN
from tablesync.sources.scratch import materialize

ONLINE = "online"

_HOSTED_DATABASE = [*HOST, "database_name"]


def scan_landed_views(
    connections: DataFrame,
    servers: DataFrame,
    objects: DataFrame,
    tables: DataFrame,
    scanned_at: datetime,
) -> LiveScan:
    """Scan landed views like ``scan_databases``. All scans fail on a host unknown or not online."""
    outcomes = materialize(
        _scan_outcomes(connected_databases(connections, scanned_at), servers)
    )
    successful_scans = outcomes.where("error IS NULL").drop("error")
    servers = look_up(successful_scans, servers, HOST)
    objects, tables = (
        look_up(df, successful_scans, _HOSTED_DATABASE) for df in (objects, tables)
    )
    database_schemas = """inline(transform(filter(schemas, entry -> entry.database_name = database_name),
        entry -> (entry.schema_id, entry.schema_name)))"""
    table_source = (tables, "table_schema", "table_name")
    view_sources = {
        "sys.databases": (servers, "inline(databases)"),
        "sys.change_tracking_databases": (servers, "explode(tracked_database_ids)"),
        "sys.schemas": (servers, database_schemas),
        "sys.objects": (objects, "object_id", "schema_id", "object_name"),
        "sys.columns": (objects, "object_id", "inline(object_columns)"),
        "INFORMATION_SCHEMA.TABLES": (*table_source, "table_type"),
        "INFORMATION_SCHEMA.COLUMNS": (*table_source, "inline(table_columns)"),
        "INFORMATION_SCHEMA.TABLE_CONSTRAINTS": (*table_source, "inline(constraints)"),
        "INFORMATION_SCHEMA.CONSTRAINT_COLUMN_USAGE": (
            *table_source,
            "inline(constraint_columns)",
        ),
    }

    def build_view(view_name: str, df: DataFrame, *select_exprs: str) -> DataFrame:
        column_names = [
            column.lower()
            for column in StructType.fromDDL(SYSTEM_VIEWS[view_name]).names
        ]
        return df.selectExpr(*SCAN, *select_exprs).toDF(*SCAN, *column_names)

    return build_live_scan(
        outcomes,
        {name: build_view(name, *source) for name, source in view_sources.items()},
    )


def _scan_outcomes(targets: DataFrame, servers: DataFrame) -> DataFrame:
    """Return one row per database with ``error``, using its server's casing and friendly name."""
    matching_names = (
        "filter(databases.database_name, name -> lower(name) = lower(database_name))"
    )
    resolved_name = "if(array_contains(spellings, database_name), database_name, array_min(spellings))"
    error = (
        F.when(F.isnull("friendly_name"), "unknown_host")
        .when(
            ~F.col("state").eqNullSafe(ONLINE),
            F.coalesce("state", F.lit("unknown_state")),
        )
        .when(F.isnull("listed"), "unknown_database")
    )
    outcomes = (
        look_up(targets, servers, HOST, "left")
        .withColumn("spellings", F.expr(matching_names))
        .withColumn("listed", F.expr(resolved_name))
        .select(
            *HOST,
            F.coalesce("friendly_name", "host_name").alias("server_name"),
            F.coalesce("listed", "database_name").alias("database_name"),
            "scanned_at",
            error.alias("error"),
        )
    )
    return first_per_key(outcomes, DATABASE, ["error", *HOST])
