"""Incrementally update the catalog from a stream of scans or raw column rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.keys import latest_times, filter_newer_rows, since_earliest
from tablesync.operators.merge import replace_where
from tablesync.plans.catalog import inventory
from tablesync.plans.catalog.inventory import TABLE_ATTRIBUTES
from tablesync.plans.catalog.raw import (
    COLUMN,
    DATABASE,
    TABLE,
    RawCatalog,
    database_partitions,
    has_null_name,
)
from tablesync.plans.catalog.validation import QUARANTINE
from tablesync.sources.store import TableStore, append

CURRENT_TABLES = "current_tables"
LATEST_SCANS = "latest_scans"
KNOWN_COLUMNS = "known_columns"

_BATCH_SCANS = "batch_scans"
_DEFINITION_COLUMNS = [
    "ordinal_position",
    "is_nullable",
    "data_type",
    "character_maximum_length",
]


def refresh_tables(store: TableStore, scans: DataFrame, data_dir: str) -> None:
    """Replace the stored tables of each database for which the batch has a newer scan.

    Scan data is read from ``data_dir``, which is listed again for every batch.
    """
    scope = database_partitions(store, scans)
    incoming_scans_df = latest_times(scans, DATABASE, "scanned_at")
    applied_scans_df = scope.read(LATEST_SCANS, incoming_scans_df.schema)
    newer_scans_df = store.save(
        _BATCH_SCANS,
        filter_newer_rows(incoming_scans_df, applied_scans_df, DATABASE, "scanned_at"),
    )
    catalog = RawCatalog.read(store.spark, data_dir).with_scans(newer_scans_df)
    catalog = catalog.where(since_earliest(newer_scans_df, "scanned_at"))
    tables_df = inventory.tables(catalog).select(
        *TABLE, *TABLE_ATTRIBUTES, "scanned_at"
    )
    existing_df = scope.read(CURRENT_TABLES, tables_df.schema)
    refreshed_keys_df = newer_scans_df.select(*DATABASE)
    scope.write(
        {
            CURRENT_TABLES: replace_where(existing_df, tables_df, refreshed_keys_df),
            LATEST_SCANS: replace_where(
                applied_scans_df, newer_scans_df, refreshed_keys_df
            ),
        }
    )


def upsert_columns(store: TableStore, rows: DataFrame) -> None:
    """Upsert each column's latest definition and its first-seen and last-seen timestamps.

    A batch is not a full snapshot, so nothing is deleted. Rows with a null name are quarantined.
    """
    is_unnamed = has_null_name(rows)
    valid_df = rows.where(~is_unnamed).selectExpr(
        *COLUMN,
        *_DEFINITION_COLUMNS,
        "scanned_at AS first_seen",
        "scanned_at AS last_seen"
    )
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    scope = database_partitions(store, rows)
    merged_df = (
        # Most rows repeat a definition, so deduplicate with a hash aggregate before the sort aggregate.
        valid_df.groupBy(*COLUMN, *_DEFINITION_COLUMNS)
        .agg(*time_range_aggs)
        .unionByName(scope.read(KNOWN_COLUMNS, valid_df.schema))
        .groupBy(*COLUMN)
        .agg(
            F.max_by(F.struct(*_DEFINITION_COLUMNS), "last_seen").alias("newest"),
            *time_range_aggs
        )
        .select(*COLUMN, "newest.*", "first_seen", "last_seen")
    )
    scope.write({KNOWN_COLUMNS: merged_df, QUARANTINE: append(rows.where(is_unnamed))})
