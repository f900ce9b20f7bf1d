"""Back up every database on every server in one job, and replicate the result."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.merge import filter_scope
from tablesync.plans.backup import backups
from tablesync.plans.backup.backups import BACKUP_SUFFIX, BackupLayout
from tablesync.plans.catalog import inventory
from tablesync.plans.catalog.raw import DATABASE, latest_server_scans
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore

# The server recreates tempdb on every startup.
EXCLUDED_DATABASES = ("tempdb",)
CONTENTS = "databases"
DATABASE_LIST = "database_list"


def back_up_databases(
    scans_df: DataFrame,
    contents_df: DataFrame,
    backup_folder: str,
    copy_folder: str,
    exclude: Collection[str] = EXCLUDED_DATABASES,
) -> DataFrame:
    """Back up and replicate the contents of each database listed in its server's latest scan.

    Returns one row per database, including empty ones, with its backup and replica row counts.
    """
    spark = scans_df.sparkSession
    backup_store = TableStore(spark, backup_folder)
    replica_store = TableStore(spark, copy_folder)
    databases_df = inventory.databases(latest_server_scans(scans_df)).select(*DATABASE)
    is_excluded = F.lower("database_name").isin([name.lower() for name in exclude])
    databases_df = materialize(databases_df.where(~is_excluded))

    layout = BackupLayout(DATABASE, backup_store.buckets)
    with backup_store.atomically():
        backup_store.write({DATABASE_LIST: databases_df})
        backups.back_up(
            backup_store, {CONTENTS: filter_scope(contents_df, databases_df)}, layout
        )
    with replica_store.atomically():
        replica_store.write({DATABASE_LIST: databases_df})
        backups.copy_backup(backup_store, replica_store, CONTENTS)

    def read_metrics(store: TableStore, output_col: str) -> DataFrame:
        metrics = F.struct("row_count", "checksum").alias(output_col)
        return backups.read_manifest(store, CONTENTS).select(*DATABASE, metrics)

    backup_name = F.concat(
        "server_name", F.lit("\\"), "database_name", F.lit(BACKUP_SUFFIX)
    )
    return (
        databases_df.join(read_metrics(backup_store, "backup"), DATABASE, "left")
        .join(read_metrics(replica_store, "copy"), DATABASE, "left")
        .select(
            *DATABASE,
            backup_name.alias("backup_name"),
            "backup.row_count",
            F.col("copy.row_count").alias("copy_row_count"),
            F.col("backup").eqNullSafe(F.col("copy")).alias("copy_matches"),
            "backup.checksum",
        )
        .fillna({"row_count": 0, "copy_row_count": 0, "checksum": "0"})
    )


def restore_database(
    store: TableStore, server_name: str, database_name: str
) -> DataFrame:
    """Read one database from the backup store or its replica."""
    return backups.restore(
        store, CONTENTS, dict(zip(DATABASE, (server_name, database_name)))
    )
