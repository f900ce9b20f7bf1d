"""Backup jobs that read from a data directory and write to temporary directories."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.values import timestamp
from tablesync.plans.backup import backups, databases
from tablesync.sources.scratch import new_scratch_path
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table

BUSINESS_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def database_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and replicate each database's catalog rows, and return a reconciliation report."""
    return databases.back_up_databases(
        read_table(spark, data_dir, "catalog_scans"),
        read_table(spark, data_dir, "catalog_columns"),
        backup_folder=new_scratch_path(spark, "backup"),
        copy_folder=new_scratch_path(spark, "copy"),
    )


def table_backup(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = BUSINESS_TABLES,
    exclude: Collection[str] = ("events",),
) -> DataFrame:
    """Back up the tables twice, overwriting the first backup, and return the manifest."""
    store = TableStore.temporary(spark)
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    backups.back_up(store, tables, exclude=exclude)
    backups.back_up(store, tables, exclude=exclude)
    return backups.read_manifest(
        store, *[name for name in table_names if name not in exclude]
    )


def backup_interrupted_restore(
    spark: SparkSession, data_dir: str, first_backup_at: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Restore the file listings after an interrupted backup, and again once it has completed."""
    store = TableStore.temporary(spark)
    files_df = read_table(spark, data_dir, "repo_files")
    initial_df = files_df.where(F.col("scanned_at") < timestamp(first_backup_at))
    backups.back_up(store, {"repo_files": initial_df})
    backups.start_backup(store, {"repo_files": files_df})

    reopened_store = TableStore(spark, store.root)
    after_stop_df = backups.restore(reopened_store, "repo_files").selectExpr(
        "'after_stop' AS stage", "*"
    )
    backups.finish_backup(reopened_store)
    after_restart_df = backups.restore(reopened_store, "repo_files").selectExpr(
        "'after_restart' AS stage", "*"
    )
    return after_stop_df.unionByName(after_restart_df)
