"""Entry points for run log jobs and reports. Each reads its inputs from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablesync.plans.logs import audits, forecasts, retention, runs
from tablesync.plans.projects import rules
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table

# Default as-of time for reports, and the cutoff for the train/test split.
AS_OF = datetime(2024, 4, 1)
TRAINING_CUTOFF = datetime(2024, 3, 11)
# A working copy is purged only once, so daily partitions are not worth the extra files.
WORKING_COPY_PERIOD = "week"


def log_cleanup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Purge a working copy of the log, and report the outcome per database and log type."""
    store = TableStore.temporary(spark)
    retention.store_log(store, _read_run_log(spark, data_dir), WORKING_COPY_PERIOD)
    return retention.purge_log(store, _read_retention_policies(spark, data_dir), as_of)


def log_cleanup_resume(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    stop_after: str = "control",
) -> DataFrame:
    """Simulate a purge interrupted after one database, resume it, and return the retained rows."""
    store = TableStore.temporary(spark)
    policies = _read_retention_policies(spark, data_dir)
    retention.store_log(store, _read_run_log(spark, data_dir), WORKING_COPY_PERIOD)
    retention.purge_database(store, stop_after, policies, as_of)

    reopened_store = TableStore(spark, store.root)
    retention.purge_log(reopened_store, policies, as_of)
    return reopened_store.read(retention.LOG)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's start, end, elapsed time, status and affected row count."""
    return runs.run_summaries(_read_run_log(spark, data_dir))


def package_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return execution, failure and affected row counts and duration statistics per package."""
    return runs.package_statistics(_read_run_log(spark, data_dir))


def project_run_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each project's latest run status, last success and overdue flag."""
    projects = read_table(spark, data_dir, "projects")
    return runs.project_statuses(projects, _read_run_log(spark, data_dir), as_of)


def approx_run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail run durations per project, for schedule planning."""
    return runs.run_time_quantiles(_read_run_log(spark, data_dir))


def concurrent_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that started while a project listed in their exclusion rules was running."""
    rule_table = read_table(spark, data_dir, "rule_constraints")
    config = read_table(spark, data_dir, "app_config")
    exclusions = rules.listed_projects(rule_table, config, rules.EXCLUSION)
    return audits.find_conflicting_runs(_read_run_log(spark, data_dir), exclusions)


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps whose affected row count is far above or below their baseline."""
    return audits.row_count_anomalies(_read_run_log(spark, data_dir))


def package_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted duration of each package execution since ``cutoff``."""
    return forecasts.evaluate_time_model(
        TableStore.temporary(spark), _read_run_log(spark, data_dir), cutoff
    )


def run_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each run since ``cutoff`` with its outcome and risk predicted from earlier runs."""
    return forecasts.evaluate_risk_model(
        TableStore.temporary(spark), _read_run_log(spark, data_dir), cutoff
    )


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def _read_retention_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_policies(read_table(spark, data_dir, "app_config"))
