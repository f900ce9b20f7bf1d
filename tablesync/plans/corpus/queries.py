"""Jobs and reports for notebooks and SQL files. Each runs against a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.plans.corpus import cells, files, ingest, parameters
from tablesync.plans.corpus.cells import CELL
from tablesync.plans.corpus.files import FILE
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table


def file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all repository scans and summarize each file in the resulting registry."""
    store = TableStore.temporary(spark)
    ingest.ingest_files(store, _read_listings(spark, data_dir))
    file_type = F.when(files.is_notebook(), "notebook").otherwise("sql").alias("kind")
    return ingest.registered_files(store).select(
        *FILE,
        "full_name",
        file_type,
        "changed_at",
        "malformed",
        "cell_count",
        "code_cell_count"
    )


def file_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging record for each notebook and SQL file in every scan."""
    return files.file_records(_read_listings(spark, data_dir))


def file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scans into the file registry and return the inserts, updates and deletes."""
    return ingest.ingest_files(
        TableStore.temporary(spark), _read_listings(spark, data_dir), parse=False
    )


def notebook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, name, main settings and source of each cell in the current notebooks."""
    return _stored_cells(spark, data_dir, ingest.NOTEBOOK_CELLS, files.is_notebook())


def sql_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current SQL file as a single cell with its header settings and body."""
    return _stored_cells(spark, data_dir, ingest.SQL_FILE_CELLS, ~files.is_notebook())


def cell_metadata_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report code cells with missing or invalid settings, or duplicate names."""
    return cells.setting_problems(_read_code_cells(spark, data_dir))


def extract_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each placeholder in the current code with its form and default, masking secrets."""
    return parameters.extract_parameters(_read_code_cells(spark, data_dir))


def parameter_default_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parameters with conflicting defaults within a repository."""
    return parameters.find_default_conflicts(extract_parameters(spark, data_dir))


def secret_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that have ever contained a password or token as a placeholder default."""
    return parameters.find_secret_defaults(_read_listings(spark, data_dir))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_files")


def _read_code_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.current_code_cells(_read_listings(spark, data_dir))


def _stored_cells(
    spark: SparkSession, data_dir: str, table: str, file_filter: Column
) -> DataFrame:
    parsed = cells.parse_cells(
        files.current_files(_read_listings(spark, data_dir)).where(file_filter)
    )
    output_cols = [
        "cell_type",
        "cell_name",
        "pattern",
        "connection",
        "source",
        "malformed",
    ]
    return TableStore.temporary(spark).save(table, parsed).select(*CELL, *output_cols)
