"""Schemas and readers for the raw input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SCANNED_TABLE_SCHEMA = """
    server_name string, database_name string, scanned_at timestamp_ntz,
    table_schema string, table_name string"""

SCHEMAS = {
    "catalog_scans": """
        scan_id bigint, server_name string, database_name string,
        scanned_at timestamp_ntz, received_at timestamp_ntz,
        server_databases array<struct<database_id: int, name: string, create_date: timestamp_ntz>>,
        tracked_database_ids array<int>""",
    "catalog_tables": f"{_SCANNED_TABLE_SCHEMA}, table_type string, object_id bigint",
    "catalog_columns": f"""{_SCANNED_TABLE_SCHEMA},
        column_name string, ordinal_position int, is_nullable string, data_type string,
        character_maximum_length int, object_id bigint, is_identity boolean""",
    "catalog_constraints": f"{_SCANNED_TABLE_SCHEMA}, constraint_name string, constraint_type string",
    "catalog_key_columns": f"{_SCANNED_TABLE_SCHEMA}, constraint_name string, column_name string",
    "repo_files": """
        repo_name string, scanned_at timestamp_ntz, path string, last_write_time timestamp_ntz,
        length bigint, encoding string, contents string""",
    "projects": """
        project_id bigint, site_id bigint, project_name string, notebook_path string,
        created_at timestamp_ntz""",
    "project_cells": """
        site_id bigint, project_name string, defined_at timestamp_ntz, full_name string,
        cell_name string, sequence_number int, parallel_executions int""",
    "shared_objects": """
        save_id bigint, site_id bigint, project_name string, object_type string,
        object_name string, definition string, saved_at timestamp_ntz""",
    "rule_constraints": """
        id string, wait_time_quantity int, wait_time_unit string, project_id bigint,
        rule_id bigint, referenced_projects string, rule_quantity int, rule_date_part string""",
    "app_config": """
        config_id bigint, section string, setting_name string, qualifier string,
        setting_value string""",
    "run_log": """
        log_id bigint, log_database string, project_id bigint, run_id bigint, log_type string,
        event string, package_name string, logged_at timestamp_ntz, received_at timestamp_ntz,
        row_count bigint, message string""",
    "inline_steps": """
        step_id bigint, site_id bigint, project_name string, connection string, source string,
        parameters array<struct<name: string, value: string>>""",
    "live_servers": """
        host_name string, friendly_name string, state string,
        databases array<struct<
            database_id: bigint, database_name: string, create_date: timestamp_ntz>>,
        tracked_database_ids array<bigint>,
        schemas array<struct<database_name: string, schema_id: bigint, schema_name: string>>""",
    "live_objects": """
        host_name string, database_name string, object_id bigint, schema_id bigint,
        object_name string, object_type string,
        object_columns array<struct<column_name: string, is_identity: boolean>>""",
    "live_tables": """
        host_name string, database_name string, table_schema string, table_name string,
        table_type string,
        table_columns array<struct<column_name: string, ordinal_position: int, is_nullable: string,
            data_type: string, character_maximum_length: int>>,
        constraints array<struct<constraint_name: string, constraint_type: string>>,
        constraint_columns array<struct<constraint_name: string, column_name: string>>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but fail if a declared column is missing or has the wrong type.

    A plain read would fill a missing column with nulls, which a merge would treat as updates.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{name} does not fit its schema: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of the table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
