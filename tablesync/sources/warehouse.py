"""Create and append to typed tables in the session's SQL catalog."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablesync.functions.values import quoted
from tablesync.sources.scratch import new_scratch_path


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at ``location`` or in the default warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
    if location:
        spark.sql(f"{statement} LOCATION :location", {"location": location})
    else:
        spark.sql(statement)


def temporary_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database backed by session-scoped scratch storage."""
    database = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, new_scratch_path(spark, prefix))
    return database


def create_table(spark: SparkSession, database: str, name: str, schema_ddl: str) -> str:
    """Create a Parquet table and its database if missing, and return the qualified table name."""
    create_database(spark, database)
    table = f"{quoted(database)}.{quoted(name)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet")
    return table


def append_by_position(table: str, df: DataFrame) -> None:
    """Append rows, matching columns by position and casting them to the table's types."""
    target_columns = df.sparkSession.table(table).columns
    if len(df.columns) != len(target_columns):
        raise ValueError(
            f"{table} takes {len(target_columns)} values per row, not {len(df.columns)}"
        )
    append_by_name(table, df.toDF(*target_columns))


def append_by_name(table: str, df: DataFrame) -> None:
    """Append rows, matching columns by name and filling missing columns with null.

    Values are cast to the table's types. If any cast fails, the job fails and nothing is appended.
    """
    schema = df.sparkSession.table(table).schema
    source_columns = {column.lower(): column for column in df.columns}
    unknown_columns = source_columns.keys() - {name.lower() for name in schema.names}
    if unknown_columns:
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown_columns))}")
    df.select(
        *[_cast_or_fail(field, source_columns) for field in schema]
    ).write.insertInto(table)


def _cast_or_fail(field: StructField, source_columns: Mapping[str, str]) -> Column:
    if field.name.lower() not in source_columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(quoted(source_columns[field.name.lower()]))
    cast_value = value.try_cast(field.dataType)
    error_prefix = (
        f"Column {field.name} of type {field.dataType.simpleString()} cannot hold "
    )
    cast_error = F.raise_error(F.concat(F.lit(error_prefix), value.cast("string")))
    return (
        F.when(value.isNotNull() & cast_value.isNull(), cast_error)
        .otherwise(cast_value)
        .alias(field.name)
    )
