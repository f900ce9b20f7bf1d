"""A column dimension in the SQL warehouse, for tools that discover tables via the metastore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.dimension import (
    END_OF_TIME,
    assign_surrogate_keys,
    max_surrogate_key,
)
from tablesync.operators.shares import Shares
from tablesync.plans.catalog.raw import SCANNED_COLUMN
from tablesync.sources.warehouse import append_by_name, create_table

DEFAULT_SCHEMA, TABLE_NAME = "STG", "DIM_COLUMN"

_NAME_WIDTH = 255
_NAME = f"varchar({_NAME_WIDTH})"
# The columns of the dimension and their declared types.
COLUMN_TYPES = {
    "column_sk": "decimal(38,0)",
    "table_catalog": _NAME,
    "table_schema": _NAME,
    "table_name": _NAME,
    "column_name": _NAME,
    "ordinal_position": "decimal(38,0)",
    "is_nullable": "varchar(4)",
    "data_type": _NAME,
    "character_maximum_length": "decimal(38,0)",
    "primary_key": "varchar(4)",
    "row_data_source": "varchar(16)",
    "row_is_current": "varchar(4)",
    "row_effective_date": "date",
    "row_expiration_date": "date",
    "row_insert_date": "date",
    "row_update_date": "date",
}


def create_dimension(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> str:
    """Create the dimension in ``schema`` if it does not exist, and return its qualified name."""
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())
    return create_table(spark, schema, TABLE_NAME, ddl)


def append_columns(
    table: str, columns: DataFrame, partitioning: Shares | None = None
) -> None:
    """Append a column inventory as current rows, continuing from the highest surrogate key.

    Pass the catalog's ``partitioning`` so a large inventory is sorted in packed form and with
    enough parallelism.
    """
    max_key = max_surrogate_key(columns.sparkSession.table(table), "column_sk")
    keyed = assign_surrogate_keys(
        columns, "column_sk", SCANNED_COLUMN, max_key, partitioning
    )
    renames = {
        "database_name": "table_catalog",
        "char_max_length": "character_maximum_length",
    }
    scan_date = F.to_date("scanned_at")
    audit_columns = {
        "row_is_current": F.lit("Y"),
        "row_effective_date": scan_date,
        "row_expiration_date": F.lit(END_OF_TIME),
        "row_insert_date": scan_date,
        "row_update_date": scan_date,
    }
    # Spark rejects strings that exceed the varchar length, so truncate names before writing.
    name_columns = [
        name for name, data_type in COLUMN_TYPES.items() if data_type == _NAME
    ]
    truncated_columns = {
        name: F.substring(name, 1, _NAME_WIDTH) for name in name_columns
    }
    rows = keyed.withColumnsRenamed(renames).withColumns(
        audit_columns | truncated_columns
    )
    append_by_name(table, rows.select(*COLUMN_TYPES))
