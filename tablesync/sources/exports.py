"""Lossless export and import of tables as CSV or JSON Lines.

In CSV, an unquoted empty field is null and a quoted one is an empty string. Quotes are escaped by
doubling, so backslashes are literal. Whitespace and line breaks within values are preserved.
"""

import functools
import logging
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablesync.sources.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

_CORRUPT_RECORD_COLUMN = "_unfit_record"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"csv": _CSV_OPTIONS, "json": {}}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class ParsedExports(NamedTuple):
    """Parsed export rows, plus the ``file`` and raw ``record`` of each malformed record."""

    rows: DataFrame
    unfit: DataFrame


def write_export(
    df: DataFrame, path: str, file_format: str, compression: str = "none"
) -> None:
    """Write ``df`` to a new directory as ``csv`` or ``json``, optionally compressed (e.g. gzip).

    ``read_exports`` infers the compression codec from the file extension.
    """
    options = {**_FORMAT_OPTIONS[file_format], "timestampNTZFormat": _TIMESTAMP_FORMAT}
    df.write.format(file_format).options(**options, compression=compression).save(path)


def read_exports(
    spark: SparkSession, formats_by_path: Mapping[str, str], schema: str
) -> ParsedExports:
    """Read each path in its given format and union the results by column name.

    Column order may differ between paths. The parsed rows are materialized because column pruning
    in later queries would otherwise change which records count as malformed.
    """
    expected_schema = StructType.fromDDL(schema)
    export_dfs = [
        _read_export(spark, path, file_format, expected_schema).select(
            *expected_schema.names,
            _CORRUPT_RECORD_COLUMN,
            F.col("_metadata.file_path").alias("_file"),
        )
        for path, file_format in formats_by_path.items()
    ]
    parsed_df, metrics = materialize_with_metrics(
        functools.reduce(DataFrame.union, export_dfs),
        unfit=F.count(_CORRUPT_RECORD_COLUMN),
    )
    if metrics["unfit"]:
        logger.warning("%d exported records do not fit the schema", metrics["unfit"])
    return ParsedExports(
        parsed_df.where(F.isnull(_CORRUPT_RECORD_COLUMN)).select(
            *expected_schema.names
        ),
        parsed_df.where(F.isnotnull(_CORRUPT_RECORD_COLUMN)).selectExpr(
            "_file AS file", f"{_CORRUPT_RECORD_COLUMN} AS record"
        ),
    )


def _read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    options = dict(_FORMAT_OPTIONS[file_format])
    fields = schema.fields
    if file_format == "csv":
        # The reader substitutes nullValue for unquoted empty fields, so it must not occur in the data.
        options |= {
            "multiLine": True,
            "enforceSchema": False,
            "nullValue": uuid.uuid4().hex,
        }
        fields = _order_fields_by_header(
            spark.read.options(**options).csv(path).columns, schema, path
        )
    reader = spark.read.schema(
        StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    )
    return reader.load(
        path, file_format, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **options
    )


def _order_fields_by_header(
    header: list[str], schema: StructType, path: str
) -> list[StructField]:
    """Reorder the schema fields to match the header, since Spark binds CSV fields by position."""
    fields_by_name = {field.name.lower(): field for field in schema}
    missing_columns = fields_by_name.keys() - {name.lower() for name in header}
    if missing_columns:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing_columns))}")
    return [
        fields_by_name.get(name.lower(), StructField(name, StringType()))
        for name in header
    ]
