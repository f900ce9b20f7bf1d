"""Helpers for building test tables and comparing results with each other or with reference SQL."""

import dataclasses
import functools
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.plans.catalog.raw import RawCatalog
from tablesync.sources.tables import SCHEMAS


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows; ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def raw_catalog(spark: SparkSession, **rows: Iterable[Sequence]) -> RawCatalog:
    """Build a RawCatalog from the given rows; omitted tables are empty."""
    names = [field.name for field in dataclasses.fields(RawCatalog)]
    return RawCatalog(
        *[table(spark, f"catalog_{name}", rows.get(name, [])) for name in names]
    )


def row_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset for order-insensitive comparison that counts duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(_normalize_value(row) for row in rows)


def plan_of(rows: DataFrame) -> str:
    """Return the initial physical plan, before adaptive query execution."""
    return rows._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert result.column_names == expected.column_names
    actual_rows = row_multiset(result)
    expected_rows = row_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, lacks: {list(expected_rows - actual_rows)[:3]}"


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return value


@functools.cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection
