"""Read the same views from many live databases in parallel.

Spark's JDBC source plans every table of every database separately, which does not scale to a
large number of databases. Instead, connections are DataFrame rows distributed across executors,
which open each one through a DB-API module such as pyodbc and stream the results in batches.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.sources.scratch import materialize

# Takes one row of the connections table as a dictionary and returns a DB-API connection.
Connect = Callable[[dict], Any]

_ROWS_PER_FETCH = 10_000


class ReadResult(NamedTuple):
    """The view data and per-connection outcomes of a read.

    Attributes:
        outcomes: One row per connection, with an ``error`` column that is null on success.
        views: Each view's rows, with the connection columns first. May include partial results
            from failed connections.
    """

    outcomes: DataFrame
    views: dict[str, DataFrame]


def read_database_views(
    connections: DataFrame, connect: Connect, views: Mapping[str, str]
) -> ReadResult:
    """Read each view once per connection. ``views`` maps view names to DDL schemas.

    Connection and read errors are reported per database and do not stop the other reads.
    """
    spark = connections.sparkSession
    schemas = {view: StructType.fromDDL(ddl) for view, ddl in views.items()}
    queries = {
        view: f"SELECT {', '.join(schemas[view].names)} FROM {view}" for view in views
    }
    output_schema = StructType.fromDDL(
        "view string, fields array<string>, error string"
    )
    output_schema = StructType([*connections.schema, *output_schema])
    arrow_schema = to_arrow_schema(output_schema)

    def read_database(conn_info: dict) -> Iterator[list[dict]]:
        try:
            with closing(connect(conn_info)) as connection, closing(
                connection.cursor()
            ) as cursor:
                for view, query in queries.items():
                    cursor.execute(query)
                    while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                        string_rows = [
                            [None if v is None else str(v) for v in row] for row in rows
                        ]
                        yield [
                            {**conn_info, "view": view, "fields": fields}
                            for fields in string_rows
                        ]
        except Exception as error:
            # Each DB-API module defines its own error classes; Exception is their only common base.
            yield [{**conn_info, "error": f"{type(error).__name__}: {error}"}]
        else:
            yield [conn_info]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conn_info in batch.to_pylist():
                for rows in read_database(conn_info):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    repartitioned = connections.repartition(spark.sparkContext.defaultParallelism)
    raw_results = materialize(repartitioned.mapInArrow(read_partition, output_schema))

    def apply_view_schema(view: str) -> DataFrame:
        fields = [
            F.col("fields")[index].cast(field.dataType).alias(field.name.lower())
            for index, field in enumerate(schemas[view])
        ]
        return raw_results.where(F.col("view") == view).select(
            *connections.columns, *fields
        )

    outcomes = raw_results.where("view IS NULL").select(*connections.columns, "error")
    return ReadResult(outcomes, {view: apply_view_schema(view) for view in views})
