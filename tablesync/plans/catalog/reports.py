"""Reports on the size and structure of the catalog."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import ordered_string_agg, timestamp
from tablesync.operators.joins import look_up
from tablesync.operators.keys import latest_times
from tablesync.operators.shares import SHARE
from tablesync.operators.similarity import find_similar_sets
from tablesync.plans.catalog import inventory
from tablesync.plans.catalog.drift import DEFINITION
from tablesync.plans.catalog.inventory import BASE_TABLE, VIEW
from tablesync.plans.catalog.raw import (
    COLUMN,
    DATABASE,
    SERVER,
    TABLE,
    RawCatalog,
    has_null_name,
    latest_server_scans,
)
from tablesync.sources.scratch import materialize

# 2^14 entries per sketch: exact below that cardinality, and within about 1% above it.
_SKETCH_SIZE_LOG2 = 14


def environment_differences(catalog: RawCatalog) -> DataFrame:
    """Return columns that currently differ across same-named databases (e.g. dev, test, prod).

    A column is reported if it is missing from any of the ``servers`` or has multiple
    ``definitions``.
    """
    column_key = COLUMN[len(SERVER) :]
    multi_server_databases = (
        catalog.scans.groupBy("database_name")
        .agg(F.count_distinct("server_name").alias("servers"))
        .where("servers > 1")
    )
    environments = look_up(
        catalog.scans.select(*DATABASE).distinct(),
        multi_server_databases,
        ["database_name"],
    )
    latest = catalog.latest()
    definitions = (
        latest.gathered(latest.columns).select(SHARE, *COLUMN, *DEFINITION).distinct()
    )
    environment_columns = materialize(
        latest.shares.look_up(definitions, environments).drop(SHARE)
    )
    mismatches = (
        environment_columns.groupBy(*column_key, "servers", *DEFINITION)
        .count()
        .groupBy(*column_key, "servers")
        .agg(F.sum("count").alias("present"), F.count("*").alias("definitions"))
        .where("present < servers OR definitions > 1")
    )
    # Collect the server lists last so they are built only for the reported columns.
    return (
        environment_columns.select(*COLUMN)
        .transform(look_up, mismatches, column_key)
        .groupBy(*column_key, "servers", "definitions")
        .agg(F.sort_array(F.collect_list("server_name")).alias("present_on"))
        .select(*column_key, "servers", "present_on", "definitions")
    )


def scan_coverage(
    scans: DataFrame, as_of: datetime, overdue_after: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return each listed database's last scan time before ``as_of`` and its scan status.

    The status is ``never_scanned``, ``overdue`` or ``recent``.
    """
    prior_scans = scans.where(F.col("scanned_at") < timestamp(as_of))
    status = (
        F.when(F.isnull("scanned_at"), "never_scanned")
        .when(F.col("scanned_at") < timestamp(as_of - overdue_after), "overdue")
        .otherwise("recent")
    )
    return (
        inventory.databases(latest_server_scans(prior_scans))
        .select(*DATABASE)
        .join(latest_times(prior_scans, DATABASE, "scanned_at"), DATABASE, "left")
        .select(
            *DATABASE,
            F.col("scanned_at").alias("last_scanned_at"),
            status.alias("status"),
        )
    )


def rollup(catalog: RawCatalog) -> DataFrame:
    """Roll up the latest table and column counts by schema, database and server, and overall."""
    latest = catalog.latest()
    rollup_columns = [*DATABASE, "table_schema"]
    column_counts = latest.valid(latest.columns).groupBy(*TABLE)
    column_counts = column_counts.agg(F.count_distinct("column_name").alias("width"))
    # The placeholder affects no measure, but ensures a grand total row even for an empty catalog.
    placeholder_row = latest.scans.sparkSession.range(1, numPartitions=1)
    level = "array('schema', 'database', 'server', 'all')[bit_count(grouping_id())] AS level"
    is_base_table = f"table_type = '{BASE_TABLE}'"
    measures = {
        "base_tables": f"count_if({is_base_table})",
        "views": f"count_if(table_type = '{VIEW}')",
        "without_primary_key": f"count_if({is_base_table} AND has_primary_key = 'N')",
        "with_identity": f"count_if({is_base_table} AND has_identity = 'Y')",
        "total_columns": "coalesce(sum(width), 0)",
        "widest": "coalesce(max(width), 0)",
    }
    return (
        inventory.tables(latest)
        .join(column_counts, TABLE, "left")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(
            F.expr(level),
            *[F.expr(measure).alias(name) for name, measure in measures.items()],
        )
        .where("level = 'all' OR server_name IS NOT NULL")
        .select("level", *rollup_columns, *measures)
    )


def table_definitions(catalog: RawCatalog) -> DataFrame:
    """Return ordered lists of all, primary key and non-key columns for each current table."""
    column_name = F.col("column_name")
    is_key = F.col("primary_key") == "Y"
    order_by = [F.isnull("ordinal_position"), "ordinal_position", "column_name"]
    return (
        inventory.columns(catalog.latest(), with_share=True)
        .groupBy(SHARE, *TABLE)
        .agg(
            F.count("*").alias("column_count"),
            ordered_string_agg(column_name, order_by).alias("column_list"),
            ordered_string_agg(F.when(is_key, column_name), order_by).alias("key_list"),
            ordered_string_agg(F.when(~is_key, column_name), order_by).alias(
                "attribute_list"
            ),
        )
        .drop(SHARE)
    )


def similar_tables(
    catalog: RawCatalog, threshold: float = 0.8, min_columns: int = 6
) -> DataFrame:
    """Find pairs of current tables in the same database with similar sets of column names."""
    column_sets = (
        catalog.latest()
        .valid(catalog.columns)
        .groupBy(*TABLE)
        .agg(F.collect_set(F.lower("column_name")).alias("items"))
        .where(F.size("items") >= min_columns)
        .select(
            *DATABASE, F.struct("table_schema", "table_name").alias("owner"), "items"
        )
    )
    return find_similar_sets(column_sets, DATABASE, threshold).selectExpr(
        *DATABASE,
        "owner_a.table_schema AS schema_a",
        "owner_a.table_name AS table_a",
        "owner_b.table_schema AS schema_b",
        "owner_b.table_name AS table_b",
        "similarity",
    )


def estimated_sizes(columns: DataFrame) -> DataFrame:
    """Estimate the distinct tables, columns and column names ever seen, per server and overall.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect the
    estimates. The grand total row (null server) unions the per-server sketches to avoid a second
    pass over the data.
    """
    metrics = {
        "table_keys": TABLE,
        "column_keys": COLUMN,
        "column_names": ["column_name"],
    }
    sketches = [
        F.theta_sketch_agg(F.xxhash64(*key), _SKETCH_SIZE_LOG2).alias(name)
        for name, key in metrics.items()
    ]
    per_server = columns.where(~has_null_name(columns)).groupBy(*SERVER).agg(*sketches)
    overall = per_server.agg(
        *[F.theta_union_agg(n, _SKETCH_SIZE_LOG2).alias(n) for n in metrics]
    )
    return per_server.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: F.theta_sketch_estimate(name) for name in metrics}
    )
