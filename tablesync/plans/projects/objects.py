"""The shared object registry: packages, parameters and connections saved by projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions import placeholders
from tablesync.functions.json_values import is_json, parse_json_fields
from tablesync.operators.graph import connected_components
from tablesync.operators.joins import look_up
from tablesync.operators.keys import first_per_key, last_per_key, latest_times
from tablesync.operators.merge import insert_if_absent, replace_where
from tablesync.plans.catalog.raw import (
    DATABASE,
    SCAN_ORDER,
    SERVER,
    latest_server_scans,
)
from tablesync.sources.store import PartitionScope, TableStore

SITE = ["site_id"]
PROJECT = [*SITE, "project_name"]
OBJECT = [*SITE, "object_type", "object_name"]
USAGE_KEY = [*PROJECT, "object_type", "object_name"]
CONNECTION_KEY = [*SITE, "connection_name"]
SAVE_ORDER = ["saved_at", "save_id"]

PACKAGE = "package"
PARAMETER = "parameter"
CONNECTION = "connection"
CONNECTION_FIELDS = ("server_name", "database_name", "provider")
CONNECTIONS = "connections"


def site_partitions(store: TableStore, sites: DataFrame) -> PartitionScope:
    """Return the partitions of the stored project tables that contain the given sites."""
    return PartitionScope(store, store.bucket(*SITE), sites)


def filter_saves_by_type(saves: DataFrame, object_type: str) -> DataFrame:
    """Filter saves to the given object type."""
    return saves.where(F.col("object_type") == object_type)


def latest_definitions(saves: DataFrame) -> DataFrame:
    """Return each object with the ``definition`` from its latest save."""
    latest_saves = last_per_key(
        saves.select(*OBJECT, *SAVE_ORDER, "definition"), OBJECT, SAVE_ORDER
    )
    return latest_saves.drop(*SAVE_ORDER)


def connection_requests(saves: DataFrame) -> DataFrame:
    """Parse all connection registration requests. Malformed definitions yield null fields."""
    schema_ddl = ", ".join(f"{field} string" for field in CONNECTION_FIELDS)
    return (
        filter_saves_by_type(saves, CONNECTION)
        .withColumn(
            "document",
            F.when(is_json("definition"), parse_json_fields("definition", schema_ddl)),
        )
        .withColumnsRenamed(
            {"object_name": "connection_name", "project_name": "added_by"}
        )
        .select(*CONNECTION_KEY, "document.*", "added_by", *SAVE_ORDER)
    )


def registered_connections(saves: DataFrame) -> DataFrame:
    """Return the earliest request for each connection, without writing to the store."""
    return first_per_key(connection_requests(saves), CONNECTION_KEY, SAVE_ORDER).drop(
        *SAVE_ORDER
    )


def register_connections(store: TableStore, saves: DataFrame) -> None:
    """Insert new connections into the store. Existing connections are never updated."""
    requests = connection_requests(saves)
    partitions = site_partitions(store, requests)
    stored = partitions.read(CONNECTIONS, requests.drop(*SAVE_ORDER).schema)
    partitions.write(
        {CONNECTIONS: insert_if_absent(stored, requests, CONNECTION_KEY, SAVE_ORDER)}
    )


def with_lower_case_database(df: DataFrame) -> DataFrame:
    """Lowercase server and database names, since users may enter connections in any case."""
    return df.withColumns({name: F.lower(name) for name in DATABASE})


def check_connections(connections: DataFrame, scans: DataFrame) -> DataFrame:
    """Validate connections against the catalog, returning each one's status and last scan time."""
    scans = with_lower_case_database(scans)
    servers = latest_server_scans(
        scans.select(*SERVER, *SCAN_ORDER, "server_databases")
    )
    databases = servers.select(
        *SERVER, F.explode("server_databases.name").alias("database_name")
    )
    databases = (
        with_lower_case_database(databases)
        .groupBy(*DATABASE)
        .agg(F.lit(True).alias("listed"))
    )
    status = (
        F.when(F.isnull("server_name") | F.isnull("database_name"), "unreadable")
        .when(F.isnull("known"), "unknown_server")
        .when(F.isnull("listed"), "unknown_database")
        .when(F.isnull("scanned_at"), "never_scanned")
        .otherwise("ok")
    )
    return (
        with_lower_case_database(connections)
        .transform(
            look_up, servers.selectExpr(*SERVER, "true AS known"), SERVER, "left"
        )
        .transform(look_up, databases, DATABASE, "left")
        .transform(
            look_up, latest_times(scans, DATABASE, "scanned_at"), DATABASE, "left"
        )
        .select(*CONNECTION_KEY, status.alias("status"), "scanned_at")
        .withColumnRenamed("scanned_at", "last_scanned_at")
    )


def parameter_values(saves: DataFrame) -> DataFrame:
    """Return the ``name`` and latest ``value`` of each site's parameters, excluding nulls."""
    latest_parameters = latest_definitions(filter_saves_by_type(saves, PARAMETER))
    return latest_parameters.selectExpr(
        *SITE, "object_name AS name", "definition AS value"
    ).dropna()


def run_time_values(saves: DataFrame) -> DataFrame:
    """Return all values available at runtime: connection database names and parameters.

    A connection's database is exposed as ``<connection>_Database``. A parameter with the same
    name takes precedence.
    """
    databases = registered_connections(saves).selectExpr(
        *SITE, "connection_name || '_Database' AS name", "database_name AS value"
    )
    parameters = parameter_values(saves)
    return replace_where(
        databases.dropna(), parameters, parameters.select(*SITE, "name")
    )


def with_bindings(
    df: DataFrame, keys: Sequence[str], template_cols: Sequence[str], values: DataFrame
) -> DataFrame:
    """Add ``bindings``, a map of the site values referenced in ``template_cols``, or null if none.

    ``keys`` must uniquely identify a row of ``df`` and include the site. Each row is joined only
    to the values it references, rather than to every value for its site.
    """
    placeholder_names = F.flatten(
        F.array_compact(F.array(*map(placeholders.names_in, template_cols)))
    )
    bindings = (
        df.select(*keys, F.explode(F.array_distinct(placeholder_names)).alias("name"))
        .transform(look_up, values, [*SITE, "name"])
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias(
                "bindings"
            )
        )
    )
    return df.join(bindings, list(keys), "left")


def render_packages(saves: DataFrame) -> DataFrame:
    """Render each registered package with its site's parameters and list unresolved names."""
    keys = [*SITE, "package_name"]
    packages = latest_definitions(filter_saves_by_type(saves, PACKAGE))
    packages = packages.withColumnRenamed("object_name", "package_name")
    return with_bindings(
        packages, keys, ["definition"], parameter_values(saves)
    ).select(
        *keys,
        placeholders.render("definition", F.col("bindings")).alias("rendered"),
        placeholders.unresolved_names("definition", F.col("bindings")).alias(
            "unresolved"
        ),
    )


def group_projects_by_shared_packages(saves: DataFrame) -> DataFrame:
    """Group projects that are connected, directly or transitively, by shared packages.

    Each group is labeled with its minimum project name. Projects using a package are linked only
    to the minimum project using it, which yields the same connected components as linking all
    pairs.
    """
    usages = (
        filter_saves_by_type(saves, PACKAGE)
        .select(*OBJECT, F.struct(*PROJECT).alias("source"))
        .distinct()
    )
    edges = look_up(
        usages, usages.groupBy(*OBJECT).agg(F.min("source").alias("target")), OBJECT
    )
    components = connected_components(edges).selectExpr(
        "node.*", "component.project_name AS group_name"
    )
    project_groups = (
        saves.select(*PROJECT)
        .distinct()
        .join(components, PROJECT, "left")
        .withColumn("group_name", F.coalesce("group_name", "project_name"))
    )
    non_root_counts = components.groupBy(*SITE, "group_name").count()
    return look_up(
        project_groups, non_root_counts, [*SITE, "group_name"], "left"
    ).selectExpr(*PROJECT, "group_name", "coalesce(count, 0) + 1 AS group_size")
