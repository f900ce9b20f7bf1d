"""Transform the databases, tables and columns found by each scan into the staging format.

Object IDs and constraint names are only meaningful within one scan of one database, so every
join here includes the full scan key.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.packing import PackingSpec
from tablesync.functions.values import stack_rows, to_yn_flag
from tablesync.operators.joins import look_up, prefilter_by_keys
from tablesync.operators.shares import SHARE
from tablesync.operators.snapshots import (
    BLOCK,
    MASK,
    PRESENCE_COLUMNS,
    Snapshots,
    number_snapshots,
)
from tablesync.plans.catalog.raw import (
    COLUMN,
    DATABASE,
    SCAN,
    SCAN_ORDER,
    SCANNED_COLUMN,
    SCANNED_TABLE,
    SERVER,
    TABLE,
    RawCatalog,
    has_null_name,
)

# The table types included in the catalog, and the data source labels for staged rows.
BASE_TABLE, VIEW = "BASE TABLE", "VIEW"
DATABASE_SOURCE = "Metadata Refresh"
OBJECT_SOURCE = "SQL"
# is_nullable is stored in three characters, enough for YES and NO.
NULLABLE_WIDTH = 3

DATABASE_ATTRIBUTES = ["database_create_date", "change_tracking_enabled"]
TABLE_ATTRIBUTES = ["table_type", "has_identity", "has_primary_key"]
COLUMN_ATTRIBUTES = [
    "ordinal_position",
    "is_nullable",
    "data_type",
    "char_max_length",
    "primary_key",
]

_IS_PRIMARY_KEY = "upper(constraint_type) = 'PRIMARY KEY'"
_SCANNED_OBJECT = [*SCAN, "object_id"]
_SCANNED_CONSTRAINT = [*SCANNED_TABLE, "constraint_name"]
_COLUMN_DEFINITION_PACKING = PackingSpec(
    ["ordinal_position", "char_max_length"],
    ["is_nullable", "data_type", "column_name"],
    leading=1,
)


def databases(scans: DataFrame) -> DataFrame:
    """Return one row per scan and named database on its server, keeping each name's first entry."""
    # Sorting each array makes duplicate names adjacent, so deduplication needs no shuffle.
    sorted_by_name = "sort_array(transform(server_databases, (entry, n) -> struct(entry.name, n, entry)))"
    first_per_name = (
        "filter(by_name, (this, n) -> NOT this.name <=> get(by_name, n - 1).name).entry"
    )
    entries = scans.withColumn("by_name", F.expr(sorted_by_name)).selectExpr(
        "*", f"inline({first_per_name})"
    )
    is_tracked = F.array_contains("tracked_database_ids", F.col("database_id"))
    return entries.select(
        "scan_id",
        "scanned_at",
        "server_name",
        F.col("name").alias("database_name"),
        F.to_date("create_date").alias("database_create_date"),
        to_yn_flag(is_tracked).alias("change_tracking_enabled"),
        F.lit(DATABASE_SOURCE).alias("row_data_source"),
    )


def identity_tables(catalog: RawCatalog) -> DataFrame:
    """Return the tables that have an identity column, with its name (the minimum, if several)."""
    table_ids = (
        catalog.valid(catalog.tables).select(*SCANNED_TABLE, "object_id").distinct()
    )
    return look_up(table_ids, _identity_columns(catalog), _SCANNED_OBJECT)


def primary_key_columns(catalog: RawCatalog) -> DataFrame:
    """Return one row per primary key column, with the number of columns in the key."""
    key_columns = _primary_key_members(catalog)
    key_widths = key_columns.groupBy(*_SCANNED_CONSTRAINT).agg(
        F.count("*").alias("key_width")
    )
    return look_up(key_columns, key_widths, _SCANNED_CONSTRAINT)


def tables(catalog: RawCatalog) -> DataFrame:
    """Return one row per scan and base table or view, with its identity and primary key flags."""
    distinct_tables = catalog.gathered(_flagged_tables(catalog)).distinct()
    return distinct_tables.select(*SCANNED_TABLE, *TABLE_ATTRIBUTES, _object_source())


def columns(catalog: RawCatalog, with_share: bool = False) -> DataFrame:
    """Return one row per scan and column, with its definition and primary key flag.

    ``with_share`` adds the ``SHARE`` column by which the rows are partitioned.
    """
    scanned_columns = column_snapshots(catalog, catalog.scan_times).unfolded()
    partition_cols = [SHARE] if with_share else []
    return scanned_columns.select(
        *partition_cols, *SCANNED_COLUMN, *COLUMN_ATTRIBUTES, _object_source()
    )


def database_snapshots(scans: DataFrame) -> Snapshots:
    """Return the scans as server-level snapshots, since each lists all databases on its server."""
    server_scans = scans.select(*SERVER, *SCAN_ORDER)
    return number_snapshots(server_scans, databases(scans), SERVER, SCAN_ORDER)


def table_snapshots(catalog: RawCatalog) -> Snapshots:
    """Return the rows of ``tables`` as database-level snapshots."""
    return catalog.snapshots(_flagged_tables(catalog)).folded(
        [*TABLE, *TABLE_ATTRIBUTES]
    )


def column_snapshots(
    catalog: RawCatalog, calendar: DataFrame | None = None
) -> Snapshots:
    """Return the rows of ``columns`` as snapshots, for all scans or only those in ``calendar``.

    Column definitions, primary keys and constraint columns share one shuffle and are deduplicated
    across scans before matching, so matching processes one row per column version, not per scan.
    """

    def bit_or_over(mask_expr: str, partition_col: str) -> Column:
        return F.bit_or(F.expr(mask_expr)).over(
            Window.partitionBy(SHARE, *TABLE, partition_col, BLOCK)
        )

    # After the union, definitions have a null constraint_name and primary keys a null column_name.
    definitions = _column_definitions(
        catalog.columns.where(~has_null_name(catalog.columns))
    )
    primary_keys = (
        catalog.constraints.where(_IS_PRIMARY_KEY).select(*_SCANNED_CONSTRAINT).dropna()
    )
    key_columns = catalog.key_columns.select(
        *_SCANNED_CONSTRAINT, "column_name"
    ).dropna()
    constraints = key_columns.unionByName(primary_keys, allowMissingColumns=True)
    combined = definitions.unionByName(constraints, allowMissingColumns=True)
    packed = combined.select(
        *_SCANNED_CONSTRAINT, _COLUMN_DEFINITION_PACKING.packed().alias("packed")
    )
    snapshots = catalog.placed(packed, calendar).folded(
        [*TABLE, "constraint_name", "packed"]
    )
    split_by_key_flag = stack_rows(
        {"primary_key": "'Y'", MASK: "present & keyed"},
        {"primary_key": "'N'", MASK: "present & ~keyed"},
    )
    flagged = (
        snapshots.rows.withColumnRenamed(MASK, "present")
        .withColumns(
            _COLUMN_DEFINITION_PACKING.unpacked(F.col("packed"), combined.schema)
        )
        .withColumn(
            "is_key",
            bit_or_over("if(column_name IS NULL, present, 0)", "constraint_name"),
        )
        .withColumn("keyed", bit_or_over("present & is_key", "column_name"))
        .where("constraint_name IS NULL")
        .select("*", split_by_key_flag)
        .where(F.col(MASK) != 0)
    )
    return replace(
        snapshots,
        rows=flagged.select(SHARE, *COLUMN, *COLUMN_ATTRIBUTES, *PRESENCE_COLUMNS),
    )


def _object_source() -> Column:
    return F.lit(OBJECT_SOURCE).alias("row_data_source")


def _column_definitions(raw_columns: DataFrame) -> DataFrame:
    return raw_columns.selectExpr(
        *SCANNED_COLUMN,
        "ordinal_position",
        f"left(is_nullable, {NULLABLE_WIDTH}) AS is_nullable",
        "data_type",
        "character_maximum_length AS char_max_length",
    )


def _flagged_tables(catalog: RawCatalog) -> DataFrame:
    """Return raw base tables and views with their flags; duplicate and invalid rows may remain."""
    tables_df = catalog.tables.where(F.col("table_type").isin(BASE_TABLE, VIEW))
    identities = catalog.columns.where(
        F.col("is_identity") & ~has_null_name(catalog.columns)
    )
    primary_keys = catalog.constraints.where(_IS_PRIMARY_KEY)
    tables_df, identities, primary_keys = (
        prefilter_by_keys(df, catalog.scans, SCAN)
        for df in (tables_df, identities, primary_keys)
    )
    by_table = catalog.shares
    by_object = replace(catalog.shares, group=["object_id"])
    object_join_keys = [*DATABASE, "object_id", "scanned_at"]
    tables_df = by_table.regathered(
        by_object.flag(tables_df, identities, object_join_keys, "has_identity")
    )
    tables_df = by_table.flag(
        tables_df, primary_keys, [*TABLE, "scanned_at"], "has_primary_key"
    )
    return tables_df.withColumns(
        {name: to_yn_flag(F.col(name)) for name in TABLE_ATTRIBUTES[1:]}
    )


def _identity_columns(catalog: RawCatalog) -> DataFrame:
    identities = catalog.valid(catalog.columns.where("is_identity"))
    return identities.groupBy(*_SCANNED_OBJECT).agg(
        F.min("column_name").alias("identity_column")
    )


def _primary_keys(catalog: RawCatalog) -> DataFrame:
    return catalog.valid(catalog.constraints.where(_IS_PRIMARY_KEY))


def _primary_key_members(catalog: RawCatalog) -> DataFrame:
    primary_keys = _primary_keys(catalog).drop("constraint_type").distinct()
    key_columns = catalog.valid(catalog.key_columns).distinct()
    return look_up(key_columns, primary_keys, _SCANNED_CONSTRAINT, "left_semi")
