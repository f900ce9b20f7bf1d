"""Detect schema drift between consecutive scans of a database."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.packing import PackingSpec
from tablesync.functions.values import normalize_name, stack_rows
from tablesync.operators.joins import fan_out
from tablesync.operators.merge import DELETE, INSERT, UPDATE, MergeSpec, action_counts
from tablesync.operators.shares import SHARE
from tablesync.operators.snapshots import NUMBER, Snapshots, compute_snapshot_changes
from tablesync.plans.catalog.raw import (
    COLUMN,
    DATABASE,
    SCAN,
    SCANNED_TABLE,
    SERVER,
    TABLE,
    TABLE_PARTITIONING,
    RawCatalog,
    has_null_name,
)
from tablesync.sources.scratch import materialize

DEFINITION = ["is_nullable", "data_type", "character_maximum_length"]

# Column definition changes that can break a load: the attribute and a SQL predicate on its old and
# new values. A length of -1 means unlimited.
_BREAKING_UPDATES = {
    "type_changed": ("data_type", "{old} != {new}"),
    "shortened": (
        "character_maximum_length",
        "{new} != -1 AND ({old} = -1 OR {new} < {old})",
    ),
    "made_required": ("is_nullable", "startswith({old}, 'YES') AND {new} = 'NO'"),
}


def column_changes(
    catalog: RawCatalog,
    compare_cols: Sequence[str],
    keys: Sequence[str] = tuple(COLUMN),
    snapshots: Snapshots | None = None,
) -> DataFrame:
    """Return the change feed of the raw columns across all scans, with the key struct flattened.

    Feeds built from the same ``snapshots`` reuse a single shuffle of the raw columns.
    """
    spec = MergeSpec(
        keys, compare_cols, shares=catalog.shares if set(TABLE) <= set(keys) else None
    )
    snapshots = snapshots or _raw_snapshots(catalog, [*keys, *compare_cols])
    return compute_snapshot_changes(snapshots, spec).select("key.*", "*")


def weekly_drift(catalog: RawCatalog) -> DataFrame:
    """Count compared scans, column changes by kind and affected tables per server and week."""
    week = F.trunc(F.to_date("scanned_at"), "week").alias("week_start")
    scans = catalog.scans.select(*SCAN).distinct()
    first_scans = scans.groupBy(*DATABASE).agg(F.min("scanned_at").alias("scanned_at"))
    scans_by_week = scans.join(first_scans, SCAN, "left_anti").groupBy(*SERVER, week)
    change_counts = (
        column_changes(catalog, DEFINITION)
        .where(F.col(NUMBER) > 1)
        .groupBy(*TABLE, week)
        .agg(*action_counts())
        .groupBy(*SERVER, "week_start")
        .agg(
            F.sum("inserted").alias("added"),
            F.sum("deleted").alias("dropped"),
            F.sum("updated").alias("redefined"),
            F.count("*").alias("tables_touched"),
        )
    )
    scan_counts = scans_by_week.agg(F.count("*").alias("scans"))
    return scan_counts.join(change_counts, [*SERVER, "week_start"], "left").fillna(0)


def breaking_changes(catalog: RawCatalog) -> DataFrame:
    """Return one row per column, scan and ``kind`` of change that can break a load."""
    snapshots = _raw_snapshots(catalog, [*COLUMN, *DEFINITION])

    def get_updates_and_deletes(
        keys: Sequence[str], compare_cols: Sequence[str]
    ) -> DataFrame:
        changes = column_changes(catalog, compare_cols, keys, snapshots)
        return changes.where(F.col("action") != INSERT).withColumnRenamed(
            "key_hash", SHARE
        )

    changed_columns = get_updates_and_deletes(COLUMN, DEFINITION)
    dropped_tables = get_updates_and_deletes(TABLE, [])
    drop_kind = f"if(action = '{DELETE}', if(with_table, 'table_dropped', 'column_dropped'), NULL)"
    checks = [{"kind": drop_kind, "old_value": "NULL", "new_value": "NULL"}]
    for kind, (attribute, predicate) in _BREAKING_UPDATES.items():
        old = f"before.{attribute}"
        new = f"after.{attribute}"
        checks.append(
            {
                "kind": f"if({predicate.format(old=old, new=new)}, '{kind}', NULL)",
                "old_value": f"string({old})",
                "new_value": f"string({new})",
            }
        )
    return (
        catalog.shares.flag(
            changed_columns, dropped_tables, SCANNED_TABLE, "with_table"
        )
        .select(*COLUMN, "scanned_at", stack_rows(*checks))
        .where("kind IS NOT NULL")
    )


def rename_candidates(catalog: RawCatalog) -> DataFrame:
    """Pair columns dropped and added in the same scan that match on position, type and length."""
    signature_cols = ["ordinal_position", "data_type", "character_maximum_length"]
    changes = column_changes(catalog, signature_cols).withColumn(
        "shape", F.coalesce("before", "after")
    )
    has_signature = "shape.ordinal_position IS NOT NULL AND shape.data_type IS NOT NULL"
    adds_and_drops = changes.where(F.col("action") != UPDATE).where(
        f"{NUMBER} > 1 AND {has_signature}"
    )
    adds_and_drops = materialize(
        adds_and_drops.select(*SCANNED_TABLE, "shape", "column_name", "action")
    )

    def select_by_action(action: str, name_col: str) -> DataFrame:
        return adds_and_drops.where(F.col("action") == action).withColumnRenamed(
            "column_name", name_col
        )

    # Struct equality is null-safe per field, so columns with a null length still match.
    pairs = fan_out(
        select_by_action(DELETE, "old_name"),
        select_by_action(INSERT, "new_name"),
        [*SCANNED_TABLE, "shape"],
    )
    same_normalized_name = (
        normalize_name("old_name") == normalize_name("new_name")
    ).alias("respelt")
    return pairs.select(
        *TABLE,
        "scanned_at",
        "old_name",
        "new_name",
        "shape.ordinal_position",
        same_normalized_name,
    )


def dropped_or_retyped_columns(catalog: RawCatalog) -> DataFrame:
    """Return the columns that were dropped or changed type, with the latest such change.

    Names are lowercased to match how code resolves them, so a case-only rename is not a drop. Each
    type is compared with the last known one, even across scans missing the type or the column.
    """
    changes = column_changes(catalog, ["data_type"])
    lowercased = changes.withColumns({name: F.lower(name) for name in COLUMN})
    preceding_window = (
        Window.partitionBy(SHARE, *COLUMN)
        .orderBy("scanned_at", F.desc("action"), "key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observed_type = F.coalesce("after.data_type", "before.data_type").alias("data_type")
    last_observed = F.last(
        F.when(observed_type.isNotNull(), F.struct(observed_type, "scanned_at")),
        ignorenulls=True,
    )
    last_known_type = "if(known.scanned_at < scanned_at, known.data_type, NULL)"
    change_fields = "scanned_at AS changed_at, old_type, after.data_type AS new_type"
    is_dropped = f"count_if(action = '{INSERT}') = count_if(action = '{DELETE}')"
    is_type_change = "old_type != after.data_type"
    last_change = f"""if({is_dropped},
        max(struct('dropped' AS change, {change_fields})) FILTER (WHERE action = '{DELETE}'),
        max(struct('retyped' AS change, {change_fields})) FILTER (WHERE {is_type_change}))"""
    return (
        TABLE_PARTITIONING.sized_for(catalog.columns)
        .gather(lowercased)
        .withColumn("known", last_observed.over(preceding_window))
        .withColumn("old_type", F.coalesce("before.data_type", F.expr(last_known_type)))
        .groupBy(SHARE, *COLUMN)
        .agg(F.expr(last_change).alias("last_change"))
        .where("last_change IS NOT NULL")
        .select(*COLUMN, "last_change.*")
    )


def _raw_snapshots(catalog: RawCatalog, columns: Sequence[str]) -> Snapshots:
    """Build snapshots of raw column fields, packed for the shuffle and unpacked once deduplicated."""
    valid_rows = catalog.columns.where(~has_null_name(catalog.columns))
    numeric_cols = [
        name
        for name in ("ordinal_position", "character_maximum_length")
        if name in columns
    ]
    string_cols = [name for name in ("is_nullable", "data_type") if name in columns]
    packing = PackingSpec(
        numeric_cols,
        [*string_cols, "column_name"],
        leading=numeric_cols.count("ordinal_position"),
    )
    if not set(columns) & set(packing.columns):
        return catalog.placed(valid_rows)
    passthrough_cols = [
        name for name in columns if name not in [*DATABASE, *packing.columns]
    ]
    packed_snapshots = catalog.placed(valid_rows.withColumn("packed", packing.packed()))
    deduplicated = packed_snapshots.folded([*DATABASE, *passthrough_cols, "packed"])
    unpacked_cols = packing.unpacked(F.col("packed"), valid_rows.schema)
    return replace(deduplicated, rows=deduplicated.rows.withColumns(unpacked_cols))
