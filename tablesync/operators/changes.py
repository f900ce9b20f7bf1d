"""Change feeds: the ordered inserts, updates and deletes of a table.

Each change has an ``action``, the row's ``key``, and its compared values ``before`` (null for an
insert) and ``after`` (null for a delete). The last three are structs, which Spark copies as single
blocks in a shuffle, sort or window. Sorts by key lead with ``key_hash``, so most comparisons avoid
reading the key's strings. In a merge with ``shares``, ``key_hash`` is the key's bucket ID, which
lets all steps of the feed reuse the same partitioning.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.values import (
    to_comparable,
    differs,
    quoted,
    raise_validation_error,
    struct_of,
)
from tablesync.operators.keys import (
    CONFLICTING_ROWS_ERROR,
    deduplicate_strict,
    non_key_columns,
)
from tablesync.operators.merge import DELETE, INSERT, UPDATE, MergeSpec
from tablesync.operators.shares import SHARE, Shares
from tablesync.sources.scratch import SMALL_FILE_OPTIONS, materialize

PACKED_KEY_COLUMNS = ["key_hash", "key"]


def packed_key(keys: Sequence[str], shares: Shares | None = None) -> list[Column]:
    """Build the ``key_hash`` column and ``key`` struct from individual key columns."""
    key = struct_of(keys)
    return [
        (shares.of_row() if shares else F.xxhash64(key)).alias("key_hash"),
        key.alias("key"),
    ]


def union_with_stored(
    changes: DataFrame, target: DataFrame, spec: MergeSpec, *columns: Column | str
) -> DataFrame:
    """Union the changes with selected target columns, partitioned by ``spec.shares`` if set."""
    if not spec.shares:
        packed = target.select(*packed_key(spec.keys), *columns)
        return changes.unionByName(packed, allowMissingColumns=True)
    shares = spec.shares
    key = struct_of(spec.keys).alias("key")
    combined = shares.for_union(
        changes.withColumnRenamed("key_hash", SHARE)
    ).unionByName(
        shares.for_union(target).select(SHARE, key, *columns), allowMissingColumns=True
    )
    return shares.gather(combined).withColumnRenamed(SHARE, "key_hash")


def comparable_before_after(changes: DataFrame) -> list[Column]:
    """Return ``before`` and ``after`` in a comparable form, regardless of their data types."""
    data_type = changes.schema["after"].dataType
    return [to_comparable(F.col(column), data_type) for column in ("before", "after")]


def compute_upsert_changes(
    target: DataFrame, source: DataFrame, spec: MergeSpec, order_col: str
) -> DataFrame:
    """Return the inserts and null-safe updates from upserting ``source`` in ``order_col`` order."""

    def pack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
        key = packed_key(spec.keys, spec.shares)
        return df.select(*key, struct_of(spec.compare).alias("after"), *extra_columns)

    dedup_keys = [*spec.keys, order_col]
    deduplicated = deduplicate_strict(
        source.select(*map(quoted, [*dedup_keys, *spec.compare])), dedup_keys
    )
    combined = pack_rows(deduplicated, order_col).unionByName(
        pack_rows(target), allowMissingColumns=True
    )
    before, after = comparable_before_after(combined)
    key_window = Window.partitionBy(*PACKED_KEY_COLUMNS).orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        combined.withColumn("before", F.lag("after").over(key_window))
        .where(F.isnotnull(order_col) & ~before.eqNullSafe(after))
        .withColumn("action", F.when(F.isnull("before"), INSERT).otherwise(UPDATE))
    )


def drop_updates(changes: DataFrame, order_col: str) -> DataFrame:
    """Drop all updates, so that a row keeps the values that it was inserted with."""
    key_window = Window.partitionBy(*PACKED_KEY_COLUMNS).orderBy(order_col)
    inserted_values = F.last(
        F.when(F.col("action") == INSERT, F.col("after")), ignorenulls=True
    )
    current_values = F.coalesce(
        inserted_values.over(key_window), F.first("before").over(key_window)
    )
    deleted_values = F.when(F.col("action") == DELETE, current_values)
    return changes.withColumn("before", deleted_values).where(F.col("action") != UPDATE)


def drop_null_only_updates(
    changes: DataFrame, compare_columns: Sequence[str], order_col: str
) -> DataFrame:
    """Drop updates that only change values to or from null.

    A skipped update leaves the old values in place, and the next change is compared against them.
    Each key's changes (at most one per ``order_col`` value) must therefore be processed in sequence.
    """
    sorted_changes = F.col("_changes")
    applied_changes = F.col("_applied")
    initial_values = sorted_changes[0]["before"]

    def track_skipped_updates(acc: Column, change: Column) -> Column:
        is_changed = differs(
            acc["held"], change["after"], compare_columns, null_safe=False
        )
        skipped_state = acc.withField(
            "missed", F.array_append(acc["missed"], change[order_col])
        )
        applied_state = acc.withField("held", change["after"])
        return F.when(
            is_changed | (change["action"] != UPDATE), applied_state
        ).otherwise(skipped_state)

    def recompute_before(change: Column, index: Column) -> Column:
        previous_values = F.when(index == 0, initial_values).otherwise(
            F.get(applied_changes, index - 1)["after"]
        )
        return change.withField("before", previous_values)

    initial_state = F.struct(
        initial_values.alias("held"),
        F.slice(sorted_changes[order_col], 1, 0).alias("missed"),
    )
    has_update = F.array_contains(sorted_changes["action"], UPDATE)
    skipped = F.when(
        has_update,
        F.aggregate(sorted_changes, initial_state, track_skipped_updates)["missed"],
    )
    remaining = F.filter(
        sorted_changes, lambda change: ~F.array_contains("_missed", change[order_col])
    )
    change = F.struct(order_col, "action", "before", "after")
    return (
        changes.groupBy(*PACKED_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(change)).alias("_changes"))
        .withColumn("_missed", skipped)
        .withColumn("_applied", F.when(F.size("_missed") > 0, remaining))
        .select(
            *PACKED_KEY_COLUMNS,
            F.inline(
                F.coalesce(
                    F.transform(applied_changes, recompute_before), sorted_changes
                )
            ),
        )
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, spec: MergeSpec, order_col: str
) -> DataFrame:
    """Apply a change feed to ``target`` in one shuffle, however often a key changes.

    The expressions in ``spec.on_insert`` and ``spec.on_update`` can use any column of the change,
    such as its timestamp.
    """
    if spec.shares:
        combined = changes.select().union(target.select())
        spec = replace(spec, shares=spec.shares.sized_for(combined))
    return _state(_resolve_changes(target, changes, spec, order_col), target)


def materialize_and_apply_changes(
    target: DataFrame, changes: DataFrame, spec: MergeSpec, order_col: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize a change feed and return it together with the updated table.

    With ``spec.shares``, changes are applied in the tasks that compute them, avoiding a shuffle.
    """
    resolved = materialize(
        _resolve_changes(target, changes, spec, order_col), SMALL_FILE_OPTIONS
    )
    return resolved.where("action IS NOT NULL").drop("_row"), _state(resolved, target)


def _state(resolved: DataFrame, target: DataFrame) -> DataFrame:
    rows = resolved.where("_row._is_kept").select("key.*", "_row.*")
    return rows.select(*map(quoted, target.columns))


def _resolve_changes(
    target: DataFrame, changes: DataFrame, spec: MergeSpec, order_col: str
) -> DataFrame:
    """Union the changes and target rows, setting ``_row`` on those that form the updated table."""
    action = F.col("action")
    extra_columns = non_key_columns(target, [*spec.keys, *spec.compare])
    desc_window = Window.partitionBy(*PACKED_KEY_COLUMNS).orderBy(
        F.desc_nulls_last(order_col)
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_last_written_value(column: str) -> Column:
        value = F.when(action == INSERT, F.expr(spec.on_insert.get(column, "NULL")))
        is_write = action == INSERT
        if column in spec.on_update:
            value = value.otherwise(F.expr(spec.on_update[column]))
            is_write = action != DELETE
        # The struct distinguishes an explicitly written null from a column that was never written.
        wrapped_value = F.struct(
            value.cast(target.schema[column].dataType).alias("value")
        )
        return (
            F.max_by(wrapped_value, F.when(is_write, F.col(order_col)))
            .over(full_window)
            .alias(column)
        )

    stored_values = F.struct(*spec.compare, *extra_columns).alias("_stored")
    resolved = union_with_stored(changes, target, spec, stored_values).select(
        *map(quoted, changes.columns),
        "_stored",
        (F.row_number().over(desc_window) == 1).alias("_is_last"),
        F.min_by(action == INSERT, order_col).over(full_window).alias("_was_absent"),
        F.bool_or(action == INSERT).over(full_window).alias("_inserted"),
        F.max_by("after", order_col).over(full_window).alias("_after"),
        F.struct(*[get_last_written_value(column) for column in extra_columns]).alias(
            "_written"
        ),
    )
    keep_existing = (
        F.when(F.isnull("_inserted"), True)
        .when(
            F.col("_was_absent"), raise_validation_error(CONFLICTING_ROWS_ERROR, "key")
        )
        .otherwise(F.expr("_after IS NOT NULL AND NOT _inserted"))
    )
    is_added = F.expr("_is_last AND _after IS NOT NULL AND _inserted")

    def get_final_value(column: str) -> Column:
        new_values = (
            F.col("_after") if column in spec.compare else F.col("_written")[column]
        )
        value = new_values[column if column in spec.compare else "value"]
        return F.when(new_values.isNotNull(), value).otherwise(F.col("_stored")[column])

    is_kept = F.when(F.isnull("_stored"), is_added).otherwise(keep_existing)
    values = [
        get_final_value(column).alias(column)
        for column in non_key_columns(target, spec.keys)
    ]
    row = F.when(is_kept, F.struct(F.lit(True).alias("_is_kept"), *values))
    return resolved.select(*map(quoted, changes.columns), row.alias("_row"))
