"""Insert, update and delete operations for tables that cannot be modified in place.

Each function returns the next state of a table as a new DataFrame. A *scope* defines which part of
the table an operation applies to: either a predicate, or a DataFrame of values to match against a
subset of the target's columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import (
    to_comparable,
    differs,
    is_true,
    quoted,
    struct_of,
    make_unique_name,
)
from tablesync.operators.joins import look_up
from tablesync.operators.keys import first_per_key, deduplicate_strict, non_key_columns
from tablesync.operators.shares import Shares

Scope = Column | DataFrame

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"
KEPT = "kept"


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for matching source rows to target rows and updating the matches.

    Attributes:
        keys: The columns that identify a row.
        compare: The change detection columns. If any of them differs, all are updated.
        null_safe: If false, a change only to or from null is not a difference, as with SQL's <>.
        update: If false, matched rows are not updated.
        on_insert: SQL expressions that populate additional columns on insert.
        on_update: SQL expressions that set additional columns on update. Others are unchanged.
        shares: Co-locates related keys in a change feed. Must reference only key columns.
    """

    keys: Sequence[str]
    compare: Sequence[str] = ()
    null_safe: bool = True
    update: bool = True
    on_insert: Mapping[str, str] = field(default_factory=dict)
    on_update: Mapping[str, str] = field(default_factory=dict)
    shares: Shares | None = None


@dataclass(frozen=True)
class Merge:
    """The result of a merge. Reading it without writing ``state`` is a dry run.

    ``rows`` has one row per key from either side: the target's columns after the merge (their last
    values if deleted), the previous values in the ``before`` struct, and the ``action``. These two
    names are prefixed with underscores if they collide with existing columns.
    """

    rows: DataFrame
    before: str = "before"
    action: str = "action"

    @property
    def state(self) -> DataFrame:
        """The table after the merge."""
        return self.rows.where(F.col(self.action) != DELETE).drop(
            self.before, self.action
        )

    @property
    def changes(self) -> DataFrame:
        """The inserted, updated and deleted rows."""
        return self.rows.where(F.col(self.action).isin(INSERT, UPDATE, DELETE))


def merge_snapshot(
    target: DataFrame, source: DataFrame, spec: MergeSpec, scope: Scope | None = None
) -> Merge:
    """Merge one snapshot into a table with a single join.

    New and changed rows are upserted regardless of scope. Target keys missing from the source are
    deleted within ``scope`` and kept elsewhere; without a scope nothing is deleted. The
    scope is never inferred from the source, because an empty snapshot must clear its scope.
    Null source keys or conflicting source rows for the same key fail the job.
    """
    keys = list(spec.keys)
    before_col, action_col, in_scope_col, in_source_col = (
        make_unique_name(name, [*target.columns, *source.columns])
        for name in ("before", "action", "in_scope", "in_source")
    )
    existing = _with_scope_flag(target, scope, in_scope_col).select(
        *map(quoted, keys),
        struct_of(non_key_columns(target, keys)).alias(before_col),
        in_scope_col
    )
    incoming = deduplicate_strict(source, keys).withColumn(in_source_col, F.lit(True))
    old_values = to_comparable(F.col(before_col), existing.schema[before_col].dataType)
    new_values = to_comparable(
        struct_of(spec.compare), source.select(*map(quoted, spec.compare)).schema
    )
    merge_action = (
        F.when(F.isnull(before_col), INSERT)
        .when(
            F.isnull(in_source_col), F.when(F.col(in_scope_col), DELETE).otherwise(KEPT)
        )
        .when(
            differs(old_values, new_values, spec.compare, spec.null_safe) & spec.update,
            UPDATE,
        )
        .otherwise(UNCHANGED)
    )

    def merge_column(column: str) -> Column:
        existing_value = F.col(before_col)[column]
        insert_value = (
            F.col(quoted(column)) if column in source.columns else F.lit(None)
        )
        update_value = (
            F.col(quoted(column)) if column in spec.compare else existing_value
        )
        if column in spec.on_insert:
            insert_value = F.expr(spec.on_insert[column])
        if column in spec.on_update:
            update_value = F.expr(spec.on_update[column])
        return (
            F.when(F.col(action_col) == INSERT, insert_value)
            .when(F.col(action_col) == UPDATE, update_value)
            .otherwise(existing_value)
            .alias(column)
        )

    joined = existing.join(incoming, keys, "full_outer").withColumn(
        action_col, merge_action
    )
    columns = [
        quoted(column) if column in keys else merge_column(column)
        for column in target.columns
    ]
    return Merge(
        joined.select(*columns, before_col, action_col), before_col, action_col
    )


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert the first source row for each key not in the target. Existing rows never change."""
    new_rows = first_per_key(source, keys, order_by).join(
        target, list(keys), "left_anti"
    )
    return target.unionByName(new_rows.select(*map(quoted, target.columns)))


def filter_scope(rows: DataFrame, scope: Scope) -> DataFrame:
    """Keep the rows within a scope."""
    if isinstance(scope, DataFrame):
        return look_up(rows, scope.distinct(), scope.columns, "left_semi")
    return rows.where(scope)


def delete_where(target: DataFrame, scope: Scope) -> DataFrame:
    """Delete the rows within a scope. As in SQL, a row is kept if the predicate is null."""
    if isinstance(scope, DataFrame):
        return look_up(target, scope.distinct(), scope.columns, "left_anti")
    return target.where(~is_true(scope))


def replace_where(target: DataFrame, rows: DataFrame, scope: Scope) -> DataFrame:
    """Replace all rows within a scope with ``rows``, so that reruns do not create duplicates."""
    return delete_where(target, scope).unionByName(rows)


def action_counts() -> list[Column]:
    """Return aggregates counting inserted, updated and deleted rows, for ``agg`` or ``observe``."""
    metric_actions = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}
    return [
        F.count_if(F.col("action") == action).alias(name)
        for name, action in metric_actions.items()
    ]


def _with_scope_flag(rows: DataFrame, scope: Scope | None, flag_col: str) -> DataFrame:
    if isinstance(scope, DataFrame):
        scope_keys = scope.distinct().withColumn(flag_col, F.lit(True))
        return look_up(rows, scope_keys, scope.columns, "left")
    return rows.withColumn(flag_col, F.lit(False) if scope is None else scope)
