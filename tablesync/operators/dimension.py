"""Slowly changing dimensions (SCD): tables that keep every version of a row at daily grain.

A version is valid from ``row_effective_date`` (inclusive) to ``row_expiration_date`` (exclusive).
A key has at most one current version, and its versions never overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablesync.functions.values import (
    differs,
    is_true,
    quoted,
    raise_validation_error,
    struct_of,
    make_unique_name,
    to_yn_flag,
)
from tablesync.operators.changes import (
    PACKED_KEY_COLUMNS,
    comparable_before_after,
    packed_key,
    compute_upsert_changes,
    union_with_stored,
)
from tablesync.operators.keys import CONFLICTING_ROWS_ERROR
from tablesync.operators.merge import DELETE, INSERT, MergeSpec
from tablesync.operators.ordering import materialize_numbered, number_rows
from tablesync.operators.shares import Shares

# Sentinel expiration date for current versions.
END_OF_TIME = date(9999, 12, 31)
AUDIT_DATE_COLUMNS = (
    "row_effective_date",
    "row_expiration_date",
    "row_insert_date",
    "row_update_date",
)

INSERTED = "inserted"
VERSIONED = "versioned"
OVERWRITTEN = "overwritten"
EXPIRED = "expired"
BACKDATED_LOAD_ERROR = "The load is older than the last change of"
_STORED, _SURROGATE = "stored", "_surrogate_key"


@dataclass(frozen=True)
class DimensionSpec:
    """Column configuration for a dimension.

    A change to a ``versioned`` attribute expires the current version and adds a new one (type 2),
    unless the current one took effect on the same day. Any other change overwrites it (type 1).
    Column names must not collide with the generated columns. With ``shares``, a load
    co-locates related keys and processes all the given versions in one pass.
    """

    surrogate_key: str
    keys: Sequence[str]
    attributes: Sequence[str]
    versioned: Sequence[str]
    shares: Shares | None = None

    def __post_init__(self) -> None:
        names = [name.lower() for name in self.columns]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"The dimension would have two columns named {', '.join(duplicates)}"
            )

    @property
    def columns(self) -> list[str]:
        """All columns of the stored dimension."""
        data_columns = [*self.keys, "version", *self.attributes]
        return [
            self.surrogate_key,
            *data_columns,
            "row_is_current",
            *AUDIT_DATE_COLUMNS,
        ]

    @property
    def merge_spec(self) -> MergeSpec:
        """The spec for a null-safe comparison of all attributes against current versions."""
        return MergeSpec(self.keys, self.attributes, shares=self.shares)

    def empty(self, template: DataFrame) -> DataFrame:
        """Create an empty dimension with the key and attribute types of ``template``."""
        types = {
            self.surrogate_key: "bigint",
            "version": "int",
            "row_is_current": "string",
        }
        types |= dict.fromkeys(AUDIT_DATE_COLUMNS, "date")
        null_columns = {
            column: F.lit(None).cast(data_type) for column, data_type in types.items()
        }
        return (
            template.withColumns(null_columns)
            .select(*map(quoted, self.columns))
            .limit(0)
        )


@dataclass(frozen=True)
class DimensionLoad:
    """The result of a dimension load.

    Attributes:
        settled: Previously expired versions. They are immutable and need not be rewritten.
        rewritten: All other versions: the current ones and those expired by this load.
        changes: The change feed, with each ``change_date``, the ``version`` that was written or
            expired, and an ``action`` of inserted, versioned, overwritten or expired.
        last_key: An upper bound on the surrogate keys assigned so far.
    """

    settled: DataFrame
    rewritten: DataFrame
    changes: DataFrame
    last_key: int

    @property
    def state(self) -> DataFrame:
        """The full dimension after the load."""
        return self.rewritten.unionByName(self.settled)


def is_current_version() -> Column:
    """Return a predicate that matches the current version of each key."""
    return F.col("row_expiration_date") == F.lit(END_OF_TIME)


def dimension_as_of(dimension: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return point-in-time snapshots for a few dates in one pass, tagged with ``as_of_date``."""
    exploded = dimension.select(
        F.explode(F.lit(sorted(set(dates)))).alias("as_of_date"), "*"
    )
    return exploded.where(
        "row_effective_date <= as_of_date AND as_of_date < row_expiration_date"
    )


def assign_surrogate_keys(
    rows: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    last_key: int = 0,
    shares: Shares | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys in the given order, starting after ``last_key``."""
    return number_rows(rows, order_by, key_col, shares).withColumn(
        key_col, F.col(key_col) + last_key
    )


def max_surrogate_key(dimension: DataFrame, key_col: str) -> int:
    """Return the maximum surrogate key, or 0 if the table is empty."""
    return int(dimension.agg(F.max(quoted(key_col))).first()[0] or 0)


def merge_dimension(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, as_of: date | Column
) -> DimensionLoad:
    """Upsert rows into a dimension. Keys not in the source stay current; see ``expire_missing``.

    ``as_of`` is the load date. If it is a column, each distinct date in the source is a separate
    load, and all loads are applied in one pass.
    """
    load_date_col = make_unique_name("load_date", spec.columns)
    dated_source = source.withColumn(load_date_col, F.lit(as_of))
    changes = compute_upsert_changes(
        dimension.where(is_current_version()),
        dated_source,
        spec.merge_spec,
        load_date_col,
    )
    last_key = max_surrogate_key(dimension, spec.surrogate_key)
    return apply_dimension_changes(dimension, changes, spec, load_date_col, last_key)


def apply_dimension_changes(
    dimension: DataFrame,
    changes: DataFrame,
    spec: DimensionSpec,
    time_col: str,
    last_key: int,
) -> DimensionLoad:
    """Apply a change feed to a dimension's current versions, ordered by ``time_col``.

    Without ``spec.shares``, only versions of changed keys are sorted; others pass through. New
    surrogate keys start above ``last_key``. A change dated before its key's last one fails the job.
    """
    is_change = F.col("action") != _STORED
    steps = _build_version_steps(dimension, changes, spec, time_col).where(
        is_change | F.col("_is_version")
    )
    steps, reserved_key_count = materialize_numbered(steps, "_step")
    surrogate_key = F.coalesce(_SURROGATE, F.col("_step") + last_key)
    versions = _steps_to_versions(steps.withColumn(_SURROGATE, surrogate_key), spec)
    if not spec.shares:
        changed_keys = steps.select("key.*")
        unchanged = dimension.where(is_current_version()).join(
            changed_keys, list(spec.keys), "left_anti"
        )
        versions = versions.unionByName(unchanged)
    return DimensionLoad(
        settled=dimension.where(~is_current_version()),
        rewritten=versions,
        changes=steps.where(is_change).select(
            *changes.columns, "change_date", "version"
        ),
        last_key=last_key + reserved_key_count,
    )


def build_versions(changes: DataFrame, spec: DimensionSpec, time_col: str) -> DataFrame:
    """Build versions from a change feed alone. They are not persisted and have no surrogate keys."""
    empty = spec.empty(changes.select("key.*", "after.*"))
    return _steps_to_versions(
        _build_version_steps(empty, changes, spec, time_col), spec
    ).drop(spec.surrogate_key)


def expire_missing(
    dimension: DataFrame, current: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Expire current versions whose key is not in ``current``, and flag them as ``expired``.

    ``current`` must be the full current state: a single snapshot would expire all other scopes.
    """
    if EXPIRED in map(str.lower, dimension.columns):
        raise ValueError(f"The dimension would have two columns named {EXPIRED}")
    current_keys = (
        current.select(*map(quoted, keys))
        .distinct()
        .withColumn("_present", F.lit(True))
    )
    is_expired = is_true(is_current_version() & F.isnull("_present")).alias(EXPIRED)
    flagged = dimension.join(current_keys, list(keys), "left").select(
        *map(quoted, dimension.columns), is_expired
    )
    expiration_values = {
        "row_expiration_date": as_of,
        "row_update_date": as_of,
        "row_is_current": "N",
    }
    return flagged.withColumns(
        {
            column: F.when(F.col(EXPIRED), F.lit(value)).otherwise(F.col(column))
            for column, value in expiration_values.items()
            if column in dimension.columns
        }
    )


def _build_version_steps(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec, time_col: str
) -> DataFrame:
    """Order each changed key's stored versions and changes, and derive each step's SCD action.

    The last step that writes a version is flagged ``_is_version`` and holds its final values.
    Already expired versions contribute only their version number and dates, not their attributes.
    """
    stored_columns = (
        F.when(is_current_version(), struct_of(spec.attributes)).alias("after"),
        F.lit(_STORED).alias("action"),
        F.col("row_update_date").alias("change_date"),
        F.col(quoted(spec.surrogate_key)).alias(_SURROGATE),
        "version",
        *AUDIT_DATE_COLUMNS,
    )
    scd_action = (
        F.when(F.col("action") == INSERT, INSERTED)
        .when(F.col("action") == DELETE, EXPIRED)
        .when(differs(*comparable_before_after(changes), spec.versioned), VERSIONED)
        .otherwise(OVERWRITTEN)
    )
    dated_changes = changes.withColumns(
        {"action": scd_action, "change_date": F.to_date(time_col)}
    )
    if spec.shares:
        steps = union_with_stored(
            dated_changes, dimension, spec.merge_spec, *stored_columns
        )
    else:
        stored_versions = dimension.select(*packed_key(spec.keys), *stored_columns)
        affected_versions = stored_versions.join(
            changes.select(*PACKED_KEY_COLUMNS), PACKED_KEY_COLUMNS, "left_semi"
        )
        steps = dated_changes.unionByName(affected_versions, allowMissingColumns=True)
    key_window = Window.partitionBy(*PACKED_KEY_COLUMNS).orderBy(
        F.asc_nulls_last("version"), time_col
    )
    return _with_version_metadata(_with_effective_dates(steps, key_window), key_window)


def _with_effective_dates(steps: DataFrame, key_window: WindowSpec) -> DataFrame:
    """Set each step's effective date, and turn a second version on the same day into an overwrite."""
    action = F.col("action")
    change_date = F.col("change_date")
    start_date = F.when(action.isin(INSERTED, VERSIONED), change_date).otherwise(
        F.col("row_effective_date")
    )
    previous_start_date = F.max(start_date).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_is_current = F.lag(is_current_version()).over(key_window)
    validated_action = (
        F.when(
            change_date < F.lag(change_date).over(key_window),
            raise_validation_error(BACKDATED_LOAD_ERROR, "key"),
        )
        .when(
            (action == INSERTED) & previous_is_current,
            raise_validation_error(CONFLICTING_ROWS_ERROR, "key"),
        )
        .when((action == VERSIONED) & (previous_start_date == change_date), OVERWRITTEN)
        .otherwise(action)
    )
    effective_date = F.coalesce(start_date, previous_start_date)
    return steps.withColumns(
        {"action": validated_action, "row_effective_date": effective_date}
    )


def _with_version_metadata(steps: DataFrame, key_window: WindowSpec) -> DataFrame:
    """Add the version number, existing surrogate key and audit dates of each step's version."""
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    action = F.col("action")
    next_action = F.lead("action").over(key_window)
    new_version_count = F.count_if(action.isin(INSERTED, VERSIONED)).over(
        running_window
    )
    expiration_date = F.when(
        next_action.isin(VERSIONED, EXPIRED), F.lead("change_date").over(key_window)
    )

    def get_stored_value(column: str) -> Column:
        return F.when(
            new_version_count == 0,
            F.last(column, ignorenulls=True).over(running_window),
        )

    return steps.withColumns(
        {
            "_is_version": F.isnotnull("after") & ~next_action.eqNullSafe(OVERWRITTEN),
            _SURROGATE: get_stored_value(_SURROGATE),
            "version": (
                F.coalesce(F.max("version").over(running_window), F.lit(0))
                + new_version_count
            ).cast("int"),
            "row_expiration_date": F.coalesce(
                expiration_date, "row_expiration_date", F.lit(END_OF_TIME)
            ),
            "row_insert_date": F.coalesce(
                get_stored_value("row_insert_date"), "row_effective_date"
            ),
            "row_update_date": F.coalesce(expiration_date, "change_date"),
        }
    )


def _steps_to_versions(steps: DataFrame, spec: DimensionSpec) -> DataFrame:
    return steps.where("_is_version").select(
        F.col(_SURROGATE).alias(spec.surrogate_key),
        "key.*",
        "version",
        "after.*",
        to_yn_flag(is_current_version()).alias("row_is_current"),
        *AUDIT_DATE_COLUMNS,
    )
