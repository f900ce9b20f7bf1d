"""Per-key row selection, deduplication and validation.

These operators use aggregations, so the rows of a hot key are combined map-side before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import (
    any_null,
    to_comparable,
    quoted,
    raise_validation_error,
    struct_of,
    timestamp,
)
from tablesync.operators.joins import look_up

NULL_KEY_ERROR = "The source has a null key"
CONFLICTING_ROWS_ERROR = "The source has different rows for one key"


def non_key_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns of ``rows`` that are not in ``keys``."""
    return [column for column in rows.columns if column not in keys]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row of each key in the given order."""
    return _select_row_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row of each key in the given order."""
    return _select_row_per_key(rows, keys, order_by, F.max_by)


def latest_times(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the latest ``time`` for each key."""
    return rows.groupBy(*keys).agg(F.max(time).alias(time))


def previous_times(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the second-latest distinct ``time`` for each key, omitting keys with only one."""
    distinct_times = rows.select(*keys, time).distinct()
    earlier_times = distinct_times.join(
        latest_times(distinct_times, keys, time), [*keys, time], "left_anti"
    )
    return latest_times(earlier_times, keys, time)


def get_latest_rows(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Keep all rows with the latest ``time`` for their key, such as the full latest snapshot."""
    return look_up(rows, latest_times(rows, keys, time), [*keys, time], "left_semi")


def filter_newer_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Keep rows whose ``time`` is after their key's high-water mark in ``existing``, if any."""
    high_water_marks = latest_times(existing, keys, time)
    high_water_marks = high_water_marks.select(
        F.struct(*keys).alias("_key"), F.col(time).alias("_newest")
    )
    is_stale = (F.struct(*keys) == F.col("_key")) & (F.col(time) <= F.col("_newest"))
    return rows.join(high_water_marks, is_stale, "left_anti")


def since_earliest(rows: DataFrame, time: str) -> Column:
    """Build a predicate for times at or after the earliest in ``rows``; false if there is none.

    Unlike a join with ``rows``, this filters out earlier loads before the shuffle, and enables
    partition pruning on tables partitioned by ``time``.
    """
    earliest = rows.agg(F.min(time)).first()[0]
    return F.lit(False) if earliest is None else F.col(time) >= timestamp(earliest)


def deduplicate_strict(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold copies of a row into one, and fail on a null key or on different rows for one key."""
    packed = rows.select(
        struct_of(keys).alias("key"),
        any_null(keys).alias("is_null"),
        struct_of(non_key_columns(rows, keys)).alias("values"),
    )
    values = to_comparable(F.col("values"), packed.schema["values"].dataType)
    deduplicated = packed.groupBy("key", "is_null").agg(
        F.first("values").alias("values"),
        (F.min(values) != F.max(values)).alias("differ"),
    )
    # Validate in a filter so that column pruning cannot remove the check.
    is_valid = (
        F.when(F.col("is_null"), raise_validation_error(NULL_KEY_ERROR, "key"))
        .when(F.col("differ"), raise_validation_error(CONFLICTING_ROWS_ERROR, "key"))
        .otherwise(True)
    )
    return deduplicated.where(is_valid).select("key.*", "values.*")


def find_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are null or not unique.

    ``problem`` is ``null_key``, ``conflict`` (different rows) or ``repeat`` (exact duplicates).
    """
    comparable_row = to_comparable(struct_of(rows.columns), rows.schema)
    row_counts = rows.groupBy(*map(quoted, keys), comparable_row).agg(
        F.count("*").alias("_copies")
    )
    key_counts = row_counts.groupBy(*map(quoted, keys)).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    violation_type = (
        F.when(any_null(keys), "null_key")
        .when(F.col("distinct_rows") > 1, "conflict")
        .when(F.col("row_count") > 1, "repeat")
    )
    return key_counts.withColumn("problem", violation_type).where("problem IS NOT NULL")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    selected_row = agg_func(struct_of(non_key_columns(rows, keys)), struct_of(order_by))
    keys = [quoted(key) for key in keys]
    return (
        rows.groupBy(*keys)
        .agg(selected_row.alias("_picked"))
        .select(*keys, "_picked.*")
    )
