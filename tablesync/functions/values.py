"""Helpers for comparing, formatting and validating column values."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

MICROS_PER_SECOND = 1_000_000


def quoted(identifier: str) -> str:
    """Quote a column or table name with backticks so dots and spaces are treated literally."""
    return f"`{identifier.replace('`', '``')}`"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Prefix ``name`` with underscores until it no longer collides with ``existing_names``."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name in lowercase_names:
        name = f"_{name}"
    return name


def struct_of(columns: Iterable[str]) -> Column:
    """Build a struct from the given columns, treating their names literally."""
    return F.struct(*map(quoted, columns))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Make a value comparable in Spark by converting maps to sorted entries and variants to JSON."""
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    if (
        "map<" not in data_type.simpleString()
        and "variant" not in data_type.simpleString()
    ):
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    fields = [
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Sequence[str]) -> Column:
    """Return true if any of the columns is null."""
    return any_of(F.isnull(quoted(column)) for column in columns)


def is_true(condition: Column) -> Column:
    """Treat a null condition as false so it can be negated safely."""
    return condition.eqNullSafe(True)


def to_yn_flag(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, or ``N`` if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def differs(
    old: Column, new: Column, fields: Sequence[str], null_safe: bool = True
) -> Column:
    """Return true if two structs differ in any of ``fields``.

    With ``null_safe=False``, the comparison uses SQL's ``<>``, which misses changes to or from null.
    """
    if null_safe:
        return any_of(~old[field].eqNullSafe(new[field]) for field in fields)
    return is_true(any_of(old[field] != new[field] for field in fields))


def raise_validation_error(reason: str, key: Column | str) -> Column:
    """Build an expression that fails the job when evaluated, reporting the offending key struct."""
    key_json = F.to_json(key, {"ignoreNullFields": "false"})
    return F.raise_error(F.concat(F.lit(f"{reason}: "), key_json))


def is_validation_error(error: Exception) -> bool:
    """Return true for errors from ``raise_validation_error``, which retrying cannot fix."""
    return "USER_RAISED_EXCEPTION" in str(error)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim trailing spaces to match a case-insensitive server collation."""
    return F.rtrim(F.lower(name))


def parse_unsigned_int(text: Column | str, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits, ignoring surrounding spaces; null if invalid."""
    digits = F.trim(text)
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), digits.try_cast("bigint")
    )


def ordered_string_agg(
    value: Column, order_by: Sequence[Column | str], separator: str = ","
) -> Column:
    """Concatenate a group's non-null values in the given order; null if there are none."""
    entry = F.struct(
        F.struct(*order_by).alias("place"), value.cast("string").alias("text")
    )
    entries = F.sort_array(F.collect_list(F.when(value.isNotNull(), entry)))
    return F.when(F.count(value) > 0, F.array_join(entries["text"], separator))


def stack_rows(*rows: Mapping[str, str]) -> Column:
    """Expand each input row into ``rows``, each a mapping of column name to SQL expression."""
    names = list(rows[0])
    expressions = ", ".join(row[name] for row in rows for name in names)
    return F.expr(f"stack({len(rows)}, {expressions}) AS ({', '.join(names)})")


def timestamp(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between two ``timestamp_ntz`` values.

    ``timestamp_diff`` would use the session time zone and be incorrect across DST transitions.
    """
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_hour(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since the Unix epoch, for time bucketing."""
    return (
        (moment - timestamp(datetime(1970, 1, 1))).cast("interval hour").cast("bigint")
    )
