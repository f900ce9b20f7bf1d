"""Strict parsing of hand-edited JSON, where any field may be missing or have the wrong type.

There is no limit on input size. For duplicate keys, the last value is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of document"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
}


def is_json(text: Column | str) -> Column:
    """Return true if ``text`` is exactly one valid JSON value.

    Spark's parser ignores trailing content after the first value. Wrapping the input in a
    two-element array that ends with a sentinel forces it to consume every character.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_END_SENTINEL)


def parse_json_fields(text: Column | str, schema: str) -> Column:
    """Parse only the fields in ``schema`` from a JSON object; mismatched types become null.

    A ``string`` field accepts any value, with non-string values returned as JSON.
    """
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def string_or_null(value: Column) -> Column:
    """Return the value of a ``variant`` field if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def deduplicate_map_keys(map_col: Column) -> Column:
    """Deduplicate a map parsed from JSON, keeping the last entry for each key."""
    keys = F.map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(map_col), is_last_occurrence)
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(map_col)
