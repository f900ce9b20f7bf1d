"""Table checksums that are independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tablesync.functions.values import quoted

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_hash(schema: StructType) -> Column:
    """Compute a 64-bit hash of the columns in ``schema``.

    Spark's hash skips nulls, so ('a', null) and (null, 'a') would collide. To distinguish them,
    each column is hashed with a null flag, and nested values are serialized to JSON.
    """
    hash_inputs = []
    for field in schema:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, _NESTED_TYPES):
            value = F.to_json(value, _LOSSLESS_JSON_OPTIONS)
        hash_inputs += [value.isNull(), value]
    return F.xxhash64(*hash_inputs)


def checksum(schema: StructType) -> Column:
    """Aggregate a group into a checksum string that changes if a row is added, removed or updated.

    Row hashes are summed rather than XORed, because XOR would cancel out pairs of duplicate rows.
    """
    hash_sum = F.sum(row_hash(schema).cast("decimal(28,0)"))
    return F.coalesce(hash_sum, F.lit(0)).cast("string")
