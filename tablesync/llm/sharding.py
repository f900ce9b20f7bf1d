"""Deterministic shuffling of a table into evenly sized shards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import quoted
from tablesync.llm.documents import packed, unpacked
from tablesync.llm.expressions import integer_divide
from tablesync.llm.permutation import permute_index
from tablesync.operators.ordering import number_rows


def assign_shards(
    df: DataFrame, num_shards: int, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns giving each row's position in a global shuffle.

    Rows are numbered in ``keys`` order, shuffled with a Feistel permutation, and assigned to shards
    round-robin. Shard sizes therefore differ by at most one row, slots are contiguous, and the
    result depends on the data and the seed but not on the input partitioning.

    Every row gets a unique position, including duplicates. Null keys sort first, and ties are
    broken by a row hash (excluding map and variant columns). Text is not parsed. Existing
    ``shard`` and ``slot`` columns are overwritten, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    sort_cols = {f"key_{i}": F.col(quoted(key)) for i, key in enumerate(keys)}
    sort_cols["contents"] = F.xxhash64(
        *[F.xxhash64(quoted(name)) for name in hashable_cols]
    )
    numbered_df = number_rows(packed(df, **sort_cols), list(sort_cols), "number")
    row_count = F.lit(numbered_df.count()).cast("long")
    permuted_df = numbered_df.withColumn(
        "place", permute_index(F.col("number") - 1, row_count, F.lit(seed))
    )
    position = F.col("place")
    shard_cols = {
        "shard": (position % num_shards).cast("int"),
        "slot": integer_divide(position, num_shards),
    }
    return unpacked(permuted_df.withColumns(shard_cols), list(shard_cols))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
