"""Joins for tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import quoted

_HASH, _KEY = "_lookup_hash", "_lookup_key"
_RESULT_ROWS_PER_TASK = 2_000_000
_BITMAP_WORDS = 1 << 18


def look_up(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a table that has few rows per key; the columns of ``rows`` come first.

    Spark broadcasts the lookup table if it is small enough. Otherwise, AQE can split a skewed key
    across tasks, but only if the join has its own shuffles, which is not the case when an upstream
    or downstream aggregation shares its partitioning. Joining on a struct copy of the keys
    prevents that. As in a regular join, null keys never match.
    """
    key_list_sql = ", ".join(map(quoted, keys))
    # A leading hash avoids most string comparisons in the sort. Equal values of different types can
    # hash differently, so only hash the keys that are plain strings on both sides.
    common_columns = set(rows.dtypes) & set(lookup.dtypes)
    string_keys = [quoted(key) for key in keys if (key, "string") in common_columns]
    join_key_exprs = [
        f"xxhash64({', '.join(string_keys) or 'NULL'}) AS {_HASH}",
        f"struct({key_list_sql}) AS {_KEY}",
    ]
    non_null_lookup = lookup.dropna(subset=list(map(quoted, keys)))
    packed_lookup = non_null_lookup.selectExpr(
        *join_key_exprs, f"* EXCEPT ({key_list_sql})"
    )
    return (
        rows.selectExpr("*", *join_key_exprs)
        .join(packed_lookup, [_HASH, _KEY], how)
        .drop(_HASH, _KEY)
    )


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in ``other`` without shuffling them; an exact join must follow.

    Broadcasts a bitmap of key hashes, capped at 16 million bits regardless of the size of
    ``other``. The false positive rate rises as the bitmap fills up.
    """
    common_columns = {name for name, _ in set(rows.dtypes) & set(other.dtypes)}
    hash_args = (
        ", ".join(quoted(key) for key in keys if key in common_columns) or "NULL"
    )
    word_index = F.expr(f"pmod(shiftright(xxhash64({hash_args}), 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({hash_args}) & 63))")
    bitmap = other.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(bit_mask).alias("_sieve_bits")
    )
    is_set = (word_index == F.col("_sieve_word")) & (
        bit_mask.bitwiseAND(F.col("_sieve_bits")) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def fan_out(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_share: int = 100,
) -> DataFrame:
    """Run a salted inner or left join, for hot keys whose output is far larger than their input.

    AQE detects skew by input size and would leave such a key in one task. Here each key's ``rows``
    are salted into a number of buckets proportional to their count, and its rows in ``other`` are
    replicated to each bucket. A key with few rows has one bucket and is not replicated. The output
    size is computed eagerly to set the partition count, so materialize expensive inputs first.
    """
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    match_counts = key_counts.join(
        other.groupBy(*keys).agg(F.count("*").alias("_partners")), list(keys)
    )
    output_row_count = match_counts.agg(
        F.expr("coalesce(sum(_rows * _partners), 0)")
    ).first()[0]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, output_row_count // _RESULT_ROWS_PER_TASK)

    salt_counts = key_counts.select(
        *keys, F.ceil(F.col("_rows") / rows_per_share).alias("_share")
    )
    salt = F.pmod(F.xxhash64(*rows.columns), "_share")
    salted = look_up(rows, salt_counts, keys, "left").withColumn("_share", salt)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_share") - 1))
    replicated = look_up(other, salt_counts, keys).withColumn("_share", all_salts)
    # Partition coalescing and broadcast joins, both driven by input size, would defeat the salting.
    repartitioned = salted.repartition(num_partitions, *keys, "_share")
    return repartitioned.join(replicated.hint("merge"), [*keys, "_share"], how).drop(
        "_share"
    )
