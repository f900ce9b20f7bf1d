"""An exact Jaccard set-similarity join that avoids comparing all pairs.

Uses the prefix, size and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008): with items sorted by ascending frequency, two similar sets must share
an item in their prefixes. Identical sets are deduplicated across owners before the search.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.joins import fan_out, look_up
from tablesync.sources.scratch import materialize


def find_similar_sets(
    sets_df: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    """Find owner pairs within a scope whose sets have Jaccard similarity of at least ``threshold``.

    ``sets_df`` has one row per scope and ``owner``, with an array of distinct ``items``. The result
    has the scope, ``owner_a`` less than ``owner_b``, and their ``similarity``. There are no false
    negatives.
    """
    exact_threshold = Decimal(str(threshold))
    canonical_json = F.to_json(F.struct(*scope, F.sort_array("items").alias("items")))
    hashed_df = materialize(
        sets_df.withColumn("set_id", F.unhex(F.sha2(canonical_json, 256)))
    )
    distinct_df = hashed_df.drop("owner").dropDuplicates(["set_id"])

    def select_with_suffix(df: DataFrame, column: str, suffix: str) -> DataFrame:
        return df.selectExpr(
            f"set_id AS set_{suffix}", f"{column} AS {column}_{suffix}"
        )

    similar_df = (
        _find_candidate_pairs(distinct_df, scope, exact_threshold)
        .transform(look_up, select_with_suffix(distinct_df, "items", "a"), ["set_a"])
        .transform(look_up, select_with_suffix(distinct_df, "items", "b"), ["set_b"])
        .withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
        .withColumn("combined", F.size("items_a") + F.size("items_b") - F.col("shared"))
        .where(F.col("shared") >= F.col("combined") * exact_threshold)
        .selectExpr(*scope, "set_a", "set_b", "shared / combined AS similarity")
    )
    identical_df = (
        hashed_df.groupBy(*scope, "set_id")
        .count()
        .where("count > 1")
        .selectExpr(*scope, "set_id AS set_a", "set_id AS set_b", "1D AS similarity")
    )
    pairs_df = materialize(similar_df.unionByName(identical_df))
    owner_a_df = materialize(
        fan_out(pairs_df, select_with_suffix(hashed_df, "owner", "a"), ["set_a"])
    )
    return (
        fan_out(owner_a_df, select_with_suffix(hashed_df, "owner", "b"), ["set_b"])
        .where("set_a != set_b OR owner_a < owner_b")
        .withColumns(
            {
                "owner_a": F.least("owner_a", "owner_b"),
                "owner_b": F.greatest("owner_a", "owner_b"),
            }
        )
        .select(*scope, "owner_a", "owner_b", "similarity")
    )


def _find_candidate_pairs(
    df: DataFrame, scope: Sequence[str], threshold: Decimal
) -> DataFrame:
    """Return pairs of sets that share a prefix item, with set ``a`` no larger than set ``b``."""
    items_df = df.selectExpr(*scope, "set_id", "explode(items) AS item")
    frequencies_df = items_df.groupBy(*scope, "item").agg(F.count("*").alias("uses"))
    # ``remaining`` counts an item and all that follow it in frequency order: an upper bound on a
    # pair's overlap if this is their first common item.
    prefixes_df = (
        look_up(items_df, frequencies_df, [*scope, "item"])
        .groupBy(*scope, "set_id")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "item"))).alias("ranked"))
        .withColumn("size", F.size("ranked"))
        .selectExpr(*scope, "set_id", "size", "posexplode(ranked) AS (rank, entry)")
        .where("entry.uses > 1")
        .selectExpr(*scope, "entry.item", "set_id", "size", "size - rank AS remaining")
        .where(f"remaining >= {threshold} * size")
        .transform(materialize)
    )

    def add_suffix(suffix: str) -> DataFrame:
        names = {"set_id": "set", "size": "size", "remaining": "remaining"}
        return prefixes_df.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in names.items()}
        )

    return (
        add_suffix("a")
        .where(f"remaining_a * {1 + threshold} >= {2 * threshold} * size_a")
        .transform(fan_out, add_suffix("b"), [*scope, "item"])
        .where("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .where(
            f"least(remaining_a, remaining_b) * {1 + threshold} >= {threshold} * (size_a + size_b)"
        )
        .select(*scope, "set_a", "set_b")
        .distinct()
    )
