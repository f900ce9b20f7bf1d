"""Test that blockwise operators match window functions and keep hot keys distributed."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesync.operators import ordering
from tablesync.sources.scratch import materialize
from tests.support import row_multiset

COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def window_by_key():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture(scope="module")
def rows(spark):
    """Yield a skewed DataFrame in which one key has two thirds of the rows.

    Partition coalescing is disabled so that the hot key spans several partitions.
    """
    spark.conf.set(COALESCE_PARTITIONS_SETTING, "false")
    columns = [
        "id",
        "if(id % 3 > 0, 0, id % 40) AS key",
        "nullif(id * 37 % 11, 0) AS value",
    ]
    yield materialize(spark.range(3000).selectExpr(*columns).repartition(5))
    spark.conf.unset(COALESCE_PARTITIONS_SETTING)


def test_number_rows_distributes_hot_key_across_tasks(rows):
    numbered_df = ordering.number_rows(rows, ["key", "id"], "number")
    row_numbers = [row.number for row in numbered_df.orderBy("key", "id").collect()]
    assert row_numbers == list(range(1, 3001))
    assert (
        numbered_df.where("key = 0").select(F.input_file_name()).distinct().count() > 3
    )


def test_number_within_matches_row_number(rows):
    expected = rows.withColumn("number", F.row_number().over(window_by_key()))
    result = ordering.number_within(rows, ["key"], ["id"], "number")
    assert row_multiset(result.select(expected.columns)) == row_multiset(expected)


def test_unordered_row_numbers_are_unique_and_bounded(rows):
    numbered_df, upper_bound = ordering.materialize_numbered(
        rows.repartition(4, "key"), "number"
    )
    row_numbers = {row.number for row in numbered_df.collect()}
    assert len(row_numbers) == 3000
    assert 1 <= min(row_numbers) <= max(row_numbers) <= upper_bound


def test_medians(rows):
    expected = rows.groupBy("key").agg(F.median("value"))
    assert row_multiset(
        ordering.exact_medians(rows, ["key"], "value", "median")
    ) == row_multiset(expected)


@pytest.mark.parametrize("block_rows", [4, 5, 64])
def test_preceding_values_cross_block_boundaries(rows, block_rows):
    result = ordering.with_preceding_values(
        rows, ["key"], ["id"], "value", 5, "recent", block_rows
    )
    preceding_values = F.collect_list("value").over(window_by_key().rowsBetween(-5, -1))
    assert row_multiset(result) == row_multiset(
        rows.withColumn("recent", preceding_values)
    )


def test_running_totals_cross_block_boundaries(rows):
    aggregations = {"total": (F.sum, F.col("value")), "most": (F.max, F.col("value"))}
    result = ordering.with_preceding_totals(
        rows,
        ["key"],
        F.expr("id DIV 90"),
        ["id"],
        aggregations,
        grand_totals={"all": "total"},
    )
    preceding_window = window_by_key().rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        F.sum("value").over(preceding_window),
        F.max("value").over(preceding_window),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert row_multiset(result) == row_multiset(expected)


def test_empty_input(rows):
    assert ordering.number_rows(rows.limit(0), ["id"], "number").count() == 0
    assert ordering.materialize_numbered(rows.limit(0), "number")[1] == 0
