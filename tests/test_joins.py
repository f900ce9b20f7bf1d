"""Test that skew-aware joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from tablesync.operators.joins import fan_out, look_up
from tests.support import row_multiset, table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_look_up_matches_plain_join(spark, how):
    keys = [("x", 1), ("x", None), (None, None), ("y", 2)]
    df = table(spark, "a string, b int", keys * 2)
    lookup_df = table(spark, "a string, b bigint", keys[:3]).withColumn(
        "found", F.lit(True)
    )
    assert row_multiset(look_up(df, lookup_df, ["a", "b"], how)) == row_multiset(
        df.join(lookup_df, ["a", "b"], how)
    )


def test_skew_join_is_applied_between_two_aggregations(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key"
    )

    result = look_up(df, df.groupBy("key").count(), ["key"]).distinct()
    assert result.toArrow().num_rows == 50_000
    result.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_distributes_key_with_small_input_and_large_output(spark, how):
    left_df = spark.range(300).selectExpr(
        "if(id < 200, 0, nullif(id % 50, 7)) AS key", "id"
    )
    right_df = left_df.where("id % 10 = 7").withColumnRenamed("id", "partner")
    result = fan_out(left_df, right_df, ["key"], how, rows_per_share=10)
    assert row_multiset(result) == row_multiset(left_df.join(right_df, "key", how))
    partition_ids = (
        result.withColumn("task", F.spark_partition_id())
        .where("key = 0")
        .select("task")
    )
    assert partition_ids.distinct().count() >= min(
        4, spark.sparkContext.defaultParallelism
    )
