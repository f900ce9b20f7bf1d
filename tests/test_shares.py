"""Tests that co-partitioned joins match plain joins and key prefiltering drops no matches."""

from pyspark.sql import functions as F

from tablesync.operators.joins import prefilter_by_keys
from tablesync.operators.shares import SHARE, Shares
from tablesync.operators.snapshots import (
    build_snapshot_calendar,
    assign_rows_to_snapshots,
)
from tests.support import row_multiset, plan_of, table

PARTITION_SPEC = Shares(["region"], ["shop"])


def test_look_up_and_flag_match_plain_joins_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(Shares, "_hash", lambda self, number: number.cast("long"))
    keys = [("n", "a"), ("n", "b"), ("n", None), ("s", "a"), (None, "a")]
    df = table(spark, "region string, shop string", keys * 2)
    regions_df = table(spark, "region string, size int", [("n", 1), (None, 2)])
    assert row_multiset(
        PARTITION_SPEC.look_up(df, regions_df).drop(SHARE)
    ) == row_multiset(df.join(regions_df, "region"))
    lookup_df = df.where("NOT shop <=> 'b' AND NOT region <=> 's'")
    flagged_df = PARTITION_SPEC.flag(df, lookup_df, ["region", "shop"], "found").drop(
        SHARE
    )
    assert row_multiset(flagged_df) == row_multiset(
        [(*key, key == ("n", "a")) for key in keys * 2]
    )


def test_large_scope_is_distributed_across_tasks_in_one_shuffle(spark):
    row_count = 500_000 * (spark.sparkContext.defaultParallelism + 9)
    df = spark.range(row_count).selectExpr(
        "string(id DIV 1000) AS region", "string(id) AS shop"
    )
    sized_spec = PARTITION_SPEC.sized_for(df)
    assert sized_spec.tasks == row_count // 500_000
    repartitioned_df = sized_spec.gather(
        sized_spec.gather(df.where("id < 1000")).distinct()
    )
    assert plan_of(repartitioned_df).count("Exchange") == 1
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() > 4


def test_snapshot_encoding_round_trips_across_bitmask_boundary(spark):
    day_expr = "date_add(DATE '2024-01-01', int(id % 160)) AS day"
    df = spark.range(900).selectExpr(
        "string(id % 3) AS region", "string(id % 7) AS shop", day_expr
    )
    snapshot_dates_df = (
        df.select("region", "day").distinct().where("dayofmonth(day) != 5")
    )
    calendar = build_snapshot_calendar(snapshot_dates_df, ["region"], ["day"])
    encoded = assign_rows_to_snapshots(
        calendar, df, ["region"], ["day"], PARTITION_SPEC
    ).folded(["region", "shop"])
    assert row_multiset(encoded.unfolded().select(df.columns)) == row_multiset(
        df.where("dayofmonth(day) != 5")
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10)
    filtered_rows = row_multiset(
        prefilter_by_keys(spark.range(20_000), keys_df, ["id"])
    )
    assert row_multiset(keys_df) <= filtered_rows and filtered_rows.total() < 2100
