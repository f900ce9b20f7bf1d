"""Test that the permutation is bijective and shards are balanced, contiguous and reproducible."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesync.llm import queries, sql
from tablesync.llm.permutation import permute_index
from tablesync.llm.sharding import assign_shards, write_shards
from tests.llm.support import empty_documents, edge_case_documents, edge_case_rows
from tests.support import assert_matches_sql, row_multiset


def expected_shard_positions(num_rows, num_shards):
    return row_multiset(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def test_permutation_is_bijective_for_each_size(spark):
    indices_df = spark.range(1, 130).selectExpr(
        "id AS size", "explode(sequence(0L, id - 1)) AS index"
    )
    permuted_df = indices_df.select(
        "size", permute_index(F.col("index"), F.col("size"), F.lit(7))
    )
    assert row_multiset(permuted_df) == row_multiset(indices_df)


def test_large_sizes_do_not_overflow(spark):
    size = 2**61 + 12345
    permuted_df = spark.range(size - 50, size).select(
        permute_index(F.col("id"), F.lit(size), F.lit(0))
    )
    assert len({index for (index,) in permuted_df.collect() if 0 <= index < size}) == 50


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(3001).selectExpr("id DIV 2 AS doc_id", "string(id) AS text")
    sharded_df = assign_shards(docs, 16)
    assert row_multiset(sharded_df.select("shard", "slot")) == expected_shard_positions(
        3001, 16
    )
    assert abs(sharded_df.stat.corr("doc_id", "slot")) < 0.06
    assert row_multiset(assign_shards(docs.repartition(5), 16)) == row_multiset(
        sharded_df
    )
    assert (
        row_multiset(assign_shards(docs, 16, seed=1)) & row_multiset(sharded_df)
    ).total() < 10


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(250))


def test_assigns_shard_and_slot_to_every_edge_case_row(spark):
    docs = edge_case_documents(spark)
    sharded_df = assign_shards(docs, 5)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert row_multiset(sharded_df.select(docs.columns[:4])) == row_multiset(
        edge_case_rows()
    )
    assert row_multiset(sharded_df.select("shard", "slot")) == expected_shard_positions(
        len(edge_case_rows()), 5
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(empty_documents(spark), 3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(empty_documents(spark), 0)


def test_sizes_match_sql_and_shards_are_balanced_on_sample_data(spark, sample_dir):
    sharded_df = queries.shard_assignment(spark, sample_dir)
    assert_matches_sql(
        sharded_df.select("doc_id", "size"), sample_dir, sql.STORED_SIZES
    )
    assert row_multiset(sharded_df.select("shard", "slot")) == expected_shard_positions(
        sharded_df.count(), queries.SHARDS
    )
