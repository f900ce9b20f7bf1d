"""Tests that TableStore commits atomically and small loads rewrite only affected partitions."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tablesync.sources.housekeeping import compact_table
from tablesync.sources.scratch import materialize, new_scratch_path
from tablesync.sources.store import (
    PartitionScope,
    TableStore,
    TableWrite,
    append,
    build_partition_name,
    parse_partition_values,
)
from tests.support import row_multiset, table


def test_committed_tables_and_progress_are_visible_to_new_reader(spark, store):
    with store.atomically():
        store.write({"a": spark.range(3), "b": spark.range(1)})
        store.write({"a": append(spark.range(2))})
        store.progress["load"] = 7
    reopened_store = TableStore(spark, store.root)
    assert row_multiset(reopened_store.read("a")) == row_multiset(zip([0, 1, 2, 0, 1]))
    assert (reopened_store.progress, reopened_store.buckets) == ({"load": 7}, 4)


def test_failed_transaction_rolls_back_all_changes(spark, store):
    store.write({"a": spark.range(3)})
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("broken")).cast("int").alias("id")
    )
    with pytest.raises(Exception, match="broken"), store.atomically():
        store.progress["load"] = 1
        store.write({"a": spark.range(9)})
        store.write({"b": failing_df})
    for reader in (store, TableStore(spark, store.root)):
        assert (reader.read("a").count(), "b" in reader, reader.progress) == (
            3,
            False,
            {},
        )


def test_table_can_be_overwritten_with_its_own_rows(spark, store):
    store.write({"a": spark.range(4)})
    assert row_multiset(
        store.save("a", store.read("a").where("id > 2"))
    ) == row_multiset([(3,)])


def test_incomplete_commit_is_persisted_but_not_published(spark, store):
    store.write({"a": spark.range(1)})
    with store.atomically(complete=False):
        store.write({"a": spark.range(2)})
    restarted_store = TableStore(spark, store.root)
    assert not restarted_store.is_complete
    assert (
        restarted_store.published().read("a").count(),
        restarted_store.read("a").count(),
    ) == (1, 2)
    assert restarted_store.superseded_paths() == []


def test_rejects_concurrent_writer(spark, store):
    concurrent_writer = TableStore(spark, store.root)
    store.write({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        concurrent_writer.write({"a": spark.range(2)})
    assert TableStore(spark, store.root).read("a").count() == 1


def test_partition_scope_overwrites_or_clears_only_its_partitions(spark, store):
    names = ["a/b=c", "a b~%41", "ü", "", None]
    df = table(spark, "name string", zip(names))
    partition_expr = build_partition_name(F.col("name"))
    files_before = set(store.save("t", TableWrite(df, partition_expr)).inputFiles())
    assert {parse_partition_values(name)[0] for name in store.pieces("t")} >= set(
        names[:-1]
    )

    scope = PartitionScope(store, partition_expr, df.where("name IN ('', 'ü')"))
    assert row_multiset(scope.read("t")) == row_multiset([("",), ("ü",)])
    scope.write({"t": scope.read("t").where("name = 'ü'")})
    assert row_multiset(store.read("t")) == row_multiset(
        zip(name for name in names if name != "")
    )
    assert len(files_before & set(store.read("t").inputFiles())) == 3


def test_store_is_readable_after_deleting_superseded_paths(spark, store):
    for row_count in (1, 2):
        store.write({"a": TableWrite(spark.range(row_count), store.bucket("id"))})
    data_dir, version_file = [
        Path(urlparse(path).path) for path in store.superseded_paths()
    ]
    shutil.rmtree(data_dir)
    version_file.unlink()
    assert TableStore(spark, store.root).published().read("a").count() == 2


@pytest.mark.parametrize("name", ["all", None])
def test_appends_preserve_existing_files_until_compaction(spark, store, name):
    files = set()
    for row_id in range(3):
        stored_df = store.save(
            "a", append(spark.range(row_id, row_id + 1), name and F.lit(name))
        )
        assert files < (files := set(stored_df.inputFiles()))
    compact_table(store, "a", most_folders=2)
    assert row_multiset(store.read("a")) == row_multiset(zip(range(3)))
    assert len({Path(file).parent for file in store.read("a").inputFiles()}) == 1


def test_reading_missing_table_requires_schema(store):
    assert store.read("a", "id int").dtypes == [("id", "int")]
    with pytest.raises(KeyError):
        store.read("a")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
