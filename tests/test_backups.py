"""Tests for backup checksums, verification, restore and replica repair."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tablesync.functions.checksum import checksum
from tablesync.plans.backup import backups, databases
from tablesync.plans.backup.backups import BackupLayout, VerificationError
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table
from tests.support import row_multiset, plan_of, table

SCHEMA = "day string, note string"


def test_checksum_detects_content_changes_and_ignores_row_order(spark):
    early = [datetime(2024, 1, 1, microsecond=1)]
    late = [datetime(2024, 1, 1, microsecond=2)]
    a, b = ("x", None, early), (None, "x", early)
    variants = [
        [a, b],
        [b, a],
        [a],
        [b],
        [a, b, b, b],
        [("x", "", early)],
        [("x", None, late)],
    ]
    rows = [
        (variant_id, *row)
        for variant_id, variant_rows in enumerate(variants)
        for row in variant_rows
    ]
    rows = table(
        spark, "variant int, `a.b` string, c string, times array<timestamp_ntz>", rows
    )
    checksums = dict(
        rows.groupBy("variant").agg(checksum(rows.drop("variant").schema)).collect()
    )
    assert checksums[0] == checksums[1]
    assert len(set(checksums.values())) == len(variants) - 1


def test_backup_skips_excluded_tables_and_overwrites_on_rerun(spark, store, tmp_path):
    tables = {"kept": spark.range(3), "left_out": spark.range(3)}
    for _ in range(2):
        backups.back_up(store, tables, exclude=["left_out"])
    replica = TableStore(spark, str(tmp_path / "copy"))
    backups.copy_backup(store, replica, "kept")
    assert row_multiset(backups.restore(replica, "kept")) == row_multiset(
        tables["kept"]
    )
    assert not list(tmp_path.rglob("left_out*"))


def test_rejects_destination_containing_source(spark, tmp_path):
    source_path = tmp_path / "my data" / "numbers"
    spark.range(1).write.parquet(str(source_path))
    tables = {"numbers": spark.read.parquet(str(source_path))}
    with pytest.raises(ValueError, match="holds the source"):
        backups.back_up(TableStore(spark, str(source_path.parent)), tables)
    backups.back_up(TableStore(spark, str(tmp_path / "my")), tables)


def test_failed_verification_preserves_previous_backup(spark, store):
    backups.back_up(store, {"numbers": spark.range(2)})
    backups.start_backup(store, {"numbers": spark.range(5)})
    with store.atomically(complete=False):
        store.write({"numbers.BAK": spark.range(1, 6)})
    with pytest.raises(VerificationError):
        backups.finish_backup(store)
    assert backups.restore(TableStore(spark, store.root), "numbers").count() == 2


def test_repair_rewrites_only_mismatched_partitions(spark, store, tmp_path):
    rows = [("same", "a"), ("altered", "a"), ("missing", "a"), (None, "a")]
    stale_rows = [("same", "a"), ("altered", None), ("surplus", "a"), (None, "a")]
    replica = TableStore(spark, str(tmp_path / "copy"))
    layout = BackupLayout(["day"])
    backups.back_up(store, {"notes": table(spark, SCHEMA, rows)}, layout)
    backups.back_up(replica, {"notes": table(spark, SCHEMA, stale_rows)}, layout)
    original_files = set(backups.restore(replica, "notes").inputFiles())

    states_df = backups.copy_backup(store, replica, "notes").select("day", "state")
    assert dict(states_df.collect()) == {
        "same": "same",
        None: "same",
        "altered": "differs",
        "missing": "missing",
        "surplus": "differs",
    }
    assert row_multiset(backups.restore(replica, "notes")) == row_multiset(rows)
    assert (
        len(original_files & set(backups.restore(replica, "notes").inputFiles())) == 2
    )
    assert {
        row.state for row in backups.copy_backup(store, replica, "notes").collect()
    } == {"same"}


def test_repair_replaces_missing_and_corrupt_files(spark, store, tmp_path):
    rows = [("lost", "a"), ("corrupt", "a"), ("sound", "a")]
    replica = TableStore(spark, str(tmp_path / "copy"))
    backups.back_up(store, {"notes": table(spark, SCHEMA, rows)}, BackupLayout(["day"]))
    backups.copy_backup(store, replica, "notes")
    # Simulate a missing partition and a corrupt file in the replica.
    shutil.rmtree(next(tmp_path.glob("copy/**/*=lost~")))
    next(tmp_path.glob("copy/**/*=corrupt~/*.parquet")).write_bytes(
        b"no longer a Parquet file"
    )

    states_df = backups.copy_backup(store, replica, "notes").select("day", "state")
    assert dict(states_df.collect()) == {
        "lost": "missing",
        "corrupt": "missing",
        "sound": "same",
    }
    assert row_multiset(backups.restore(replica, "notes")) == row_multiset(rows)


def test_restore_database_reads_single_replica_partition(spark, sample_dir, tmp_path):
    scans_df = read_table(spark, sample_dir, "catalog_scans")
    columns_df = read_table(spark, sample_dir, "catalog_columns")
    report_df = databases.back_up_databases(
        scans_df, columns_df, str(tmp_path / "a"), str(tmp_path / "b")
    )
    server, database, *_ = report_df.orderBy(report_df.row_count.desc()).first()
    restored_df = databases.restore_database(
        TableStore(spark, str(tmp_path / "b")), server, database
    )
    expected_df = columns_df.where(
        (columns_df.server_name == server) & (columns_df.database_name == database)
    )
    assert row_multiset(restored_df) == row_multiset(expected_df)
    assert len({file.rpartition("/")[0] for file in restored_df.inputFiles()}) == 1


def test_partial_restore_pushes_filters_down_to_sorted_files(spark, store):
    df = spark.range(1000).selectExpr("id % 7 AS server", "id * 13 % 10 AS db", "id")
    backups.back_up(store, {"t": df}, BackupLayout(["server", "db"], buckets=2))
    restored_df = backups.restore(store, "t", {"server": 3, "db": 4})
    assert row_multiset(restored_df) == row_multiset(df.where("server = 3 AND db = 4"))
    pushed_filters = plan_of(restored_df).partition("PushedFilters")[2]
    assert "(server,3)" in pushed_filters and "(db,4)" in pushed_filters
    for file in restored_df.inputFiles():
        unit_keys = pq.ParquetFile(file.removeprefix("file://")).read(["server", "db"])
        assert unit_keys == unit_keys.sort_by(
            [("server", "ascending"), ("db", "ascending")]
        )
