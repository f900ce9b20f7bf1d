"""Tests for log retention: cutoff handling, idempotent reruns and restart behavior."""

from datetime import datetime, timedelta

import pytest

from tablesync.plans.logs import retention
from tablesync.sources.store import TableStore
from tests.support import row_multiset, table

AS_OF = datetime(2024, 4, 1)
CUTOFF = AS_OF - timedelta(days=10)


def test_purge_resumes_after_restart_and_is_idempotent(spark, store):
    timestamps = [CUTOFF - timedelta(microseconds=1), CUTOFF, None]
    rows = [
        (
            log_id,
            database,
            1,
            1,
            "trace",
            None,
            None,
            ts,
            datetime(2024, 1, 1),
            None,
            None,
        )
        for database in ("control", "framework")
        for log_id, ts in enumerate(timestamps)
    ]
    config = [
        (1, "retention", database, "trace", "10")
        for database in ("control", "framework")
    ]
    policies = retention.retention_policies(table(spark, "app_config", config))
    retention.store_log(store, table(spark, "run_log", rows * 2))
    files_before = set(store.read(retention.LOG).inputFiles())

    def run_purge(target_store):
        report_df = retention.purge_log(target_store, policies, AS_OF)
        return row_multiset(
            report_df.select("deleted_rows", "kept_rows", "oldest_kept")
        )

    retention.purge_database(store, "control", policies, AS_OF)
    restarted_store = TableStore(spark, store.root)
    assert restarted_store.read(retention.LOG).count() == 10
    assert run_purge(restarted_store) == row_multiset([(2, 4, CUTOFF)] * 2)
    assert set(restarted_store.read(retention.LOG).inputFiles()) < files_before
    assert run_purge(restarted_store) == row_multiset([(0, 4, CUTOFF)] * 2)


def test_purge_does_not_read_recent_partitions(spark, store, tmp_path):
    timestamps = [CUTOFF - timedelta(days=1), CUTOFF + timedelta(days=1)]
    rows = [
        (1, "control", 1, 1, "trace", None, None, ts, ts, None, None)
        for ts in timestamps
    ]
    retention.store_log(store, table(spark, "run_log", rows))
    (recent_file,) = tmp_path.rglob(f"*{timestamps[1].date()}*/*.parquet")
    recent_file.write_text("Made up for the test: reading this would fail.")
    config_df = table(spark, "app_config", [(1, "retention", "control", "trace", "10")])
    retention.purge_database(
        store, "control", retention.retention_policies(config_df), AS_OF
    )
    assert store.pieces(retention.LOG) == [f"control~trace~{timestamps[1].date()}~"]


@pytest.mark.parametrize(("period", "rewritten"), [("day", 0), ("week", 1)])
def test_purge_rewrites_only_partition_spanning_cutoff(
    spark, store, tmp_path, period, rewritten
):
    timestamps = [CUTOFF + timedelta(days=days, hours=12) for days in range(-15, 3)]
    rows = [
        (1, "control", 1, 1, log_type, None, None, logged_at, ts, None, None)
        for ts in timestamps
        for log_type, logged_at in [
            ("trace", ts),
            ("trace", None),
            ("run", ts),
            ("audit", ts),
        ]
    ]
    retention.store_log(store, table(spark, "run_log", rows), period)
    files_before = set(store.read(retention.LOG).inputFiles())
    for unexpired_file in set(tmp_path.rglob("*.parquet")) - set(
        tmp_path.rglob("*~trace~*/*")
    ):
        unexpired_file.write_text("Made up for the test: reading this would fail.")
    config = [
        (1, "retention", "control", "trace", "10"),
        (2, "retention", "control", "run", "90"),
    ]
    policies = retention.retention_policies(table(spark, "app_config", config))

    retention.purge_database(store, "control", policies, AS_OF)
    trace_partitions = [
        name for name in store.pieces(retention.LOG) if "~trace~" in name
    ]
    retained_df = store.read(retention.LOG, pieces=trace_partitions).select("logged_at")
    assert row_multiset(retained_df) == row_multiset([ts] for ts in timestamps[-3:])
    assert store.read(retention.PURGED).groupBy().sum("deleted_rows").first()[0] == 15
    assert len(set(store.read(retention.LOG).inputFiles()) - files_before) == rewritten
