"""Tests that streaming results are independent of batch boundaries, order, replays and restarts."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tablesync.plans.corpus import ingest
from tablesync.plans.logs.retention import LOG
from tablesync.sources.store import TableStore, append
from tablesync.sources.tables import read_table, stream_table
from tablesync.streaming import catalog, files, logs
from tablesync.streaming.sink import start_stream
from tests.support import row_multiset, table

JOBS = {
    "tables": ("catalog_scans", catalog.refresh_tables, [catalog.CURRENT_TABLES]),
    "columns": ("catalog_columns", catalog.upsert_columns, [catalog.KNOWN_COLUMNS]),
    "files": ("repo_files", files.upsert_files, [ingest.FILES, ingest.NOTEBOOK_CELLS]),
    "log": ("run_log", logs.land_rows, [LOG]),
    "runs": ("run_log", logs.update_runs, [logs.RUNS]),
    "rates": ("run_log", logs.update_failure_rates, [logs.FAILURE_RATES]),
    "durations": ("run_log", logs.update_package_durations, [logs.PACKAGE_DURATIONS]),
}


@pytest.mark.parametrize(("source", "apply_batch", "results"), JOBS.values(), ids=JOBS)
def test_overlapping_and_empty_batches_match_single_batch(
    spark, odd_dir, store, source, apply_batch, results
):
    if apply_batch is catalog.refresh_tables:
        apply_batch = partial(apply_batch, data_dir=odd_dir)
    source_df = read_table(spark, odd_dir, source)
    single_batch_store = TableStore.temporary(spark)
    apply_batch(single_batch_store, source_df)

    arrow_table = source_df.toArrow()
    one_third = arrow_table.num_rows // 3
    for batch in (
        arrow_table[one_third:],
        arrow_table[:0],
        arrow_table[: 2 * one_third],
    ):
        apply_batch(store, spark.createDataFrame(batch, source_df.schema))
    for table_name in results:
        expected = row_multiset(single_batch_store.read(table_name))
        assert expected
        assert row_multiset(store.read(table_name)) == expected


def test_batches_are_applied_exactly_once_across_crashes(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    for config_id in range(3):
        config_df = table(spark, "app_config", [(config_id, "", "", None, None)])
        config_df.coalesce(1).write.mode("append").parquet(input_dir)

    def append_batch(target_store, batch_df):
        target_store.write({"ids": append(batch_df.select("config_id"))})

    def append_then_crash(target_store, batch_df):
        is_second_batch = "ids" in target_store
        append_batch(target_store, batch_df)
        if is_second_batch:
            raise OSError("lost the cluster")

    def run_stream(apply_batch):
        stream_df = stream_table(spark, input_dir, "app_config", files_per_batch=1)
        start_stream(
            stream_df, TableStore(spark, store.root), apply_batch
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        run_stream(append_then_crash)
    run_stream(append_batch)
    # Delete the last checkpoint commit so Spark replays a batch the store has already saved.
    for commit_file in Path(urlparse(store.root).path, "_checkpoint", "commits").glob(
        "*2*"
    ):
        commit_file.unlink()
    run_stream(append_batch)
    assert row_multiset(TableStore(spark, store.root).read("ids")) == row_multiset(
        zip(range(3))
    )


def test_package_duration_uses_latest_start_within_six_hours(spark):
    start = datetime(2024, 3, 10)
    max_duration = timedelta(hours=6)
    events = [
        ("start", start - timedelta(hours=1)),
        ("start", start),
        ("fail", start),
        ("end", start + max_duration),
        ("end", start + max_duration + timedelta(microseconds=1)),
    ]
    schema = """log_id int, project_id int, run_id int, package_name string, event string,
                logged_at timestamp_ntz"""
    events_df = table(
        spark, schema, [(i, 1, 1, "load", *event) for i, event in enumerate(events)]
    )
    durations_df = logs.compute_package_durations(events_df).select(
        "log_id", "elapsed_micros"
    )
    assert dict(durations_df.collect()) == {2: 0, 3: 21_600_000_000, 4: None}


@pytest.mark.parametrize("job", ["runs", "durations", "columns", "files"])
def test_small_batch_rewrites_few_files(spark, data_root, tmp_path, job):
    source, apply_batch, (output_table, *_) = JOBS[job]
    source_df = read_table(spark, str(data_root / "sf0.01"), source)
    store = TableStore(spark, str(tmp_path))
    store.progress[logs.RUNS_PER_PIECE] = 100
    apply_batch(store, source_df)
    files_before = set(store.read(output_table).inputFiles())
    apply_batch(
        store, spark.createDataFrame(source_df.limit(1).toArrow(), source_df.schema)
    )
    assert (
        len(files_before - set(store.read(output_table).inputFiles()))
        <= len(files_before) / 3
    )
