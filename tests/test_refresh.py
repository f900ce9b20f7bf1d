"""Test catalog refresh across loads: reruns, restarts, late-arriving scans and rejected input."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tablesync.operators.dimension import END_OF_TIME
from tablesync.plans.catalog import history, inventory, queries, refresh, sql
from tablesync.plans.catalog.history import COLUMN_HISTORY
from tablesync.plans.catalog.raw import RawCatalog, is_database
from tablesync.plans.catalog.staging import STAGED_COLUMNS
from tablesync.plans.catalog.validation import QUARANTINE
from tablesync.sources.store import TableStore
from tests.support import assert_matches_sql, row_multiset, plan_of, raw_catalog


def make_catalog_from_scans(spark, *scans):
    """Build a raw catalog from (database, day in January, column definitions) tuples.

    Each scan contains one table, whose columns are given as (name, type) pairs.
    """
    database_list = [(1, "sales", None), (2, "stock", None)]
    scan_rows, tables, columns = [], [], []
    for database, day, column_types in scans:
        scan_key = ("srv", database, datetime(2024, 1, day))
        scan_rows.append(
            (
                2 * day + (database == "stock"),
                *scan_key,
                scan_key[2],
                database_list,
                None,
            )
        )
        tables.append((*scan_key, "dbo", "t", "BASE TABLE", 1))
        for name, data_type in column_types:
            columns.append(
                (*scan_key, "dbo", "t", name, 1, "NO", data_type, None, 1, False)
            )
    return raw_catalog(spark, scans=scan_rows, tables=tables, columns=columns)


INITIAL_SCANS = [
    ("sales", 1, [("a", "int"), ("b", "int"), (None, "int")]),
    ("stock", 1, [("a", "int")]),
]
LATE_SCAN = ("sales", 5, [("a", "date"), ("b", "int")])
SECOND_SCAN = ("sales", 9, [("a", "text")])


def sales_versions(store):
    history_df = store.read(COLUMN_HISTORY.name).where("database_name = 'sales'")
    validity_exprs = ["day(row_effective_date)", "row_expiration_date"]
    return row_multiset(
        history_df.selectExpr("column_name", "data_type", *validity_exprs)
    )


def test_refresh_handles_interruption_rerun_and_late_scan(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=64)
    refresh.refresh_catalog(store, make_catalog_from_scans(spark, *INITIAL_SCANS))
    assert [row.verdict for row in store.read(QUARANTINE).collect()] == ["null_name"]
    initial_columns = row_multiset(store.read("columns"))
    initial_files = set(store.read(COLUMN_HISTORY.name).inputFiles())

    refresh.stage_load(
        store, make_catalog_from_scans(spark, *INITIAL_SCANS, SECOND_SCAN)
    )
    refresh.merge_current_state(store)
    store = TableStore(spark, store.root)
    assert row_multiset(store.published().read("columns")) == initial_columns
    with pytest.raises(RuntimeError, match="previous load"):
        refresh.stage_load(store, make_catalog_from_scans(spark, SECOND_SCAN))

    refresh.finish_load(store)
    counts = {
        step: row_count
        for step, row_count in refresh.step_counts(store).collect()
        if row_count
    }
    assert counts == {"column_merge": 2, "column_expiry": 1}
    assert len(initial_files & set(store.read(COLUMN_HISTORY.name).inputFiles())) == 1

    counts = refresh.refresh_database(
        store,
        make_catalog_from_scans(spark, *INITIAL_SCANS, LATE_SCAN, SECOND_SCAN),
        "srv",
        "sales",
    )
    assert [row.row_count for row in counts.collect()] == [0] * 6
    jan_5, jan_9 = date(2024, 1, 5), date(2024, 1, 9)
    assert sales_versions(store) == row_multiset(
        [
            ("a", "int", 1, jan_5),
            ("a", "date", 5, jan_9),
            ("a", "text", 9, END_OF_TIME),
            ("b", "int", 1, jan_9),
        ]
    )
    column_types = store.read("columns").select("database_name", "data_type")
    assert row_multiset(column_types) == row_multiset(
        [("sales", "text"), ("stock", "int")]
    )
    assert len(initial_files & set(store.read(COLUMN_HISTORY.name).inputFiles())) == 1


def test_conflicting_source_is_rejected_and_corrected_retry_succeeds(spark, store):
    with pytest.raises(Exception, match="different rows for one key"):
        refresh.refresh_catalog(
            store,
            make_catalog_from_scans(spark, ("sales", 1, [("a", "int"), ("a", "text")])),
        )
    store = TableStore(spark, store.root)
    assert "columns" not in store.published()

    refresh.refresh_catalog(
        store, make_catalog_from_scans(spark, ("sales", 1, [("a", "int")]))
    )
    assert sales_versions(store) == row_multiset([("a", "int", 1, END_OF_TIME)])


def test_history_rejects_out_of_order_scan_and_incomplete_backfill(spark, store):
    history.load_history(
        store,
        COLUMN_HISTORY,
        make_catalog_from_scans(spark, *INITIAL_SCANS, SECOND_SCAN),
    )
    assert history.load_history(
        store, COLUMN_HISTORY, make_catalog_from_scans(spark, SECOND_SCAN)
    ).isEmpty()
    with pytest.raises(ValueError, match="newer scan"):
        history.load_history(
            store, COLUMN_HISTORY, make_catalog_from_scans(spark, LATE_SCAN)
        )
    with pytest.raises(ValueError, match="without its applied scan"):
        history.backfill_late_scans(
            store,
            [COLUMN_HISTORY],
            make_catalog_from_scans(spark, LATE_SCAN, SECOND_SCAN),
        )


def test_database_filter_and_projection_are_pushed_down(spark, sample_dir, capsys):
    catalog = RawCatalog.read(spark, sample_dir).where(is_database("srv", "sales"))
    inventory.tables(catalog).explain("formatted")
    file_scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "PushedFilters" in node
    ]
    assert file_scans
    assert all(
        "EqualTo(database_name,sales)" in scan and "data_type" not in scan
        for scan in file_scans
    )


def test_incremental_load_skips_rows_from_applied_scans(spark, store):
    catalog = make_catalog_from_scans(spark, *INITIAL_SCANS, LATE_SCAN, SECOND_SCAN)
    history.mark_scans_applied(store, catalog.scans.where("day(scanned_at) < 9"))
    pruned_catalog = history.prune_catalog_to_new_scans(
        store, catalog, history.unapplied_scans(store, catalog.scans)
    )
    assert {row.scanned_at.day for row in pruned_catalog.columns.collect()} == {9}


def test_previously_expired_versions_are_not_rewritten(spark, store):
    def get_expired_versions():
        expired_df = store.read(COLUMN_HISTORY.name).where("row_is_current = 'N'")
        return row_multiset(expired_df.selectExpr("*", "input_file_name()"))

    history.load_history(
        store, COLUMN_HISTORY, make_catalog_from_scans(spark, *INITIAL_SCANS, LATE_SCAN)
    )
    before = get_expired_versions()
    history.load_history(
        store, COLUMN_HISTORY, make_catalog_from_scans(spark, SECOND_SCAN)
    )
    after = get_expired_versions()
    assert before < after
    assert (before.total(), after.total()) == (1, 3)


def test_databases_and_quarantine_are_independent_of_arrival_order(
    spark, store, odd_dir
):
    catalog = RawCatalog.read(spark, odd_dir)
    single_load_store = TableStore.temporary(spark)
    for scan_filter in (
        "received_at < TIMESTAMP_NTZ '2024-02-21' AND scan_id % 3 > 0",
        "true",
    ):
        refresh.refresh_catalog(
            store, catalog.with_scans(catalog.scans.where(scan_filter))
        )
    assert_matches_sql(store.read("databases"), odd_dir, sql.DATABASE_SYNC)
    refresh.stage_load(single_load_store, catalog)
    assert row_multiset(store.read(QUARANTINE)) == row_multiset(
        single_load_store.read(QUARANTINE)
    )


def test_stale_database_list_from_another_database_does_not_revert_state(spark, store):
    for database, day, names in (
        ("a", 10, ["a", "b", "new"]),
        ("b", 5, ["a", "b", "dropped"]),
    ):
        scanned_at = datetime(2024, 1, day)
        database_list = [(1, name, None) for name in names]
        scans = [(day, "srv", database, scanned_at, scanned_at, database_list, None)]
        refresh.refresh_catalog(store, raw_catalog(spark, scans=scans))
    databases = store.read("databases").select("database_name", "inserted_by_scan")
    assert dict(databases.collect()) == {"a": 5, "b": 5, "new": 10}


def test_quarantine_retains_invalid_rows_and_releases_rows_once_scan_is_listed(
    spark, store
):
    early_catalog = make_catalog_from_scans(
        spark, *INITIAL_SCANS, ("stock", 5, [("early", "int")])
    )
    refresh.refresh_catalog(
        store,
        early_catalog.with_scans(early_catalog.scans.where("day(scanned_at) = 1")),
    )
    assert store.read(QUARANTINE).count() == 3

    aborted_catalog = make_catalog_from_scans(spark, ("stock", 2, [("aborted", "int")]))
    refresh.refresh_database(
        store, replace(aborted_catalog, scans=early_catalog.scans), "srv", "stock"
    )
    assert row_multiset(
        store.read(QUARANTINE).select("database_name", "column_name", "verdict")
    ) == row_multiset(
        [
            ("sales", None, "null_name"),
            ("stock", None, "unlisted_scan"),
            ("stock", "aborted", "unlisted_scan"),
        ]
    )
    assert (
        store.read("columns").where("database_name = 'stock'").first().column_name
        == "early"
    )


def test_staging_deduplicates_unchanged_columns_across_scans(spark, store):
    unchanged_scans = [("sales", day, [("a", "int")]) for day in range(1, 20)]
    refresh.stage_load(store, make_catalog_from_scans(spark, *unchanged_scans))
    assert store.read(STAGED_COLUMNS).count() == 1


def test_without_broadcasts_raw_columns_are_read_and_shuffled_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(queries.column_merge_preview(session, sample_dir))
    plan_above_scan, _ = plan.split("catalog_columns.parquet")
    assert plan_above_scan.rpartition("partial_bit_or")[2].count("Exchange") == 1
