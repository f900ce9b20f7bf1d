"""Tests that catalog steps keep each table's rows co-located and avoid shuffling on the full key."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tablesync.operators.snapshots import compute_snapshot_changes
from tablesync.plans.catalog import (
    current,
    drift,
    history,
    inventory,
    refresh,
    reports,
    staging,
    validation,
)
from tests.support import row_multiset, plan_of, raw_catalog

FINE_GRAINED_SHUFFLE_PATTERN = re.compile(
    r"Exchange hashpartitioning\(.*\b(?:table_name|column_name|key)#.*"
)


@pytest.fixture(scope="module")
def catalog(spark):
    """Build two scans of one table; the second changes one column's type and renames another."""
    rows = {
        name: []
        for name in ("scans", "tables", "columns", "constraints", "key_columns")
    }
    for day, column_types in (
        (1, {"a": "int", "b": "int"}),
        (2, {"a": "date", "c": "int"}),
    ):
        scan_key = ("srv", "sales", datetime(2024, 1, day))
        table_key = (*scan_key, "dbo", "t")
        rows["scans"].append((day, *scan_key, scan_key[2], [(1, "sales", None)], None))
        rows["tables"].append((*table_key, "BASE TABLE", 1))
        rows["constraints"].append((*table_key, "pk", "PRIMARY KEY"))
        rows["key_columns"].append((*table_key, "pk", "a"))
        for name, data_type in column_types.items():
            rows["columns"].append(
                (*table_key, name, 1, "NO", data_type, None, 1, False)
            )
    return raw_catalog(spark, **rows)


@pytest.fixture
def scattering(monkeypatch):
    """Return a function listing full-key shuffles in the given DataFrames and all writes so far."""
    plans = []

    def capture_plan_and_write(writer, path, original_write=DataFrameWriter.parquet):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda *dfs: FINE_GRAINED_SHUFFLE_PATTERN.findall(
        "\n".join([*plans, *map(plan_of, dfs)])
    )


def test_validation(catalog, store, scattering):
    counts_df = validation.validate_catalog(store, catalog)
    assert row_multiset(counts_df.groupBy("verdict").sum("row_count")) == row_multiset(
        [("ok", 10)]
    )
    assert not scattering(counts_df)


def test_merge_of_staged_columns(catalog, store, scattering):
    staging.stage_snapshots(store, catalog)
    staged = staging.staged_snapshots(store, staging.STAGED_COLUMNS)
    assert not scattering(compute_snapshot_changes(staged, current.COLUMNS.spec))


def test_refresh_staging_and_quarantine(catalog, store, scattering):
    refresh.stage_load(store, catalog.latest())
    assert store.read(validation.QUARANTINE).count() == 5
    assert (
        len(scattering()) == 1
    ), "Only the quarantined rows are shuffled whole, to drop copies"


def test_merge_into_stored_columns(catalog, store, scattering):
    for batch in (catalog.previous(), catalog.latest()):
        current.merge_current(store, current.COLUMNS, inventory.column_snapshots(batch))
    stored_df = store.read("columns").select("column_name", "data_type")
    assert row_multiset(stored_df) == row_multiset([("a", "date"), ("c", "int")])
    assert not scattering()


def test_column_inventory(catalog, scattering):
    columns_df = inventory.columns(catalog)
    assert row_multiset(
        columns_df.select("column_name", "primary_key")
    ) == row_multiset(zip("aabc", "YYNN"))
    assert not scattering(columns_df)


def test_staging_load(catalog, store, scattering):
    staging.load_staging(store, catalog)
    assert not scattering()


def test_incremental_history_load(catalog, store, scattering):
    for batch in (catalog.previous(), catalog.latest()):
        changes_df = history.load_history(store, history.COLUMN_HISTORY, batch)
    assert row_multiset(changes_df.select("action")) == row_multiset(
        [("versioned",), ("expired",), ("inserted",)]
    )
    assert not scattering()


def test_case_insensitive_merge(catalog, store, scattering):
    columns_df = inventory.columns(catalog)
    assert not scattering(
        current.merge_columns_ignoring_case(store, columns_df, columns_df)
    )


def test_initial_history_load(catalog, store, scattering):
    history.merge_history(
        store, history.COLUMN_HISTORY, inventory.column_snapshots(catalog)
    )
    assert not scattering()


def test_preview_against_stored_columns(catalog, store, scattering):
    stored_df = store.save("columns", inventory.columns(catalog.previous()))
    assert not scattering(
        current.preview_column_merge(inventory.column_snapshots(catalog), stored_df)
    )


def test_initial_column_merge(catalog, store, scattering):
    current.merge_current(store, current.COLUMNS, inventory.column_snapshots(catalog))
    assert not scattering()


def test_table_changes(catalog, scattering):
    assert not scattering(
        compute_snapshot_changes(
            inventory.table_snapshots(catalog), current.TABLES.spec
        )
    )


def test_dropped_or_retyped_columns(catalog, scattering):
    drift_df = drift.dropped_or_retyped_columns(catalog)
    assert row_multiset(drift_df.select("column_name", "change")) == row_multiset(
        [("a", "retyped"), ("b", "dropped")]
    )
    assert not scattering(drift_df)


def test_unselected_scans_are_filtered_before_shuffle(catalog):
    plan = plan_of(inventory.columns(catalog.latest()))
    pre_shuffle_plan = plan.partition("Exchange hashpartitioning")[2]
    assert "_sieve_bits" in pre_shuffle_plan.partition("Exchange")[0]


def test_preview_against_previous_scan(catalog, scattering):
    snapshots = inventory.column_snapshots(catalog)
    previous_df = inventory.columns(catalog.previous())
    assert not scattering(current.preview_column_merge(snapshots, previous_df))


def test_versions_computed_without_store(catalog, scattering):
    assert not scattering(history.COLUMN_HISTORY.versions(catalog))


def test_table_definitions(catalog, scattering):
    assert (
        len(scattering(reports.table_definitions(catalog))) == 0
    ), "Lists are built in place"


def test_environment_report_reads_raw_columns_once(catalog):
    assert "LocalTableScan" not in plan_of(reports.environment_differences(catalog))


def test_raw_column_changes(catalog, scattering):
    assert not scattering(
        drift.column_changes(catalog, ["ordinal_position", "data_type"])
    )


def test_raw_table_changes(catalog, scattering):
    assert not scattering(
        drift.column_changes(catalog, [], keys=current.TABLES.spec.keys)
    )
