"""Test that query plans for large catalogs minimize shuffles without changing results."""

import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablesync.operators import shares
from tablesync.operators.changes import apply_changes
from tablesync.operators.dimension import dimension_as_of
from tablesync.operators.snapshots import NUMBER, compute_snapshot_changes
from tablesync.plans.catalog import (
    current,
    drift,
    history,
    inventory,
    queries,
    refresh,
    reports,
)
from tablesync.plans.catalog.raw import RawCatalog
from tests.support import row_multiset, plan_of, raw_catalog

ROW_SHUFFLE_PATTERN = re.compile(
    r"Exchange hashpartitioning\((?:_share_hash|key_hash|_piece)#"
)
TABLES = {"small": 8, "large": 100}
TOTAL_TABLE_COUNT = sum(TABLES.values())


@pytest.fixture
def catalog(spark, monkeypatch):
    """Build a catalog with two databases, each scanned twice.

    In each table, the second scan changes one column's type and renames another.
    Row thresholds are lowered so that this small dataset triggers the large-catalog plans.
    """
    monkeypatch.setattr(shares, "_ROWS_PER_TASK", 1600)
    monkeypatch.setattr(shares, "_FEW_ROWS", 1, raising=False)
    rows = {
        name: []
        for name in ("scans", "tables", "columns", "constraints", "key_columns")
    }
    database_list = [(index, name, None) for index, name in enumerate(TABLES)]
    for day, column_types in (
        (1, {"a": "int", "b": "int"}),
        (2, {"a": "date", "c, ": "int"}),
    ):
        for database, table_count in TABLES.items():
            scan_key = ("srv", database, datetime(2024, 1, day))
            rows["scans"].append(
                (len(rows["scans"]), *scan_key, scan_key[2], database_list, None)
            )
            for object_id in range(table_count):
                table_key = (*scan_key, "dbo", f"t{object_id}")
                rows["tables"].append((*table_key, "BASE TABLE", object_id))
                rows["constraints"].append((*table_key, "pk", "PRIMARY KEY"))
                rows["key_columns"].append((*table_key, "pk", "a"))
                for name, data_type in column_types.items():
                    rows["columns"].append(
                        (*table_key, name, 1, "NO", data_type, None, object_id, False)
                    )
    return raw_catalog(spark, **rows)


@pytest.fixture
def written_plans(monkeypatch):
    plans = []

    def record_plan_and_write(writer, path, write=DataFrameWriter.parquet):
        plans.append(plan_of(writer._df))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def assert_only_large_database_is_split(df):
    partitions = df.select("database_name", F.spark_partition_id()).collect()
    assert (
        len({partition_id for name, partition_id in partitions if name == "small"}) == 1
    )
    assert (
        len({partition_id for name, partition_id in partitions if name == "large"}) > 1
    )


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return the row count of each shuffle that includes table_name."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange" and "table_name#" in node.output().toString():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_refresh(catalog, store, written_plans):
    refresh.refresh_catalog(store, catalog)
    expected = [
        ("srv", name, True, n, 2 * n, n, 4 * n, 0, 2 * n) for name, n in TABLES.items()
    ]
    assert row_multiset(refresh.stored_counts(store)) == row_multiset(expected)
    column_plans = "".join(plan for plan in written_plans if "char_max_length" in plan)
    assert (
        len(ROW_SHUFFLE_PATTERN.findall(column_plans)) == 3
    ), "One for staging, and one for each merge"


def test_changes_apply_to_stored_rows_regardless_of_scan_partitioning(catalog, store):
    spec = current.COLUMNS.spec
    stored_df = inventory.columns(catalog.previous()).select(*spec.keys, *spec.compare)
    stored_df = store.save("columns", stored_df)
    changes = compute_snapshot_changes(
        inventory.column_snapshots(catalog.latest()), spec, stored_df
    )
    state = apply_changes(stored_df, store.save("changes", changes), spec, NUMBER)
    expected = [("a", "date"), ("c, ", "int")] * TOTAL_TABLE_COUNT
    assert row_multiset(state.select("column_name", "data_type")) == row_multiset(
        expected
    )


def test_reconciliation_after_two_loads(catalog, store):
    for load in (catalog.previous(), catalog.latest()):
        snapshots = inventory.column_snapshots(load)
        current.merge_current(store, current.COLUMNS, snapshots)
        history.merge_history(store, history.COLUMN_HISTORY, snapshots)
    columns = refresh.reconcile_columns(store)
    result = columns.select("column_name", "in_current", "versions", "open_versions")
    expected = [("a", True, 2, 1), ("b", False, 1, 0), ("c, ", True, 1, 1)]
    assert row_multiset(result) == row_multiset(expected * TOTAL_TABLE_COUNT)
    assert plan_of(columns).count("Exchange") == 1


def test_tables_from_other_scans_are_filtered_before_shuffle(catalog):
    tables = inventory.tables(catalog.latest())
    assert row_multiset(
        tables.select("has_identity", "has_primary_key")
    ) == row_multiset([("N", "Y")] * TOTAL_TABLE_COUNT)
    assert "_sieve_bits" in plan_of(tables)


def test_incremental_history_load(catalog, store, written_plans):
    history.load_history(store, history.COLUMN_HISTORY, catalog.previous())
    written_plans.clear()
    changes = history.load_history(store, history.COLUMN_HISTORY, catalog.latest())
    expected = [("versioned",), ("expired",), ("inserted",)]
    assert row_multiset(changes.select("action")) == row_multiset(
        expected * TOTAL_TABLE_COUNT
    )
    assert sum(bool(ROW_SHUFFLE_PATTERN.search(plan)) for plan in written_plans) == 1


def test_initial_history_load(catalog, store, written_plans):
    history.merge_history(
        store, history.COLUMN_HISTORY, inventory.column_snapshots(catalog)
    )
    assert (
        store.read("column_history").select("column_sk").distinct().count()
        == 4 * TOTAL_TABLE_COUNT
    )
    assert len(ROW_SHUFFLE_PATTERN.findall("".join(written_plans))) == 1


def test_preview_does_not_reshuffle_inputs(catalog, store):
    stored_df = store.save("columns", inventory.columns(catalog.previous()))
    preview = current.preview_column_merge(
        inventory.column_snapshots(catalog.latest()), stored_df
    )
    assert "Exchange" not in plan_of(preview).partition("Union")[0]
    expected = [("a", "update"), ("b", "delete"), ("c, ", "insert")]
    assert row_multiset(preview.select("column_name", "action")) == row_multiset(
        expected * TOTAL_TABLE_COUNT
    )


def test_initial_column_merge(catalog, store, written_plans):
    current.merge_current(store, current.COLUMNS, inventory.column_snapshots(catalog))
    assert store.read("columns").count() == 2 * TOTAL_TABLE_COUNT
    assert store.read(current.COLUMNS.changes).count() == 5 * TOTAL_TABLE_COUNT
    assert len(ROW_SHUFFLE_PATTERN.findall("".join(written_plans))) == 1


def test_table_snapshots(catalog):
    assert_only_large_database_is_split(inventory.table_snapshots(catalog).rows)


def test_computing_table_flags_reshuffles_only_split_databases(catalog):
    is_identity = F.expr("column_name = 'a' AND object_id < 5")
    catalog = replace(
        catalog, columns=catalog.columns.withColumn("is_identity", is_identity)
    )
    changes = compute_snapshot_changes(
        inventory.table_snapshots(catalog), current.TABLES.spec
    )
    expected = [
        (f"t{n}", "NY"[n < 5], "Y")
        for table_count in TABLES.values()
        for n in range(table_count)
    ]
    flags = changes.select(
        "key.table_name", "after.has_identity", "after.has_primary_key"
    )
    assert row_multiset(flags) == row_multiset(expected)
    table_row_count = TOTAL_TABLE_COUNT + TABLES["large"]
    key_count = TOTAL_TABLE_COUNT
    identity_count = 5 * len(TABLES)
    assert sum(get_shuffle_row_counts(changes)) == 2 * (
        table_row_count + key_count + identity_count
    )


def test_latest_columns(catalog):
    assert_only_large_database_is_split(inventory.columns(catalog.latest()))


def test_dimension_rows_are_packed_for_surrogate_key_assignment(
    spark, catalog, written_plans, monkeypatch
):
    monkeypatch.setattr(RawCatalog, "read", lambda *_: catalog)
    dimension_df = queries.create_column_dimension(spark, "unread")
    tables = [
        (database, f"t{n}") for database, count in TABLES.items() for n in range(count)
    ]
    names = sorted((*table, column) for table in tables for column in ("a", "c, "))
    keys = dimension_df.select(
        "column_sk", "table_catalog", "table_name", "column_name"
    ).collect()
    assert sorted(keys) == [(key, *name) for key, name in enumerate(names, 1)]
    shuffle_input = (
        "".join(written_plans)
        .partition("Exchange rangepartitioning")[2]
        .splitlines()[1]
    )
    assert "AS _packed#" in shuffle_input


def test_live_drift_computes_scanned_columns_once(spark, sample_dir):
    files = queries.live_column_drift(spark, sample_dir).inputFiles()
    assert not [file for file in files if "catalog_columns" in file]


def test_dimension_as_of_date(catalog):
    as_of_df = dimension_as_of(
        history.COLUMN_HISTORY.versions(catalog), [date(2024, 1, 1)]
    )
    assert row_multiset(as_of_df.select("column_name")) == row_multiset(
        [("a",), ("b",)] * TOTAL_TABLE_COUNT
    )
    assert_only_large_database_is_split(as_of_df)


def test_scan_numbering_shuffles_only_by_database(catalog, written_plans):
    numbered_df = catalog.with_scans(catalog.scans.union(catalog.scans)).calendar
    assert row_multiset(numbered_df.select("scan_id", NUMBER)) == row_multiset(
        [(0, 1), (1, 1), (2, 2), (3, 2)]
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", "".join(written_plans)
    )
    assert {re.sub(r"#\d+", "", keys) for keys in shuffle_keys} == {
        "server_name, database_name"
    }


def test_table_definitions(catalog):
    definitions = reports.table_definitions(catalog)
    assert "explode([0,1,2," not in plan_of(
        definitions
    ), "Small calendars are not copied"
    assert row_multiset(definitions.select("column_list", "key_list")) == row_multiset(
        [("a,c, ", "a")] * TOTAL_TABLE_COUNT
    )


def test_column_lists_are_built_after_a_single_shuffle(catalog):
    assert get_shuffle_row_counts(reports.table_definitions(catalog)) == [
        4 * TOTAL_TABLE_COUNT
    ]


def test_rename_candidates(catalog, written_plans):
    pairs = drift.rename_candidates(catalog).select("old_name", "new_name")
    assert row_multiset(pairs) == row_multiset([("b", "c, ")] * TOTAL_TABLE_COUNT)
    assert "packed#" in "".join(written_plans)


def test_breaking_changes(catalog):
    result = drift.breaking_changes(catalog)
    assert "packed#" in plan_of(result)
    expected = [("a", "type_changed"), ("b", "column_dropped")]
    assert row_multiset(result.select("column_name", "kind")) == row_multiset(
        expected * TOTAL_TABLE_COUNT
    )


def test_dropped_tables_and_columns_are_distinguished_in_one_shuffle(catalog):
    remaining_columns = catalog.columns.where("object_id > 0 OR day(scanned_at) = 1")
    result = drift.breaking_changes(replace(catalog, columns=remaining_columns))
    expected = [("a", "type_changed"), ("b", "column_dropped")] * (
        TOTAL_TABLE_COUNT - len(TABLES)
    )
    expected += [("a", "table_dropped"), ("b", "table_dropped")] * len(TABLES)
    assert row_multiset(result.select("column_name", "kind")) == row_multiset(expected)
    assert get_shuffle_row_counts(result) == [remaining_columns.count()]
