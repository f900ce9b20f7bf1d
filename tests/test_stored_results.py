"""Tests that the tables persisted by each job are consistent with its report."""

import pytest

from tablesync.plans.catalog import current
from tablesync.plans.catalog import queries as catalog
from tablesync.plans.catalog.raw import DATABASE
from tablesync.plans.projects import deployment
from tablesync.plans.projects import queries as projects
from tablesync.plans.projects.sql import MANIFEST_IMPORT
from tablesync.sources.store import TableStore
from tests.support import assert_matches_sql, row_multiset, run_sql


@pytest.fixture(autouse=True)
def keep_the_store(store, monkeypatch):
    monkeypatch.setattr(TableStore, "temporary", lambda spark: store)


def test_case_insensitive_merge_persists_merged_and_conflicting_rows(
    spark, store, odd_dir
):
    report_rows = catalog.column_merge_ignoring_case(spark, odd_dir).collect()
    conflicts = [row for row in report_rows if row.action == "conflict"]
    merged_count = sum(
        row.target_rows if row.action == "conflict" else row.source_rows
        for row in report_rows
    )
    assert store.read(current.CASELESS_COLUMNS).count() == merged_count
    conflicting_count = store.read(current.COLLIDING_COLUMNS).count()
    assert (
        conflicting_count
        == sum(row.target_rows + row.source_rows for row in conflicts)
        > 0
    )


def test_flag_update_persists_new_values(spark, store, odd_dir):
    updates = catalog.database_flag_update(spark, odd_dir)
    updates = row_multiset(updates.select(*DATABASE, "new_create_date", "new_tracking"))
    stored_df = store.read("databases").select(
        *DATABASE, *current.DATABASES.spec.compare
    )
    assert updates and updates <= row_multiset(stored_df)


def test_redeploy_persists_packages_from_latest_files(spark, store, sample_dir):
    assert not projects.repo_redeploy(spark, sample_dir).isEmpty()
    columns = run_sql(sample_dir, MANIFEST_IMPORT).column_names
    stored_df = deployment.imported_steps(store).select(columns)
    assert_matches_sql(stored_df, sample_dir, MANIFEST_IMPORT)
