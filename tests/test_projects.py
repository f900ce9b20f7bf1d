"""Test idempotent project setup and schema change impact analysis."""

import json
from datetime import datetime

import pytest

from tablesync.plans.catalog.drift import dropped_or_retyped_columns
from tablesync.plans.corpus.ingest import set_conventions, ingest_files
from tablesync.plans.projects import deployment, objects, queries, rules
from tests.support import row_multiset, raw_catalog, table

JAN = datetime(2024, 1, 1)
FEB = datetime(2024, 2, 1)


def test_newer_definition_replaces_only_its_own_project(spark, store):
    def deploy_steps(*steps):
        rows = [
            (1, project, timestamp, "f.sql", cell, None, None)
            for project, timestamp, cell in steps
        ]
        deployment.replace_manifests(store, table(spark, "project_cells", rows))

    deploy_steps(("a", JAN, "one"), ("a", JAN, "two"), ("b", FEB, "kept"))
    for _ in range(2):
        deploy_steps(("a", FEB, "new"), ("a", FEB, "new"), ("b", JAN, "too old"))
    stored_df = store.read(deployment.MANIFESTS).select("project_name", "cell_name")
    assert row_multiset(stored_df) == row_multiset([("a", "new"), ("b", "kept")])


def test_stored_connection_is_never_overwritten(spark, store):
    def register_connection(name, definition, timestamp):
        rows = [(1, 1, "p", "connection", name, definition, timestamp)]
        objects.register_connections(store, table(spark, "shared_objects", rows))

    register_connection("main", None, FEB)
    register_connection("main", '{"server_name": "x"}', JAN)
    register_connection("Main", '{"server_name": "y"}', JAN)
    stored_df = store.read(objects.CONNECTIONS).select("connection_name", "server_name")
    assert row_multiset(stored_df) == row_multiset([("main", None), ("Main", "y")])


def test_reimport_replaces_packages_only_for_reimported_project(spark, store):
    notebook = json.dumps({"cells": [{"cell_type": "code", "source": "x"}] * 2})
    file_row = ("r", JAN, "C:\\repos\\r\\n.ipynb", JAN, 1, None, notebook)
    ingest_files(store, table(spark, "repo_files", [file_row]))

    def import_from(*paths):
        rows = [
            (project_id, 1, "p", path, None) for project_id, path in enumerate(paths)
        ]
        projects = table(spark, "projects", rows)
        deployment.import_notebooks(
            store, deployment.resolve_notebook_projects(store, projects)
        )

    import_from("R/N", "r\\n.ipynb")
    import_from("r/gone")
    stored_df = deployment.imported_notebooks(store).select(
        "project_id", "sequence_number", "status"
    )
    assert row_multiset(stored_df) == row_multiset(
        [(0, None, "missing"), (1, 100, "imported"), (1, 200, "imported")]
    )


def test_new_projects_get_stable_ids_above_existing_ids(spark, store):
    registry = table(spark, "projects", [(7, 1, "known", None, None)])

    def register(*names):
        rows = [(1, name, JAN, "f.sql", "cell", None, None) for name in names]
        deployment.register_projects(
            store, registry, table(spark, "project_cells", rows)
        )

    register("known", "new", "new")
    register("known", "another", "new")
    stored_df = store.read(deployment.PROJECTS).select("project_id", "project_name")
    assert row_multiset(stored_df) == row_multiset(
        [(7, "known"), (8, "new"), (9, "another")]
    )


def test_exclusion_rules(spark):
    projects = [
        (10, 1, "metadata refresh b"),
        (2, 1, "Metadata Refresh"),
        (3, 1, "Backup"),
    ]
    projects = table(
        spark, "projects", [(*project, None, None) for project in projects]
    )
    stored_df = table(
        spark, "rule_constraints", [("old", 5, None, 2, 4, "2", None, None)]
    )

    def rebuild(rules_df, *rule_ids):
        config = table(
            spark, "app_config", [(n, "rule", *rules.EXCLUSION, None) for n in rule_ids]
        )
        return rules.rebuild_exclusions(rules_df, projects, config).rules.drop("is_new")

    compare_cols = ["project_id", "rule_id", "referenced_projects"]
    rebuilt_twice_df = rebuild(rebuild(stored_df, 4), 4)
    without_rule_df = rebuild(stored_df)
    assert row_multiset(rebuilt_twice_df.select(compare_cols)) == row_multiset(
        [(2, 4, "2,10"), (10, 4, "2,10")]
    )
    assert row_multiset(without_rule_df.select(compare_cols)) == row_multiset(
        [(2, 4, "2"), (2, None, "2,10"), (10, None, "2,10")]
    )
    with pytest.raises(ValueError, match="more than once"):
        rebuild(stored_df, 4, 5)


def test_type_change_is_detected_across_scans_with_null_type_or_missing_column(spark):
    type_histories = {
        "unread": ["int", None, "text"],
        "returned": ["int", "absent", "text"],
        "same": ["int", None, "int"],
        "new": ["absent", None, "int"],
    }
    scan_times = [datetime(2024, month, 1) for month in (1, 2, 3)]
    columns = [
        ("srv", "db", scanned_at, "dbo", "t", name, 1, "NO", data_type, None, 1, False)
        for name, data_types in type_histories.items()
        for scanned_at, data_type in zip(scan_times, data_types)
        if data_type != "absent"
    ]
    scans = [
        (n, "srv", "db", scanned_at, scanned_at, [], None)
        for n, scanned_at in enumerate(scan_times)
    ]
    result = dropped_or_retyped_columns(
        raw_catalog(spark, scans=scans, columns=columns)
    )
    expected = [(name, "int", "text") for name in ("unread", "returned")]
    assert row_multiset(
        result.select("column_name", "old_type", "new_type")
    ) == row_multiset(expected)
