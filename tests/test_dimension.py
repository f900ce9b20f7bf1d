"""Tests for slowly changing dimensions: versioning, overwrites, expiry and surrogate keys."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tablesync.operators.dimension import (
    END_OF_TIME,
    DimensionSpec,
    assign_surrogate_keys,
    expire_missing,
    merge_dimension,
    dimension_as_of,
)
from tablesync.sources.scratch import materialize
from tests.support import row_multiset, table

SPEC = DimensionSpec("sk", ["name"], ["city", "phone"], versioned=["city"])
SOURCE_SCHEMA = "name string, city string, phone int"
MON, TUE, WED, THU = (date(2024, 1, day) for day in (1, 2, 3, 4))


def load(spark, dimension_df, load_date, *rows):
    return merge_dimension(
        dimension_df, table(spark, SOURCE_SCHEMA, rows), SPEC, load_date
    )


def versions(dimension_df, name):
    return row_multiset(dimension_df.where(F.col("name") == name).drop("sk", "name"))


@pytest.fixture(scope="module")
def on_monday(spark):
    rows = [(name, "Oslo", 1) for name in ("stays", "moves", "calls", "absent")]
    return load(spark, SPEC.empty(table(spark, SOURCE_SCHEMA, [])), MON, *rows).state


@pytest.fixture(scope="module")
def tuesday(spark, on_monday):
    rows = [
        ("stays", "Oslo", 1),
        ("moves", None, 2),
        ("calls", "Oslo", None),
        ("new", "Rome", 1),
    ]
    return load(spark, on_monday, TUE, *rows)


def test_merge_applies_inserts_and_scd1_and_scd2_changes(tuesday):
    expected_actions = [
        ("moves", "versioned"),
        ("calls", "overwritten"),
        ("new", "inserted"),
    ]
    assert row_multiset(tuesday.changes.select("key.name", "action")) == row_multiset(
        expected_actions
    )
    assert versions(tuesday.state, "moves") == row_multiset(
        [
            (1, "Oslo", 1, "N", MON, TUE, MON, TUE),
            (2, None, 2, "Y", TUE, END_OF_TIME, TUE, TUE),
        ]
    )
    assert versions(tuesday.state, "calls") == row_multiset(
        [(1, "Oslo", None, "Y", MON, END_OF_TIME, MON, TUE)]
    )
    unchanged_rows = row_multiset([(1, "Oslo", 1, "Y", MON, END_OF_TIME, MON, MON)])
    assert (
        versions(tuesday.state, "stays")
        == versions(tuesday.state, "absent")
        == unchanged_rows
    )


def test_surrogate_keys_are_stable_and_increasing(on_monday, tuesday):
    keys_before = {(row.name, row.version): row.sk for row in on_monday.collect()}
    keys_after = {(row.name, row.version): row.sk for row in tuesday.state.collect()}
    new_keys = {
        keys_after[version] for version in keys_after.keys() - keys_before.keys()
    }
    assert keys_before.items() <= keys_after.items()
    assert len(new_keys) == 2
    assert (
        max(keys_before.values()) < min(new_keys) <= max(new_keys) <= tuesday.last_key
    )


def test_same_day_change_overwrites_new_version(spark, tuesday):
    result = load(spark, tuesday.state, TUE, ("moves", "Bern", 3), ("calls", "Bern", 3))
    expected_actions = [("moves", "overwritten", 2), ("calls", "versioned", 2)]
    assert row_multiset(
        result.changes.select("key.name", "action", "version")
    ) == row_multiset(expected_actions)


def test_rejects_backdated_load(spark, tuesday):
    with pytest.raises(Exception, match="older than the last change"):
        load(spark, tuesday.state, MON, ("moves", "Bern", 3))


def test_expired_key_is_reinserted_as_new_version_after_gap(spark, tuesday):
    current_keys_df = table(spark, "name string", [("stays",), ("stays",)])
    expired_df = materialize(
        expire_missing(tuesday.state, current_keys_df, ["name"], WED)
    )
    assert row_multiset(expired_df.where("expired").select("name")) == row_multiset(
        [("moves",), ("calls",), ("absent",), ("new",)]
    )
    dimension_df = expired_df.drop("expired")
    assert row_multiset(
        expire_missing(dimension_df, current_keys_df, ["name"], THU).drop("expired")
    ) == row_multiset(dimension_df)

    reinserted_df = load(spark, dimension_df, THU, ("absent", "Oslo", 1)).state.where(
        "name = 'absent'"
    )
    as_of_df = dimension_as_of(reinserted_df, [TUE, WED, THU]).select(
        "as_of_date", "version", "row_is_current"
    )
    assert row_multiset(as_of_df) == row_multiset([(TUE, 1, "N"), (THU, 2, "Y")])


def test_surrogate_keys_are_consecutive_in_code_point_order(spark):
    names = ["😀", "\uffee", "a", "B", ""]
    keyed_df = assign_surrogate_keys(
        table(spark, "name string", zip(names)), "sk", ["name"], 10
    )
    assert row_multiset(keyed_df) == row_multiset(zip(sorted(names), range(11, 16)))
