"""Test single-snapshot merges and the insert, delete and replace operators."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.operators.merge import (
    MergeSpec,
    action_counts,
    delete_where,
    insert_if_absent,
    merge_snapshot,
    replace_where,
)
from tablesync.plans.business.loads import merge_into
from tests.support import row_multiset, table

SOURCE_SCHEMA = "region string, name string, size int"
TARGET_SCHEMA = f"{SOURCE_SCHEMA}, flag string"
SPEC = MergeSpec(["region", "name"], ["size"], on_insert={"flag": "'N'"})


@pytest.fixture
def target(spark):
    rows = [("north", "same", 1), ("north", "grows", 1), ("north", "blanks", 1)]
    rows += [("north", "gone", 1), ("south", "elsewhere", 1)]
    return table(spark, TARGET_SCHEMA, [(*row, "Y") for row in rows])


@pytest.fixture
def source(spark):
    rows = [("north", "same", 1), ("north", "grows", 2), ("north", "blanks", None)]
    return table(
        spark, SOURCE_SCHEMA, rows + [("north", "Gone ", 1), ("west", "new", 3)] * 2
    )


@pytest.mark.parametrize("scope_is_table", [False, True])
def test_scope_limits_deletes_but_not_inserts(spark, target, source, scope_is_table):
    north_df = table(spark, "region string", [("north",)] * 2)
    scope = north_df if scope_is_table else F.col("region") == "north"
    result = merge_snapshot(target, source, SPEC, scope)
    assert row_multiset(
        result.rows.select("name", "size", "flag", "action")
    ) == row_multiset(
        [
            ("same", 1, "Y", "unchanged"),
            ("grows", 2, "Y", "update"),
            ("blanks", None, "Y", "update"),
            ("gone", 1, "Y", "delete"),
            ("Gone ", 1, "N", "insert"),
            ("new", 3, "N", "insert"),
            ("elsewhere", 1, "Y", "kept"),
        ]
    )
    assert result.changes.agg(*action_counts()).first() == (2, 2, 1)


def test_merge_without_scope_deletes_nothing(target, source):
    assert row_multiset(
        merge_snapshot(target, source.limit(0), SPEC).state
    ) == row_multiset(target)


def test_empty_snapshot_deletes_all_rows_in_scope(target, source):
    result = merge_snapshot(target, source.limit(0), SPEC, F.col("region") == "north")
    assert row_multiset(result.state) == row_multiset([("south", "elsewhere", 1, "Y")])


@pytest.mark.parametrize(
    ("rules", "updated"),
    [
        ({"null_safe": False}, [("grows", "Y")]),
        ({"update": False}, []),
        ({"on_update": {"flag": "'U'"}}, [("grows", "U"), ("blanks", "U")]),
    ],
)
def test_merge_spec_options_control_updates(target, source, rules, updated):
    result = merge_snapshot(target, source, replace(SPEC, **rules))
    assert row_multiset(
        result.rows.where("action = 'update'").select("name", "flag")
    ) == row_multiset(updated)


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([("north", "a", 1), ("north", "a", None)], "different rows"),
        ([(None, "a", 1)], "null key"),
    ],
)
def test_invalid_source_raises_and_leaves_target_unchanged(
    spark, store, target, rows, message
):
    store.write({"sizes": target})
    with pytest.raises(Exception, match=message):
        merge_into(store, "sizes", table(spark, SOURCE_SCHEMA, rows), SPEC, F.lit(True))
    assert row_multiset(store.read("sizes")) == row_multiset(target)


def test_insert_if_absent_inserts_first_row_per_new_key(spark):
    target_df = table(spark, "name string, owner string", [("a", "first")])
    requests = [("a", "x", 1), ("b", "late", 3), ("b", None, 2), ("B", "y", 4)]
    requests = table(spark, "name string, owner string, turn int", requests)
    result = insert_if_absent(target_df, requests, ["name"], ["turn"])
    assert row_multiset(result) == row_multiset(
        [("a", "first"), ("b", None), ("B", "y")]
    )


def test_delete_where_keeps_rows_when_predicate_is_null(source):
    assert row_multiset(delete_where(source, F.col("size") > 0)) == row_multiset(
        [("north", "blanks", None)]
    )


def test_replace_where_is_idempotent(spark, target):
    replacement_df = table(spark, TARGET_SCHEMA, [("north", "only", 9, "N")])
    first_result = replace_where(
        target, replacement_df, replacement_df.select("region")
    )
    second_result = replace_where(
        first_result, replacement_df, replacement_df.select("region")
    )
    assert row_multiset(second_result) == row_multiset(
        [("north", "only", 9, "N"), ("south", "elsewhere", 1, "Y")]
    )


contents = st.dictionaries(
    st.tuples(
        st.sampled_from(["north", "south"]), st.sampled_from(["a", "A", "a ", ""])
    ),
    st.sampled_from([1, 2, None]),
)


@settings(max_examples=10, deadline=None, database=None)
@given(target_sizes=contents, source_sizes=contents)
def test_merge_matches_source_within_scope_and_is_idempotent(
    spark, target_sizes, source_sizes
):
    def to_rows(sizes):
        return [(*key, size) for key, size in sizes.items()]

    source_df = table(spark, SOURCE_SCHEMA, to_rows(source_sizes))
    scope = F.col("region") == "north"
    state = merge_snapshot(
        table(spark, SOURCE_SCHEMA, to_rows(target_sizes)), source_df, SPEC, scope
    ).state
    out_of_scope_sizes = {
        key: size for key, size in target_sizes.items() if key[0] != "north"
    }
    assert row_multiset(state) == row_multiset(
        to_rows(out_of_scope_sizes | source_sizes)
    )
    assert merge_snapshot(state, source_df, SPEC, scope).changes.isEmpty()
