"""Tests that merges and dimensions support arbitrary column names and types."""

from datetime import date

import pytest

from tablesync.operators.dimension import DimensionSpec
from tablesync.operators.keys import find_key_violations
from tablesync.operators.merge import MergeSpec, merge_snapshot
from tablesync.plans.business.loads import merge_into_dimension
from tests.support import row_multiset, table

SCHEMA = (
    "`a.id` int, load_date string, action string, before int, `x.y` map<string, int>"
)
KEYS = ["a.id"]
ATTRIBUTES = ["load_date", "action", "before", "x.y"]
OLD_ROWS = [
    (1, "a", "b", 0, {"p": 1, "q": 2}),
    (2, "a", "b", 0, {"p": 1}),
    (3, "a", "b", 0, None),
]
NEW_ROWS = [
    (1, "a", "b", 0, {"q": 2, "p": 1}),
    (2, "a", "b", 0, {"p": 2}),
    (4, "c", "d", 1, {}),
]


@pytest.mark.parametrize("compare", [ATTRIBUTES, ATTRIBUTES[:3]])
def test_merge_supports_arbitrary_schema(spark, compare):
    target_df = table(spark, SCHEMA, OLD_ROWS)
    source_df = table(spark, SCHEMA, [*NEW_ROWS, OLD_ROWS[0]])
    result = merge_snapshot(
        target_df, source_df, MergeSpec(KEYS, compare), target_df.select("`a.id`")
    )
    expected_second_row = NEW_ROWS[1] if "x.y" in compare else OLD_ROWS[1]
    assert result.state.columns == target_df.columns
    assert sorted(result.state.collect()) == [
        OLD_ROWS[0],
        expected_second_row,
        NEW_ROWS[2],
    ]
    assert {row[result.action] for row in result.changes.collect()} >= {
        "insert",
        "delete",
    }


def test_rows_differing_only_in_map_column_are_key_conflicts(spark):
    source_df = table(spark, SCHEMA, OLD_ROWS + NEW_ROWS)
    assert row_multiset(find_key_violations(source_df, KEYS)) == row_multiset(
        [(1, 2, 1, "repeat"), (2, 2, 2, "conflict")]
    )
    with pytest.raises(Exception, match="different rows for one key"):
        merge_snapshot(source_df.limit(0), source_df, MergeSpec(KEYS)).state.collect()


def test_dimension_supports_arbitrary_schema(spark, store):
    spec = DimensionSpec("key", KEYS, ATTRIBUTES, versioned=["x.y"])
    for day, rows in enumerate((OLD_ROWS, NEW_ROWS), start=1):
        merge_into_dimension(
            store, "d", table(spark, SCHEMA, rows), spec, date(2024, 1, day)
        )
    versions = sorted(
        store.read("d").collect(), key=lambda row: (row["a.id"], row.version)
    )
    values = [tuple(row[name] for name in KEYS + ATTRIBUTES) for row in versions]
    assert values == [OLD_ROWS[0], OLD_ROWS[1], NEW_ROWS[1], OLD_ROWS[2], NEW_ROWS[2]]


@pytest.mark.parametrize("name", ["Version", "row_is_current"])
def test_dimension_spec_rejects_reserved_column_names(name):
    with pytest.raises(ValueError, match=f"two columns named {name.lower()}"):
        DimensionSpec("key", KEYS, [name], versioned=[])
