"""Tests that merging a series of snapshots in a single pass matches merging them sequentially."""

from datetime import datetime, timedelta
from random import Random

import pytest

from tablesync.operators.changes import apply_changes
from tablesync.operators.merge import MergeSpec
from tablesync.operators.snapshots import (
    NUMBER,
    number_snapshots,
    compute_snapshot_changes,
)
from tablesync.sources.scratch import materialize
from tests.support import row_multiset, table

STATE_SCHEMA = "region string, name string, size int, kind string, since timestamp_ntz"
START = datetime(2024, 1, 1)


def make_spec(**rules):
    return MergeSpec(
        ["region", "name"], ["size", "kind"], on_insert={"since": "taken_at"}, **rules
    )


def make_snapshots(spark, series):
    """Build numbered snapshots from (region, timestamp, rows), each row being (name, size, kind)."""
    snapshot_times_df = table(
        spark, "region string, taken_at timestamp_ntz", [entry[:2] for entry in series]
    )
    rows = [
        (region, taken_at, *row) for region, taken_at, rows in series for row in rows
    ]
    schema = "region string, taken_at timestamp_ntz, name string, size int, kind string"
    return number_snapshots(
        snapshot_times_df, table(spark, schema, rows), ["region"], ["taken_at"]
    )


def random_series(rng):
    """Generate scopes ranging from one snapshot to enough to reach and cross a bitmask boundary."""
    series = []
    for region, num_snapshots in {
        "one": 1,
        "few": 5,
        "full": 63,
        "border": 64,
        "many": 150,
    }.items():
        values = dict.fromkeys("abcdefgh", (1, "x"))
        for snapshot_index in range(num_snapshots):
            for name in rng.sample("abcd", 1):
                values[name] = (rng.choice([1, 2, None]), rng.choice(["x", "y", None]))
            rows = [
                (name, *values[name])
                for name in values
                if name > "f" or rng.random() < 0.9
            ]
            is_empty = region == "few" and snapshot_index == 2
            taken_at = START + timedelta(hours=7 * snapshot_index)
            series.append((region, taken_at, [] if is_empty else rows * 2))
    return series


def merge_sequentially(state, series, spec):
    changes = []
    for region, taken_at, rows in series:
        snapshot = {(region, name): tuple(values) for name, *values in rows}
        for key in [key for key in state if key[0] == region and key not in snapshot]:
            changes.append((key, taken_at, "delete", state.pop(key)[:2], None))
        for key, new_values in snapshot.items():
            if key not in state:
                state[key] = (*new_values, taken_at)
                changes.append((key, taken_at, "insert", None, new_values))
                continue
            pairs = [
                pair
                for pair in zip(state[key], new_values)
                if spec.null_safe or None not in pair
            ]
            if spec.update and any(old != new for old, new in pairs):
                changes.append((key, taken_at, "update", state[key][:2], new_values))
                state[key] = (*new_values, state[key][2])
    return changes


@pytest.mark.parametrize(
    "rules", [{}, {"null_safe": False}, {"update": False}], ids=str
)
def test_single_pass_matches_sequential_merge(spark, rules):
    spec = make_spec(**rules)
    series = random_series(Random(3))
    regions = ["one", "few", "full", "border", "many", "never scanned"]
    state = {(region, name): (1, "x", None) for region in regions for name in "abegz"}
    target_df = table(
        spark, STATE_SCHEMA, [(*key, *values) for key, values in state.items()]
    )

    changes_df = materialize(
        compute_snapshot_changes(make_snapshots(spark, series), spec, target_df)
    )
    expected = merge_sequentially(state, series, spec)
    assert row_multiset(
        changes_df.select("key", "taken_at", "action", "before", "after")
    ) == row_multiset(expected)
    result_df = apply_changes(target_df, changes_df, spec, NUMBER)
    assert row_multiset(result_df) == row_multiset(
        [(*key, *values) for key, values in state.items()]
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([("new", 1, "x"), ("new", 2, "x")], "different rows"),
        ([("stored", 1, "x"), ("stored", None, "x")], "different rows"),
        ([(None, 1, "x")], "null key"),
    ],
)
def test_rejects_snapshot_with_conflicting_rows_or_null_key(spark, rows, message):
    spec = make_spec()
    target_df = table(spark, STATE_SCHEMA, [("north", "stored", 1, "x", None)])
    changes_df = compute_snapshot_changes(
        make_snapshots(spark, [("north", START, rows)]), spec, target_df
    )
    with pytest.raises(Exception, match=message):
        apply_changes(target_df, changes_df, spec, NUMBER).collect()
