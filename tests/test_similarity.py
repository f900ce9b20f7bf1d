"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

import itertools
from fractions import Fraction
from random import Random

import pytest

from tablesync.operators.similarity import find_similar_sets
from tests.support import row_multiset, table


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng, sets = Random(5), []
    for scope, _ in itertools.product("ab", range(12)):
        original = set(rng.sample(range(40), rng.choice([1, 4, 5, 9, 10, 25])))
        for _ in range(8):
            variant = original ^ set(rng.sample(range(40), rng.choice([0, 1, 1, 2, 5])))
            sets.append((scope, len(sets), variant or original))

    expected = [
        (scope, left_id, right_id, len(left & right) / len(left | right))
        for (scope, left_id, left), (
            right_scope,
            right_id,
            right,
        ) in itertools.combinations(sets, 2)
        if scope == right_scope
        and Fraction(len(left & right), len(left | right)) >= Fraction(str(threshold))
    ]
    rows = [(scope, set_id, list(items)) for scope, set_id, items in sets]
    sets_df = table(spark, "scope string, owner int, items array<int>", rows)
    assert len(expected) > 20
    assert row_multiset(
        find_similar_sets(sets_df, ["scope"], threshold)
    ) == row_multiset(expected)
