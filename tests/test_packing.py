"""Test that values round-trip through packing and unpacking."""

import itertools

from tablesync.functions.packing import PackingSpec
from tests.support import row_multiset, table


def test_edge_case_values_round_trip(spark):
    strings = ["", ",", "1,2", " é😀 "]
    values = list(
        itertools.product([None, 0, -1], [None, *strings], [None, *strings], strings)
    )
    df = table(spark, "n int, a string, b string, c string", values)
    spec = PackingSpec(["n"], ["a", "b", "c"])
    packed_df = df.select(spec.packed().alias("text"))
    unpacked_df = packed_df.withColumns(
        spec.unpacked(packed_df["text"], df.schema)
    ).drop("text")
    assert unpacked_df.dtypes == df.dtypes
    assert row_multiset(unpacked_df) == row_multiset(values)


def test_short_rows_are_padded_to_fixed_length_and_long_rows_are_not_truncated(spark):
    names = ["", "a ", "é" * 20, *("x" * size for size in range(60, 130))]
    df = table(spark, "n int, name string", [(1, name) for name in [*names, None]])
    spec = PackingSpec(["n"], ["name"])
    packed_by_name = {
        row[0]: row[1] for row in df.select("name", spec.packed()).collect()
    }
    assert (
        len({len(packed_by_name[name].encode()) for name in names[:3]}) == 1
        and packed_by_name[None] is None
    )
    unpacked_name = spec.unpacked(spec.packed(), df.schema)["name"]
    assert row_multiset(df.select(unpacked_name)) == row_multiset(df.select("name"))


def test_leading_numbers_and_literal_escape_sequences_round_trip(spark):
    strings = ["", "%", "%c", "%p", ",%,"]
    values = list(itertools.product([None, 12], [None, -1], [None, *strings], strings))
    df = table(spark, "place int, n int, a string, b string", values)
    spec = PackingSpec(["place", "n"], ["a", "b"], leading=1)
    assert row_multiset(
        df.withColumns(spec.unpacked(spec.packed(), df.schema))
    ) == row_multiset(values)


def test_same_name_suffix_and_definition_produce_same_packed_suffix(spark):
    values = [(255, "varchar", name) for name in ("shop_email", "customer_email")]
    df = table(spark, "size int, kind string, name string", values)
    packed_df = df.select(PackingSpec(["size"], ["kind", "name"]).packed())
    assert all(
        text.rstrip().endswith("_email,255,varchar,") for (text,) in packed_df.collect()
    )
