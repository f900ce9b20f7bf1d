"""Test the helpers that apply filter results to a documents DataFrame."""

from pyspark.sql import functions as F

from tablesync.llm.documents import deduplicate_by_key, unpacked
from tests.llm.support import SCHEMA
from tests.support import table


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [
        (1, "b", "en", None),
        (1, "a", "de", None),
        (1, None, "fr", None),
        (1, "b", None, "en"),
    ]

    def deduplicate(input_rows):
        docs = table(spark, SCHEMA, input_rows).coalesce(1)
        return unpacked(deduplicate_by_key(docs, F.col("doc_id"), "text")).collect()

    (row,) = deduplicate(rows)
    assert row.text == "b" and deduplicate(rows[::-1]) == [row]
