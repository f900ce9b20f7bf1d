"""Test pigeonhole search and bit-parallel edit distance against a dynamic programming reference."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tablesync.llm import queries
from tablesync.llm.decontamination import (
    EditTolerance,
    drop_contaminated,
    find_contamination,
)
from tablesync.llm.edit_distance import best_match, edit_distance
from tests.llm.support import (
    documents,
    apply_random_edits,
    empty_documents,
    edge_case_documents,
    edge_case_rows,
    random_words,
)
from tests.support import row_multiset, run_sql, table

ITEM_SCHEMA = "item_id long, text string"
SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=80)


def edit_distance_last_row(pattern, text, allow_any_start):
    row = [0 if allow_any_start else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@given(SYMBOL_LISTS, SYMBOL_LISTS)
def test_edit_distances_match_reference(pattern, text):
    assert (
        edit_distance(pattern, text) == edit_distance_last_row(pattern, text, False)[-1]
    )
    distance, start, end = best_match(pattern, text)
    assert (
        distance
        == min(edit_distance_last_row(pattern, text, True))
        == edit_distance(pattern, text[start:end])
    )


def test_finds_exactly_the_matches_within_edit_tolerance_across_blocks(spark):
    rng = random.Random(0)
    items = [
        random_words(rng, rng.choice([3, 7, 8, 15, 30, 70]), 12) for _ in range(20)
    ]
    texts = []
    for item in items * 6:
        edited_item = apply_random_edits(rng, item, rng.randint(0, len(item) // 3))
        prefix, suffix = (random_words(rng, rng.choice([0, 20]), 12) for _ in range(2))
        texts.append(prefix + edited_item + suffix)
    max_edits = EditTolerance().edits(np.array([len(item) for item in items]))
    expected = [
        (i, j, distance)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if (distance := min(edit_distance_last_row(item, text, True))) <= max_edits[j]
    ]
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    matches_df = find_contamination(
        documents(spark, texts), benchmark_df, block_bytes=700
    )
    assert row_multiset(
        matches_df.select("doc_id", "item_id", "distance")
    ) == row_multiset(expected)
    clean_df = drop_contaminated(documents(spark, texts), benchmark_df, block_bytes=700)
    assert {row.doc_id for row in clean_df.collect()} == set(range(120)) - {
        i for i, *_ in expected
    }


def test_matching_ignores_case_and_punctuation(spark):
    docs = documents(
        spark, ["So: “WHICH planet,\nis the Largest” of all", "which planet is"]
    )
    matches_df = find_contamination(
        docs, table(spark, ITEM_SCHEMA, [(9, "Which planet is the largest?")])
    )
    assert row_multiset(matches_df) == row_multiset([(0, 9, 0, 1, 6, 5)])


def test_handles_edge_case_rows(spark):
    texts = {i: text for i, text, *_ in edge_case_rows() if text}
    suffix = " ".join(texts[5].split()[-30:])
    items = [
        (1, texts[4]),
        (1, texts[4]),
        (None, suffix),
        (3, texts[None]),
        (4, None),
        (5, "?!"),
    ]
    docs = edge_case_documents(spark)
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    matches_df = find_contamination(docs, benchmark_df).select(
        "doc_id", "item_id", "end_word"
    )
    assert row_multiset(matches_df) == row_multiset(
        [(4, 1, 80)] * 2 + [(7, 1, 80), (5, None, 120_000), (None, 3, 70)]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df.select("doc_id")) == row_multiset(
        [i] for i in (1, 2, 3, 6, 8, 8, None)
    )


def test_handles_empty_input(spark):
    assert find_contamination(
        empty_documents(spark), table(spark, ITEM_SCHEMA, [(1, "a b")])
    ).isEmpty()
    assert find_contamination(
        edge_case_documents(spark), table(spark, ITEM_SCHEMA, [])
    ).isEmpty()


def test_finds_exact_matches_in_sample_data(spark, sample_dir):
    exact_match_sql = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    matches_df = queries.benchmark_matches(spark, sample_dir).where("distance = 0")
    assert (
        row_multiset(matches_df.select("doc_id", "item_id"))
        == row_multiset(run_sql(sample_dir, exact_match_sql))
        != row_multiset([])
    )
