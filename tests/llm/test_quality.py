"""Test text metrics against Python and SQL references, and the cutoffs' false rejection bound."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesync.llm import queries, sql
from tablesync.llm.documents import select_document_texts
from tablesync.llm.expressions import binomial_cdf
from tablesync.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.support import (
    SCHEMA,
    documents,
    make_labels,
    empty_documents,
    edge_case_documents,
    edge_case_rows,
    random_words,
    tokenize,
)
from tests.support import assert_matches_sql, row_multiset, table

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b\t", "😀# ", "\n", "\r", " \n", "<\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "a " * 5, "a " * 6, "a b " * 50_000]
    metrics_df = compute_text_metrics(
        select_document_texts(documents(spark, texts))
    ).select("doc_id", *COUNT_COLUMNS)
    assert row_multiset(metrics_df) == row_multiset(
        (i, *counts(text)) for i, text in enumerate(texts)
    )


def test_text_metrics_match_sql_on_sample_data(spark, sample_dir):
    results_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        results_df.select("doc_id", *COUNT_COLUMNS), sample_dir, sql.TEXT_COUNTS
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 100), (3, 100), (10, 10), (900, 20_000)]
    cdf = binomial_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        table(spark, "k long, n long", cases).select("*", cdf).collect()
    ):
        expected = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        assert actual == pytest.approx(expected, rel=1e-8)


def test_cutoffs_are_calibrated_per_stratum_to_bound_false_rejections(spark):
    rng = random.Random(1)
    rows = []
    is_good_by_id = {}

    def add_documents(
        lang, is_good, count, sample_symbol_ratio=lambda: 0, word_length_factor=1
    ):
        for _ in range(count):
            symbol_ratio = sample_symbol_ratio()
            words = [
                word * word_length_factor + "#" * (rng.random() < symbol_ratio)
                for word in random_words(rng, 60)
            ]
            is_good_by_id[len(rows)] = is_good
            rows.append((len(rows), " ".join(words), lang, "web"))

    # Three strata: overlapping classes, symbol-heavy good texts, and too few labels to calibrate.
    add_documents("prose", True, 3000, lambda: rng.expovariate(10))
    add_documents("prose", False, 3000, lambda: rng.uniform(0.1, 1))
    add_documents(None, True, 600, lambda: 1)
    add_documents(None, False, 100, lambda: 1, word_length_factor=8)
    add_documents("rare", True, 40)
    add_documents("rare", False, 40, lambda: 1)
    labels_df = make_labels(
        spark, [(i, int(is_good_by_id[i]), 0) for i in is_good_by_id if i % 2]
    )
    quality = evaluate_quality(table(spark, SCHEMA, rows), labels_df)

    held_out_rows = quality.verdicts.where("doc_id % 2 = 0").collect()
    rejected = Counter(
        (rows[row.doc_id][2], is_good_by_id[row.doc_id])
        for row in held_out_rows
        if not row.kept
    )
    assert 0.01 < rejected["prose", True] / 1500 <= 0.05
    assert rejected["prose", False] / 1500 > 0.6
    assert (rejected[None, True], rejected[None, False], rejected["rare", False]) == (
        0,
        50,
        0,
    )
    has_symbol_rule = {
        row.stratum: row.symbols is not None for row in quality.cutoffs.collect()
    }
    assert has_symbol_rule == {'{"lang":"prose"}': True, "{}": False}


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    labels_df = make_labels(
        spark, [(4, 1, 0), (4, 0, 0), (None, 1, 0), (5, None, None)]
    )
    results_df = evaluate_quality(docs, labels_df).verdicts.select(
        "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert row_multiset(results_df) == row_multiset(
        (i, *counts(t), not counts(t)[-1]) for i, t, *_ in edge_case_rows()
    )
    filtered_df = drop_low_quality(docs, labels_df)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df.select("doc_id")) == row_multiset(
        [i] for i in (4, 4, 5, 7, None)
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(
        empty_documents(spark), make_labels(spark, [])
    ).verdicts.isEmpty()
