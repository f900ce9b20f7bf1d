"""Test that each corpus pipeline stage passes its results downstream."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.llm.documents import DOCUMENT_COLUMNS
from tests.llm.support import (
    SCHEMA,
    apply_random_edits,
    make_labels,
    empty_documents,
    edge_case_documents,
    random_words,
)
from tests.support import table

QUESTION = (
    "Which of the eight planets has the longest day and which one has the shortest year"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    texts = [random_words(rng, 200) for _ in range(32)]
    texts += [
        ["too", "short"],
        ["spam"] * 200,
        texts[0],
        apply_random_edits(rng, texts[1], 2),
    ]
    texts += [[*random_words(rng, 100), *apply_random_edits(rng, QUESTION.split(), 1)]]
    # With weights 5, 2 and 1, the first two sources are upsampled to exactly two epochs.
    sources = ["a"] * 10 + ["b"] * 4 + ["c"] * 23
    rows = [(i, " ".join(words), "en", sources[i]) for i, words in enumerate(texts)]
    tables = {
        "documents": table(spark, SCHEMA, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": make_labels(spark, [(0, 1, 0)]),
        "benchmark": table(spark, "item_id long, text string", [(0, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_only_clean_documents_are_mixed_and_sharded(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    tokens_by_source = Counter()
    for row in rows:
        tokens_by_source[row.source] += len(row.text.split())
    assert max(doc_counts) < 32 and all(doc_counts[i] == 2 for i in range(14))
    assert tokens_by_source == {"a": 4000, "b": 1600, "c": 800}
    assert sorted(row.slot * 16 + row.shard for row in rows) == list(range(len(rows)))
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    min_rows = {"quality_rules": 5, "near_duplicates": 9, "mixing": 16}.get(name, 12)
    edge_case_df, empty_df = (
        stage(spark, docs.withColumn("n_chars", F.lit(None).cast("long")), folder)
        for docs in (edge_case_documents(spark), empty_documents(spark))
    )
    assert edge_case_df.columns == [
        *DOCUMENT_COLUMNS,
        *["shard", "slot"] * (name == "sharding"),
    ]
    assert min_rows <= len(edge_case_df.collect()) <= min_rows + (name == "mixing")
    assert empty_df.collect() == []
