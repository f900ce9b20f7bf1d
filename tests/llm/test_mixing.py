"""Test that source mixing meets its token targets and that packed blocks match reported usage."""

import random
from collections import Counter

import numpy as np
import pytest

from tablesync.llm import queries, sql
from tablesync.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_sources,
    cyclic_weights,
)
from tests.llm.support import SCHEMA, empty_documents, edge_case_documents
from tests.support import assert_matches_sql, row_multiset, table

RECIPE = MixConfig(block_tokens=16, shard_blocks=10)


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents in which every word is unique and prefixed with its document ID."""
    rng = random.Random(0)
    sources = ["big"] * 300 + ["Small"] * 5 + ["é"] * 40 + [None] * 30
    texts = [
        " ".join(f"{i}:{k}" for k in range(rng.randrange(50)))
        for i in range(len(sources))
    ]
    return table(
        spark, SCHEMA, [(i, texts[i], "en", source) for i, source in enumerate(sources)]
    )


def assert_on_target(usage):
    tokens_by_source = Counter()
    for row in usage:
        tokens_by_source[row.source] += row.taken
        assert row.taken <= 3 * row.size
    assert all(abs(tokens_by_source[row.source] - row.target) <= 0.5 for row in usage)


def test_redistributes_excess_until_no_cap_is_exceeded():
    shares = allocate_capped_shares(
        100, np.array([5.0, 2, 1, 0]), np.array([10, 45, 300, 300])
    )
    assert shares.tolist() == [10, 45, 45, 0]
    assert allocate_capped_shares(
        100, np.array([1.0, 1]), np.array([10, 0])
    ).tolist() == [10, 0]


def test_blocks_rows_and_usage_are_consistent(docs):
    mix = mix_sources(docs, cyclic_weights(5, 2, 1), RECIPE)
    usage = mix.usage().collect()
    blocks = mix.blocks(docs).collect()
    assert_on_target(usage)
    epochs = {row.source: row.target / row.source_size for row in usage}
    assert epochs["Small"] == epochs[None] == 3 and epochs["big"] < 1 < epochs["é"]

    word_counts = Counter(
        word for block in blocks for word in " ".join(block.texts).split()
    )
    tokens_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert tokens_by_doc == Counter({row.doc_id: row.taken for row in usage})
    assert max(word_counts.values()) == 3
    assert (
        Counter(word for row in mix.rows(docs).collect() for word in row.text.split())
        == word_counts
    )

    block_lengths = [len(" ".join(block.texts).split()) for block in blocks]
    assert block_lengths == [block.n_tokens for block in blocks]
    assert max(block_lengths) == 16 and block_lengths.count(16) >= len(blocks) - 4 * 3
    shard_sizes = Counter(block.shard for block in blocks)
    expected_positions = [
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((block.shard, block.slot) for block in blocks) == expected_positions
    assert 8 <= min(shard_sizes.values()) and max(shard_sizes.values()) <= 12


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_segments(df, seed):
        return row_multiset(
            mix_sources(
                df, {"big": 1, "é": 1}, MixConfig(0.5, 3, 16, 10, seed)
            ).segments
        )

    assert (
        collect_segments(docs, 0)
        == collect_segments(docs.repartition(7), 0)
        != collect_segments(docs, 1)
    )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    mix = mix_sources(docs, cyclic_weights(1))
    usage = mix.usage().collect()
    mixed_df = mix.rows(docs)
    assert len(usage) == docs.count() - 1
    assert_on_target(usage)
    assert mixed_df.columns == docs.columns
    counts = Counter(row.doc_id for row in mixed_df.collect())
    assert [counts[i] for i in (1, 2, 3, 4, 5, 7, 8, None)] == [0, 0, 0, 3, 1, 3, 6, 3]


def test_handles_empty_input(spark):
    mix = mix_sources(empty_documents(spark), cyclic_weights(1))
    assert mix.usage().isEmpty() and mix.blocks(empty_documents(spark)).isEmpty()


def test_mix_matches_sql_sizes_and_meets_targets_on_sample_data(spark, sample_dir):
    usage_df = queries.source_mix(spark, sample_dir)
    assert_matches_sql(
        usage_df.select("doc_id", "size", "source_size"), sample_dir, sql.SOURCE_SIZES
    )
    assert_on_target(usage_df.collect())
