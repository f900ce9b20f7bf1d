"""Test Bloom filter error bounds and compare model scores with an exact-count Python reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tablesync.llm import queries
from tablesync.llm.arrays import mix64
from tablesync.llm.bloom import BloomFilterConfig
from tablesync.llm.language_model import (
    LanguageModelConfig,
    score_texts,
    train_language_model,
)
from tablesync.sources.tables import read_table
from tests.llm.support import (
    documents,
    folded,
    empty_documents,
    edge_case_documents,
    edge_case_rows,
    random_words,
)
from tests.support import row_multiset

END_TOKEN = " "


def count_ngrams(texts, order):
    counts = Counter()
    for text in texts:
        tokens = (END_TOKEN, *folded(text), END_TOKEN)
        for end in range(2, len(tokens) + 1):
            counts.update(
                tokens[start:end] for start in range(max(end - order, 0), end)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    return counts, sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)


def unigram_stats(text, counts, total):
    token_counts = [counts[token,] for token in (*folded(text), END_TOKEN)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((count + 0.1) / total) for count in token_counts),
    )


def smoothed_score(text, counts, total, config):
    def get_quantised_count(ngram):
        return config.filter.counts(
            np.searchsorted(config.filter.thresholds, counts[ngram], "right")
        )

    tokens = (END_TOKEN, *folded(text), END_TOKEN)
    score = 0
    for end in range(2, len(tokens) + 1):
        probability = (get_quantised_count(tokens[end - 1 : end]) + 0.1) / total
        for start in reversed(range(max(end - config.order, 0), end - 1)):
            ngram_count = get_quantised_count(tokens[start:end])
            context_count = get_quantised_count(tokens[start : end - 1])
            probability = (ngram_count + config.prior * probability) / (
                context_count + config.prior
            )
        score += math.log10(probability)
    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    config = BloomFilterConfig()
    hashes = mix64(np.arange(100_000, dtype=np.uint64))
    counts = np.append(10**7 // np.arange(1, 50_001) ** 2 + 1, np.zeros(50_000))
    cells = config.build(hashes[:50_000], counts[:50_000])
    levels = config.probe(
        hashes, cells, np.zeros(100_000, int), np.full(100_000, len(cells))
    )
    errors = levels - np.searchsorted(config.thresholds, counts, "right")
    assert errors.min() == 0 and (errors > 0).mean() < 0.015
    assert config.counts(levels)[errors == 0] == pytest.approx(
        counts[errors == 0], rel=0.25
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 640])
def test_scores_match_quantised_reference_with_and_without_broadcast(
    spark, broadcast_bytes
):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, rng.randrange(30), rng.choice([3, 300])))
        for _ in range(120)
    ]
    # Oversize the Bloom filter so that no lookup returns a false positive.
    bloom_config = BloomFilterConfig(bits_per_event=1000, hash_count=10)
    config = LanguageModelConfig(
        order=3, prior=5.0, filter=bloom_config, ngrams_per_shard=500
    )
    model = train_language_model(documents(spark, texts[:100]), config)
    assert model.shards > 5 and 640 < model.filter_bytes < 1 << 20
    exact_stats = count_ngrams(texts[:100], 3)
    scores = sorted(
        score_texts(documents(spark, texts), model, broadcast_bytes).collect()
    )
    expected = [
        (i, *unigram_stats(t, *exact_stats), smoothed_score(t, *exact_stats, config))
        for i, t in enumerate(texts)
    ]
    np.testing.assert_allclose(scores, expected, rtol=1e-9)


def test_model_outperforms_unigram_baseline_on_held_out_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    train_texts = [
        text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 10
    ]
    counts, total = count_ngrams(train_texts, 1)
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(texts) and {row.train_tokens for row in rows} == {
        counts.total()
    }
    for row in rows:
        expected = unigram_stats(texts[row.doc_id], counts, total)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    exact_stats = count_ngrams([row[1] for row in edge_case_rows()], 1)
    scores_df = score_texts(docs, train_language_model(docs))
    assert row_multiset(scores_df.drop("score")) == row_multiset(
        (i, *unigram_stats(text, *exact_stats)) for i, text, *_ in edge_case_rows()
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_handles_empty_input(spark):
    model = train_language_model(empty_documents(spark))
    assert score_texts(empty_documents(spark), model).isEmpty()
    assert score_texts(documents(spark, ["a b"]), model).first() == (0, 3, 0, 0, 0)
