"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

All training n-grams are counted, so the filter grows with the corpus. It is broadcast if it fits
within the broadcast threshold. Otherwise it stays distributed and the n-grams are shuffled to its
shards, which gives identical scores. Each result includes an exact unigram score as a baseline.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import lengths_to_offsets
from tablesync.llm.batches import (
    Columns,
    arrow_schema,
    to_binary_array,
    to_list_array,
    map_chunks,
    map_chunks_with_setup,
    map_groups,
    to_record_batch,
    with_chunk_ids,
)
from tablesync.llm.bloom import (
    BloomFilterConfig,
    hashes_to_addresses,
    combine_addresses,
    get_shard_ids,
    split_by_shard,
)
from tablesync.llm.documents import select_document_texts
from tablesync.llm.ngrams import Tokens
from tablesync.operators.joins import look_up
from tablesync.sources.scratch import materialize, materialize_with_metrics

PSEUDO_COUNT = 0.1
# Larger chunks pre-aggregate more before the shuffle, but use about 30x their size in memory.
_COUNTING_CHUNK_BYTES = 4 << 20
_SCORE_SCHEMA = """doc_id long, n_tokens long, score double,
    n_common long, common_logs double, rare array<long>"""


@dataclass(frozen=True)
class LanguageModelConfig:
    """Maximum n-gram order, lower-order prior weight (in counts) and Bloom filter settings."""

    order: int = 2
    prior: float = 2000.0
    filter: BloomFilterConfig = BloomFilterConfig()
    ngrams_per_shard: int = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with an exact ``count`` per ``token`` and filter ``cells`` per ``shard``."""

    shape: LanguageModelConfig
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    filter: DataFrame
    shards: int
    filter_bytes: int

    @property
    def smoothed_total(self) -> float:
        """The training token count plus a pseudo-count for each known token and one unknown."""
        return self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train an n-gram model on each row's ASCII-lowercased words followed by an end token.

    Counts are pre-aggregated per chunk so that frequent n-grams do not cause skew. Null or empty
    texts contribute only an end token, duplicate rows are each counted, and IDs are ignored. A
    model trained on an empty table has no vocabulary and assigns probability 1 to every text.
    """
    texts = select_document_texts(docs).select("text")

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        return np.unique(
            Tokens(chunk["text"]).ngrams(1).view(np.int64), return_counts=True
        )

    token_counts = map_chunks(
        texts, count_tokens, "token long, count long", _COUNTING_CHUNK_BYTES
    )
    vocabulary, vocab_metrics = materialize_with_metrics(
        token_counts.groupBy("token").agg(F.sum("count").alias("count")),
        tokens=F.expr("coalesce(sum(count), 0)"),
        distinct=F.count("*"),
    )
    num_shards = vocab_metrics["tokens"] * config.order // config.ngrams_per_shard + 1

    def count_ngrams(chunk: pa.RecordBatch) -> Columns:
        addresses = hashes_to_addresses(
            Tokens(chunk["text"]).ngrams(config.order), num_shards
        )
        addresses, counts = np.unique(addresses, return_counts=True)
        shard_ids, keys, offsets = split_by_shard(addresses)
        return (
            shard_ids,
            to_binary_array(keys, offsets),
            to_binary_array(counts.astype(np.uint32), offsets),
        )

    def build_shard(group: pa.Table) -> Columns:
        shard_id = group["shard"][0].as_py()
        keys, counts = (
            b"".join(group[name].to_pylist()) for name in ("keys", "counts")
        )
        addresses, inverse = np.unique(
            combine_addresses(shard_id, keys), return_inverse=True
        )
        totals = np.bincount(inverse, np.frombuffer(counts, np.uint32))
        return [shard_id], [config.filter.build(addresses, totals).tobytes()]

    schema = "shard long, keys binary, counts binary"
    ngram_counts = map_chunks(texts, count_ngrams, schema, _COUNTING_CHUNK_BYTES)
    filter_shards, filter_metrics = materialize_with_metrics(
        map_groups(ngram_counts, "shard", build_shard, "shard long, cells binary"),
        size=F.expr("coalesce(sum(octet_length(cells)), 0)"),
    )
    return LanguageModel(
        config,
        vocabulary,
        vocab_metrics["tokens"],
        vocab_metrics["distinct"],
        filter_shards,
        num_shards,
        filter_metrics["size"],
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text under the n-gram model, and ``base_score``
    is the equivalent for exact unigram counts with additive smoothing. The filter is broadcast if
    it fits in ``broadcast_bytes``. A further quarter of that size is used to broadcast exact counts
    for the most frequent tokens; rarer tokens are looked up with a join.

    Null or empty texts are scored as a single end token. Null IDs are passed through, duplicate
    rows are each scored, other columns are ignored, and an empty input returns no rows.
    """
    common_tokens = _broadcast_common_tokens(model, most=max(broadcast_bytes // 64, 1))
    scorer = _Scorer(model.shape, model.shards, model.smoothed_total, common_tokens)
    probe = (
        _probe_broadcast if model.filter_bytes <= broadcast_bytes else _probe_by_shuffle
    )
    scored = probe(select_document_texts(docs), model, scorer)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_tokens = scored.select("row", F.explode("rare").alias("token"))
    rare_stats = look_up(rare_tokens, model.vocabulary, ["token"]).groupBy("row")
    rare_stats = rare_stats.agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + PSEUDO_COUNT)).alias("logs"),
    )
    n_known = F.col("n_common") + F.col("n_rare")
    n_tokens = F.col("n_tokens")
    log_numerator = (
        F.col("common_logs")
        + F.col("logs")
        + (n_tokens - n_known) * math.log10(PSEUDO_COUNT)
    )
    base_score = log_numerator - n_tokens * math.log10(model.smoothed_total)
    return (
        scored.join(rare_stats, "row", "left")
        .fillna({"n_rare": 0, "logs": 0})
        .select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            base_score.alias("base_score"),
            "score",
        )
    )


@dataclass(frozen=True)
class _Scorer:
    """Executor-side state for scoring texts, excluding the Bloom filter's cells."""

    shape: LanguageModelConfig
    shards: int
    smoothed_total: float
    common: Broadcast

    def addresses(self, tokens: Tokens) -> np.ndarray:
        """Return the Bloom filter address of each n-gram."""
        return hashes_to_addresses(tokens.ngrams(self.shape.order), self.shards)

    def score(
        self, chunk: pa.RecordBatch, probe: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        """Score a chunk, using ``probe`` to look up levels for its sorted, distinct addresses."""
        tokens = Tokens(chunk["text"])
        addresses, inverse = np.unique(self.addresses(tokens), return_inverse=True)
        counts = self.shape.filter.counts(probe(addresses))[inverse]
        unigram_probs = (
            counts[: tokens.counts.sum()] + PSEUDO_COUNT
        ) / self.smoothed_total
        priors = [self.shape.prior] * (self.shape.order - 1)
        probs = tokens.probabilities(np.minimum(unigram_probs, 1), counts, priors)
        return (
            chunk["doc_id"],
            tokens.counts,
            tokens.sums(np.log10(probs)),
            *self._exact(tokens),
        )

    def _exact(self, tokens: Tokens) -> Columns:
        """Return each text's number of common tokens, their summed log counts, and rare tokens."""
        hashes, (keys, counts) = tokens.ngrams(1).view(np.int64), self.common.value
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        key_indices = np.searchsorted(keys[:-1], unique_hashes)
        matched_counts = np.where(
            keys[key_indices] == unique_hashes, counts[key_indices], 0
        )
        log_counts = np.where(
            matched_counts > 0, np.log10(matched_counts + PSEUDO_COUNT), 0
        )
        is_rare = (matched_counts == 0)[inverse]
        rare_counts = tokens.sums(is_rare.astype(np.int64))
        rare_tokens = to_list_array(hashes[is_rare], lengths_to_offsets(rare_counts))
        return (
            tokens.counts - rare_counts,
            tokens.sums(log_counts[inverse]),
            rare_tokens,
        )


def _broadcast_common_tokens(model: LanguageModel, most: int) -> Broadcast:
    """Broadcast sorted tokens with relative frequency of at least 1 / ``most``, and their counts.

    No more than ``most`` tokens qualify. A trailing sentinel with count 0 represents all others.
    """
    common_tokens = model.vocabulary.where(
        F.col("count") >= model.train_tokens / most
    ).toArrow()
    columns = [
        np.append(column.to_numpy(), 0)
        for column in common_tokens.sort_by("token").columns
    ]
    return model.vocabulary.sparkSession.sparkContext.broadcast(columns)


def _probe_broadcast(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    cells = np.zeros(model.filter_bytes // 8, np.uint64)
    offsets = np.zeros(model.shards, np.int64)
    sizes = np.zeros(model.shards, np.int64)
    cursor = 0
    for shard_id, shard_data in model.filter.toLocalIterator(prefetchPartitions=True):
        offsets[shard_id], sizes[shard_id] = cursor, len(shard_data) // 8
        cursor += sizes[shard_id]
        cells[offsets[shard_id] : cursor] = np.frombuffer(shard_data, np.uint64)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        (cells, offsets, sizes)
    )

    def probe(addresses: np.ndarray) -> np.ndarray:
        (cells, offsets, sizes), shard_ids = broadcast_filter.value, get_shard_ids(
            addresses
        )
        return scorer.shape.filter.probe(
            addresses, cells, offsets[shard_ids], sizes[shard_ids]
        )

    return map_chunks(texts, lambda chunk: scorer.score(chunk, probe), _SCORE_SCHEMA)


def _probe_by_shuffle(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    """Shuffle each chunk's distinct n-grams to their shards, then cogroup the levels to score it."""
    score_schema = arrow_schema(_SCORE_SCHEMA)

    def build_requests(chunk: pa.Table) -> Columns:
        addresses = np.unique(scorer.addresses(Tokens(chunk["text"].combine_chunks())))
        shard_ids, keys, offsets = split_by_shard(addresses)
        return (
            shard_ids,
            [chunk["chunk"][0].as_py()] * len(shard_ids),
            to_binary_array(keys, offsets),
        )

    def make_request_handler() -> Callable[[pa.RecordBatch], Columns]:
        cells = np.zeros(0, np.uint64)
        loaded_shard_id = None

        def handle_requests(batch: pa.RecordBatch) -> Columns:
            nonlocal cells, loaded_shard_id
            responses = []
            for shard_id, chunk_id, data in zip(
                *[column.to_pylist() for column in batch.columns]
            ):
                if chunk_id is None:
                    cells, loaded_shard_id = np.frombuffer(data, np.uint64), shard_id
                    continue
                addresses = combine_addresses(shard_id, data)
                sizes = np.full(
                    len(addresses), len(cells) if loaded_shard_id == shard_id else 0
                )
                levels = scorer.shape.filter.probe(
                    addresses, cells, np.zeros_like(sizes), sizes
                )
                responses.append((chunk_id, shard_id, levels.tobytes()))
            return list(zip(*responses))

        return handle_requests

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        levels = np.frombuffer(
            b"".join(responses.sort_by("shard")["levels"].to_pylist()), np.uint8
        )
        scored = scorer.score(chunk.combine_chunks().to_batches()[0], lambda _: levels)
        return pa.table(to_record_batch(scored, score_schema))

    chunks = materialize(with_chunk_ids(texts, _COUNTING_CHUNK_BYTES))
    requests = map_groups(
        chunks, "chunk", build_requests, "shard long, chunk string, data binary"
    )
    # Sort each shard's cells ahead of its lookup requests so they can be handled in a single pass.
    probe_input = requests.union(model.filter.select("shard", F.lit(None), "cells"))
    probe_input = probe_input.repartition("shard").sortWithinPartitions(
        "shard", F.asc_nulls_first("chunk")
    )
    responses = map_chunks_with_setup(
        probe_input, make_request_handler, "chunk string, shard long, levels binary"
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORE_SCHEMA)
    )
