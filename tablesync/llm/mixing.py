"""Mix sources to target weights in fixed-size token blocks. Each word is one token.

Each source's documents are concatenated and split into blocks. Every output shard samples its slot
count per source, a permutation of the source's blocks assigns a block to each slot, and a join on
block index resolves the documents. Planning shuffles only ids and counts; the texts are joined
once, at the end.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.arrays import expand_segments
from tablesync.llm.batches import Columns, map_chunks, map_column
from tablesync.llm.documents import deduplicate_by_key, row_key, unpacked
from tablesync.llm.excerpts import extract_spans
from tablesync.llm.expressions import integer_divide
from tablesync.llm.permutation import permute_index
from tablesync.llm.words import tokenize_whitespace
from tablesync.operators.joins import look_up
from tablesync.operators.ordering import with_preceding_totals
from tablesync.sources.scratch import materialize, materialize_with_metrics

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The source table is collected and broadcast, so higher-cardinality source columns are rejected.
MAX_SOURCES = 1_000_000
_SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: sample ``share`` times the corpus's tokens, up to ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``segments`` maps document word ranges (``start_word`` up to ``end_word``) in each ``epoch`` to
    a ``block_offset`` within the block at a given ``shard`` and ``slot``.
    """

    documents: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled, including repeats."""
        sampled_counts = self.segments.groupBy("key").agg(
            F.expr("sum(end_word - start_word) AS taken")
        )
        return (
            self.documents.join(sampled_counts, "key", "left")
            .fillna({"taken": 0})
            .drop("key")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return one row per block: ``shard``, ``slot``, ``n_tokens`` and its segment ``texts``."""
        fields = ["start_word", "end_word", "shard", "slot", "block_offset"]
        doc_spans = self.segments.groupBy("key").agg(
            F.collect_list(F.struct(*fields)).alias("spans")
        )
        segments = (
            look_up(
                docs.select(_document_key().alias("key"), "text"), doc_spans, ["key"]
            )
            .select("spans", extract_spans(F.col("text"), F.col("spans")).alias("text"))
            .select(F.inline(F.arrays_zip("spans", "text")))
            .select("spans.*", "text")
        )
        segment = F.struct(
            "block_offset", F.expr("end_word - start_word AS size"), "text"
        )
        return (
            segments.groupBy("shard", "slot")
            .agg(F.sort_array(F.collect_set(segment)).alias("parts"))
            .withColumn(
                "n_tokens", F.expr("aggregate(parts.size, 0L, (a, b) -> a + b)")
            )
            .select("shard", "slot", "n_tokens", F.col("parts.text").alias("texts"))
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of ``docs``, one for each epoch in which a document is sampled.

        If an epoch samples only some of a document's blocks, ``text`` holds those, joined by
        newlines. Ties between duplicates that differ in other columns are broken by row hash.
        """
        span = F.struct("start_word", "end_word", "epoch")
        doc_spans = self.segments.groupBy("key").agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.max("size").alias("size"),
        )
        # Deduplication partitions the rows by key; the join reuses that shuffle.
        deduplicated = deduplicate_by_key(docs, _document_key())
        epoch_spans = F.filter("spans", lambda span: span["epoch"] == F.col("epoch"))
        word_count = F.expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.end_word - span.start_word)"
        )
        is_partial = word_count < F.col("size")
        excerpts = extract_spans(F.when(is_partial, F.col("row.text")), F.col("spans"))
        text = F.when(is_partial, F.array_join(excerpts, "\n")).otherwise(
            F.col("row.text")
        )
        return unpacked(
            deduplicated.join(doc_spans, "key")
            .withColumn("epoch", F.explode(F.array_distinct("spans.epoch")))
            .withColumn("spans", epoch_spans)
            .withColumn("row", F.col("row").withField("text", text))
        )


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` that samples each ``source`` in proportion to its weight.

    ``weights`` maps sources to weights (0 if absent), or is a callable that builds that mapping
    from the sorted sources, null last. Each source contributes exactly its target, rounded to a
    whole word, so the last block of an epoch may be partial. The plan is deterministic for the same
    inputs and config.

    Null is treated as a regular source. Null or empty texts have no words and are never sampled;
    long texts span multiple blocks. Rows are deduplicated on ``doc_id`` (null-safe), text and
    source. Other columns are ignored, and empty input produces an empty mix.
    """
    word_count = map_column(
        lambda batch: tokenize_whitespace(batch["text"]).counts,
        "long",
        text=F.col("text"),
    )
    doc_sizes = docs.select(
        _document_key().alias("key"),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes.distinct(), count=F.count("*")
    )
    source_plan = _plan_sources(doc_sizes, weights, config)
    source_table = F.broadcast(docs.sparkSession.createDataFrame(source_plan))
    documents = doc_sizes.join(source_table, F.col("source").eqNullSafe(F.col("name")))

    slots = _sample_slots(docs.sparkSession, source_plan["draws"].to_numpy(), config)
    # Materialize the slots, or Spark underestimates their size and broadcasts them.
    sampled_blocks = materialize(
        _map_draws_to_blocks(slots.join(source_table, "source_id"), config)
    )
    block_start = F.col("block") * config.block_tokens - F.col("offset")
    segments = sampled_blocks.join(
        _pack_documents(documents, metrics["count"], config), ["source_id", "block"]
    ).select(
        *["shard", "slot", "epoch", "key", "key.doc_id", "size"],
        F.greatest(-block_start, F.lit(0)).alias("block_offset"),
        F.greatest(block_start, F.lit(0)).alias("start_word"),
        F.least(block_start + F.col("length"), F.col("size")).alias("end_word"),
    )
    return MixPlan(
        documents.select(
            "key", "key.doc_id", "source", "size", "source_size", "target"
        ),
        segments.where("start_word < end_word"),
    )


def cyclic_weights(*pattern: float) -> Weights:
    """Return a callable that assigns weights by cycling through ``pattern`` in source order."""
    return lambda sources: dict(zip(sources, itertools.cycle(pattern)))


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_uncapped = weights > 0
    while is_uncapped.any():
        remaining = total - shares[~is_uncapped].sum()
        shares[is_uncapped] = (
            remaining * weights[is_uncapped] / weights[is_uncapped].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap], is_uncapped[exceeds_cap] = caps[exceeds_cap], False
    return shares


def _document_key() -> Column:
    return row_key("source")


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, config: MixConfig
) -> pa.Table:
    """Compute each source's size, target token count and number of blocks to sample."""
    source_rows = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"Cannot weigh more than {MAX_SOURCES} sources")
    source_rows.sort(key=lambda row: (row.source is None, row.source))
    names = [row[0] for row in source_rows]
    sizes = np.array([row[1] for row in source_rows], np.int64)
    weights_by_name = weights(names) if callable(weights) else weights
    source_weights = np.array([weights_by_name.get(name, 0) for name in names], float)
    targets = allocate_capped_shares(
        config.share * sizes.sum(), source_weights, config.max_epochs * sizes
    )
    quotas = np.rint(targets).astype(np.int64)
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    block_counts = -(-sizes // config.block_tokens)
    return pa.table(
        {
            "source_id": np.arange(len(names)),
            "name": pa.array(names, pa.string()),
            "source_size": sizes,
            "target": targets,
            "quota": quotas,
            "blocks": block_counts,
            "draws": full_epochs * block_counts - (-remainder // config.block_tokens),
        }
    )


def _pack_documents(
    documents: DataFrame, row_count: int, config: MixConfig
) -> DataFrame:
    """Add each document's ``offset`` in its randomly ordered source, with one row per block."""
    sort_key = F.xxhash64(F.lit(config.seed), "key").alias("order")
    shuffled = documents.where("size > 0").select("source_id", "key", "size", sort_key)
    # About sqrt(n) range buckets of sqrt(n) rows keep both levels of the running total small.
    bucket = F.shiftright("order", 63 - row_count.bit_length() // 2)
    totals = {"offset": (F.sum, F.col("size"))}
    with_offsets = with_preceding_totals(
        shuffled, ["source_id"], bucket, ["order", "key"], totals
    )
    first_block = integer_divide(F.col("offset"), config.block_tokens)
    last_block = integer_divide(
        F.col("offset") + F.col("size") - 1, config.block_tokens
    )
    return with_offsets.fillna({"offset": 0}).withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )


def _sample_slots(
    spark: SparkSession, draw_counts: np.ndarray, config: MixConfig
) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a source and a ``draw`` index within that source.

    Each task fills a few shards from an equal fraction of every source's draws.
    """
    shard_count = math.ceil(draw_counts.sum() / config.shard_blocks)
    task_count = math.ceil(shard_count / _SHARDS_PER_TASK)
    # A random rounding offset per source spreads small sources across all shards.
    rounding_offsets = np.random.default_rng(config.seed).random(len(draw_counts))

    def count_draws_before(shard: int) -> np.ndarray:
        return np.minimum(
            (draw_counts * (shard / shard_count) + rounding_offsets).astype(np.int64),
            draw_counts,
        )

    def fill_shards(batch: pa.RecordBatch) -> Columns:
        slots = []
        for start_shard in batch["id"].to_pylist():
            end_shard = min(start_shard + _SHARDS_PER_TASK, shard_count)
            rng = np.random.default_rng([config.seed, start_shard])
            next_draw = count_draws_before(start_shard)
            end_draw = count_draws_before(end_shard)
            for shard in range(start_shard, end_shard):
                counts = _multinomial(
                    rng,
                    (end_draw - next_draw).sum() // (end_shard - shard),
                    end_draw - next_draw,
                )
                source_ids, ranks = expand_segments(counts)
                slot_ids = rng.permutation(len(source_ids))
                slots.append(
                    [
                        np.full_like(slot_ids, shard),
                        slot_ids,
                        source_ids,
                        next_draw[source_ids] + ranks,
                    ]
                )
                next_draw += counts
        return list(np.concatenate(slots, axis=1))

    start_shards = spark.range(
        0, shard_count, _SHARDS_PER_TASK, numPartitions=max(task_count, 1)
    )
    return map_chunks(
        start_shards, fill_shards, "shard long, slot long, source_id long, draw long"
    )


def _multinomial(
    rng: np.random.Generator, slot_count: int, capacity: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to the remaining ``capacity``, resampling any overflow."""
    counts = np.zeros_like(capacity)
    while unfilled := slot_count - counts.sum():
        remaining = capacity - counts
        counts += np.minimum(
            rng.multinomial(unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _map_draws_to_blocks(slots: DataFrame, config: MixConfig) -> DataFrame:
    """Map draws to blocks. Each epoch reshuffles the full blocks; any partial block comes last."""
    epoch = integer_divide(F.col("draw"), F.col("blocks"))
    position = F.col("draw") % F.col("blocks")
    size = F.col("source_size")
    full_blocks = integer_divide(size, config.block_tokens)
    permuted_block = permute_index(
        position, full_blocks, F.xxhash64(F.lit(config.seed), "name", epoch)
    )
    remaining_in_epoch = (
        F.least(size, F.col("quota") - epoch * size) - position * config.block_tokens
    )
    return slots.select(
        *["shard", "slot", "source_id"],
        epoch.alias("epoch"),
        F.when(position < full_blocks, permuted_block)
        .otherwise(position)
        .alias("block"),
        F.least(remaining_in_epoch, F.lit(config.block_tokens)).alias("length"),
    )
