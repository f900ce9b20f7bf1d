"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match
contains at least one unchanged piece, so computing edit distances only around exact piece matches
gives no false negatives. Documents are searched within their partitions and are never shuffled.
"""

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import (
    HashIndex,
    expand_segments,
    find_segment_ids,
    window_hashes,
)
from tablesync.llm.batches import Columns, map_chunks_with_setup
from tablesync.llm.documents import select_document_texts, packed, unpacked
from tablesync.llm.edit_distance import best_match
from tablesync.llm.expressions import integer_divide
from tablesync.llm.words import tokenize_alphanumeric
from tablesync.operators.ordering import with_preceding_totals
from tablesync.sources.scratch import materialize_with_metrics

BLOCK_BYTES = 8 << 20
_ITEM_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class EditTolerance:
    """Limits on the number of word edits allowed when matching an item.

    Up to ``percent`` of the words may be edited, as long as each piece keeps ``min_piece_words``
    words. The second limit forces short items to match exactly, avoiding chance matches.
    """

    percent: int = 20
    min_piece_words: int = 4

    def edits(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits for items with the given word counts."""
        max_pieces = np.maximum(word_counts // self.min_piece_words, 1)
        return np.minimum(word_counts * self.percent // 100, max_pieces - 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Words are alphanumeric runs, compared case-insensitively. ``distance`` is the minimum word-level
    edit distance to any span of the text, ``start_word`` and ``end_word`` locate the first such
    span, and ``item_words`` is the item's length. The benchmark is broadcast in blocks of at most
    ``block_bytes`` plus one item, and each block requires one pass over the documents.

    Texts and items that are null or have no words never match. Null IDs are passed through.
    Duplicate document rows are each reported, while items are deduplicated. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    texts = select_document_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    schema = f"""doc_id long, item_id {benchmark.select("item_id").dtypes[0][1]},
        distance int, start_word int, end_word int, item_words int"""

    def find_matches(block: Broadcast) -> DataFrame:
        return map_chunks_with_setup(
            texts, lambda: _PieceIndex(block.value, tolerance).report, schema
        )

    return functools.reduce(
        DataFrame.union,
        map(find_matches, _broadcast_benchmark_blocks(benchmark, block_bytes)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` would find a match, preserving all columns."""

    def drop_matches(df: DataFrame, block: Broadcast) -> DataFrame:
        return map_chunks_with_setup(
            df, lambda: _PieceIndex(block.value, tolerance).sift, schema
        )

    packed_docs = packed(docs, text=F.make_valid_utf8(F.col("text").cast("string")))
    schema = packed_docs.schema.toDDL()
    return unpacked(
        functools.reduce(
            drop_matches,
            _broadcast_benchmark_blocks(benchmark, block_bytes),
            packed_docs,
        )
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast distinct items in one or more blocks of at most ``block_bytes`` plus one item."""
    items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
    items = (
        items.where("text != ''")
        .distinct()
        .withColumn("order", F.xxhash64("item_id", "text"))
    )
    totals = {"before": (F.sum, F.octet_length("text") + _ITEM_OVERHEAD_BYTES)}
    assigned = with_preceding_totals(
        items, [], F.shiftright("order", 56), ["order"], totals
    )
    assigned = assigned.withColumn(
        "block", integer_divide(F.coalesce("before", F.lit(0)), block_bytes)
    )
    assigned, metrics = materialize_with_metrics(
        assigned, blocks=F.collect_set("block")
    )
    for block_id in sorted(metrics["blocks"]) or [0]:
        block_items = assigned.where(F.col("block") == block_id).select(
            "item_id", "text"
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block_items.toArrow())


class _PieceIndex:
    """An inverted index from piece hashes to the benchmark items in one block."""

    def __init__(self, items: pa.Table, tolerance: EditTolerance):
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._edits = tolerance.edits(words.counts)

        item_indices, piece_indices = expand_segments(
            np.where(words.counts > 0, self._edits + 1, 0)
        )
        item_lengths = words.counts[item_indices]
        piece_counts = self._edits[item_indices] + 1
        offsets = piece_indices * item_lengths // piece_counts
        lengths = (piece_indices + 1) * item_lengths // piece_counts - offsets
        self._piece_lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(item_indices), np.uint64)
        starts = words.bounds[item_indices] + offsets
        for length in self._piece_lengths:
            mask = lengths == length
            hashes[mask] = window_hashes(self._words, words.bounds, length)[
                starts[mask]
            ]

        order = np.argsort(hashes)
        keys, key_starts = np.unique(hashes[order], return_index=True)
        self._index = HashIndex(keys)
        self._key_bounds = np.append(key_starts, len(order))
        self._pieces = np.column_stack([item_indices, offsets])[order]

    def report(self, chunk: pa.RecordBatch) -> Columns:
        """Return all benchmark matches in a chunk of documents."""
        matches = list(self._matches(chunk["text"]))
        if not matches:
            return ()
        text_indices, item_indices, *details = map(list, zip(*matches))
        return (
            chunk["doc_id"].take(text_indices),
            self._item_ids.take(item_indices),
            *details,
        )

    def sift(self, chunk: pa.RecordBatch) -> Columns:
        """Filter a chunk to the rows that match no benchmark item."""
        is_clean = np.ones(chunk.num_rows, bool)
        is_clean[[text_idx for text_idx, *_ in self._matches(chunk["text"])]] = False
        return chunk.filter(is_clean).columns

    def _matches(self, texts: pa.Array) -> Iterator[tuple[int, ...]]:
        """Yield (text index, item index, distance, start, end, item length) for each match."""
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        for (text_idx, item_idx), candidate_starts in self._origins(
            hashes, words.bounds
        ).items():
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            max_edits = int(self._edits[item_idx])
            alignments = []
            for start, end in _candidate_ranges(
                candidate_starts, len(pattern), max_edits
            ):
                distance, match_start, match_end = best_match(
                    pattern, text_hashes[start:end].tolist()
                )
                alignments.append((distance, start + match_start, start + match_end))
            if min(alignments)[0] <= max_edits:
                yield text_idx, item_idx, *min(alignments), len(pattern)

    def _origins(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate match start positions for each (text, item) pair that shares a piece."""
        candidate_starts = defaultdict(set)
        for length in self._piece_lengths:
            hits, keys = self._index.find(window_hashes(hashes, bounds, length))
            text_indices = find_segment_ids(hits, bounds)
            for text_idx, position, key in zip(
                text_indices.tolist(), (hits - bounds[text_indices]).tolist(), keys
            ):
                pieces = self._pieces[self._key_bounds[key] : self._key_bounds[key + 1]]
                for item_idx, offset in pieces.tolist():
                    candidate_starts[text_idx, item_idx].add(position - offset)
        return candidate_starts


def _candidate_ranges(
    starts: set[int], length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield disjoint word ranges covering every possible match beginning near one of ``starts``."""
    sorted_starts = sorted(starts)
    range_start = sorted_starts[0]
    for start, next_start in itertools.pairwise([*sorted_starts, None]):
        if next_start is None or next_start - max_edits > start + length + max_edits:
            yield max(range_start - max_edits, 0), start + length + max_edits
            range_start = next_start
