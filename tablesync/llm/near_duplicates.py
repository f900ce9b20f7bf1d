"""Cluster near-duplicate documents with MinHash and an LSH forest.

Identical shingle sets are deduplicated first. The forest then generates candidate pairs, each pair
is verified on its full shingle sets, and the resulting edges form connected components. If a dense
region still contains several components, an exact search finds the edges between them. Two similar
documents that share a region therefore always end up in the same component, regardless of the
region's size, and no step enumerates all pairs in a dense region.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import lengths_to_offsets, mix64
from tablesync.llm.batches import Columns, to_list_array, from_list_array, map_chunks
from tablesync.llm.bridges import find_bridging_edges
from tablesync.llm.documents import (
    select_document_texts,
    prefilter_by_ids,
    deduplicate_by_key,
    unpacked,
)
from tablesync.llm.forest import LSHForestConfig, find_candidate_pairs
from tablesync.llm.shingles import SimilarityConfig
from tablesync.operators.graph import connected_components
from tablesync.operators.joins import look_up
from tablesync.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ["sum", "mixed_sum"]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    are split on ASCII whitespace, with A to Z lowercased, and are never truncated.

    A text that is null or has no words matches nothing. Neither does a row with a null ``doc_id``,
    which is kept and has no component. Rows sharing a ``doc_id`` form one document with the edges
    of all their texts. Other columns are ignored, and empty input produces no rows.
    """
    texts = select_document_texts(docs)
    signatures = materialize(_compute_signatures(texts, similarity, forest))
    eligible = signatures.where("size > 0 AND doc_id IS NOT NULL")
    distinct_sets = eligible.groupBy(*_FINGERPRINT_COLUMNS, "size").agg(
        F.min("doc_id").alias("doc_id"),
        *[F.first(c).alias(c) for c in ("regions", "tails")],
    )
    canonical_ids = distinct_sets.select(
        *_FINGERPRINT_COLUMNS, F.col("doc_id").alias("target")
    )
    exact_matches = look_up(eligible, canonical_ids, _FINGERPRINT_COLUMNS).selectExpr(
        "doc_id AS source", "target"
    )

    pairs, dense_regions = find_candidate_pairs(
        distinct_sets, forest, similarity.percent
    )
    pairs = materialize(pairs)
    shingle_sets = materialize(_get_candidate_shingles(texts, pairs, similarity))
    edges = _verify_pairs(pairs, shingle_sets, similarity).union(
        exact_matches.where("source != target")
    )
    components = connected_components(materialize(edges))

    unresolved = look_up(
        shingle_sets,
        _filter_multi_component_regions(dense_regions, components),
        ["doc_id"],
    )
    bridging_edges = materialize(find_bridging_edges(unresolved, similarity))
    clustered = _with_component(signatures, components)
    if not bridging_edges.isEmpty():
        clustered = _with_component(
            clustered, connected_components(bridging_edges), node="component"
        )

    return clustered.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Remove near-duplicates from ``docs``, keeping the text that sorts last for each ``doc_id``.

    Rows with a null ``doc_id`` are kept, one per distinct text. Ties between rows that differ only
    in other columns are broken deterministically by row hash.
    """
    duplicates = find_near_duplicate_groups(docs, similarity, forest).where("NOT kept")
    # Key null-id rows by text hash, which spreads them across partitions and cannot match an id.
    dedup_key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256))
    duplicate_keys = duplicates.select(F.col("doc_id").cast("string").alias("key"))
    return unpacked(
        deduplicate_by_key(docs, dedup_key, "text").join(
            duplicate_keys, "key", "left_anti"
        )
    )


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    """Compute the size, 128-bit fingerprint and LSH forest paths of each text's shingle set."""
    tree_count = forest.trees(similarity.percent)

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = similarity.sets(batch["text"])
        mixed_hashes = mix64(shingles.view(np.uint64)).view(np.int64)
        sums = [
            np.diff(lengths_to_offsets(values)[offsets])
            for values in (shingles, mixed_hashes)
        ]
        path_offsets = np.arange(len(offsets)) * tree_count
        paths = [
            to_list_array(part.ravel(), path_offsets)
            for part in forest.paths(shingles, offsets, tree_count)
        ]
        return batch["doc_id"], np.diff(offsets), *sums, *paths

    schema = """doc_id long, size long, sum long, mixed_sum long,
        regions array<long>, tails array<long>"""
    return map_chunks(texts, compute_batch_signatures, schema)


def _get_candidate_shingles(
    texts: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the full ``shingles`` of each document that appears in a candidate pair.

    A text with no words may share a candidate's id. It is excluded because it matches nothing.
    """

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = similarity.sets(batch["text"])
        return batch["doc_id"], to_list_array(shingles, offsets)

    candidate_ids = pairs.select(
        F.explode(F.array("doc_id", "other")).alias("doc_id")
    ).distinct()
    candidate_texts = look_up(
        prefilter_by_ids(texts, candidate_ids), candidate_ids, ["doc_id"], "left_semi"
    ).distinct()
    shingle_sets = map_chunks(
        candidate_texts, compute_shingles, "doc_id long, shingles array<long>"
    )
    return shingle_sets.where(F.size("shingles") > 0)


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge for each pair whose full shingle sets meet the similarity threshold."""

    def count_shared_shingles(batch: pa.RecordBatch) -> Columns:
        left_shingles, left_offsets = from_list_array(batch["shingles"])
        right_shingles, right_offsets = from_list_array(batch["other_shingles"])
        shared_counts = [
            np.count_nonzero(right[np.searchsorted(right[:-1], left)] == left)
            for left, right in zip(
                np.split(left_shingles, left_offsets[1:-1]),
                np.split(right_shingles, right_offsets[1:-1]),
            )
        ]
        return (
            batch["doc_id"],
            batch["other"],
            shared_counts,
            np.diff(left_offsets),
            np.diff(right_offsets),
        )

    # "other" may be a hot key at the centre of a large cluster. Join it last, when the rows are
    # large enough for adaptive query execution to detect the skew and split the partitions.
    with_left_shingles = look_up(pairs, shingle_sets, ["doc_id"])
    pair_shingles = look_up(
        with_left_shingles, shingle_sets.toDF("other", "other_shingles"), ["other"]
    )
    schema = "source long, target long, shared long, size long, other_size long"
    is_match = similarity.reached(F.col("shared"), F.col("size"), F.col("other_size"))
    return (
        map_chunks(pair_shingles, count_shared_shingles, schema)
        .where(is_match)
        .select("source", "target")
    )


def _with_component(
    df: DataFrame, components: DataFrame, node: str = "doc_id"
) -> DataFrame:
    joined = look_up(df, components.toDF(node, "least"), [node], "left")
    return joined.withColumn("component", F.coalesce("least", node)).drop("least")


def _filter_multi_component_regions(
    regions: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the id and component of each document in a region with multiple components."""
    members = materialize(_with_component(regions, components))
    region_flags = members.groupBy("region").agg(
        F.expr("min(component) < max(component) AS divided")
    )
    unresolved = look_up(members, region_flags.where("divided"), ["region"])
    return unresolved.select("doc_id", "component").distinct()
