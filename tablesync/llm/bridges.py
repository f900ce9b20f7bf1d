"""Exact search for edges between connected components of similar sets.

A filter first prunes the sets that cannot have a cross-component edge, which is nearly all of them.
The remaining candidates are compared block by block using matrix multiplication, and only edges
that merge components are emitted. Sets within a large component are never compared with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.batches import Columns, from_list_array, map_groups
from tablesync.llm.shingles import SimilarityConfig
from tablesync.operators.joins import look_up
from tablesync.sources.scratch import materialize

_EDGE_SCHEMA = "source long, target long"
# A set with more shingles than this counts as multiple sets when sizing blocks.
_SHINGLES_PER_POSITION = 1024
_SHINGLES_PER_PRODUCT = 4096


def find_bridging_edges(
    sets: DataFrame, similarity: SimilarityConfig, block_size: int = 1024
) -> DataFrame:
    """Return edges that connect any two components linked by a pair of similar sets.

    ``sets`` must have ``component`` and ``shingles`` columns. Each task holds two blocks of about
    ``block_size`` sets.
    """
    extra_columns = {
        "set": F.monotonically_increasing_id(),
        "size": F.size("shingles").cast("long"),
    }
    sets = materialize(sets.select("component", "shingles").withColumns(extra_columns))
    assignments = _assign_tiles(
        materialize(_build_candidate_groups(sets, similarity)), block_size
    )
    tiles = look_up(assignments, sets.drop("size"), ["set"])
    return map_groups(
        tiles, "tile", lambda tile: _find_spanning_edges(tile, similarity), _EDGE_SCHEMA
    )


def _build_candidate_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group sets by ``main`` component so that every similar cross-component pair shares a group.

    Uses the prefix and positional filters of Xiao et al. ("Efficient Similarity Joins for Near
    Duplicate Detection", 2008). Within each set, shingles that also occur in other components are
    ranked by descending frequency. The overlap of two sets is then bounded by the ``rank``, in
    either set, of their rarest shared shingle. The largest component for a shingle is its ``main``
    component, and sets from other components are flagged with ``is_stray``.
    """
    size, rank = F.col("size"), F.col("rank")
    postings = sets.select(
        "set", "component", "size", F.explode("shingles").alias("shingle")
    )
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.expr("min(component) < max(component) AS crosses"),
        )
        .where("crosses")
    )
    frequency_window = Window.partitionBy("set").orderBy(F.desc("holders"), "shingle")
    prefix_postings = materialize(
        look_up(postings, cross_component_shingles, ["shingle"])
        .withColumn("rank", F.row_number().over(frequency_window).cast("long"))
        .where(similarity.reached(rank, size, rank))
        .select("shingle", "set", "component", "size", "rank")
    )
    main_components = (
        prefix_postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("sets"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(sets, component)).component AS main"),
            F.expr("min(size) AS least"),
        )
    )
    return (
        look_up(prefix_postings, main_components, ["shingle"])
        .where(similarity.reached(rank, size, F.col("least")))
        .selectExpr("main", "set", "size", "component != main AS is_stray")
        .distinct()
    )


def _assign_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each candidate group into blocks and assign its sets to tiles.

    A ``tile`` is a pair of blocks to compare. Blocks of ``is_stray`` sets are numbered first.
    """
    block_fraction = F.ceil(F.col("size") / _SHINGLES_PER_POSITION) / block_size
    block_counts = candidates.groupBy("main").agg(
        F.ceil(F.sum(F.when(F.col("is_stray"), block_fraction))).alias("strays"),
        F.ceil(F.sum(F.when(F.col("is_stray"), 0).otherwise(block_fraction))).alias(
            "others"
        ),
    )
    block_expr = "if(is_stray, pmod(xxhash64(set), strays), strays + pmod(xxhash64(set), others))"
    partner_expr = "explode(sequence(0, strays + if(is_stray, others, 0) - 1))"
    tile_expr = (
        "concat_ws(' ', main, least(block, partner), greatest(block, partner)) AS tile"
    )
    return (
        look_up(candidates, block_counts.where("strays > 0"), ["main"])
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.expr(partner_expr))
        .selectExpr(
            "set",
            tile_expr,
            "block <= partner AS is_row",
            "block >= partner AS is_column",
        )
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Return the edges of a spanning forest over the components linked within a tile."""
    shingles, offsets = from_list_array(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    components = tile["component"].to_numpy()
    rows, columns = (np.flatnonzero(tile[flag]) for flag in ("is_row", "is_column"))
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for incidence in _iter_incidence_matrices(shingles, sizes):
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    is_similar = similarity.reached(overlaps, sizes[rows, None], sizes[columns])

    edges, roots = [], components.copy()
    for row in np.flatnonzero(is_similar.any(axis=1)):
        min_root, *other_roots = np.unique(
            roots[np.append(columns[is_similar[row]], rows[row])]
        ).tolist()
        edges += [(root, min_root) for root in other_roots]
        roots[np.isin(roots, other_roots)] = min_root
    return np.array(edges, np.int64).reshape(-1, 2).T


def _iter_incidence_matrices(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix in column batches, omitting unshared shingles."""
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    counts = np.unique(shingles[order], return_counts=True)[1]
    set_ids = set_ids[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    shingle_ids = np.repeat(np.arange(len(counts)), counts)
    for start in range(0, len(counts), _SHINGLES_PER_PRODUCT):
        batch = slice(
            *np.searchsorted(shingle_ids, [start, start + _SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sizes), min(len(counts) - start, _SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[set_ids[batch], shingle_ids[batch] - start] = 1
        yield incidence
