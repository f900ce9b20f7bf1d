"""An LSH forest (Bawa, Condie and Ganesan, 2005) stored as a single sorted table.

In each tree, a set's path is a sequence of its MinHash values. Sorting the paths flattens the tree:
each node is a run of rows with a common prefix, and each set is adjacent to its longest prefix
match. The first ``region_depth`` values are hashed into a bucket key, called the region. The
remaining values contribute one byte each to the path suffix, called the tail.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import mix64, rolling_backward
from tablesync.llm.batches import Columns, map_chunks
from tablesync.operators.joins import look_up
from tablesync.sources.scratch import materialize

_TAIL_DEPTH = 7


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters.

    The number of trees is chosen so that two sets at the similarity threshold share no region with
    probability ``miss_chance``. This false negative rate drops sharply for more similar sets. Nodes
    with more than ``leaf_size`` sets are split, so depth adapts to the density of each region.
    """

    miss_chance: float = 1e-6
    region_depth: int = 5
    leaf_size: int = 4
    neighbours: int = 2

    def trees(self, threshold_pct: int) -> int:
        """Return the number of trees required for a similarity threshold."""
        tree_miss_prob = max(
            1 - (threshold_pct / 100) ** self.region_depth, self.miss_chance
        )
        return math.ceil(math.log(self.miss_chance) / math.log(tree_miss_prob))

    def paths(
        self, shingles: np.ndarray, offsets: np.ndarray, num_trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the region and tail arrays, each with one row per set and one column per tree."""
        depth = self.region_depth + _TAIL_DEPTH
        is_nonempty = np.diff(offsets) > 0
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][is_nonempty]
        multipliers = (
            mix64(np.arange(depth * num_trees, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.zeros((depth * num_trees, len(is_nonempty)), np.uint64)
        minhashes[:, is_nonempty] = [
            np.minimum.reduceat(values * m, starts) for m in multipliers
        ]
        labels = mix64(minhashes).reshape(depth, num_trees, -1)
        regions = np.arange(num_trees, dtype=np.uint64)[:, None]
        tails = np.uint64(0)
        for label in labels[: self.region_depth]:
            regions = mix64(regions + label)
        for label in labels[self.region_depth :]:
            tails = tails << 8 | label >> 56
        return regions.T.astype(np.int64), tails.T.astype(np.int64)


def find_candidate_pairs(
    sets: DataFrame, config: LSHForestConfig, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``doc_id``, ``other``) and the members of partially searched regions.

    ``sets`` must have ``doc_id``, ``size``, ``regions`` and ``tails`` columns. Single-leaf regions
    are searched exhaustively. In deeper regions, each set is paired with its top ``neighbours``
    prefix matches across all trees, and with the region's centre: the set with the greatest total
    depth in the forest, typically the original of many near-duplicates. This keeps the number of
    pairs linear in the number of sets.
    """
    sort_keys = ["region", "tail", "doc_id"]
    paths = F.inline(F.arrays_zip("regions", "tails")).alias("region", "tail")
    entries = sets.select("doc_id", "size", paths)
    # Unlike hash partitioning, range partitioning avoids skew by splitting large regions evenly.
    entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "doc_id long, other long, region long, depth long, prefix long"
    candidates = materialize(
        map_chunks(
            entries, lambda run: _search_sorted_run(run, config, threshold_pct), schema
        )
    )

    deep_candidates = candidates.where("depth > 0")
    ranked_neighbours = F.sort_array(
        F.collect_set(F.struct("prefix", "other")), asc=False
    )["other"]
    members = materialize(
        deep_candidates.groupBy("doc_id").agg(
            F.sum("depth").alias("depth"),
            F.collect_set("region").alias("regions"),
            F.slice(F.array_distinct(ranked_neighbours), 1, config.neighbours).alias(
                "nearest"
            ),
        )
    )
    regions = members.select("doc_id", "depth", F.explode("regions").alias("region"))
    deepest_doc_id = F.max(F.struct("depth", "doc_id"))["doc_id"]
    centres = regions.groupBy("region").agg(deepest_doc_id.alias("other"))
    pairs = (
        candidates.where("depth = 0")
        .select("doc_id", "other")
        .union(members.select("doc_id", F.explode("nearest")))
        .union(look_up(regions, centres, ["region"]).select("doc_id", "other"))
    )
    return pairs.where("doc_id != other").distinct(), regions.drop("depth")


def _search_sorted_run(
    run: pa.RecordBatch, config: LSHForestConfig, threshold_pct: int
) -> Columns:
    """Return candidate pairs for single-leaf regions and one row per set for deeper regions.

    Depths are relative to the region. The first and last regions may continue in another sorted
    run, so they are never treated as single leaves.
    """
    ids, sizes, regions, tails = (column.to_numpy() for column in run.columns)

    def get_prefix_lengths(step: int) -> np.ndarray:
        """Return each row's common prefix length with the row ``step`` positions ahead.

        The length is 0 across regions, otherwise 1 plus the number of matching leading tail bytes.
        """
        differences = tails[step:] ^ tails[:-step]
        equal_bytes = sum(differences < 256**byte for byte in range(_TAIL_DEPTH))
        lengths = np.zeros(len(ids), np.int64)
        lengths[:-step] = (regions[step:] == regions[:-step]) * (1 + equal_bytes)
        return lengths

    split_depths = get_prefix_lengths(config.leaf_size)
    depths = rolling_backward(np.maximum, split_depths, config.leaf_size + 1)
    depths = np.maximum(depths, (regions == regions[0]) | (regions == regions[-1]))

    next_prefix = get_prefix_lengths(1)
    prev_prefix = np.roll(next_prefix, 1)
    deep_rows = np.flatnonzero(depths)
    rows = [deep_rows]
    other_rows = [
        deep_rows
        + np.where(next_prefix > prev_prefix, 1, -np.sign(prev_prefix))[deep_rows]
    ]
    for step in range(1, config.leaf_size):
        left_rows = np.flatnonzero((depths == 0) & (get_prefix_lengths(step) > 0))
        min_sizes, max_sizes = np.sort(
            [sizes[left_rows], sizes[left_rows + step]], axis=0
        )
        left_rows = left_rows[100 * min_sizes >= threshold_pct * max_sizes]
        max_id_offset = step * (ids[left_rows] < ids[left_rows + step])
        rows.append(left_rows + max_id_offset)
        other_rows.append(left_rows + step - max_id_offset)
    rows = np.concatenate(rows)
    other_rows = np.concatenate(other_rows)
    return (
        ids[rows],
        ids[other_rows],
        regions[rows],
        depths[rows],
        np.maximum(prev_prefix, next_prefix)[rows],
    )
