"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import pytest

from tablesync.llm import queries
from tablesync.llm.bridges import find_bridging_edges
from tablesync.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tablesync.llm.shingles import SimilarityConfig
from tablesync.sources.tables import read_table
from tests.llm.support import (
    documents,
    apply_random_edits,
    folded,
    empty_documents,
    edge_case_documents,
    random_words,
)
from tests.support import row_multiset, table


def shingles(text, width):
    words = folded(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def connected_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted([roots[src], roots[dst]])
        roots = (
            [min_root if root == max_root else root for root in roots]
            if min_root < max_root
            else roots
        )
    return roots


def find_similar_pairs(shingle_sets, min_jaccard_percent):
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= min_jaccard_percent * (
            len(left) + len(right) - overlap
        ):
            yield i, j


def expected_groups(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    roots = connected_component_roots(
        len(shingle_sets), find_similar_pairs(shingle_sets, similarity.percent)
    )
    return row_multiset(
        (i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)
    )


def make_near_duplicate_texts():
    rng = random.Random(1)
    original, revision, boilerplate = (
        random_words(rng, 150),
        random_words(rng, 200),
        random_words(rng, 120),
    )
    # Omit the original so its edited copies form a sparse similarity graph with no hub node.
    texts = [apply_random_edits(rng, original, rng.randint(3, 7)) for _ in range(400)]
    texts += [boilerplate + random_words(rng, rng.randint(8, 60)) for _ in range(150)]
    texts += [revision := apply_random_edits(rng, revision, 3) for _ in range(40)]
    texts += [random_words(rng, 30)] * 100 + [
        random_words(rng, rng.randint(1, 9), 3) for _ in range(150)
    ]
    texts += [["ONE", "two"], ["one", "\tTWO"], ["Ä"], ["ä"]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(3, 85)])
def test_groups_match_brute_force_for_large_clusters_chains_and_short_texts(
    spark, similarity
):
    groups_df = find_near_duplicate_groups(
        documents(spark, make_near_duplicate_texts()), similarity
    )
    assert row_multiset(groups_df) == expected_groups(
        make_near_duplicate_texts(), similarity
    )


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").sort("doc_id").collect()
    expected = expected_groups([row.text for row in rows], SimilarityConfig(3, 85))
    assert row_multiset(queries.near_duplicates(spark, sample_dir)) == expected


def test_bridging_edges_alone_recover_connected_components_across_blocks(spark):
    rng = random.Random(2)
    shingle_sets = [set(rng.sample(range(24), rng.randint(17, 20))) for _ in range(60)]
    shingle_sets += [
        set(range(100, 117)),
        set(range(100, 120)),
        set(range(200, 216)),
        set(range(200, 219)),
    ]
    shingles_df = table(
        spark,
        "component long, shingles array<long>",
        enumerate(map(sorted, shingle_sets)),
    )
    roots = connected_component_roots(
        len(shingle_sets),
        find_bridging_edges(shingles_df, SimilarityConfig(percent=85), 8).collect(),
    )
    assert roots == connected_component_roots(
        len(shingle_sets), find_similar_pairs(shingle_sets, 85)
    )
    assert roots[-4:] == [60, 60, 62, 63]


def test_handles_edge_case_rows(spark):
    rows = find_near_duplicate_groups(edge_case_documents(spark)).collect()
    assert [(row.doc_id, row.component_id) for row in rows if not row.kept] == [(7, 4)]
    assert row_multiset(
        row for row in rows if row.doc_id in (None, 1, 4, 5, 6)
    ) == row_multiset(
        [
            (None, 0, None, True),
            (None, 66, None, True),
            (1, 0, 1, True),
            *[(4, 76, 4, True)] * 2,
        ]
        + [(5, 119_996, 5, True), (6, 1, 6, True)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset(
        [i] for i in (None, None, 1, 2, 3, 4, 5, 6, 8)
    )


def test_blank_texts_sharing_candidate_ids_do_not_merge_groups(spark):
    words = random_words(random.Random(3), 200)
    texts = [words, [*words, "more"], [*words[:170], *words[:30][::-1]]]
    docs = documents(spark, texts).union(documents(spark, [None, "", " "]))
    groups_df = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert row_multiset(groups_df) == row_multiset([(0, 0), (1, 0), (2, 2)] * 2)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(empty_documents(spark)).isEmpty()
