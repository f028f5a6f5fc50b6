"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from civistrata.llm.count_tree import CountTree, find_candidate_pairs
from civistrata.llm.jaccard import (
    SIMILAR_GROUPS_SQL,
    group_similar_documents,
    drop_near_duplicates,
    similar_groups,
)
from civistrata.llm.shingles import SimilarityConfig, profile_shingle_sets
from civistrata.llm.text import text_key
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    tokenize_lowercase,
    mutate_text,
    make_random_text,
)
from tests.support import assert_matches_sql, disable_broadcast_joins


def brute_force_similar_groups(rows, config=SimilarityConfig()):
    shingle_sets = []
    for _, text in rows:
        tokens = tokenize_lowercase(text)
        starts = range(max(len(tokens) - config.width + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + config.width]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= config.percent * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        (row[0], len(shingles), min_id, n)
        for row, shingles, min_id, n in zip(rows, shingle_sets, min_ids, degrees)
    )


def make_edge_case_corpus():
    base_text = make_random_text(1, 120)
    shared_passage = make_random_text(2, 60)
    long_text = make_random_text(3, 30_000)
    chain_words = make_random_text(4, 400).split()
    texts = [
        *(mutate_text(base_text, seed, seed % 6) for seed in range(90)),
        *(
            f"{shared_passage} {make_random_text(100 + seed, 2 + seed)}"
            for seed in range(40)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(long_text, mutate_text(long_text, 5, 700), mutate_text(long_text, 6, 1200)),
        *["an exact copy that very many rows hold"] * 100,
        *(
            "Short  TEXT",
            "short\ntext",
            "short text too",
            "ÉTÉ",
            "été",
            "a a a a a a a a",
            "a a a a a",
        ),
        *("a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        group_similar_documents(spark, data_dir), data_dir, SIMILAR_GROUPS_SQL
    )


def test_matches_brute_force_on_edge_case_corpus(spark):
    rows = make_edge_case_corpus()
    assert sort_rows(
        similar_groups(documents(spark, rows)).collect()
    ) == brute_force_similar_groups(rows)


def test_tiled_join_without_broadcast_counts_each_edge_once(spark):
    rows = make_edge_case_corpus()
    config = SimilarityConfig(width=3, percent=60, groups=16)
    with disable_broadcast_joins(spark):
        actual = similar_groups(
            documents(spark, rows, 7), config, shingles_per_stripe=20_000
        ).collect()
    assert sort_rows(actual) == brute_force_similar_groups(rows, config)


@pytest.fixture
def without_tiles(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("these documents need no tile")

    monkeypatch.setattr("civistrata.llm.jaccard._search_tile", fail_if_called)


def test_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, without_tiles
):
    rows = [
        (doc_id, f"{mutate_text(make_random_text(1, 200), doc_id, 2)} {doc_id}")
        for doc_id in range(3000)
    ]
    groups_df = similar_groups(documents(spark, rows)).select("component_id", "n_links")
    assert groups_df.distinct().collect() == [(0, 2999)]


def test_pairs_just_below_threshold_are_pruned_without_pairwise_comparison(
    spark, without_tiles
):
    rows = [
        (doc_id, f"{make_random_text(0, 100)} {make_random_text(doc_id, 17, 10**9)}")
        for doc_id in range(1, 500)
    ]
    assert (
        similar_groups(documents(spark, rows))
        .filter("n_links > 0 OR component_id <> doc_id")
        .isEmpty()
    )


def test_passage_shared_by_all_documents_causes_no_cell_assignments(spark):
    rows = [
        (doc_id, f"{make_random_text(0, 100)} {make_random_text(doc_id, 50)}")
        for doc_id in range(1, 60)
    ]
    profiles_df = profile_shingle_sets(
        documents(spark, rows).withColumn("text_key", text_key("text")),
        SimilarityConfig(),
    )
    assert profiles_df.filter("cells IS NOT NULL").isEmpty()


@pytest.mark.parametrize("sizes", [(1, 1), (5, 300), (150, None)])
def test_count_tree_returns_exactly_the_pairs_meeting_overlap_bound(sizes):
    rng = np.random.default_rng(1)
    config = SimilarityConfig(groups=6)
    left, right = (rng.integers(1, 12, (size or sizes[0], 6)) for size in sizes)
    left_tree = CountTree(left)
    right, right_tree = (right, CountTree(right)) if sizes[1] else (left, left_tree)
    overlap_bounds = np.minimum(left[:, None], right).sum(axis=2)
    is_candidate = config.reached(
        overlap_bounds, left.sum(axis=1)[:, None], right.sum(axis=1)
    )
    expected = np.argwhere(
        is_candidate if sizes[1] else np.triu(is_candidate, 1)
    ).tolist()
    actual = np.column_stack(find_candidate_pairs(left_tree, right_tree, config))
    assert sorted((actual if sizes[1] else np.sort(actual)).tolist()) == expected


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = make_random_text(1, 200)
    rows = [
        (5, text),
        (3, mutate_text(text, 1, 2)),
        (None, text),
        (8, text.upper()),
        (4, make_random_text(2, 200)),
        *EDGE_CASE_ROWS,
    ]
    conflicting_cols = {
        name: lit(name) for name in ("text_key", "row", "id", "stays", "a.b")
    } | {"map": create_map()}
    docs = documents(spark, rows).withColumns(conflicting_cols)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(row[:3] for row in deduplicated_df.collect()) == sort_rows(
        (*row, "text_key") for row in {rows[1], rows[4], *EDGE_CASE_ROWS}
    )


def test_empty_input_produces_no_groups(spark):
    assert similar_groups(documents(spark, [])).collect() == []
