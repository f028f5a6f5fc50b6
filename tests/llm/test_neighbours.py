"""Tests for top-k vector search against a brute-force reference."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from civistrata.llm.neighbours import (
    NEAREST_VECTORS_SQL,
    find_embedding_neighbours,
    search_shard,
    search_top_k,
)
from civistrata.llm.pivot_index import (
    MAX_SCORE,
    build_index,
    find_nearest_pivot,
    quantise,
)
from tests.support import assert_matches_sql

SCHEMA = "vec_id long, vector array<long>"


def brute_force_neighbours(rows, queries, k):
    neighbours = []
    for query_id, query in queries:
        dot_products = (
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        scores = sorted(
            (-max(-MAX_SCORE, min(product, MAX_SCORE)), vec_id)
            for product, vec_id in dot_products
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(neighbours)


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (12, 6))
    return centres, centres[rng.integers(0, 12, count)] + rng.integers(
        -9, 10, (count, 6)
    )


def test_embedding_neighbours_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        find_embedding_neighbours(spark, data_dir), data_dir, NEAREST_VECTORS_SQL
    )


def test_search_across_shards_and_stripes_handles_skew_from_duplicate_vectors(spark):
    _, points = make_clustered_vectors(1500)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    queries = [*rows[::20], (5000, [0] * 6), (5001, [1, -1, 0, 0, 0, 0])]
    index = build_index(
        spark.createDataFrame(rows, SCHEMA), sample_rows=200, rows_per_shard=100
    )
    neighbours_df = search_top_k(
        index, spark.createDataFrame(queries, SCHEMA), 7, queries_per_tile=10
    )
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(rows, queries, 7)
    assert (
        max(count for _, count in index.rows.groupBy("shard").count().collect()) < 200
    )


def test_bounds_prune_most_candidates_in_clustered_shard():
    pivots, points = make_clustered_vectors(12_000)
    pivot_ids = find_nearest_pivot(points, pivots)
    index_columns = {
        "pivot": pivot_ids,
        "radius": np.linalg.norm(points - pivots[pivot_ids], axis=1),
    }
    shard = pa.table(
        {"id": np.arange(len(points)), "vector": points.tolist(), **index_columns}
    )
    nulls = pa.nulls(20, pa.int64())
    query_columns = {"id": range(20), "vector": points[:20].tolist()}
    queries = pa.table(
        query_columns | dict.fromkeys(("floor_score", "floor_id"), nulls)
    )
    results = search_shard(queries, shard, pivots.astype(float), 5).to_pylist()
    actual = [
        (row["id"], rank, *hit.values())
        for row in results
        for rank, hit in enumerate(row["found"], 1)
    ]
    assert actual == brute_force_neighbours(
        list(enumerate(points.tolist())), zip(*query_columns.values()), 5
    )
    assert max(row["scored"] for row in results) < len(points) / 4


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    # Covers mismatched dimensions, a duplicate row, and dot products that exceed double precision or overflow a long.
    valid_rows = [
        (0, [64, -1]),
        (1, [1]),
        (2, []),
        *[(3, [2, 2, 5])] * 2,
        (4, [2**30 + 1, 1]),
        (5, [2**30 + 3, 1]),
    ]
    valid_rows += [(10, [0, 2**40]), (11, [0, -(2**40)])]
    float_rows = [
        (vec_id, [(x + 0.5) / 64 for x in vector]) for vec_id, vector in valid_rows
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [float("nan")]),
        (9, [float("-inf")]),
        (None, [1.0]),
    ]
    df = spark.createDataFrame(
        float_rows + invalid_rows, "vec_id long, embedding array<double>"
    )
    df = df.withColumns(
        {"vector": quantise(col("embedding")), "id": lit("clash"), "score": lit(0)}
    )
    assert sorted(
        search_top_k(build_index(df), df, 20).collect()
    ) == brute_force_neighbours(valid_rows, dict(valid_rows).items(), 20)


def test_quantise_clamps_components_to_long_range(spark):
    assert spark.range(1).select(quantise(lit([1e30, -1e30]))).first()[0] == [
        2**63 - 1,
        -(2**63),
    ]


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], SCHEMA)
    assert (
        search_top_k(build_index(empty_df), single_row_df, 3).collect()
        == search_top_k(build_index(single_row_df), empty_df, 3).collect()
        == []
    )
