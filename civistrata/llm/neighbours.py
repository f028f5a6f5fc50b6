"""Exact top-k inner product search over a pivot-distance index.

Each query ranks the shards by their triangle-inequality upper bound and probes a growing number of them per round.
Each round raises the score threshold for the next, and a query stops once no remaining shard can reach it. Annuli
within a shard are probed the same way. Work is partitioned into tiles: one shard paired with a bounded query bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from civistrata.llm.batches import lengths_to_offsets, find_run_offsets
from civistrata.llm.pivot_index import (
    MAX_SCORE,
    Annuli,
    PivotDirectory,
    PivotIndex,
    as_matrix,
    build_index,
    quantise,
    squared_norms,
    select_valid_vectors,
)
from civistrata.operators.ranking import top_per_group
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset

ROWS_PER_ANNULUS = 256
QUERIES_PER_TILE = 4096
QUERIES_PER_STEP = 1024
WAVE_GROWTH = 8
SENTINEL_SCORE = -MAX_SCORE - 1
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


class _TopKState:
    """The running top-k (score, id) pairs per query. Unfilled slots hold the threshold entry candidates must beat."""

    def __init__(self, queries: pa.Table, k: int):
        self.floor = [
            queries[name].fill_null(SENTINEL_SCORE).to_numpy()[:, None]
            for name in ("floor_score", "floor_id")
        ]
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self.floor)

    @staticmethod
    def beats(
        scores: np.ndarray,
        ids: np.ndarray,
        other_scores: np.ndarray,
        other_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the entries that outrank the others: higher score first, with ties broken by smaller id."""
        return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge the candidate ``ids`` and their ``scores`` into the top-k of the queries at ``query_idx``."""
        improves = self.beats(
            scores, ids, self.scores[query_idx, -1:], self.ids[query_idx, -1:]
        ).any(axis=1)
        query_idx = query_idx[improves]
        scores = scores[improves]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top_idx, 1
        ), np.take_along_axis(ids, top_idx, 1)

    def found(self) -> pa.Array:
        """Return each query's entries that outrank its initial threshold, best first."""
        is_filled = self.beats(self.scores, self.ids, *self.floor)
        entries = pa.StructArray.from_arrays(
            [self.ids[is_filled], self.scores[is_filled]], ["vec_id", "score"]
        )
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(is_filled.sum(axis=1)), pa.int32()), entries
        )


def _schedule_annulus_probes(
    top_k: _TopKState, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (annulus, query indices) to probe in rounds of growing size, ordered by each query's upper bounds."""
    order = np.argsort(-bounds, axis=1)
    offset = 0
    while offset < order.shape[1]:
        round_annuli = order[:, offset : 4 * offset + 1]
        query_idx, probe_idx = np.nonzero(
            np.take_along_axis(bounds, round_annuli, 1) >= top_k.scores[:, -1:]
        )
        if not len(query_idx):
            return
        by_annulus = np.argsort(round_annuli[query_idx, probe_idx])
        annuli, query_idx = (
            round_annuli[query_idx, probe_idx][by_annulus],
            query_idx[by_annulus],
        )
        runs = find_run_offsets(annuli)
        yield from (
            (annuli[start], query_idx[start:end]) for start, end in zip(runs, runs[1:])
        )
        offset += round_annuli.shape[1]


def _compute_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products using the fastest dtype that is exact for these vector norms."""
    upper_bound = np.sqrt(squared_norms(queries).max() * squared_norms(points).max())
    if upper_bound < 2**52:
        return (queries.astype(np.float64) @ points.astype(np.float64).T).astype(
            np.int64
        )
    if upper_bound < 2**62:
        return queries @ points.T
    return np.clip(
        queries.astype(object) @ points.astype(object).T, -MAX_SCORE, MAX_SCORE
    ).astype(np.int64)


def search_shard(
    queries: pa.Table, shard: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top matches in the shard above its threshold (``found``) and the number of vectors scored."""
    top_k = _TopKState(queries, k)
    num_scored = np.zeros(queries.num_rows, np.int64)
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by(
            [("pivot", "ascending"), ("radius", "ascending"), ("id", "ascending")]
        )
        ids, pivot, radius = (
            shard[name].to_numpy() for name in ("id", "pivot", "radius")
        )
        query_vectors = as_matrix(queries["vector"], pivots.shape[1])
        points = as_matrix(shard["vector"], pivots.shape[1])
        query_ids = queries["id"].to_numpy()[:, None]
        norms = squared_norms(points)
        runs = find_run_offsets(pivot)
        starts = np.concatenate(
            [
                np.arange(start, end, ROWS_PER_ANNULUS)
                for start, end in zip(runs, runs[1:])
            ]
        )
        ends = np.append(starts[1:], len(ids))
        annuli = Annuli(
            pivots[pivot[starts]],
            radius[starts],
            radius[ends - 1],
            np.maximum.reduceat(norms, starts),
        )
        for annulus, query_idx in _schedule_annulus_probes(
            top_k, annuli.best_possible(query_vectors)
        ):
            members = slice(starts[annulus], ends[annulus])
            scores = _compute_inner_products(query_vectors[query_idx], points[members])
            scores[query_ids[query_idx] == ids[members]] = SENTINEL_SCORE
            top_k.offer(query_idx, scores, ids[members])
            num_scored[query_idx] += scores.shape[1]
    return pa.table({"id": queries["id"], "found": top_k.found(), "scored": num_scored})


def _search_routed_shards(
    index: PivotIndex, routed: DataFrame, k: int, queries_per_tile: int
) -> DataFrame:
    """Search each query's assigned ``shards``. Queries are salted into buckets, with one shard replica per bucket."""
    probes = routed.withColumn("shard", explode("shards")).drop("shards")
    bucket_counts = checkpoint_to_shared_dir(
        probes.groupBy("shard").agg(
            ceil(count("*") / queries_per_tile).alias("stripes")
        )
    )
    salted_queries = probes.join(bucket_counts, "shard").withColumn(
        "tile", array("shard", pmod(xxhash64("id"), "stripes"))
    )
    replicated_shards = (
        index.rows.join(bucket_counts.toDF("shard", "repeats"), "shard")
        .withColumn("stripe", explode(sequence(lit(0), col("repeats") - 1)))
        .select(
            array("shard", "stripe").alias("tile"), "id", "vector", "pivot", "radius"
        )
    )
    pivots = index.directory.pivots
    return (
        salted_queries.groupBy("tile")
        .cogroup(replicated_shards.groupBy("tile"))
        .applyInArrow(
            lambda queries, shard: search_shard(queries, shard, pivots, k),
            "id long, found array<struct<vec_id: long, score: long>>, scored long",
        )
    )


def _select_next_shards(
    directory: PivotDirectory, queries: DataFrame, max_shards: int
) -> DataFrame:
    """Add each query's next ``shards``, the unvisited ones with the highest bounds, and drop finished queries."""
    spans = directory.last_shard - directory.first_shard + 1
    shards = np.concatenate(
        [
            np.arange(first, first + span)
            for first, span in zip(directory.first_shard, spans)
        ]
    )

    def select_shards(
        pivot_bounds: np.ndarray, threshold: int, visited: list[int]
    ) -> np.ndarray:
        bounds = np.full(directory.shards, -np.inf)
        np.maximum.at(bounds, shards, np.repeat(pivot_bounds, spans))
        bounds[visited] = -np.inf
        selected = np.argsort(-bounds, kind="stable")[:max_shards]
        return selected[bounds[selected] >= threshold]

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_PER_STEP):
                chunk = batch.slice(start, QUERIES_PER_STEP)
                bounds = directory.extents.best_possible(
                    as_matrix(chunk["vector"], directory.pivots.shape[1])
                )
                thresholds = chunk["floor_score"].fill_null(SENTINEL_SCORE).to_pylist()
                selected = list(
                    map(select_shards, bounds, thresholds, chunk["visited"].to_pylist())
                )
                yield chunk.append_column(
                    "shards", pa.array(selected, pa.list_(pa.int64()))
                )

    schema = queries.withColumn("shards", lit(None).cast("array<long>")).schema
    return checkpoint_to_shared_dir(
        queries.mapInArrow(route_queries, schema).filter("size(shards) > 0")
    )


def search_top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    queries_per_tile: int = QUERIES_PER_TILE,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as query_id, rank (1-based), vec_id and score.

    Ties are broken by smaller id, and rows with the query's own id are excluded. Duplicate index rows are ranked
    separately; queries are deduplicated by id, keeping the maximum vector. Queries with a null id, vector or component
    are dropped. Scores that would overflow a long are clamped to ``MAX_SCORE``. Other columns are ignored.
    """
    top_k = queries.sparkSession.createDataFrame([], RESULT_SCHEMA).limit(0)
    if index.directory is None or k < 1:
        return top_k
    active_queries = (
        select_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    active_queries = active_queries.withColumn("visited", array().cast("array<long>"))
    num_searched = 0
    while num_searched < index.directory.shards:
        max_shards = max(num_searched * (WAVE_GROWTH - 1), 1)
        thresholds = (
            top_k.filter(col("rank") == k)
            .drop("rank")
            .toDF("id", "floor_id", "floor_score")
        )
        routed = _select_next_shards(
            index.directory, active_queries.join(thresholds, "id", "left"), max_shards
        )
        if routed.isEmpty():
            break
        matches = _search_routed_shards(
            index, routed.drop("visited"), k, queries_per_tile
        ).select("id", inline("found"))
        top_k = top_per_group(
            top_k.drop("rank").union(matches),
            ["query_id"],
            [desc("score"), "vec_id"],
            k,
        )
        top_k = checkpoint_to_shared_dir(
            top_k.select("query_id", "rank", "vec_id", "score")
        )
        active_queries = routed.select(
            "id", "vector", concat("visited", "shards").alias("visited")
        )
        num_searched += max_shards
    return top_k


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each embedding whose id is divisible by 20."""
    vectors = read_dataset(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return search_top_k(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)
