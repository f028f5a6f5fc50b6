"""An iDistance index that keys each vector by its nearest pivot and the distance to it (Jagadish et al., 2005).

The vectors are range-partitioned by that key into shards of bounded size. Consecutive vectors of a pivot form an
annulus around it, and the triangle inequality gives an upper bound on their scores against a query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    forall,
    lit,
    pmod,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from civistrata.llm.columns import column
from civistrata.session import checkpoint_to_shared_dir, materialize_as_parquet

MAX_PIVOTS = 1024
SAMPLE_ROWS = 16_384
ROWS_PER_SHARD = 32_768
KMEANS_ITERATIONS = 4
# Scores are clamped to [-MAX_SCORE, MAX_SCORE], just inside the range of a long.
MAX_SCORE = 2**63 - 2
# Bounds are widened by this relative tolerance to allow for floating-point rounding error.
ROUNDING_TOLERANCE = 1e-6


def quantise(vector: Column, scale: float = 64) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to a long. Return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select (id, vector), dropping rows with a null ID, vector or component."""
    vectors_df = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    return vectors_df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(points, dtype=np.float64).sum(axis=1)


def find_nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of the nearest pivot for each point."""
    return (squared_norms(pivots) - 2 * (points.astype(np.float64) @ pivots.T)).argmin(
        axis=1
    )


@dataclass(frozen=True)
class Annuli:
    """Sets of vectors, each bounded by ``inner`` and ``outer`` radii and a maximum squared norm, ``reach``."""

    centres: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    reach: np.ndarray

    def best_possible(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner-product score for each (query, annulus) pair."""
        dot_products = queries.astype(np.float64) @ self.centres.T
        query_norms = squared_norms(queries)[:, None]
        centre_norms = squared_norms(self.centres)
        distance = np.sqrt(np.maximum(query_norms + centre_norms - 2 * dot_products, 0))
        min_distance = np.maximum(
            np.maximum(distance - self.outer, self.inner - distance), 0
        )
        # 2 q.x = |q|^2 + |x|^2 - |q - x|^2, and also q.x = q.p + q.(x - p).
        upper_bound = np.minimum(
            (query_norms + self.reach - min_distance**2) / 2,
            dot_products + np.sqrt(query_norms) * self.outer,
        )
        return np.maximum(
            upper_bound
            + ROUNDING_TOLERANCE * (query_norms + centre_norms + self.reach + 1),
            -MAX_SCORE,
        )


@dataclass(frozen=True)
class PivotDirectory:
    """The bounding annulus and shard range of each non-empty pivot, with at most ``MAX_PIVOTS`` entries."""

    pivots: np.ndarray
    extents: Annuli
    first_shard: np.ndarray
    last_shard: np.ndarray

    @property
    def shards(self) -> int:
        """The number of shards."""
        return int(self.last_shard.max()) + 1


@dataclass(frozen=True)
class PivotIndex:
    """Indexed ``rows`` (shard, pivot, radius, id, vector) and their ``directory``, which is None for an empty index."""

    rows: DataFrame
    directory: PivotDirectory | None


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations. They affect pruning efficiency but never search results."""
    pivots = (
        sample[:num_pivots].astype(np.float64)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(KMEANS_ITERATIONS):
        pivot_ids = find_nearest_pivot(sample, pivots)
        for pivot_id in np.unique(pivot_ids):
            pivots[pivot_id] = sample[pivot_ids == pivot_id].mean(axis=0)
    return pivots


def build_index(
    vectors_df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    sample_rows: int = SAMPLE_ROWS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> PivotIndex:
    """Build an index over integer vectors, fitting the pivots on at most ``sample_rows`` of them.

    Rows with a null ID, vector or component are dropped. Shorter vectors are treated as zero-padded. Duplicate
    vectors are ordered by ID, so a large group of duplicates is spread across several shards.
    """
    valid_df = materialize_as_parquet(
        select_valid_vectors(vectors_df, id_col, vector_col), "vectors"
    )
    [(row_count, dimensions)] = valid_df.agg(
        count("*"), F.max(size("vector"))
    ).collect()
    if not row_count:
        return PivotIndex(valid_df, None)
    sample = (
        valid_df.filter(pmod(xxhash64("id"), lit(row_count)) < sample_rows)
        .limit(sample_rows)
        .toArrow()
    )
    pivots = _fit_pivots(
        as_matrix(sample["vector"], dimensions),
        min(math.isqrt(row_count) // 4 + 1, MAX_PIVOTS),
    )

    def add_index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["vector"], dimensions)
            pivot_ids = find_nearest_pivot(points, pivots)
            keys = [
                pivot_ids,
                np.sqrt(squared_norms(points - pivots[pivot_ids])),
                squared_norms(points),
            ]
            yield pa.record_batch(
                [*batch.columns, *keys], ["id", "vector", "pivot", "radius", "norm"]
            )

    keyed_df = valid_df.mapInArrow(
        add_index_keys,
        "id long, vector array<long>, pivot long, radius double, norm double",
    )
    num_shards = max(
        math.ceil(row_count / rows_per_shard),
        valid_df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = keyed_df.repartitionByRange(num_shards, "pivot", "radius", "id")
    indexed_df = checkpoint_to_shared_dir(
        partitioned_df.withColumn("shard", spark_partition_id().cast("long"))
    )

    extents_df = indexed_df.groupBy("pivot").agg(
        F.min("radius"), F.max("radius"), F.max("norm"), F.min("shard"), F.max("shard")
    )
    (
        used_pivot_ids,
        min_radius,
        max_radius,
        max_squared_norm,
        first_shard,
        last_shard,
    ) = map(np.array, zip(*extents_df.collect()))
    return PivotIndex(
        indexed_df.drop("norm"),
        PivotDirectory(
            pivots,
            Annuli(pivots[used_pivot_ids], min_radius, max_radius, max_squared_norm),
            first_shard,
            last_shard,
        ),
    )
