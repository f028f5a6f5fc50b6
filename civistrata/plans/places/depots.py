"""Crew depot placement using k-means on request locations, with one depot per community board."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, inline

from civistrata.plans.layers.silver import compute_silver
from civistrata.plans.places.boards import is_finite_vertex
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset

# Length of a degree of longitude relative to a degree of latitude, at the city's latitude.
LONGITUDE_SCALE = 0.73
# Cap the depot count because all depots are sent to every task.
MAX_DEPOTS = 100_000


def _initial_depots(boards: DataFrame) -> DataFrame:
    """Return each board's initial centroid (the mean of its distinct vertices) and bounding box."""
    vertices = boards.select(
        "community_board", inline(F.filter("boundary", is_finite_vertex))
    ).distinct()
    return vertices.groupBy("community_board").agg(
        avg("latitude").alias("latitude"),
        avg("longitude").alias("longitude"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
    )


def _compute_centroids(
    points: DataFrame, centroids: np.ndarray, longitude_scale: float
) -> DataFrame:
    """Assign weighted points to the nearest depot (lowest index on ties); return new centroids and request counts."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(centroids)))
        for batch in batches:
            latitude, longitude, weight = (
                column.to_numpy() for column in batch.columns
            )
            nearest_depot, min_distance_sq = np.zeros(
                len(batch), dtype=np.int64
            ), np.full(len(batch), np.inf)
            for depot, (y, x) in enumerate(centroids):
                distance_sq = (latitude - y) ** 2 + (
                    longitude_scale * (longitude - x)
                ) ** 2
                nearest_depot[distance_sq < min_distance_sq] = depot
                np.minimum(min_distance_sq, distance_sq, out=min_distance_sq)
            sums += [
                np.bincount(nearest_depot, weight * value, len(centroids))
                for value in (1, latitude, longitude)
            ]
        nonempty_depots = np.flatnonzero(sums[0])
        yield pa.record_batch(
            [nonempty_depots, *sums[:, nonempty_depots]],
            names=["depot", "weight", "y", "x"],
        )

    return (
        points.mapInArrow(
            compute_partial_sums, "depot long, weight double, y double, x double"
        )
        .groupBy("depot")
        .agg(
            (F.sum("y") / F.sum("weight")).alias("latitude"),
            (F.sum("x") / F.sum("weight")).alias("longitude"),
            F.sum("weight").cast("long").alias("requests"),
        )
    )


def place_depots(
    silver: DataFrame,
    boards: DataFrame,
    iterations: int = 10,
    longitude_scale: float = LONGITUDE_SCALE,
) -> DataFrame:
    """Place depots by running k-means on request coordinates, starting from one centroid per board.

    Requests outside the bounding box of all boards are ignored, and a depot with no assigned requests keeps its
    position. Requests are pre-aggregated into weighted points; each iteration is one pass over those points and
    shuffles only per-depot partial sums. MLlib's k-means isn't used because its DataFrame API doesn't accept initial
    centroids.
    """
    depots = (
        _initial_depots(boards)
        .orderBy("community_board")
        .limit(MAX_DEPOTS + 1)
        .toArrow()
        .to_pandas()
    )
    if len(depots) > MAX_DEPOTS:
        raise ValueError(f"more than {MAX_DEPOTS} depots")
    centroids = depots[["latitude", "longitude"]].to_numpy(copy=True)
    request_counts = np.zeros(len(depots), dtype=np.int64)
    if len(depots):
        in_bounds = col("latitude").between(
            depots["south"].min(), depots["north"].max()
        )
        in_bounds &= col("longitude").between(
            depots["west"].min(), depots["east"].max()
        )
        points = checkpoint_to_shared_dir(
            silver.where(in_bounds).groupBy("latitude", "longitude").count()
        )
        for _ in range(iterations):
            request_counts[:] = 0
            for depot, latitude, longitude, count in _compute_centroids(
                points, centroids, longitude_scale
            ).collect():
                centroids[depot], request_counts[depot] = (latitude, longitude), count
    depot_table = pa.table(
        [
            pa.array(depots["community_board"], pa.string()),
            centroids[:, 0],
            centroids[:, 1],
            request_counts,
        ],
        names=["community_board", "latitude", "longitude", "requests"],
    )
    return silver.sparkSession.createDataFrame(depot_table)


def depot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot's location and assigned request count after ten k-means iterations."""
    silver = compute_silver(spark, data_dir, "latitude", "longitude")
    return place_depots(silver, read_dataset(spark, data_dir, "community_boards"))
