"""K-means clustering of streets by the distribution of their requests across agencies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from civistrata.plans.layers.silver import compute_silver
from civistrata.session import checkpoint_to_shared_dir

# Limits the size of the feature vector, which has one dimension per agency.
MAX_AGENCIES = 10_000
MAX_ITERATIONS = 500
SEED = 1


def cluster_streets(
    silver: DataFrame, clusters: int = 4, min_requests: int = 20
) -> DataFrame:
    """Return the ``cluster`` and squared distance to its centroid for each street with at least ``min_requests``.

    The features are a street's share of requests per agency. K-means runs until the cluster assignments stop
    changing, up to ``MAX_ITERATIONS``.
    """
    agency_counts = map_from_entries(collect_list(struct("agency", "count")))
    streets = checkpoint_to_shared_dir(
        silver.dropna(subset=["street_name", "agency"])
        .groupBy("street_name", "agency")
        .count()
        .groupBy("street_name")
        .agg(F.sum("count").alias("requests"), agency_counts.alias("mix"))
        .filter(col("requests") >= min_requests)
    )
    distinct_agencies = (
        streets.select(explode(map_keys("mix"))).distinct().limit(MAX_AGENCIES + 1)
    )
    agencies = sorted(name for (name,) in distinct_agencies.collect())
    if len(agencies) > MAX_AGENCIES:
        raise ValueError(f"more than {MAX_AGENCIES} agencies")
    if not agencies:
        return streets.selectExpr(
            "street_name", "requests", "0 AS cluster", "0D AS squared_distance"
        )

    shares = transform(
        lit(agencies), lambda agency: zeroifnull(col("mix")[agency]) / col("requests")
    )
    profiles = streets.withColumn("profile", shares).withColumn(
        "features", array_to_vector("profile")
    )
    model = KMeans(
        k=clusters, tol=0.0, maxIter=MAX_ITERATIONS, seed=SEED, predictionCol="cluster"
    ).fit(profiles)

    centroid = get(
        array(*(lit(center.tolist()) for center in model.clusterCenters())), "cluster"
    )
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return model.transform(profiles).select(
        "street_name", "requests", "cluster", distance.alias("squared_distance")
    )


def street_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the silver streets that meet the minimum request count into four clusters."""
    return cluster_streets(compute_silver(spark, data_dir, "street_name", "agency"))
