"""Concentration of each borough's requests across tax lots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from civistrata.plans.layers.silver import SILVER_SQL, compute_silver

GROUP_COLUMNS = ("borough", "year")


def measure_concentration(silver: DataFrame, top_percent: int = 1) -> DataFrame:
    """Compute the Gini coefficient of requests per lot by borough and year, over lots with at least one request.

    ``top_share`` is the share of requests from the top ``top_percent`` percent of those lots (lot count rounded up).

    Lots are first aggregated into a histogram of request counts. The number of distinct counts is below
    ``sqrt(2 * requests)``, so window partitions stay small.
    """
    histogram = (
        silver.filter("bbl IS NOT NULL")
        .groupBy(*GROUP_COLUMNS, "bbl")
        .agg(count("*").alias("level"))
        .groupBy(*GROUP_COLUMNS, "level")
        .agg(count("*").alias("at_level"))
    )
    window = Window.partitionBy(*GROUP_COLUMNS)
    requests_per_lot = col("level")
    frequency = col("at_level")
    lots_above = col("busier")
    total_lots = col("lots")
    total_requests = F.sum(requests_per_lot * frequency)
    lots_in_top = least(
        frequency, greatest(ceil(total_lots * top_percent / 100) - lots_above, lit(0))
    )
    lots_below = total_lots - lots_above - frequency
    return (
        histogram.withColumn("lots", F.sum(frequency).over(window))
        .withColumn(
            "busier",
            F.sum(frequency).over(window.orderBy(requests_per_lot.desc())) - frequency,
        )
        .groupBy(*GROUP_COLUMNS, "lots")
        .agg(
            total_requests.alias("requests"),
            (
                F.sum(
                    (lots_below - lots_above)
                    / total_lots
                    * requests_per_lot
                    * frequency
                )
                / total_requests
            ).alias("gini"),
            (F.sum(requests_per_lot * lots_in_top) / total_requests).alias("top_share"),
        )
    )


def lot_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of silver requests across tax lots for each borough and year."""
    return measure_concentration(compute_silver(spark, data_dir, "borough", "bbl"))


CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT borough, year, count(*) AS n, count(*) OVER (PARTITION BY borough, year) AS lots,
           row_number() OVER (PARTITION BY borough, year ORDER BY count(*)) AS place
    FROM ({SILVER_SQL}) WHERE bbl IS NOT NULL GROUP BY borough, year, bbl
)
SELECT borough, year, lots, sum(n)::BIGINT AS requests, sum((2 * place - lots - 1) * n) / lots / sum(n) AS gini,
       sum(n) FILTER (place > lots - ceil(lots / 100)) / sum(n) AS top_share
FROM ranked GROUP BY borough, year, lots
"""
