"""Tax lot analytics: top complaint types, monthly complaint streaks and complaint co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
)

from civistrata.functions.times import to_month_index, format_month_index
from civistrata.operators.joins import broadcast_if_small
from civistrata.operators.ranking import top_per_group
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir

LOT_COLUMNS = ("bbl", "complaint_type", "created_date")
# Baskets with more complaint types than this are split across tasks.
TYPES_PER_CHUNK = 32


def _dated_with_lot(silver: DataFrame) -> DataFrame:
    return silver.filter("bbl IS NOT NULL AND year IS NOT NULL")


def lot_leaders(silver: DataFrame, places: int = 3) -> DataFrame:
    """Return the top ``places`` complaint types per lot and year, breaking ties by ascending complaint type."""
    totals = (
        _dated_with_lot(silver)
        .groupBy("bbl", "year", "complaint_type")
        .agg(
            count("*").alias("total_count"), F.max("created_date").alias("last_created")
        )
    )
    top_types = top_per_group(
        totals, ["bbl", "year"], [desc("total_count"), "complaint_type"], places
    )
    return top_types.select(
        "bbl", "year", "rank", "complaint_type", "total_count", "last_created"
    )


def monthly_streaks(silver: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months in which a lot reported the same complaint type."""
    # Gaps and islands: with one row per month, the month index minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("bbl", "complaint_type").orderBy("number")
    )
    return (
        _dated_with_lot(silver)
        .groupBy("bbl", "complaint_type", to_month_index().alias("number"))
        .count()
        .withColumn("streak", col("number") - row_number)
        .groupBy("bbl", "complaint_type", "streak")
        .agg(
            format_month_index(F.min("number")).alias("first_month"),
            format_month_index(F.max("number")).alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("count").alias("requests"),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def type_affinities(silver: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift of each pair of complaint types that share a basket.

    A basket is the set of types for one lot and month, so its size doesn't grow with request volume. Identical baskets
    are aggregated first, and each distinct basket contributes its count to its pairs. Pair counts are aggregated
    map-side before the shuffle.
    """
    baskets = checkpoint_to_shared_dir(
        _dated_with_lot(silver)
        .groupBy("bbl", *PERIOD_COLUMNS)
        .agg(array_sort(collect_set("complaint_type")).alias("types"))
        .groupBy("types")
        .count()
    )
    total_baskets = baskets.agg(F.sum("count")).scalar()
    type_counts = (
        baskets.select(explode("types").alias("type"), "count")
        .groupBy("type")
        .agg(F.sum("count").alias("n"))
    )
    type_counts = broadcast_if_small(type_counts)
    pair_counts = (
        baskets.filter("size(types) > 1")
        .withColumn(
            "offset", explode(sequence(lit(1), size("types") - 1, lit(TYPES_PER_CHUNK)))
        )
        .repartition("types", "offset")
        .select(
            "*",
            posexplode(F.slice("types", col("offset"), TYPES_PER_CHUNK)).alias(
                "place", "type_a"
            ),
        )
        .selectExpr(
            "type_a",
            "explode(slice(types, offset + place + 1, size(types))) AS type_b",
            "count",
        )
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("together"))
    )
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        pair_counts.join(type_counts.toDF("type_a", "baskets_a"), "type_a")
        .join(type_counts.toDF("type_b", "baskets_b"), "type_b")
        .select("type_a", "type_b", "together", "baskets_a", "baskets_b")
        .withColumn(
            "lift", col("together").cast("double") * total_baskets / marginal_product
        )
    )


def top_three_complaints_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent complaint types per tax lot and year."""
    return lot_leaders(compute_silver(spark, data_dir, *LOT_COLUMNS))


def chronic_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots that report the same complaint type for at least three consecutive months."""
    return monthly_streaks(compute_silver(spark, data_dir, *LOT_COLUMNS))


def complaint_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of complaint types reported at the same lot in the same month."""
    return type_affinities(compute_silver(spark, data_dir, *LOT_COLUMNS))


_LOT_REQUESTS_SQL = (
    f"SELECT * FROM ({SILVER_SQL}) WHERE bbl IS NOT NULL AND created_date IS NOT NULL"
)

TOP_COMPLAINTS_PER_LOT_SQL = f"""
SELECT bbl, year, row_number() OVER (PARTITION BY bbl, year ORDER BY total_count DESC, complaint_type)::INT AS rank,
       complaint_type, total_count, last_created
FROM (
    SELECT bbl, year, complaint_type, count(*) AS total_count, max(created_date) AS last_created
    FROM ({_LOT_REQUESTS_SQL}) GROUP BY ALL
)
QUALIFY rank <= 3
"""

MONTHLY_STREAKS_SQL = f"""
SELECT bbl, complaint_type, strftime(min(created_date), '%Y-%m') AS first_month,
       strftime(max(created_date), '%Y-%m') AS last_month,
       count(DISTINCT year * 12 + month)::INT AS months, count(*) AS requests
FROM (
    SELECT *, year * 12 + month - dense_rank() OVER (PARTITION BY bbl, complaint_type ORDER BY year, month) AS streak
    FROM ({_LOT_REQUESTS_SQL})
)
GROUP BY bbl, complaint_type, streak
HAVING months >= 3
"""

TYPE_AFFINITIES_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY complaint_type) AS baskets
    FROM (SELECT DISTINCT bbl, year, month, complaint_type FROM ({_LOT_REQUESTS_SQL}))
)
SELECT a.complaint_type AS type_a, b.complaint_type AS type_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (bbl, year, month)) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b USING (bbl, year, month)
WHERE a.complaint_type < b.complaint_type
GROUP BY 1, 2, 4, 5
"""
