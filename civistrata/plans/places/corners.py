"""Request counts for street intersections, which have no tax lot and may list their streets in either order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, upper

from civistrata.functions.text import collapse_whitespace
from civistrata.operators.ranking import most_frequent
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver

STREET_COLUMNS = ("intersection_street_1", "intersection_street_2")


def count_corners(silver: DataFrame) -> DataFrame:
    """Return the request count and top complaint type per intersection and year, ignoring street order and case."""
    normalized_streets = [collapse_whitespace(upper(name)) for name in STREET_COLUMNS]
    return (
        silver.dropna(subset=[*STREET_COLUMNS, "year"])
        .withColumns(
            {
                "street_a": least(*normalized_streets),
                "street_b": greatest(*normalized_streets),
            }
        )
        .filter("street_a <> ''")
        .groupBy("street_a", "street_b", "year", "complaint_type")
        .count()
        .groupBy("street_a", "street_b", "year")
        .agg(
            F.sum("count").alias("requests"),
            most_frequent("complaint_type", "count").alias("top_type"),
            F.max("count").alias("top_count"),
        )
    )


def corner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver requests per intersection and year."""
    return count_corners(
        compute_silver(spark, data_dir, "complaint_type", *STREET_COLUMNS)
    )


CORNER_COUNTS_SQL = f"""
WITH corners AS (
    SELECT list_sort([trim(regexp_replace(upper(name), ' +', ' ', 'g'), ' ')
                      FOR name IN [intersection_street_1, intersection_street_2]]) AS streets,
           year, complaint_type, count(*) AS count
    FROM ({SILVER_SQL})
    WHERE intersection_street_1 IS NOT NULL AND intersection_street_2 IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT streets[1] AS street_a, streets[2] AS street_b, year, sum(count)::BIGINT AS requests,
       first(complaint_type ORDER BY count DESC, complaint_type) AS top_type, max(count) AS top_count
FROM corners WHERE streets[1] <> '' GROUP BY ALL
"""
