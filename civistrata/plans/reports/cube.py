"""OLAP cube of request counts, with subtotals for drill-down."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping, when

from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import PERIOD_COLUMNS

DIMENSIONS = ("complaint_type", "borough", *PERIOD_COLUMNS)


def count_cube(silver: DataFrame) -> DataFrame:
    """Count requests over a cube of complaint type and borough, rolled up by month, by year and overall.

    ``by_type``, ``by_borough`` and ``grain`` distinguish subtotals from null dimension values. The twelve grouping
    sets are expanded from counts pre-aggregated at the finest grain rather than from individual requests.
    """
    grouping_sets = [
        [*by_type, *by_borough, *period]
        for by_type, by_borough, period in product(
            [["complaint_type"], []], [["borough"], []], [PERIOD_COLUMNS, ["year"], []]
        )
    ]
    grain = (
        when(grouping("month") == 0, "month")
        .when(grouping("year") == 0, "year")
        .otherwise("all")
    )
    return (
        silver.groupBy(*DIMENSIONS)
        .count()
        .groupingSets(grouping_sets, *DIMENSIONS)
        .agg(
            (grouping("complaint_type") == 0).alias("by_type"),
            (grouping("borough") == 0).alias("by_borough"),
            grain.alias("grain"),
            F.sum("count").alias("count"),
        )
        .select("by_type", "by_borough", "grain", *DIMENSIONS, "count")
    )


def gold_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver requests by complaint type, borough and period, with all subtotals."""
    return count_cube(compute_silver(spark, data_dir, "complaint_type", "borough"))


COUNT_CUBE_SQL = f"""
SELECT grouping(complaint_type) = 0 AS by_type, grouping(borough) = 0 AS by_borough,
       CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS grain,
       complaint_type, borough, year, month, count(*) AS count
FROM ({SILVER_SQL})
GROUP BY CUBE (complaint_type, borough), ROLLUP (year, month)
HAVING count(*) > 0
"""
