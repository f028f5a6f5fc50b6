"""Rankings of complaint types and boroughs, computed from the monthly gold counts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from civistrata.functions.times import year_month
from civistrata.operators.ranking import top_per_group
from civistrata.operators.running import with_row_index
from civistrata.plans.layers.gold import GOLD_TABLES, compute_gold, monthly_counts
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import PERIOD_COLUMNS

TOP_N = 3


def yearly_totals(gold: DataFrame, category: str) -> DataFrame:
    """Roll monthly counts up to ``total_count`` per ``year`` and ``category``."""
    return gold.groupBy("year", category).agg(F.sum("count").alias("total_count"))


def top_categories_per_year(
    gold: DataFrame, category: str, top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` categories per year with their ``rank``, breaking ties by ascending category, nulls first."""
    return top_per_group(
        yearly_totals(gold, category), ["year"], [desc("total_count"), category], top_n
    )


def yearly_rankings(gold: DataFrame, category: str) -> DataFrame:
    """Return each category's yearly total, ``share``, ``rank`` and rank in the previous calendar year."""
    year_window = Window.partitionBy("year")
    previous_year_window = (
        Window.partitionBy(category).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        yearly_totals(gold, category)
        .withColumn(
            "share", col("total_count") / F.sum("total_count").over(year_window)
        )
        .withColumn(
            "rank",
            row_number().over(year_window.orderBy(desc("total_count"), category)),
        )
        .withColumn(
            "previous_rank",
            when(col("year").isNotNull(), F.max("rank").over(previous_year_window)),
        )
    )


def top_categories_per_month(
    gold: DataFrame, category: str, top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` categories per month with their ``share`` of that month's requests."""
    share = col("count") / F.sum("count").over(Window.partitionBy(*PERIOD_COLUMNS))
    monthly_shares = gold.filter("year IS NOT NULL").withColumn("share", share)
    top_categories = top_per_group(
        monthly_shares, PERIOD_COLUMNS, [desc("count"), category], top_n
    )
    return top_categories.select(
        year_month().alias("year_month"), "rank", category, "count", "share"
    )


def sort_by_count(gold: DataFrame, category: str) -> DataFrame:
    """Sort a gold table by descending count and add a 1-based ``position``, avoiding a single-partition sort."""
    indexed = with_row_index(gold, [desc("count"), category, *PERIOD_COLUMNS], "ahead")
    return indexed.select(*gold.columns, (col("ahead") + 1).alias("position")).orderBy(
        "position"
    )


def top_complaints_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold complaint table sorted by descending count."""
    return sort_by_count(
        compute_gold(spark, data_dir, "complaint_type"), "complaint_type"
    )


def yearly_complaint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals and rankings by complaint type."""
    return yearly_rankings(
        compute_gold(spark, data_dir, "complaint_type"), "complaint_type"
    )


def yearly_borough_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals and rankings by borough."""
    return yearly_rankings(compute_gold(spark, data_dir, "borough"), "borough")


def top_three_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly top three for both charts, including the null year and null borough that the charts omit."""
    silver = compute_silver(spark, data_dir, *GOLD_TABLES.values())
    rankings = (
        top_categories_per_year(monthly_counts(silver, category), category).select(
            lit(category).alias("dimension"),
            "year",
            "rank",
            col(category).alias("category"),
            "total_count",
        )
        for category in GOLD_TABLES.values()
    )
    return reduce(DataFrame.union, rankings)


def top_three_complaints_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three complaint types per month."""
    return top_categories_per_month(
        compute_gold(spark, data_dir, "complaint_type"), "complaint_type"
    )


SORTED_COMPLAINTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY count DESC, complaint_type, year NULLS FIRST, month NULLS FIRST) AS position
FROM (SELECT complaint_type, year, month, count(*) AS count FROM ({SILVER_SQL}) GROUP BY ALL)
"""

YEARLY_RANKS_SQL = """
SELECT *, total_count / sum(total_count) OVER (PARTITION BY year) AS share,
       row_number() OVER (PARTITION BY year ORDER BY total_count DESC, {category} NULLS FIRST)::INT AS rank
FROM (SELECT year, {category}, count(*) AS total_count FROM silver GROUP BY ALL)
"""

_RANKINGS_SQL = f"""
WITH silver AS ({SILVER_SQL}), ranks AS ({YEARLY_RANKS_SQL})
SELECT ranks.*, earlier.rank AS previous_rank
FROM ranks LEFT JOIN ranks AS earlier
  ON earlier.year = ranks.year - 1 AND earlier.{{category}} IS NOT DISTINCT FROM ranks.{{category}}
"""
COMPLAINT_RANKINGS_SQL = _RANKINGS_SQL.format(category="complaint_type")
BOROUGH_RANKINGS_SQL = _RANKINGS_SQL.format(category="borough")

TOP_CATEGORIES_PER_YEAR_SQL = f"WITH silver AS ({SILVER_SQL}) " + " UNION ALL ".join(
    f"SELECT '{category}' AS dimension, year, rank, {category} AS category, total_count"
    f" FROM ({YEARLY_RANKS_SQL.format(category=category)}) WHERE rank <= 3"
    for category in GOLD_TABLES.values()
)

TOP_COMPLAINTS_PER_MONTH_SQL = f"""
WITH counts AS (
    SELECT strftime(created_date, '%Y-%m') AS year_month, complaint_type, count(*) AS count
    FROM ({SILVER_SQL}) WHERE created_date IS NOT NULL GROUP BY ALL
)
SELECT year_month, row_number() OVER (PARTITION BY year_month ORDER BY count DESC, complaint_type)::INT AS rank,
       complaint_type, count, count / sum(count) OVER (PARTITION BY year_month) AS share
FROM counts
QUALIFY rank <= 3
"""
