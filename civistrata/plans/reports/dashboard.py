"""Dashboard chart data: monthly time series for each year's top complaint types and boroughs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit, map_from_arrays

from civistrata.functions.times import year_month
from civistrata.plans.layers.gold import GOLD_TABLES, compute_gold, gold_table
from civistrata.plans.layers.lake import create_lake
from civistrata.plans.layers.silver import SILVER_SQL
from civistrata.plans.reports.rankings import (
    TOP_N,
    YEARLY_RANKS_SQL,
    top_categories_per_year,
)
from civistrata.session import checkpoint_to_shared_dir

log = logging.getLogger(__name__)


def top_category_series(
    gold: DataFrame, category: str, top_n: int = TOP_N, null_competes: bool = True
) -> DataFrame:
    """Return monthly counts for each year's top categories as ``year_month``, the category, ``rank`` and ``count``.

    Null categories and null periods are excluded from the output. If ``null_competes`` is true, the null category is
    still ranked and can count toward a year's ``top_n``.
    """
    candidates = gold if null_competes else gold.filter(col(category).isNotNull())
    # Safe to broadcast: at most `top_n` rows per calendar year, regardless of input size.
    top_categories = broadcast(top_categories_per_year(candidates, category, top_n))
    return (
        gold.join(top_categories, ["year", category])
        .groupBy(year_month().alias("year_month"), category, "rank")
        .agg(F.sum("count").alias("count"))
    )


def pivot_to_chart(series: DataFrame, category: str) -> DataFrame:
    """Pivot a series to wide format, with one row per month and one column per category, both in ascending order.

    A value is 0 if the category had no requests that month or is not in that year's top N.
    """
    series = checkpoint_to_shared_dir(series)
    categories = sorted(
        name for (name,) in series.select(category).distinct().collect()
    )
    # Categories may contain dots or differ only in case, so use positional aliases until the final rename.
    aliases = [f"slot_{position}" for position in range(len(categories))]
    pivoted = (
        series.groupBy("year_month")
        .pivot(category, categories)
        .sum("count")
        .toDF("year_month", *aliases)
    )
    return pivoted.fillna(0).orderBy("year_month").toDF("year_month", *categories)


def unpivot_chart(chart: DataFrame, category: str) -> DataFrame:
    """Unpivot wide chart data to one row per month and category, including zero counts."""
    categories = chart.columns[1:]
    aliases = [f"slot_{position}" for position in range(len(categories))]
    counts_by_category = map_from_arrays(
        lit(categories).cast("array<string>"), array(*aliases).cast("array<bigint>")
    )
    return chart.toDF("year_month", *aliases).select(
        "year_month", explode(counts_by_category).alias(category, "count")
    )


def read_chart(
    spark: SparkSession,
    gold_path: str,
    table_name: str,
    top_n: int = TOP_N,
    null_competes: bool = True,
) -> DataFrame:
    """Read a gold table as wide chart data. Log a warning and return no rows if the table is missing or empty."""
    table = gold_table(spark, gold_path, table_name)
    category = GOLD_TABLES[table_name]
    if not table.exists():
        log.warning("the gold table %s does not exist", table.path)
        return spark.createDataFrame([], "year_month string")
    chart = pivot_to_chart(
        top_category_series(table.read(), category, top_n, null_competes), category
    )
    if len(chart.columns) == 1:
        log.warning("the gold table %s has no data to chart", table.path)
    return chart


def _build_chart(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    gold_path = create_lake(spark).gold
    gold_table(spark, gold_path, table_name).overwrite(
        compute_gold(spark, data_dir, GOLD_TABLES[table_name])
    )
    return read_chart(spark, gold_path, table_name)


def top_complaints_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint chart data in wide format for plotting: one row per month, one column per complaint type."""
    return _build_chart(spark, data_dir, "top_complaints")


def top_boroughs_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borough chart data in wide format for plotting: one row per month, one column per borough."""
    return _build_chart(spark, data_dir, "by_borough")


def report_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint chart data in long format, including zero counts."""
    return unpivot_chart(top_complaints_wide(spark, data_dir), "complaint_type")


def report_top_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borough chart data in long format, including zero counts."""
    return unpivot_chart(top_boroughs_wide(spark, data_dir), "borough")


def top_complaints_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top complaint series in long format, ordered by month and without zero counts."""
    return top_category_series(
        compute_gold(spark, data_dir, "complaint_type"), "complaint_type"
    ).orderBy("year_month", "rank")


def top_boroughs_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top borough series in long format. The null borough is ranked but omitted, so ranks may have gaps."""
    return top_category_series(
        compute_gold(spark, data_dir, "borough"), "borough"
    ).orderBy("year_month", "rank")


def top_three_known_boroughs_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series for each year's top three boroughs, excluding the null borough from the ranking."""
    series = top_category_series(
        compute_gold(spark, data_dir, "borough"), "borough", null_competes=False
    )
    return series.drop("rank").orderBy("year_month", "borough")


TOP_CATEGORY_SERIES_SQL = f"""
SELECT strftime(created_date, '%Y-%m') AS year_month, {{category}}, rank, count(*) AS count
FROM silver JOIN ({YEARLY_RANKS_SQL}) USING (year, {{category}})
WHERE rank <= 3
GROUP BY ALL
"""

COMPLAINT_SERIES_SQL = f"WITH silver AS ({SILVER_SQL}) {TOP_CATEGORY_SERIES_SQL.format(category='complaint_type')}"
BOROUGH_SERIES_SQL = f"WITH silver AS ({SILVER_SQL}) {TOP_CATEGORY_SERIES_SQL.format(category='borough')}"

_CHART_CELLS_SQL = f"""
WITH silver AS ({SILVER_SQL}), series AS ({TOP_CATEGORY_SERIES_SQL}),
cells AS (
    SELECT year_month, unnest((SELECT list(DISTINCT {{category}}) FROM series)) AS {{category}}
    FROM (SELECT DISTINCT year_month FROM series)
)
SELECT year_month, {{category}}, coalesce(count, 0) AS count
FROM cells LEFT JOIN series USING (year_month, {{category}})
"""
COMPLAINT_CHART_SQL = _CHART_CELLS_SQL.format(category="complaint_type")
BOROUGH_CHART_SQL = _CHART_CELLS_SQL.format(category="borough")

KNOWN_BOROUGH_SERIES_SQL = f"""
WITH silver AS (SELECT * FROM ({SILVER_SQL}) WHERE borough IS NOT NULL)
SELECT * EXCLUDE (rank) FROM ({TOP_CATEGORY_SERIES_SQL.format(category="borough")})
"""
