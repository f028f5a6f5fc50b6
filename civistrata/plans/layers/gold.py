"""Gold layer: monthly request counts by complaint type and by borough."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from civistrata.plans.layers.outcome import (
    SOURCE_VERSION,
    BuildResult,
    report_missing,
    report_table,
    version_number,
)
from civistrata.plans.layers.silver import (
    SILVER_SQL,
    create_lake_with_silver,
    compute_silver,
)
from civistrata.schema import PERIOD_COLUMNS
from civistrata.sources.table import Table

# Maps each gold table to the silver column it groups by.
GOLD_TABLES = {"top_complaints": "complaint_type", "by_borough": "borough"}


def monthly_counts(silver_df: DataFrame, category_column: str) -> DataFrame:
    """Count requests by ``category_column``, ``year`` and ``month``; nulls form their own groups."""
    return silver_df.groupBy(category_column, *PERIOD_COLUMNS).count()


def gold_table(
    spark: SparkSession, gold_path: str, name: str, file_format: str | None = None
) -> Table:
    """Return the gold table with the given name."""
    return Table(spark, f"{gold_path}/{name}", file_format)


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    table_names: Iterable[str] = tuple(GOLD_TABLES),
    file_format: str | None = None,
) -> list[BuildResult]:
    """Overwrite the gold tables with monthly counts from the silver table.

    Year and month come from silver's partition directories, so each table requires only a single-column scan.
    """
    silver_table = Table(spark, silver_path)
    if not silver_table.exists():
        return [report_missing(name, silver_path) for name in table_names]
    version = version_number(silver_table)
    silver_df = silver_table.read(version)
    results = []
    for name in table_names:
        table = gold_table(spark, gold_path, name, file_format)
        table.overwrite(
            monthly_counts(silver_df, GOLD_TABLES[name]),
            notes={SOURCE_VERSION: version},
        )
        results.append(report_table(name, table))
    return results


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Union the gold tables into the columns ``gold_table``, ``category``, ``year``, ``month`` and ``count``."""
    gold_dfs = (
        gold_table(spark, gold_path, name)
        .read()
        .select(
            lit(name).alias("gold_table"),
            col(category_column).alias("category"),
            *PERIOD_COLUMNS,
            "count",
        )
        for name, category_column in GOLD_TABLES.items()
    )
    return reduce(DataFrame.union, gold_dfs)


def compute_gold(spark: SparkSession, data_dir: str, category_column: str) -> DataFrame:
    """Compute one gold table on the fly from the ``service_requests`` dataset."""
    return monthly_counts(
        compute_silver(spark, data_dir, category_column), category_column
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both gold tables from the silver table and return their union."""
    lake = create_lake_with_silver(spark, data_dir)
    build_gold(spark, lake.silver, lake.gold)
    return read_gold(spark, lake.gold)


STACKED_COUNTS_SQL = """
SELECT 'top_complaints' AS gold_table, complaint_type AS category, year, month, count(*) AS count
FROM {silver} GROUP BY ALL
UNION ALL
SELECT 'by_borough', borough, year, month, count(*) FROM {silver} GROUP BY ALL
"""

GOLD_COUNTS_SQL = (
    f"WITH silver AS ({SILVER_SQL}) {STACKED_COUNTS_SQL.format(silver='silver')}"
)
