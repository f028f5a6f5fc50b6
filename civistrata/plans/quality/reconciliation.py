"""Monthly row count reconciliation across the bronze, silver and gold layers."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from civistrata.functions.times import with_period
from civistrata.plans.layers.gold import build_gold
from civistrata.plans.layers.lake import Lake
from civistrata.plans.layers.rebuild import layer_tables
from civistrata.plans.layers.silver import (
    SILVER_SQL,
    create_lake_with_silver,
    to_silver,
)
from civistrata.schema import PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir

log = logging.getLogger(__name__)


def reconcile(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reconcile bronze row counts against the stored silver and gold tables for each period.

    Rows dropped as duplicates or for a null complaint type are counted from bronze alone, so missing or extra rows in
    a stored table cause a mismatch. Mismatched periods are logged and have ``balanced`` set to false.
    """
    layer_dfs = {
        layer: table.read() for layer, table in layer_tables(spark, lake).items()
    }
    bronze = with_period(layer_dfs["bronze"])
    layer_counts = [
        bronze.selectExpr(
            *PERIOD_COLUMNS,
            "1 AS bronze_rows",
            "int(complaint_type IS NULL) AS untyped_rows",
        ),
        to_silver(layer_dfs["bronze"], []).selectExpr(
            *PERIOD_COLUMNS, "1 AS survivors"
        ),
        layer_dfs["silver"].selectExpr(*PERIOD_COLUMNS, "1 AS silver_rows"),
        layer_dfs["top_complaints"].selectExpr(
            *PERIOD_COLUMNS, "count AS gold_type_total"
        ),
        layer_dfs["by_borough"].selectExpr(
            *PERIOD_COLUMNS, "count AS gold_borough_total"
        ),
    ]
    combined_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        layer_counts,
    )
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in combined_counts.columns
        if name not in PERIOD_COLUMNS
    )
    reconciliation = checkpoint_to_shared_dir(
        combined_counts.groupBy(*PERIOD_COLUMNS)
        .agg(*sum_exprs)
        .selectExpr(
            *PERIOD_COLUMNS,
            "bronze_rows",
            "untyped_rows",
            "bronze_rows - untyped_rows - survivors AS repeat_rows",
            "silver_rows",
            "gold_type_total",
            "gold_borough_total",
            "survivors = silver_rows AND survivors = gold_type_total AND survivors = gold_borough_total AS balanced",
        )
    )
    for period in reconciliation.filter("NOT balanced").collect():
        log.warning("a period does not balance: %s", period.asDict())
    return reconciliation


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile their counts against bronze."""
    lake = create_lake_with_silver(spark, data_dir)
    build_gold(spark, lake.silver, lake.gold)
    return reconcile(spark, lake).drop("balanced")


LAYER_RECONCILIATION_SQL = f"""
WITH bronze AS (
    SELECT year(created_date)::INT AS year, month(created_date)::INT AS month, count(*) AS bronze_rows,
           count(*) - count(complaint_type) AS untyped_rows
    FROM service_requests GROUP BY ALL
), kept AS (
    SELECT bronze.*, count(silver.complaint_type) AS silver_rows
    FROM bronze LEFT JOIN ({SILVER_SQL}) AS silver
      ON silver.year IS NOT DISTINCT FROM bronze.year AND silver.month IS NOT DISTINCT FROM bronze.month
    GROUP BY ALL
)
SELECT year, month, bronze_rows, untyped_rows, bronze_rows - untyped_rows - silver_rows AS repeat_rows, silver_rows,
       silver_rows AS gold_type_total, silver_rows AS gold_borough_total
FROM kept
"""
