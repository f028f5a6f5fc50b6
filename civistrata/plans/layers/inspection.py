"""Inspection helpers for the layer tables: row previews and row counts per period."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, count, lit, row_number

from civistrata.functions.times import with_period
from civistrata.operators.ranking import first_rows
from civistrata.plans.layers.bronze import build_bronze
from civistrata.plans.layers.lake import Lake, create_lake_with_exports
from civistrata.plans.layers.outcome import BuildResult, BuildStatus
from civistrata.plans.layers.rebuild import EXPORT_LAYERS_SQL, layer_tables
from civistrata.plans.layers.silver import build_silver
from civistrata.schema import PERIOD_COLUMNS, REQUEST_COLUMNS


def table_order() -> list[Column]:
    """Return a sort order that is independent of storage layout: all request columns ascending, nulls last."""
    return [asc_nulls_last(name) for name in REQUEST_COLUMNS]


def preview_layers(spark: SparkSession, lake: Lake, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows each of bronze and silver, with their ``layer`` and ``position``."""
    tables = layer_tables(spark, lake)
    sort_order = table_order()
    bronze_df, silver_df = (
        first_rows(tables[layer].read(), REQUEST_COLUMNS, num_rows).withColumn(
            "layer", lit(layer)
        )
        for layer in ("bronze", "silver")
    )
    position = row_number().over(Window.partitionBy("layer").orderBy(*sort_order))
    combined_df = bronze_df.unionByName(silver_df, allowMissingColumns=True)
    return combined_df.select(
        "layer", position.alias("position"), *REQUEST_COLUMNS, "month", "year"
    )


def count_rows_per_period(
    spark: SparkSession, lake: Lake, results: Iterable[BuildResult]
) -> DataFrame:
    """Count rows per layer and period after a rebuild, and flag the layers that the rebuild wrote."""
    tables = layer_tables(spark, lake)

    def count_layer_rows(result: BuildResult) -> DataFrame:
        layer_df = tables[result.layer].read()
        with_period_df = with_period(layer_df) if result.layer == "bronze" else layer_df
        return (
            with_period_df.groupBy(lit(result.layer).alias("layer"), *PERIOD_COLUMNS)
            .agg(count("*").alias("row_count"))
            .withColumn("rebuilt", lit(result.status is BuildStatus.BUILT))
        )

    return reduce(
        DataFrame.union,
        (
            count_layer_rows(result)
            for result in results
            if tables[result.layer].exists()
        ),
    )


def notebook_layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver from the archived export files and return the first ten rows of each."""
    lake = create_lake_with_exports(spark, data_dir)
    build_bronze(spark, lake.raw_file, lake.bronze)
    build_silver(spark, lake.bronze, lake.silver)
    return preview_layers(spark, lake)


TABLE_ORDER_SQL = ", ".join(f"{name} NULLS LAST" for name in REQUEST_COLUMNS)

LAYER_PREVIEW_SQL = f"""
WITH {EXPORT_LAYERS_SQL}
SELECT layer, row_number() OVER (PARTITION BY layer ORDER BY {TABLE_ORDER_SQL})::INT AS position, * EXCLUDE (layer)
FROM (SELECT 'bronze' AS layer, * FROM bronze UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver)
QUALIFY position <= 10
"""
