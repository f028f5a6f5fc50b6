"""Incremental propagation of new bronze rows to silver and gold."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from civistrata.plans.layers.bronze import EXPORT_RECORDS_SQL
from civistrata.plans.layers.lake import (
    Lake,
    write_raw_exports,
    create_lake_for_exports,
)
from civistrata.plans.layers.outcome import SOURCE_VERSION
from civistrata.plans.layers.rebuild import rebuild
from civistrata.plans.layers.silver import NEWEST_FIRST_SQL, build_silver
from civistrata.plans.maintenance.file_loads import append_new_files
from civistrata.plans.maintenance.gold_refresh import refresh_gold
from civistrata.plans.maintenance.upsert import merge_versions
from civistrata.plans.quality.reconciliation import reconcile
from civistrata.sources.datasets import read_dataset
from civistrata.sources.line_archive import with_file_no
from civistrata.sources.table import Table
from civistrata.streaming.layers import watch_exports


def refresh_layers(spark: SparkSession, lake: Lake) -> None:
    """Refresh silver and gold from bronze. Nothing is written if they are already up to date.

    Rows appended to bronze since silver's last refresh are merged in, and only the affected monthly partitions are
    re-aggregated. If bronze has been overwritten since then, silver is rebuilt.
    """
    bronze = Table(spark, lake.bronze)
    silver = Table(spark, lake.silver)
    bronze_version = bronze.version()
    synced_version = silver.note(SOURCE_VERSION) or 0
    if not silver.exists() or (bronze_version and synced_version < bronze_version.base):
        build_silver(spark, lake.bronze, lake.silver, lake.file_format)
    elif bronze_version and synced_version < bronze_version.number:
        merge_versions(
            silver,
            bronze.read_appended_after(synced_version),
            {SOURCE_VERSION: bronze_version.number},
        )
    if silver.exists():
        refresh_gold(spark, lake)


def mixed_load_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's counts per period after each of three loads.

    A rebuild, a batch append and a streaming load each ingest a third of the archived files.
    """
    lake = create_lake_for_exports(spark)
    lines = with_file_no(read_dataset(spark, data_dir, "export_lines"))
    loaders = (
        lambda: rebuild(spark, lake),
        lambda: append_new_files(spark, lake.raw, Table(spark, lake.bronze)),
        lambda: watch_exports(spark, lake).awaitTermination(),
    )
    reconciliations = []
    for index, loader in enumerate(loaders):
        write_raw_exports(lines.filter(col("file_no") % len(loaders) == index), lake)
        loader()
        refresh_layers(spark, lake)
        reconciliations.append(
            reconcile(spark, lake).select(lit(index + 1).alias("stage"), "*")
        )
    return reduce(DataFrame.union, reconciliations).drop(
        "untyped_rows", "repeat_rows", "balanced"
    )


LAYER_COUNTS_BY_LOAD_SQL = f"""
WITH files AS (
    SELECT file_name, (row_number() OVER (ORDER BY file_name) - 1) % 3 + 1 AS first_stage
    FROM (SELECT DISTINCT file_name FROM export_lines)
), bronze AS (
    SELECT *, unnest(range(first_stage, 4))::INT AS stage FROM ({EXPORT_RECORDS_SQL}) JOIN files USING (file_name)
), ranked AS (
    SELECT *, complaint_type IS NOT NULL AND row_number() OVER (
        PARTITION BY stage, unique_key, complaint_type IS NULL ORDER BY {NEWEST_FIRST_SQL}) = 1 AS survives
    FROM bronze
)
SELECT stage, year(created_date)::INT AS year, month(created_date)::INT AS month, count(*) AS bronze_rows,
       count(*) FILTER (survives) AS silver_rows, silver_rows AS gold_type_total, silver_rows AS gold_borough_total
FROM ranked GROUP BY 1, 2, 3
"""
