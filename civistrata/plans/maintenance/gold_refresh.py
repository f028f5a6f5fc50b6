"""Incremental refresh of the gold tables from silver."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from civistrata.plans.layers.gold import (
    GOLD_TABLES,
    STACKED_COUNTS_SQL,
    gold_table,
    monthly_counts,
    read_gold,
)
from civistrata.plans.layers.lake import Lake
from civistrata.plans.layers.outcome import SOURCE_VERSION
from civistrata.plans.layers.silver import SILVER_SQL, create_lake_with_silver
from civistrata.plans.maintenance.upsert import UPDATED_SILVER_SQL, apply_updates
from civistrata.schema import PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import Table, partition_name_column


def refresh_gold(
    spark: SparkSession, lake: Lake, table_names: Iterable[str] = tuple(GOLD_TABLES)
) -> None:
    """Re-aggregate the monthly silver partitions that were rewritten since each gold table's last refresh.

    Each gold table records the silver version it was computed from. Up-to-date tables are skipped, missing tables
    are computed in full, and groups with no remaining requests are dropped.
    """
    silver = Table(spark, lake.silver)
    silver_version = silver.version().number
    for name in table_names:
        table = gold_table(spark, lake.gold, name, lake.file_format)
        synced_version = table.note(SOURCE_VERSION)
        if synced_version == silver_version:
            continue
        if synced_version is None:
            counts = monthly_counts(silver.read(silver_version), GOLD_TABLES[name])
        else:
            partitions = silver.changed_partitions(synced_version, silver_version)
            unchanged = table.read().filter(
                ~partition_name_column(PERIOD_COLUMNS).isin(partitions)
            )
            counts = monthly_counts(
                silver.read(silver_version, partitions), GOLD_TABLES[name]
            ).unionByName(unchanged)
        table.overwrite(counts, notes={SOURCE_VERSION: silver_version})


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the unioned gold tables as ``count_before`` and ``count``, with 0 for missing groups."""
    group_columns = ["gold_table", "category", *PERIOD_COLUMNS]
    return (
        before.withColumnRenamed("count", "count_before")
        .unionByName(after, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("count_before", "count"))
        )
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold counts before and after merging the change feed and refreshing gold."""
    lake = create_lake_with_silver(spark, data_dir)
    refresh_gold(spark, lake)
    before = checkpoint_to_shared_dir(read_gold(spark, lake.gold))
    apply_updates(spark, lake, read_dataset(spark, data_dir, "request_updates"))
    refresh_gold(spark, lake)
    return compare_counts(before, read_gold(spark, lake.gold))


REFRESHED_COUNTS_SQL = f"""
WITH earlier AS ({SILVER_SQL}), later AS ({UPDATED_SILVER_SQL})
SELECT gold_table, category, year, month,
       sum(if(is_later, 0, count))::BIGINT AS count_before, sum(if(is_later, count, 0))::BIGINT AS count
FROM (
    SELECT *, false AS is_later FROM ({STACKED_COUNTS_SQL.format(silver="earlier")})
    UNION ALL
    SELECT *, true FROM ({STACKED_COUNTS_SQL.format(silver="later")})
)
GROUP BY gold_table, category, year, month
"""
