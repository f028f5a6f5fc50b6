"""Resolution time statistics for service requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from civistrata.functions.times import hours_between
from civistrata.operators.joins import broadcast_if_small, join_null_safe
from civistrata.operators.running import build_ordered_groups, sum_before
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def with_resolution_hours(silver: DataFrame) -> DataFrame:
    """Filter to requests closed at or after creation and add their resolution time as ``hours``."""
    closed_df = silver.filter("closed_date >= created_date")
    return closed_df.withColumn("hours", hours_between("created_date", "closed_date"))


def summarize_durations(
    df: DataFrame, group: Sequence[str], count_col: str
) -> DataFrame:
    """Compute the row count and the exact mean, median and 90th percentile of ``hours`` per group.

    Percentiles are not interpolated. Rows are pre-aggregated by duration, and a cumulative count locates each
    percentile's rank. This avoids collecting all of a group's durations in a single task.
    """
    duration_counts = build_ordered_groups(
        df.groupBy(*group, "hours").count(), group, ["hours"]
    )
    totals_df = duration_counts.rows.groupBy(*group).agg(
        F.sum("count").alias(count_col),
        (F.sum(col("hours") * col("count")) / F.sum("count")).alias("mean_hours"),
    )

    def percentile(percent: int) -> Column:
        return F.max(
            when(col("shorter") * 100 < col(count_col) * percent, col("hours"))
        )

    return (
        join_null_safe(
            duration_counts.with_preceding(shorter=sum_before("count")).rows,
            broadcast_if_small(totals_df),
            group,
        )
        .groupBy(*group, count_col, "mean_hours")
        .agg(percentile(50).alias("median_hours"), percentile(90).alias("p90_hours"))
    )


def exact_percentiles(
    silver: DataFrame, group: Sequence[str] = ("agency", "complaint_type", "year")
) -> DataFrame:
    """Compute exact resolution time statistics per group using :func:`summarize_durations`."""
    return summarize_durations(with_resolution_hours(silver), group, "closed_requests")


def estimate_percentiles(
    silver: DataFrame,
    group: Sequence[str] = ("borough", "year"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate resolution time percentiles with a mergeable sketch, returning one row per group and percentile."""
    estimates = percentile_approx(
        "hours", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_resolution_hours(silver)
        .groupBy(*group)
        .agg(
            count("*").alias("closed_requests"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("all"),
        )
        .select("*", explode("all").alias("percentile", "hours"))
        .select(*group, "percentile", "closed_requests", "hours")
    )


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact resolution time statistics per agency, complaint type and year."""
    return exact_percentiles(
        compute_silver(
            spark, data_dir, "agency", "complaint_type", "created_date", "closed_date"
        )
    )


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 resolution times per borough and year."""
    return estimate_percentiles(
        compute_silver(spark, data_dir, "borough", "created_date", "closed_date")
    )


RESOLUTION_HOURS_SQL = f"""
SELECT *, (epoch_us(closed_date) - epoch_us(created_date)) / 3.6e9 AS hours
FROM ({SILVER_SQL}) WHERE closed_date >= created_date
"""

RESOLUTION_PERCENTILES_SQL = f"""
SELECT agency, complaint_type, year, count(*) AS closed_requests, avg(hours) AS mean_hours,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM ({RESOLUTION_HOURS_SQL}) GROUP BY agency, complaint_type, year
"""
