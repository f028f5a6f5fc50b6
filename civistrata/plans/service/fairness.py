"""Wait time disparities between community boards, adjusted for complaint type."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from civistrata.functions.times import timestamp_ntz_literal
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.plans.service.closing_times import with_resolution_hours
from civistrata.plans.service.workload import REPORT_DATE
from civistrata.sources.datasets import read_dataset


def compare_wait_times(
    silver: DataFrame, boards_df: DataFrame, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare each board's mean wait for requests closed before ``as_of`` to the city's for the same complaint types.

    A ``wait_ratio`` above 1 means slower than the city. Rows are aggregated by board and type before the window.
    """
    type_window = Window.partitionBy("complaint_type")
    wait_times_df = (
        with_resolution_hours(silver)
        .filter(col("closed_date") < timestamp_ntz_literal(as_of))
        .groupBy("community_board", "complaint_type")
        .agg(count("*").alias("requests"), F.sum("hours").alias("hours"))
        .withColumn(
            "city_mean",
            F.sum("hours").over(type_window) / F.sum("requests").over(type_window),
        )
        .groupBy("community_board")
        .agg(
            F.sum("requests").alias("closed_requests"),
            (F.sum("hours") / F.sum("requests")).alias("mean_hours"),
            (F.sum(col("city_mean") * col("requests")) / F.sum("requests")).alias(
                "expected_hours"
            ),
        )
    )
    return (
        boards_df.select("community_board", "borough")
        .join(wait_times_df, "community_board", "left")
        .fillna(0, ["closed_requests"])
        .withColumn("wait_ratio", try_divide("mean_hours", "expected_hours"))
    )


def board_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community board's wait time relative to the citywide mean, as of the start of 2025."""
    silver = compute_silver(
        spark,
        data_dir,
        "complaint_type",
        "community_board",
        "created_date",
        "closed_date",
    )
    return compare_wait_times(silver, read_dataset(spark, data_dir, "community_boards"))


BOARD_WAIT_TIMES_SQL = f"""
WITH waits AS (
    SELECT community_board, (epoch_us(closed_date) - epoch_us(created_date)) / 3.6e9 AS wait,
           avg(wait) OVER (PARTITION BY complaint_type) AS city_mean
    FROM ({SILVER_SQL}) WHERE closed_date >= created_date AND closed_date < '2025-01-01'
)
SELECT community_board, borough, count(wait) AS closed_requests, avg(wait) AS mean_hours,
       avg(city_mean) AS expected_hours, avg(wait) / nullif(avg(city_mean), 0) AS wait_ratio
FROM community_boards LEFT JOIN waits USING (community_board) GROUP BY community_board, borough
"""
