"""Monthly, daily and hour-of-week trends per complaint type.

All windows operate on pre-aggregated counts, so partition size is bounded by the number of months or days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    hour,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    try_divide,
    try_element_at,
    unix_date,
    zeroifnull,
)

from civistrata.functions.times import to_month_index
from civistrata.plans.layers.gold import compute_gold
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def compare_months(gold: DataFrame) -> DataFrame:
    """Return monthly counts per complaint type with 1- and 12-month lags, year-to-date totals and yearly growth.

    Every type gets a row for every month present in the data, with missing counts filled with 0.
    """
    monthly_counts = checkpoint_to_shared_dir(gold.filter("year IS NOT NULL"))
    months = monthly_counts.agg(collect_set(struct(*PERIOD_COLUMNS))).scalar()
    grid = (
        monthly_counts.select("complaint_type")
        .distinct()
        .select("complaint_type", inline(months))
    )
    month_window = Window.partitionBy("complaint_type").orderBy(to_month_index())

    def get_lagged_count(lag_months: int) -> Column:
        return zeroifnull(
            F.sum("count").over(month_window.rangeBetween(-lag_months, -lag_months))
        )

    return (
        grid.join(monthly_counts, ["complaint_type", *PERIOD_COLUMNS], "left")
        .fillna(0, ["count"])
        .withColumn("previous_month", get_lagged_count(1))
        .withColumn("previous_year", get_lagged_count(12))
        .withColumn(
            "year_to_date",
            F.sum("count").over(
                Window.partitionBy("complaint_type", "year").orderBy("month")
            ),
        )
        .withColumn(
            "yearly_growth",
            try_divide(col("count") - col("previous_year"), "previous_year"),
        )
    )


def flag_spikes(
    silver: DataFrame, baseline_days: int = 28, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Return daily counts per complaint type, flagging those that reach ``min_count`` and exceed ``factor`` * baseline.

    The baseline is the rolling mean over the preceding ``baseline_days`` calendar days, including days with no requests.
    """
    baseline_window = (
        Window.partitionBy("complaint_type")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("count")
    prior_count = col("prior_count")
    return (
        silver.filter("created_date IS NOT NULL")
        .groupBy("complaint_type", to_date("created_date").alias("day"))
        .count()
        .withColumn("prior_count", zeroifnull(F.sum(count).over(baseline_window)))
        .withColumn("baseline", prior_count / baseline_days)
        .withColumn(
            "is_spike",
            (count >= min_count) & (count * baseline_days > prior_count * factor),
        )
    )


def weekly_profile(silver: DataFrame) -> DataFrame:
    """Return 24 rows per complaint type, one per ``hour``, with a request count column for each day of the week."""
    weekday = F.weekday("created_date")
    hourly_counts = (
        silver.filter("created_date IS NOT NULL")
        .groupBy("complaint_type", hour("created_date").alias("hour"))
        .agg(
            *(
                count_if(weekday == number).alias(name)
                for number, name in enumerate(WEEKDAYS)
            )
        )
    )
    counts_by_hour = map_from_entries(collect_list(struct("hour", struct(*WEEKDAYS))))
    weekday_counts = try_element_at("by_hour", "hour")
    return (
        hourly_counts.groupBy("complaint_type")
        .agg(counts_by_hour.alias("by_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            "complaint_type",
            "hour",
            *(zeroifnull(weekday_counts[name]).alias(name) for name in WEEKDAYS),
        )
    )


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year comparisons per complaint type."""
    return compare_months(compute_gold(spark, data_dir, "complaint_type"))


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per complaint type, flagging spikes relative to the rolling baseline."""
    return flag_spikes(
        compute_silver(spark, data_dir, "created_date", "complaint_type")
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by complaint type, hour and day of the week."""
    return weekly_profile(
        compute_silver(spark, data_dir, "created_date", "complaint_type")
    )


MONTHLY_CHANGE_SQL = f"""
WITH counts AS (
    SELECT complaint_type, year * 12 + month - 1 AS number, count(*) AS requests
    FROM ({SILVER_SQL}) WHERE year IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT complaint_type, unnest((SELECT list(DISTINCT number) FROM counts)) AS shown
    FROM (SELECT DISTINCT complaint_type FROM counts)
), sums AS (
    SELECT complaint_type, shown // 12 AS year, shown % 12 + 1 AS month,
           sum(if(number = shown, requests, 0))::BIGINT AS count,
           sum(if(number = shown - 1, requests, 0))::BIGINT AS previous_month,
           sum(if(number = shown - 12, requests, 0))::BIGINT AS previous_year,
           sum(if(number BETWEEN shown - shown % 12 AND shown, requests, 0))::BIGINT AS year_to_date
    FROM grid JOIN counts USING (complaint_type) GROUP BY complaint_type, shown
)
SELECT *, (count - previous_year) / nullif(previous_year, 0) AS yearly_growth FROM sums
"""

DAILY_SPIKES_SQL = f"""
WITH days AS (
    SELECT complaint_type, created_date::DATE AS day, count(*) AS count
    FROM ({SILVER_SQL}) WHERE created_date IS NOT NULL GROUP BY ALL
), sums AS (
    SELECT days.*, coalesce(sum(earlier.count), 0)::BIGINT AS prior_count
    FROM days LEFT JOIN days AS earlier
      ON earlier.complaint_type = days.complaint_type AND days.day - earlier.day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, prior_count / 28 AS baseline, count >= 5 AND 28 * count > 3 * prior_count AS is_spike FROM sums
"""

_WEEKDAY_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (hour(created_date) = hour AND isodow(created_date) = {number}) AS {name}"
    for number, name in enumerate(WEEKDAYS, 1)
)

WEEKLY_PROFILE_SQL = f"""
SELECT complaint_type, hour, {_WEEKDAY_COUNTS_SQL}
FROM (SELECT complaint_type, created_date, unnest(range(24))::INT AS hour FROM ({SILVER_SQL}) WHERE year IS NOT NULL)
GROUP BY complaint_type, hour
"""
