"""Due date compliance, backlog and time-to-close survival curves per agency.

Requests are aggregated by day before any window function runs, so window size is bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    extract,
    least,
    lit,
    month,
    product,
    when,
    year,
)

from civistrata.functions.times import timestamp_ntz_literal
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver

REPORT_DATE = date(2025, 1, 1)
# Inclusive lower bound of each backlog age band, in days.
AGE_BANDS = (0, 7, 30, 90, 365)


def _filter_valid_dates(silver: DataFrame) -> DataFrame:
    return silver.filter(
        "created_date IS NOT NULL AND (closed_date IS NULL OR closed_date >= created_date)"
    )


def compliance(silver: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Count on-time, late and still-open requests due before ``as_of``, per agency and due month."""
    closed_date = col("closed_date")
    due_date = col("due_date")
    cutoff = timestamp_ntz_literal(as_of)
    return (
        silver.filter(due_date < cutoff)
        .groupBy("agency", year(due_date).alias("year"), month(due_date).alias("month"))
        .agg(
            count("*").alias("due_requests"),
            count_if(closed_date <= due_date).alias("on_time"),
            count_if((closed_date > due_date) & (closed_date < cutoff)).alias(
                "closed_late"
            ),
            count_if(closed_date.isNull() | (closed_date >= cutoff)).alias(
                "still_open"
            ),
        )
        .withColumn("on_time_share", col("on_time") / col("due_requests"))
    )


def backlog(silver: DataFrame) -> DataFrame:
    """Compute each agency's opened count, closed count and end-of-day backlog for every day with activity."""
    events = expr("stack(2, date(created_date), true, date(closed_date), false)").alias(
        "day", "is_opening"
    )
    cumulative_window = Window.partitionBy("agency").orderBy("day")
    return (
        _filter_valid_dates(silver)
        .select("agency", events)
        .filter("day IS NOT NULL")
        .groupBy("agency", "day")
        .agg(
            count_if("is_opening").alias("opened"),
            count_if(~col("is_opening")).alias("closed"),
        )
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def aging(
    silver: DataFrame, as_of: date = REPORT_DATE, bands: Sequence[int] = AGE_BANDS
) -> DataFrame:
    """Count each agency's open and overdue requests at ``as_of``, banded by age in whole days."""
    cutoff = timestamp_ntz_literal(as_of)
    closed_date = col("closed_date")
    age_days = extract(lit("day"), cutoff - col("created_date"))
    bounded_bands = (
        when(age_days < end, f"{start}-{end - 1}") for start, end in pairwise(bands)
    )
    age_band = coalesce(*bounded_bands, lit(f"{bands[-1]}+"))
    return (
        silver.filter(
            (col("created_date") < cutoff)
            & (closed_date.isNull() | (closed_date >= cutoff))
        )
        .groupBy("agency", age_band.alias("age_band"))
        .agg(
            count("*").alias("open_requests"),
            count_if(col("due_date") < cutoff).alias("overdue"),
            F.min("created_date").alias("oldest_created"),
        )
        .withColumn(
            "share",
            col("open_requests")
            / F.sum("open_requests").over(Window.partitionBy("agency")),
        )
    )


def survival(silver: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each agency's requests still open, by days since creation.

    Requests still open at ``as_of`` are right-censored: they count as at risk for their observed duration.
    """
    cutoff = timestamp_ntz_literal(as_of)
    observed_days = extract(
        lit("day"), least("closed_date", cutoff) - col("created_date")
    )
    agency_window = Window.partitionBy("agency")
    return (
        _filter_valid_dates(silver)
        .filter(col("created_date") < cutoff)
        .groupBy("agency", observed_days.alias("days"))
        .agg(
            count("*").alias("leaving"),
            count_if(col("closed_date") < cutoff).alias("closed"),
        )
        .select(
            "agency",
            "days",
            F.sum("leaving").over(agency_window.orderBy(desc("days"))).alias("at_risk"),
            "closed",
        )
        .filter("closed > 0")
        .withColumn(
            "still_open_share",
            product(1 - col("closed") / col("at_risk")).over(
                agency_window.orderBy("days")
            ),
        )
    )


def due_date_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's due date compliance as of the start of 2025."""
    return compliance(
        compute_silver(spark, data_dir, "agency", "closed_date", "due_date")
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's daily backlog of open requests."""
    return backlog(
        compute_silver(spark, data_dir, "agency", "created_date", "closed_date")
    )


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's open request counts by age band as of the start of 2025."""
    return aging(
        compute_silver(
            spark, data_dir, "agency", "created_date", "closed_date", "due_date"
        )
    )


def closure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's survival curve of open requests, censored at the start of 2025."""
    return survival(
        compute_silver(spark, data_dir, "agency", "created_date", "closed_date")
    )


COMPLIANCE_SQL = f"""
SELECT agency, year(due_date)::INT AS year, month(due_date)::INT AS month, count(*) AS due_requests,
       count(*) FILTER (closed_date <= due_date) AS on_time,
       count(*) FILTER (closed_date > due_date AND closed_date < '{REPORT_DATE}') AS closed_late,
       due_requests - on_time - closed_late AS still_open, on_time / due_requests AS on_time_share
FROM ({SILVER_SQL}) WHERE due_date < '{REPORT_DATE}' GROUP BY 1, 2, 3
"""

_CONSISTENTLY_DATED_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE coalesce(closed_date, created_date) >= created_date"

BACKLOG_SQL = f"""
WITH requests AS ({_CONSISTENTLY_DATED_SQL}), days AS (
    SELECT agency, day, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed
    FROM (
        SELECT agency, created_date::DATE AS day, 1 AS step FROM requests
        UNION ALL
        SELECT agency, closed_date::DATE, -1 FROM requests WHERE closed_date IS NOT NULL
    ) GROUP BY ALL
)
SELECT *, sum(opened - closed) OVER (PARTITION BY agency ORDER BY day)::BIGINT AS backlog FROM days
"""

SURVIVAL_SQL = f"""
WITH observed AS (
    SELECT agency, closed_date < '{REPORT_DATE}' AS is_closed,
           ((epoch_us(least(closed_date, '{REPORT_DATE}')) - epoch_us(created_date)) // 86400000000)::INT AS days
    FROM ({_CONSISTENTLY_DATED_SQL}) WHERE created_date < '{REPORT_DATE}'
), steps AS (
    SELECT agency, days, at_risk, count(*) AS closed
    FROM (SELECT *, count(*) OVER (PARTITION BY agency ORDER BY days DESC) AS at_risk FROM observed)
    WHERE is_closed GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY days) AS still_open_share FROM steps
"""

AGING_FROM_SQL = """
WITH waiting AS (
    SELECT *, (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(created_date)) // 86400000000 AS age
    FROM ({requests}) WHERE created_date < '2025-01-01' AND coalesce(closed_date >= '2025-01-01', true)
)
SELECT agency, CASE WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89'
                    WHEN age < 365 THEN '90-364' ELSE '365+' END AS age_band,
       count(*) AS open_requests, count(*) FILTER (due_date < '2025-01-01') AS overdue,
       min(created_date) AS oldest_created, count(*) / sum(count(*)) OVER (PARTITION BY agency) AS share
FROM waiting GROUP BY 1, 2
"""

AGING_SQL = AGING_FROM_SQL.format(requests=SILVER_SQL)
