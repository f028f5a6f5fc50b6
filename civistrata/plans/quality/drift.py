"""Monthly distribution drift in categorical columns, e.g. when the source renames a code or stops filling a field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log2, month, struct, when, year

from civistrata.functions.times import to_month_index, format_month_index
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset

MONITORED_COLUMNS = (
    "agency",
    "complaint_type",
    "location_type",
    "status",
    "borough",
    "open_data_channel_type",
)


def _divergence_term(share: Column, other_share: Column) -> Column:
    return when(
        share > 0, share * log2(2 * share / (share + other_share)) / 2
    ).otherwise(0.0)


def measure_drift(
    bronze: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS, lag_months: int = 12
) -> DataFrame:
    """Compare each string column's monthly distribution with the one ``lag_months`` earlier, where both have rows.

    ``divergence`` is the Jensen-Shannon divergence: 0 for identical distributions, 1 for disjoint ones. ``top_mover``
    is the value with the largest absolute change in share (the smaller value on ties), and ``share_change`` is its
    signed change. Null is treated as its own category. A 12-month lag controls for seasonality.
    """
    dated_requests = bronze.filter("created_date IS NOT NULL").select(
        to_month_index(year("created_date"), month("created_date")).alias("month_no"),
        *columns,
    )
    group_keys = ["column_name", "month_no"]
    counts = checkpoint_to_shared_dir(
        dated_requests.unpivot("month_no", None, "column_name", "value")
        .groupBy(*group_keys, "value")
        .count()
    )
    paired_counts = (
        counts.selectExpr(*group_keys, "value", "count AS now", "0 AS earlier")
        .union(
            counts.selectExpr(
                "column_name", f"month_no + {lag_months:d}", "value", "0", "count"
            )
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    )
    # One row per column and calendar month, so it is safe to broadcast.
    totals = paired_counts.groupBy(*group_keys).agg(
        F.sum("now").alias("requests"), F.sum("earlier").alias("earlier_requests")
    )
    share = col("now") / col("requests")
    baseline_share = col("earlier") / col("earlier_requests")
    largest_change = F.min(
        struct(
            -F.abs(share - baseline_share),
            "value",
            (share - baseline_share).alias("change"),
        )
    )
    return (
        paired_counts.join(
            broadcast(totals.filter("requests > 0 AND earlier_requests > 0")),
            group_keys,
        )
        .groupBy(
            "column_name",
            format_month_index("month_no").alias("year_month"),
            "requests",
        )
        .agg(
            F.sum(
                _divergence_term(share, baseline_share)
                + _divergence_term(baseline_share, share)
            ).alias("divergence"),
            largest_change["value"].alias("top_mover"),
            largest_change["change"].alias("share_change"),
        )
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in bronze for each monitored column and month."""
    return measure_drift(read_dataset(spark, data_dir, "service_requests"))


DRIFT_SQL = f"""
WITH cells AS (
    SELECT date_trunc('month', created_date) AS month, unnest({list(MONITORED_COLUMNS)}) AS column_name,
           unnest([{", ".join(MONITORED_COLUMNS)}]) AS value
    FROM service_requests WHERE created_date IS NOT NULL
), shares AS (
    SELECT column_name, month, value, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, month) AS s
    FROM cells GROUP BY 1, 2, 3
), paired AS (
    SELECT coalesce(a.column_name, b.column_name) AS column_name, coalesce(a.month, b.month) AS month,
           coalesce(a.value, b.value) AS value, a.n, coalesce(a.s, 0) AS p, coalesce(b.s, 0) AS q
    FROM shares a FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 YEAR AS month) FROM shares) b
      ON a.column_name = b.column_name AND a.month = b.month AND a.value IS NOT DISTINCT FROM b.value
)
SELECT column_name, strftime(month, '%Y-%m') AS year_month, sum(n)::BIGINT AS requests,
       sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2 AS divergence,
       first(value ORDER BY abs(p - q) DESC, value NULLS FIRST) AS top_mover,
       first(p - q ORDER BY abs(p - q) DESC, value NULLS FIRST) AS share_change
FROM paired GROUP BY column_name, month HAVING sum(p) > 0 AND sum(q) > 0
"""
