"""Repeat complaints: requests with the same tax lot and complaint type created soon after a closure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from civistrata.functions.times import hours
from civistrata.operators.running import min_before, build_ordered_groups, sum_before
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import KEY_COLUMN

ISSUE_KEY_COLUMNS = ("bbl", "complaint_type")


def count_repeats(silver: DataFrame, within_hours: int = 720) -> DataFrame:
    """Return the repeat count and first repeat time within ``within_hours`` for each closed request with a ``bbl``.

    To avoid a self-join, each lot and complaint type gets one timeline of reports, plus boundary events at the start
    and end of each post-closure window. The repeat count is the number of reports after the start minus the number
    after the end.
    """

    def build_event(event_time: Column, sign: int) -> Column:
        return struct(event_time.alias("time"), lit(sign).alias("sign"))

    closed_at = when(col("closed_date") >= col("created_date"), col("closed_date"))
    events = array(
        build_event(col("created_date"), 0),
        build_event(closed_at, 1),
        build_event(closed_at + hours(within_hours), -1),
    )
    events_df = (
        silver.filter("bbl IS NOT NULL")
        .select(KEY_COLUMN, *ISSUE_KEY_COLUMNS, inline(events))
        .filter("time IS NOT NULL")
    )

    is_report = col("sign") == 0
    # Sort by time descending, with boundaries before reports on ties, so a boundary counts only strictly later reports.
    boundaries_df = (
        build_ordered_groups(
            events_df, ISSUE_KEY_COLUMNS, [desc("time"), is_report, KEY_COLUMN]
        )
        .with_preceding(
            later_reports=sum_before(is_report.cast("int")),
            next_report=min_before(when(is_report, col("time"))),
        )
        .rows.filter(~is_report)
    )
    repeat_count = F.sum(col("sign") * col("later_reports"))
    return boundaries_df.groupBy(KEY_COLUMN, *ISSUE_KEY_COLUMNS).agg(
        repeat_count.alias("repeats"),
        when(repeat_count > 0, F.min("next_report")).alias("first_repeat"),
    )


def repeat_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat complaints within 30 days of closure for each closed silver request."""
    return count_repeats(
        compute_silver(
            spark, data_dir, *ISSUE_KEY_COLUMNS, "created_date", "closed_date"
        )
    )


REPEATS_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT fixed.unique_key, fixed.bbl, fixed.complaint_type,
       count(again.bbl) AS repeats, min(again.created_date) AS first_repeat
FROM silver AS fixed LEFT JOIN silver AS again
  ON again.bbl = fixed.bbl AND again.complaint_type = fixed.complaint_type
 AND again.created_date > fixed.closed_date AND again.created_date <= fixed.closed_date + INTERVAL 720 HOUR
WHERE fixed.bbl IS NOT NULL AND fixed.closed_date >= fixed.created_date
GROUP BY ALL
"""
