"""Status transitions, agency handovers, reopenings and bulk closures derived from the change feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    lower,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from civistrata.functions.text import has_status
from civistrata.functions.times import hours_between, seconds_between
from civistrata.operators.running import max_before, build_ordered_groups
from civistrata.plans.maintenance.upsert import is_delete
from civistrata.plans.service.closing_times import summarize_durations
from civistrata.schema import KEY_COLUMN
from civistrata.sources.datasets import read_dataset


def _keyed_upserts(updates_df: DataFrame) -> DataFrame:
    return updates_df.filter(col(KEY_COLUMN).isNotNull() & ~is_delete())


def find_value_runs(updates_df: DataFrame, column: str, *extra_cols: str) -> DataFrame:
    """Return one row per run of a request's consecutive updates with the same non-null ``column`` value.

    Updates are ordered by ``update_id``. The ``stay`` struct holds the ``update_id``, ``value``, ``changed_at`` and
    ``extra_cols`` of the run's first update, and ``earlier`` holds the same struct for the previous run.
    """
    run_struct = struct(
        "update_id", col(column).alias("value"), "changed_at", *extra_cols
    )
    changes_df = (
        _keyed_upserts(updates_df)
        .filter(col(column).isNotNull())
        .select(KEY_COLUMN, "update_id", run_struct.alias("stay"))
        .distinct()
    )
    is_run_start = ~col("stay.value").eqNullSafe(col("previous.value"))
    return (
        build_ordered_groups(changes_df, [KEY_COLUMN], ["update_id"])
        .with_preceding(previous=max_before("stay"))
        .with_preceding(earlier=max_before(when(is_run_start, col("stay"))))
        .rows.filter(is_run_start)
        .select(KEY_COLUMN, "stay", "earlier")
    )


def count_transitions(updates_df: DataFrame) -> DataFrame:
    """Compute the count, share and duration statistics of each transition between lowercased statuses."""
    transitions_df = (
        find_value_runs(updates_df.withColumn("status", lower("status")), "status")
        .filter("earlier IS NOT NULL")
        .select(
            col("earlier.value").alias("from_status"),
            col("stay.value").alias("to_status"),
            hours_between("earlier.changed_at", "stay.changed_at").alias("hours"),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return summarize_durations(
        transitions_df, ["from_status", "to_status"], "transitions"
    ).select(
        "from_status",
        "to_status",
        "transitions",
        share.alias("share"),
        "mean_hours",
        "median_hours",
        "p90_hours",
    )


def trace_handovers(updates_df: DataFrame) -> DataFrame:
    """Summarize each reassigned request: its route, returns to a prior agency and hours to reach the last agency."""
    routes_df = (
        find_value_runs(updates_df, "agency")
        .groupBy(KEY_COLUMN)
        .agg(sort_array(collect_list("stay")).alias("stays"))
    )
    first_run = element_at("stays", 1)
    last_run = element_at("stays", -1)
    agencies = col("stays.value")
    return routes_df.filter(size("stays") > 1).select(
        KEY_COLUMN,
        first_run["value"].alias("first_agency"),
        last_run["value"].alias("last_agency"),
        array_join(agencies, " > ").alias("route"),
        (size(agencies) - 1).cast("long").alias("handovers"),
        (size(agencies) - size(array_distinct(agencies)))
        .cast("long")
        .alias("handbacks"),
        hours_between(first_run["changed_at"], last_run["changed_at"]).alias(
            "hours_to_last_agency"
        ),
    )


def count_reopenings(updates_df: DataFrame, soon_hours: float = 168) -> DataFrame:
    """Count closures, reopenings and reopenings within ``soon_hours`` per agency, with the mean time to reopen.

    A closure is a transition to the status "closed" (case-insensitive). A reopening is the next transition to any
    other status. It is attributed to the agency that closed the request, even if it has since been reassigned.
    """
    runs_df = find_value_runs(
        updates_df.withColumn("is_closed", has_status("closed")), "is_closed", "agency"
    )
    is_closure = col("stay.value")
    hours_closed = when(
        ~is_closure, hours_between("earlier.changed_at", "stay.changed_at")
    )
    return (
        runs_df.filter(is_closure | col("earlier.value"))
        .groupBy(
            when(is_closure, col("stay.agency"))
            .otherwise(col("earlier.agency"))
            .alias("agency")
        )
        .agg(
            count_if(is_closure).alias("closings"),
            count(hours_closed).alias("reopened"),
            count_if(hours_closed <= soon_hours).alias("reopened_soon"),
            avg(hours_closed).alias("mean_hours_closed"),
        )
    )


def find_bulk_closures(
    updates_df: DataFrame, max_gap_seconds: float = 5, min_requests: int = 10
) -> DataFrame:
    """Sessionize each agency's closures and return sessions of at least ``min_requests``, with mean request age.

    A gap longer than ``max_gap_seconds`` starts a new session. A closure counts if its timestamp falls between the
    request's creation and the update that reports it, even if the request is later reopened.
    """
    closures_df = (
        _keyed_upserts(updates_df)
        .filter("closed_date BETWEEN created_date AND changed_at")
        .groupBy(KEY_COLUMN, "agency", "closed_date")
        .agg(
            (
                min_by(hours_between("created_date", "closed_date"), "update_id") / 24
            ).alias("age_days")
        )
    )
    is_same_session = seconds_between("previous", "closed_date") <= max_gap_seconds
    new_session_start = when(is_same_session, None).otherwise(col("closed_date"))
    return (
        build_ordered_groups(closures_df, ["agency"], ["closed_date", KEY_COLUMN])
        .with_preceding(previous=max_before("closed_date"))
        .with_preceding(earlier_start=max_before(new_session_start))
        .rows.groupBy(
            "agency", coalesce(new_session_start, "earlier_start").alias("first_closed")
        )
        .agg(
            F.max("closed_date").alias("last_closed"),
            count_distinct(KEY_COLUMN).alias("requests"),
            avg("age_days").alias("mean_age_days"),
        )
        .filter(col("requests") >= min_requests)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and durations from the source change feed."""
    return count_transitions(read_dataset(spark, data_dir, "request_updates"))


def agency_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests in the agency change feed that were reassigned between agencies."""
    return trace_handovers(read_dataset(spark, data_dir, "agency_updates"))


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's reopening counts and mean time to reopen from the agency change feed."""
    return count_reopenings(read_dataset(spark, data_dir, "agency_updates"))


def bulk_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions in the agency change feed where ten or more requests were closed seconds apart."""
    return find_bulk_closures(read_dataset(spark, data_dir, "agency_updates"))


_VALUE_RUNS_SQL = """
SELECT * FROM (
    SELECT DISTINCT unique_key, update_id, changed_at, agency, {value} AS value FROM {updates}
    WHERE change_type <> 'delete' AND unique_key IS NOT NULL AND {value} IS NOT NULL
)
QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY unique_key ORDER BY update_id)
"""

TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT lag(value) OVER request AS from_status, value AS to_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER request)) / 3.6e9 AS hours
    FROM ({_VALUE_RUNS_SQL.format(value="lower(status)", updates="request_updates")})
    WINDOW request AS (PARTITION BY unique_key ORDER BY update_id)
)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(hours) AS mean_hours,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM steps WHERE from_status IS NOT NULL GROUP BY from_status, to_status
"""

HANDOVERS_SQL = f"""
SELECT unique_key, arg_min(value, update_id) AS first_agency, arg_max(value, update_id) AS last_agency,
       string_agg(value, ' > ' ORDER BY update_id) AS route,
       count(*) - 1 AS handovers, count(*) - count(DISTINCT value) AS handbacks,
       (arg_max(epoch_us(changed_at), update_id) - arg_min(epoch_us(changed_at), update_id)) / 3.6e9
           AS hours_to_last_agency
FROM ({_VALUE_RUNS_SQL.format(value="agency", updates="agency_updates")})
GROUP BY unique_key HAVING count(*) > 1
"""

REOPENINGS_SQL = f"""
WITH timed AS (
    SELECT *, (epoch_us(lead(changed_at) OVER (PARTITION BY unique_key ORDER BY update_id)) - epoch_us(changed_at))
              / 3.6e9 AS hours
    FROM ({_VALUE_RUNS_SQL.format(value="(lower(status) = 'closed')", updates="agency_updates")})
)
SELECT agency, count(*) AS closings, count(hours) AS reopened, count(*) FILTER (hours <= 168) AS reopened_soon,
       avg(hours) AS mean_hours_closed
FROM timed WHERE value GROUP BY agency
"""

BULK_CLOSURES_SQL = """
WITH closings AS (
    SELECT unique_key, agency, closed_date,
           arg_min(epoch_us(closed_date) - epoch_us(created_date), update_id) / 86400e6 AS age_days
    FROM agency_updates
    WHERE change_type <> 'delete' AND unique_key IS NOT NULL AND closed_date BETWEEN created_date AND changed_at
    GROUP BY ALL
), pauses AS (
    SELECT *, closed_date > lag(closed_date) OVER (PARTITION BY agency ORDER BY closed_date) + INTERVAL 5 SECOND AS gap
    FROM closings
)
SELECT agency, min(closed_date) AS first_closed, max(closed_date) AS last_closed,
       count(DISTINCT unique_key) AS requests, avg(age_days) AS mean_age_days
FROM (SELECT *, sum(if(gap, 1, 0)) OVER (PARTITION BY agency ORDER BY closed_date) AS run FROM pauses)
GROUP BY agency, run HAVING requests >= 10
"""
