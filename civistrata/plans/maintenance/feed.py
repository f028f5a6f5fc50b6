"""Views of the change feed: request status history and late-arrival metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from civistrata.functions.times import hours, seconds_between
from civistrata.operators.running import (
    max_before,
    min_before,
    build_ordered_groups,
    sum_before,
)
from civistrata.plans.maintenance.upsert import is_delete
from civistrata.schema import KEY_COLUMN
from civistrata.session import new_work_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import Table

LATE_AFTER_HOURS = 24


def is_late() -> Column:
    """Return whether an update arrived more than a day after the change was made at the source."""
    return col("received_at") > col("changed_at") + hours(LATE_AFTER_HOURS)


def status_periods(updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's status, agency and deletion state, in ``update_id`` order.

    A period is valid from its first update's ``changed_at`` until the next period starts; the last one is open-ended.
    """
    state = struct(
        is_delete().alias("deleted"),
        *(when(~is_delete(), col(name)).alias(name) for name in ("status", "agency"))
    )
    changes_df = updates_df.filter(col(KEY_COLUMN).isNotNull()).select(
        KEY_COLUMN, "update_id", "changed_at", state.alias("state")
    )
    is_period_start = ~col("state").eqNullSafe(col("previous.state"))
    versioned_df = (
        build_ordered_groups(changes_df.distinct(), [KEY_COLUMN], ["update_id"])
        .with_preceding(previous=max_before(struct("update_id", "state")))
        .with_preceding(periods_begun=sum_before(is_period_start.cast("int")))
        .rows.withColumn(
            "own_version",
            (col("periods_begun") + is_period_start.cast("int")).cast("int"),
        )
    )
    # An update that starts a period is also emitted for the previous period, to supply its valid_to.
    versions = sequence(greatest("periods_begun", lit(1)).cast("int"), "own_version")
    is_own_version = col("version") == col("own_version")
    return (
        versioned_df.withColumn("version", explode(versions))
        .groupBy(KEY_COLUMN, "version")
        .agg(
            F.max(when(is_own_version, col("state"))).alias("state"),
            F.max(when(is_own_version & is_period_start, col("changed_at"))).alias(
                "valid_from"
            ),
            F.max(when(~is_own_version, col("changed_at"))).alias("valid_to"),
            count_if(is_own_version).alias("updates"),
        )
        .select(KEY_COLUMN, "version", "state.*", "valid_from", "valid_to", "updates")
    )


def daily_lateness(updates_df: DataFrame) -> DataFrame:
    """Count distinct, duplicate, late and out-of-order updates per arrival day, with maximum lag and months affected.

    An update is out of order if a newer update for the same request arrived before it.
    """
    created_month = trunc(to_date("created_date"), "month").alias("created_month")
    deduplicated_df = updates_df.groupBy(
        KEY_COLUMN, "update_id", "changed_at", "received_at", created_month
    ).count()
    latest_first_groups = build_ordered_groups(
        deduplicated_df, [KEY_COLUMN], [desc("update_id")]
    )
    is_out_of_order = col(KEY_COLUMN).isNotNull() & (
        col("newer_received_at") < col("received_at")
    )
    return (
        latest_first_groups.with_preceding(newer_received_at=min_before("received_at"))
        .rows.groupBy(to_date("received_at").alias("received_day"))
        .agg(
            count("*").alias("updates"),
            F.sum(col("count") - 1).alias("copies"),
            count_if(is_late()).alias("late"),
            count_if(is_out_of_order).alias("out_of_order"),
            F.max(seconds_between("changed_at", "received_at")).alias(
                "max_lag_seconds"
            ),
            count_distinct("created_month").alias("months_touched"),
        )
    )


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history table from the change feed and read it back."""
    history_table = Table(spark, new_work_dir(spark, "status-history"))
    history_table.overwrite(
        status_periods(read_dataset(spark, data_dir, "request_updates"))
    )
    return history_table.read()


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily late-arrival and out-of-order metrics for the change feed."""
    return daily_lateness(read_dataset(spark, data_dir, "request_updates"))


STATUS_PERIODS_SQL = """
WITH states AS (
    SELECT DISTINCT unique_key, update_id, changed_at, change_type = 'delete' AS deleted,
           if(change_type = 'delete', NULL, status) AS status, if(change_type = 'delete', NULL, agency) AS agency
    FROM request_updates WHERE unique_key IS NOT NULL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY update_id)
            - row_number() OVER (PARTITION BY unique_key, deleted, status, agency ORDER BY update_id) AS run
    FROM states
), periods AS (
    SELECT unique_key, deleted, status, agency, run, min(update_id) AS first_id,
           arg_min(changed_at, update_id) AS valid_from, count(*) AS updates
    FROM runs GROUP BY ALL
)
SELECT unique_key, (row_number() OVER history)::INT AS version, deleted, status, agency, valid_from,
       lead(valid_from) OVER history AS valid_to, updates
FROM periods
WINDOW history AS (PARTITION BY unique_key ORDER BY first_id)
"""

DAILY_LATENESS_SQL = """
WITH once AS (
    SELECT update_id, unique_key, changed_at, received_at, created_date, count(*) - 1 AS copies
    FROM request_updates GROUP BY ALL
), flagged AS (
    SELECT *, EXISTS (
        FROM once AS newer
        WHERE newer.unique_key = once.unique_key AND newer.update_id > once.update_id
          AND newer.received_at < once.received_at
    ) AS overtaken
    FROM once
)
SELECT received_at::DATE AS received_day, count(*) AS updates, sum(copies)::BIGINT AS copies,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (overtaken) AS out_of_order,
       max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS max_lag_seconds,
       count(DISTINCT strftime(created_date, '%Y-%m')) AS months_touched
FROM flagged GROUP BY 1
"""
