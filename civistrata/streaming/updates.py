"""Streaming consumers of the source's change feed: deduplication, current request state, and a live dashboard series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from civistrata.functions.times import with_period
from civistrata.operators.merge import KeyedLog
from civistrata.plans.layers.gold import gold_table
from civistrata.plans.layers.lake import Lake, create_lake
from civistrata.plans.layers.silver import compute_silver
from civistrata.plans.maintenance.feed import is_late
from civistrata.plans.maintenance.gold_refresh import refresh_gold
from civistrata.plans.maintenance.upsert import (
    LATEST_CHANGES_SQL,
    UPDATED_SILVER_SQL,
    apply_updates,
    is_delete,
    latest_changes,
)
from civistrata.plans.reports.dashboard import (
    TOP_CATEGORY_SERIES_SQL,
    top_category_series,
)
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.table import CommitMetadata, Table, list_partitions
from civistrata.streaming.runner import for_each_batch, replay_feed

ROUTE_TABLES = {"on_time": "updates_on_time", "late": "updates_late"}
STATES_TABLE = "request_states"
SERIES_TABLE = "live_complaint_series"
STATE_COLUMNS = ("created_date", "closed_date", "complaint_type", "borough", "status")


def route_updates(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Deduplicate updates and append each full record to the on-time table or the late table.

    Duplicates have the same ``received_at``, and both tables are partitioned by its month. Each micro-batch is therefore
    anti-joined only against the ids in its own ``received_at`` range, so older ids are not rescanned as the feed advances.
    Unlike watermark-based deduplication, this loses no data when a file arrives late: its range is simply an earlier one.
    """

    def append_batch(batch_df: DataFrame, _: CommitMetadata) -> None:
        updates_df = checkpoint_to_shared_dir(
            with_period(batch_df.dropDuplicates(["update_id"]), "received_at")
        )
        partitions = list_partitions(updates_df, PERIOD_COLUMNS)
        time_range = updates_df.selectExpr(
            "string(min(received_at))", "string(max(received_at))"
        ).first()
        in_time_range = col("received_at").between(
            *(lit(bound).cast("timestamp_ntz") for bound in time_range)
        )
        for route, table_name in ROUTE_TABLES.items():
            table = Table(feed.sparkSession, lake.path(table_name))
            routed_df = updates_df.filter(is_late() == (route == "late"))
            if table.exists():
                routed_df = routed_df.join(
                    table.read(partitions=partitions).filter(in_time_range),
                    "update_id",
                    "left_anti",
                )
            table.append(routed_df, PERIOD_COLUMNS)

    return for_each_batch(feed, append_batch, lake.path("progress/routes"), every)


def get_request_state_log(spark: SparkSession, lake: Lake) -> KeyedLog:
    """Return the request state log, in which the row with the highest ``update_id`` is a request's current state."""
    return KeyedLog(Table(spark, lake.path(STATES_TABLE)), [KEY_COLUMN], ["update_id"])


def keep_states_current(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's latest update per request to the state log, without reading existing rows.

    Deleted requests are retained as tombstones (flagged, with null state columns) so that an out-of-order older update
    cannot restore them. See :func:`get_request_state_log`.
    """
    state_log = get_request_state_log(feed.sparkSession, lake)

    def append_states(batch_df: DataFrame, _: CommitMetadata) -> None:
        state_cols = (
            when(~is_delete(), col(name)).alias(name) for name in STATE_COLUMNS
        )
        state_log.add(
            latest_changes(batch_df).select(
                KEY_COLUMN,
                "update_id",
                "changed_at",
                is_delete().alias("deleted"),
                *state_cols,
            )
        )

    updates_df = feed.select(
        KEY_COLUMN, "update_id", "change_type", "changed_at", *STATE_COLUMNS
    )
    return for_each_batch(
        updates_df, append_states, lake.path("progress/states"), every
    )


def keep_series_current(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into silver, refresh the gold complaint counts, and publish the top complaint types' series."""
    spark = feed.sparkSession

    def publish_series(batch_df: DataFrame, _: CommitMetadata) -> None:
        apply_updates(spark, lake, batch_df)
        refresh_gold(spark, lake, ["top_complaints"])
        counts_df = gold_table(spark, lake.gold, "top_complaints").read()
        Table(spark, lake.path(SERIES_TABLE)).overwrite(
            top_category_series(counts_df, "complaint_type")
        )

    return for_each_batch(feed, publish_series, lake.path("progress/series"), every)


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the deduplicated updates, each labelled with its ``route``."""
    lake = create_lake(spark)
    replay_feed(
        spark, data_dir, lake.path("feed"), lambda stream: route_updates(stream, lake)
    )
    on_time_df, late_df = (
        Table(spark, lake.path(name)).read().withColumn("route", lit(route))
        for route, name in ROUTE_TABLES.items()
    )
    return on_time_df.union(late_df).select(
        "update_id", KEY_COLUMN, "change_type", "changed_at", "received_at", "route"
    )


def stream_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the current state of every request in it."""
    lake = create_lake(spark)
    replay_feed(
        spark,
        data_dir,
        lake.path("feed"),
        lambda stream: keep_states_current(stream, lake),
    )
    return get_request_state_log(spark, lake).current()


def stream_top_three_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver with the required columns, replay the change feed, and return the published complaint series."""
    lake = create_lake(spark)
    Table(spark, lake.silver).overwrite(
        compute_silver(spark, data_dir, "created_date", "complaint_type"),
        PERIOD_COLUMNS,
    )
    replay_feed(
        spark,
        data_dir,
        lake.path("feed"),
        lambda stream: keep_series_current(stream, lake),
    )
    return Table(spark, lake.path(SERIES_TABLE)).read()


ROUTED_UPDATES_SQL = """
SELECT DISTINCT update_id, unique_key, change_type, changed_at, received_at,
       if(received_at > changed_at + INTERVAL 24 HOUR, 'late', 'on_time') AS route
FROM request_updates
"""

REQUEST_STATES_SQL = f"""
SELECT unique_key, update_id, changed_at, change_type = 'delete' AS deleted,
       {", ".join(f"if(deleted, NULL, {name}) AS {name}" for name in STATE_COLUMNS)}
FROM ({LATEST_CHANGES_SQL.format(updates="request_updates")})
"""

LIVE_SERIES_SQL = f"WITH silver AS ({UPDATED_SILVER_SQL}) {TOP_CATEGORY_SERIES_SQL.format(category='complaint_type')}"
