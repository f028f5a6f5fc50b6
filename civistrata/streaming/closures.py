"""Match each open event in the change feed to its close event, flagging it as overdue if none follows within a week."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, array, col, explode, to_date
from pyspark.sql.streaming import StreamingQuery

from civistrata.functions.text import has_status
from civistrata.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
    hours,
    with_period,
)
from civistrata.operators.followers import find_first_following_events
from civistrata.operators.joins import broadcast_if_small
from civistrata.operators.merge import merge_in_place
from civistrata.plans.layers.lake import Lake, create_lake
from civistrata.plans.maintenance.upsert import is_delete
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.table import (
    CommitMetadata,
    Table,
    build_partition_filter,
    list_partitions,
)
from civistrata.streaming.runner import for_each_batch, is_batch_committed, replay_feed

EVENTS_TABLE = "openings_and_closings"
MATCHES_TABLE = "opening_matches"
CLOSURE_WINDOW_HOURS = 168


def match_openings(
    events_df: DataFrame, window_hours: int = CLOSURE_WINDOW_HOURS
) -> DataFrame:
    """Return each open event with the ``closed_at`` time of its match, or flagged ``overdue`` if unmatched.

    The match is the request's first subsequent close event, by ``update_id``, that occurred within ``window_hours``.
    """
    keyed_events_df = events_df.select(
        col(KEY_COLUMN).alias("key"),
        col("update_id").alias("id"),
        epoch_micros("changed_at").alias("time"),
        "is_opening",
    )
    openings_df, closings_df = (
        keyed_events_df.filter(col("is_opening") == is_opening).drop("is_opening")
        for is_opening in (True, False)
    )
    matches_df = find_first_following_events(
        openings_df, closings_df, window_hours * MICROS_PER_HOUR
    )
    return (
        events_df.filter("is_opening")
        .join(matches_df.withColumnRenamed("id", "update_id"), "update_id", "left")
        .select(
            "update_id",
            KEY_COLUMN,
            col("changed_at").alias("opened_at"),
            from_epoch_micros(col("end_time")).alias("closed_at"),
            col("end_time").isNull().alias("overdue"),
        )
    )


def _list_month_partitions(events_df: DataFrame, *time_columns: Column) -> list[str]:
    return list_partitions(
        with_period(
            events_df.select(explode(array(*time_columns)).alias("time")), "time"
        ),
        PERIOD_COLUMNS,
    )


def keep_closure_matches(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a table with the current match for every open event.

    A stream-stream join could only emit an unmatched open event once the watermark had passed, and would drop close
    events arriving after that. Instead, events are persisted and each micro-batch recomputes the matches for its
    request keys in the affected month partitions.
    """
    events_table, matches_table = (
        Table(feed.sparkSession, lake.path(name))
        for name in (EVENTS_TABLE, MATCHES_TABLE)
    )
    filtered_feed = feed.filter(
        col(KEY_COLUMN).isNotNull()
        & ~is_delete()
        & (has_status("open") | has_status("closed"))
    )

    def update_matches(batch_df: DataFrame, batch_marker: CommitMetadata) -> None:
        if not is_batch_committed(events_table, batch_marker):
            events_table.append(
                with_period(batch_df, "changed_at"), PERIOD_COLUMNS, batch_marker
            )
        # An open event falls in the month of its close event or up to a week earlier, and all of its candidate close
        # events occur by the end of the following month.
        affected_dates = [
            to_date("changed_at"),
            to_date(col("changed_at") - hours(CLOSURE_WINDOW_HOURS)),
        ]
        candidates_df = events_table.read(
            partitions=_list_month_partitions(
                batch_df, *affected_dates, add_months(affected_dates[0], 1)
            )
        )
        candidates_df = candidates_df.filter(
            ~col("is_opening")
            | build_partition_filter(
                PERIOD_COLUMNS, _list_month_partitions(batch_df, *affected_dates)
            )
        )
        batch_keys_df = broadcast_if_small(batch_df.select(KEY_COLUMN).distinct())
        affected_events_df = checkpoint_to_shared_dir(
            candidates_df.join(batch_keys_df, KEY_COLUMN, "left_semi").distinct()
        )
        merge_in_place(
            matches_table,
            checkpoint_to_shared_dir(
                with_period(match_openings(affected_events_df), "opened_at")
            ),
            ["update_id"],
            PERIOD_COLUMNS,
        )

    events_stream = filtered_feed.select(
        "update_id", KEY_COLUMN, "changed_at", has_status("open").alias("is_opening")
    )
    return for_each_batch(
        events_stream, update_matches, lake.path("progress/closures"), every
    )


def stream_closure_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return every open event with its matching close event, if any."""
    lake = create_lake(spark)
    replay_feed(
        spark,
        data_dir,
        lake.path("feed"),
        lambda stream: keep_closure_matches(stream, lake),
    )
    return Table(spark, lake.path(MATCHES_TABLE)).read().drop(*PERIOD_COLUMNS)


CLOSURE_MATCHES_SQL = """
WITH events AS (
    SELECT DISTINCT update_id, unique_key, changed_at, lower(status) AS status
    FROM request_updates WHERE unique_key IS NOT NULL AND change_type <> 'delete'
)
SELECT opening.update_id, opening.unique_key, opening.changed_at AS opened_at,
       arg_min(closing.changed_at, closing.update_id) AS closed_at, count(closing.update_id) = 0 AS overdue
FROM events AS opening LEFT JOIN events AS closing
  ON closing.status = 'closed' AND closing.unique_key = opening.unique_key AND closing.update_id > opening.update_id
 AND closing.changed_at BETWEEN opening.changed_at AND opening.changed_at + INTERVAL 168 HOUR
WHERE opening.status = 'open'
GROUP BY 1, 2, 3
"""
