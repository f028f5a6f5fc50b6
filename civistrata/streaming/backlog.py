"""Maintain a table of open requests from a change feed and report backlog aging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from civistrata.functions.times import with_period
from civistrata.operators.merge import KeyedLog, merge_rows
from civistrata.plans.layers.lake import Lake, create_lake
from civistrata.plans.maintenance.upsert import (
    LATEST_CHANGES_SQL,
    is_delete,
    latest_changes,
)
from civistrata.plans.service.workload import AGING_FROM_SQL, REPORT_DATE, aging
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import CommitMetadata, Table
from civistrata.streaming.runner import for_each_batch, replay

OPEN_REQUESTS_TABLE = "open_requests"
OPEN_REQUEST_COLUMNS = (
    KEY_COLUMN,
    "agency",
    "complaint_type",
    "created_date",
    "due_date",
)


def keep_open_requests(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of requests whose latest update has a null ``closed_date``.

    Requests are removed when closed or deleted, reinserted when reopened and updated when reassigned, so the table
    holds only the backlog. A log of the latest ``update_id`` per key filters out duplicate and stale updates. The log
    is written last, so an interrupted batch is simply merged again on retry.
    """
    open_requests_table = Table(feed.sparkSession, lake.path(OPEN_REQUESTS_TABLE))
    update_log = KeyedLog(
        Table(feed.sparkSession, f"{open_requests_table.path}/_merged_updates"),
        [KEY_COLUMN],
        ["update_id"],
    )
    is_open = ~is_delete() & col("closed_date").isNull()

    def merge_batch(batch_df: DataFrame, _: CommitMetadata) -> None:
        changes_df = latest_changes(batch_df)
        if update_log.table.exists():
            merged_ids_df = update_log.current(among=batch_df).withColumnRenamed(
                "update_id", "merged_id"
            )
            changes_df = changes_df.join(merged_ids_df, KEY_COLUMN, "left").filter(
                "merged_id IS NULL OR update_id > merged_id"
            )
        changes_df = checkpoint_to_shared_dir(changes_df)
        upserts_df = with_period(
            changes_df.filter(is_open).select(*OPEN_REQUEST_COLUMNS)
        )
        merge_rows(
            open_requests_table,
            upserts_df,
            [KEY_COLUMN],
            PERIOD_COLUMNS,
            deleted=changes_df.filter(~is_open),
        )
        update_log.add(changes_df.select(KEY_COLUMN, "update_id"))

    updates_stream = feed.select(
        "update_id", "change_type", "closed_date", *OPEN_REQUEST_COLUMNS
    )
    return for_each_batch(
        updates_stream, merge_batch, lake.path("progress/backlog"), every
    )


def get_current_backlog(
    spark: SparkSession, lake: Lake, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize the stored open requests created before ``as_of`` by agency and age on that date."""
    open_requests_df = Table(spark, lake.path(OPEN_REQUESTS_TABLE)).read()
    return aging(
        open_requests_df.withColumn("closed_date", lit(None).cast("timestamp_ntz")),
        as_of,
    )


def stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the agency change feed and return each agency's backlog by age bucket at the start of 2025."""
    lake = create_lake(spark)
    updates_df = read_dataset(spark, data_dir, "agency_updates")
    replay(
        updates_df,
        col("received_at"),
        lake.path("feed"),
        lambda stream: keep_open_requests(stream, lake),
    )
    return get_current_backlog(spark, lake)


STREAMED_BACKLOG_SQL = AGING_FROM_SQL.format(requests=f"""
    SELECT * FROM ({LATEST_CHANGES_SQL.format(updates="agency_updates")})
    WHERE change_type <> 'delete' AND closed_date IS NULL
    """)
