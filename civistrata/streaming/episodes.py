"""Sessionize each lot's reports into episodes separated by more than 24 hours of inactivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    month,
    to_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from civistrata.functions.times import hours, to_month_index, with_period
from civistrata.operators.joins import with_join_hint
from civistrata.operators.merge import merge_in_place
from civistrata.plans.layers.lake import Lake, create_lake
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.table import CommitMetadata, Table
from civistrata.streaming.runner import (
    for_each_batch,
    is_batch_committed,
    replay_bronze,
    state_on_disk,
)

EPISODES_TABLE = "lot_episodes"
EPISODE_GAP_HOURS = 24


def build_daily_spans(reports_df: DataFrame) -> DataFrame:
    """Aggregate reports into one span per lot and day. Same-day reports always fall within the session gap."""
    return (
        reports_df.groupBy("bbl", to_date("created_date").alias("day"))
        .agg(
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
            count("*").alias("reports"),
        )
        .drop("day")
    )


def merge_episodes(spans_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge new spans with existing episodes and return the episodes that were created, extended or combined.

    ``replaces`` lists the end times of the existing episodes that each result supersedes. A lot has at most one span
    and one existing episode per day, so the size of a window partition is bounded by the number of days.
    """
    lot_window = Window.partitionBy("bbl").orderBy("first_created", "is_new")
    previous_end = F.max("last_created").over(
        lot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("is_new", lit(True))
        .unionByName(existing_df.withColumn("is_new", lit(False)))
        .withColumn(
            "after_quiet",
            col("first_created") > previous_end + hours(EPISODE_GAP_HOURS),
        )
        .withColumn("episode", count_if("after_quiet").over(lot_window))
        .groupBy("bbl", "episode")
        .agg(
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
            F.sum("reports").alias("reports"),
            bool_or("is_new").alias("is_changed"),
            collect_list(when(~col("is_new"), col("last_created"))).alias("replaces"),
        )
        .filter("is_changed")
        .drop("episode", "is_changed")
    )


def keep_episodes(
    bronze_stream: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of episodes per lot. Late-arriving reports are always counted and may merge two episodes.

    Spark's session windows would need a watermark and would send all reports for a hot lot to one task. Instead, the
    stream only deduplicates, and each micro-batch is merged into the existing episodes for its lots. Episodes are
    partitioned by end month, so months too old to be affected by the batch's earliest report are pruned.
    """
    episodes_table = Table(bronze_stream.sparkSession, lake.path(EPISODES_TABLE))
    reports_stream = (
        bronze_stream.dropna(
            subset=[KEY_COLUMN, "complaint_type", "bbl", "created_date"]
        )
        .select(KEY_COLUMN, "bbl", "created_date")
        .dropDuplicates()
    )

    def merge_batch(batch_df: DataFrame, batch_marker: CommitMetadata) -> None:
        # Materialize the batch even on a retry, because evaluating it is what commits the streaming state.
        spans_df = checkpoint_to_shared_dir(build_daily_spans(batch_df))
        if is_batch_committed(episodes_table, batch_marker):
            return
        existing_df = spans_df.limit(0)
        if episodes_table.exists():
            lookback_start = F.min("first_created") - hours(EPISODE_GAP_HOURS)
            [(first_month,)] = spans_df.agg(
                to_month_index(year(lookback_start), month(lookback_start))
            ).collect()
            recent_df = (
                episodes_table.read()
                .filter(to_month_index() >= lit(first_month))
                .drop(*PERIOD_COLUMNS)
            )
            existing_df = recent_df.join(
                with_join_hint(spans_df.select("bbl")), "bbl", "left_semi"
            )
        changed_df = checkpoint_to_shared_dir(
            with_period(merge_episodes(spans_df, existing_df), "last_created")
        )
        replaced_df = with_period(
            changed_df.select("bbl", explode("replaces").alias("last_created")),
            "last_created",
        )
        merge_in_place(
            episodes_table,
            changed_df.drop("replaces"),
            ["bbl", "last_created"],
            PERIOD_COLUMNS,
            replaced_df,
            batch_marker,
        )

    with state_on_disk(bronze_stream.sparkSession):
        return for_each_batch(
            reports_stream, merge_batch, lake.path("progress/episodes"), every
        )


def stream_lot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bronze rows and return the resulting episodes."""
    lake = create_lake(spark)
    replay_bronze(
        spark, data_dir, lake.bronze, lambda stream: keep_episodes(stream, lake)
    )
    return Table(spark, lake.path(EPISODES_TABLE)).read().drop(*PERIOD_COLUMNS)


LOT_EPISODES_SQL = """
WITH moments AS (
    SELECT bbl, created_date, count(DISTINCT unique_key) AS reports
    FROM service_requests
    WHERE unique_key IS NOT NULL AND complaint_type IS NOT NULL AND bbl IS NOT NULL AND created_date IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, created_date > lag(created_date) OVER (PARTITION BY bbl ORDER BY created_date) + INTERVAL 24 HOUR AS gap
    FROM moments
)
SELECT bbl, min(created_date) AS first_created, max(created_date) AS last_created, sum(reports)::BIGINT AS reports
FROM (SELECT *, sum(if(gap, 1, 0)) OVER (PARTITION BY bbl ORDER BY created_date) AS episode FROM gaps)
GROUP BY bbl, episode
"""
