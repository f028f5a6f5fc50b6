"""Request counts per borough over a 24-hour window that slides every six hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from civistrata.functions.times import with_period
from civistrata.operators.merge import merge_in_place
from civistrata.plans.layers.lake import Lake, create_lake
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.table import CommitMetadata, Table
from civistrata.streaming.runner import for_each_batch, replay_bronze, state_on_disk

WINDOWS_TABLE = "borough_windows"


def keep_window_counts(
    bronze_stream: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of exact distinct request counts per sliding window and borough.

    Rows may arrive months late and must still be counted, so there is no watermark. The per-window deduplication state
    is partitioned by request key and stored on disk. Each micro-batch emits only the windows it updated, and only their
    monthly partitions are read and rewritten.
    """
    table = Table(bronze_stream.sparkSession, lake.path(WINDOWS_TABLE))
    counts_df = (
        bronze_stream.dropna(subset=[KEY_COLUMN, "complaint_type", "created_date"])
        .select(KEY_COLUMN, "borough", window("created_date", "24 hours", "6 hours"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "borough",
            KEY_COLUMN,
        )
        .dropDuplicates(["window_start", "borough", KEY_COLUMN])
        .groupBy("window_start", "window_end", "borough")
        .agg(count("*").alias("requests"))
    )

    def upsert_counts(batch_df: DataFrame, _: CommitMetadata) -> None:
        updates_df = checkpoint_to_shared_dir(with_period(batch_df, "window_start"))
        merge_in_place(table, updates_df, ["window_start", "borough"], PERIOD_COLUMNS)

    with state_on_disk(bronze_stream.sparkSession):
        return for_each_batch(
            counts_df,
            upsert_counts,
            lake.path("progress/windows"),
            every,
            output_mode="update",
        )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bronze rows as a stream and return the sliding-window counts."""
    lake = create_lake(spark)
    replay_bronze(
        spark, data_dir, lake.bronze, lambda stream: keep_window_counts(stream, lake)
    )
    return Table(spark, lake.path(WINDOWS_TABLE)).read().drop(*PERIOD_COLUMNS)


WINDOW_COUNTS_SQL = """
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, borough, count(DISTINCT unique_key) AS requests
FROM (
    SELECT unique_key, borough,
           time_bucket(INTERVAL 6 HOUR, created_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM service_requests
    WHERE unique_key IS NOT NULL AND complaint_type IS NOT NULL AND created_date IS NOT NULL
)
GROUP BY ALL
"""
