"""Incrementally update bronze, silver and gold from streams, matching a full rebuild of the data received so far.

Late data is never dropped: the tables themselves hold the state, so no watermark is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from civistrata.operators.dedup import deduplicate_by_key
from civistrata.operators.merge import KeyedLog
from civistrata.plans.layers.bronze import EXPORT_RECORDS_SQL
from civistrata.plans.layers.gold import (
    GOLD_TABLES,
    gold_table,
    monthly_counts,
    read_gold,
)
from civistrata.plans.layers.lake import Lake, create_lake
from civistrata.plans.layers.silver import to_silver
from civistrata.plans.maintenance.file_loads import LoadManifest, append_unloaded_rows
from civistrata.plans.maintenance.upsert import merge_versions
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS, VERSION_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.export_csv import stream_exports
from civistrata.sources.line_archive import split_files_in_half, restore_exports
from civistrata.sources.table import CommitMetadata, Table
from civistrata.streaming.runner import (
    for_each_batch,
    is_batch_committed,
    replay_bronze,
)


def watch_exports(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append export files to bronze as they land in the raw directory, skipping files that are already loaded.

    The load manifest, shared with batch appends, ensures each file is ingested exactly once even if a batch is retried.
    After a rebuild the stream starts from a new checkpoint, so it picks up any files the rebuild left out.
    """
    bronze_table = Table(spark, lake.bronze, lake.file_format)
    checkpoint_path = lake.path(
        f"progress/bronze-{snapshot.base if (snapshot := bronze_table.version()) else 1}"
    )
    exports_stream = stream_exports(spark, lake.raw)
    return for_each_batch(
        exports_stream,
        lambda batch_df, _: append_unloaded_rows(bronze_table, batch_df),
        checkpoint_path,
        every,
    )


def keep_silver_current(
    bronze_stream: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of bronze rows into the lake's silver table."""
    silver_table = Table(bronze_stream.sparkSession, lake.silver)
    return for_each_batch(
        bronze_stream,
        lambda batch_df, _: merge_versions(silver_table, batch_df),
        lake.path("progress/silver"),
        every,
    )


def keep_gold_current(
    bronze_stream: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Update both gold tables after each micro-batch of bronze rows, adjusting counts for reclassified requests.

    The job logs only the five columns that determine how a request is counted. For each request in a batch, its old
    version is subtracted from the counts and its new version is added. The log is written last, so a retried batch
    computes the same deltas, and batch markers prevent them from being applied to a gold table twice.
    """
    spark = bronze_stream.sparkSession
    request_log = KeyedLog(
        Table(spark, lake.path("counted_requests")), [KEY_COLUMN], VERSION_COLUMNS
    )

    def update_counts(batch_df: DataFrame, batch_marker: CommitMetadata) -> None:
        incoming_df = checkpoint_to_shared_dir(to_silver(batch_df))
        is_first_batch = not request_log.table.exists()
        old_df = (
            incoming_df.limit(0)
            if is_first_batch
            else checkpoint_to_shared_dir(request_log.current(among=incoming_df))
        )
        new_df = (
            incoming_df
            if is_first_batch
            else checkpoint_to_shared_dir(
                deduplicate_by_key(
                    old_df.unionByName(incoming_df), [KEY_COLUMN], VERSION_COLUMNS
                )
            )
        )
        for name, category in GOLD_TABLES.items():
            table = gold_table(spark, lake.gold, name, lake.file_format)
            if is_batch_committed(table, batch_marker):
                continue
            written_by_stream = all(table.note(key) is not None for key in batch_marker)
            base_counts_df = (
                table.read()
                if written_by_stream
                else monthly_counts(
                    old_df if is_first_batch else request_log.current(), category
                )
            )
            retractions_df = monthly_counts(old_df, category).withColumn(
                "count", -col("count")
            )
            grouped_counts = (
                base_counts_df.union(retractions_df)
                .union(monthly_counts(new_df, category))
                .groupBy(category, *PERIOD_COLUMNS)
            )
            table.overwrite(
                grouped_counts.agg(F.sum("count").alias("count")).filter("count > 0"),
                notes=batch_marker,
            )
        request_log.add(incoming_df)

    return for_each_batch(
        bronze_stream.select(KEY_COLUMN, *VERSION_COLUMNS),
        update_counts,
        lake.path("progress/gold"),
        every,
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived export files in two chunks, with a restart in between, and return the bronze table."""
    lake = create_lake(spark)
    for chunk_df in split_files_in_half(read_dataset(spark, data_dir, "export_lines")):
        restore_exports(chunk_df, lake.raw)
        watch_exports(spark, lake).awaitTermination()
    return LoadManifest(Table(spark, lake.bronze)).bronze.read()


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bronze rows and return the silver table."""
    lake = create_lake(spark)
    replay_bronze(
        spark, data_dir, lake.bronze, lambda stream: keep_silver_current(stream, lake)
    )
    return Table(spark, lake.silver).read()


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bronze rows and return the union of both gold tables."""
    lake = create_lake(spark)
    replay_bronze(
        spark, data_dir, lake.bronze, lambda stream: keep_gold_current(stream, lake)
    )
    return read_gold(spark, lake.gold)


BRONZE_WITH_FILE_SQL = (
    f"SELECT * EXCLUDE (line_no, line, fields) FROM ({EXPORT_RECORDS_SQL})"
)
