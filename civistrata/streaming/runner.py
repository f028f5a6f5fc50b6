"""Start streaming jobs and replay stored data through them.

Each job has its own checkpoint directory. By default it processes all available data and stops, which suits scheduled
runs. Given ``every``, a trigger interval such as ``"5 minutes"``, it keeps running.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from civistrata.functions.times import epoch_micros
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import CommitMetadata, Table

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

StreamJob = Callable[[DataFrame], StreamingQuery]


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_path``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, CommitMetadata], None],
    checkpoint_path: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a batch marker that identifies the stream and batch ID.

    After a restart, Spark may retry the last batch. A handler whose write is not idempotent should check
    :func:`is_batch_committed` first, then write the marker as commit metadata together with its rows.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream runs in a cloned session with adaptive execution, and therefore skew handling, disabled.
        # A union takes its session from the left side, so this rebinds the batch to the caller's session.
        caller_session_df = (
            spark.createDataFrame([], batch_df.schema).limit(0).union(batch_df)
        )
        handler(caller_session_df, {f"last batch of {checkpoint_path}": batch_id})

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(on_batch),
        checkpoint_path,
        every,
    )


def is_batch_committed(table: Table, batch_marker: CommitMetadata) -> bool:
    """Return whether the batch identified by ``batch_marker`` is already committed to the table."""
    return all(table.note(key) == batch_id for key, batch_id in batch_marker.items())


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in this block, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def replay(
    df: DataFrame,
    arrival_time: Column,
    landing_path: str,
    job: StreamJob,
    num_chunks: int = 2,
) -> None:
    """Write ``df`` to ``landing_path`` in similar-sized chunks by ``arrival_time``, running ``job`` after each.

    The job stops between chunks, so every run after the first resumes from its checkpoint.
    """
    arrival_micros = zeroifnull(epoch_micros(arrival_time))
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        df.select(arrival_micros.alias("moment")).approxQuantile(
            "moment", probabilities, 0.01
        )
        if probabilities
        else []
    )
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        df.filter((arrival_micros > lower) & (arrival_micros <= upper)).write.mode(
            "append"
        ).parquet(landing_path)
        job(
            df.sparkSession.readStream.schema(df.schema).parquet(landing_path)
        ).awaitTermination()


def replay_bronze(
    spark: SparkSession, data_dir: str, landing_path: str, job: StreamJob
) -> None:
    """Replay the ``service_requests`` dataset by time of last agency action, falling back to creation time."""
    arrival_time = coalesce("resolution_action_updated_date", "created_date")
    replay(
        read_dataset(spark, data_dir, "service_requests"),
        arrival_time,
        landing_path,
        job,
    )


def replay_feed(
    spark: SparkSession, data_dir: str, landing_path: str, job: StreamJob
) -> None:
    """Replay the ``request_updates`` dataset in the order it was received."""
    replay(
        read_dataset(spark, data_dir, "request_updates"),
        col("received_at"),
        landing_path,
        job,
    )
