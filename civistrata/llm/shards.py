"""Corpus-wide statistics on hashed keys, computed by shuffling messages between document blocks and key shards.

Shuffling one row per n-gram would move many times the size of the corpus. Instead, each *block* of documents
pre-aggregates its keys and sends one row of packed arrays to each *shard*. Even a key that occurs in every document is
sent only once per block, and the shard count scales with the corpus so that each shard fits in memory.

A block that expects responses also emits a *manifest* (the ``roster`` column) with the data needed to interpret them.
The manifest has a unique negative shard id, passes through the shard stage unchanged, and is grouped with the responses
by block.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from civistrata.llm.batches import (
    map_batches,
    pack_arrays,
    find_run_offsets,
    split_batches,
)

TEXT_BYTES_PER_SHARD = 16 << 20
MIN_SHARDS = 256


def estimate_shard_count(df: DataFrame) -> int:
    """Estimate the shard count from the size of the ``text`` column, independently of the cluster size."""
    [(text_bytes,)] = df.agg(F.sum(zeroifnull(octet_length("text")) + 1)).collect()
    return max(MIN_SHARDS, math.ceil((text_bytes or 0) / TEXT_BYTES_PER_SHARD))


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Map each 64-bit key to a shard id using its upper 32 bits. Sorted keys produce sorted shard ids."""
    return ((keys >> 32) * np.uint64(shard_count)) >> 32


def build_message_schema(*fields: str) -> str:
    """Build the DDL schema for messages, with a binary column for each packed array in ``fields``."""
    return ", ".join(
        [
            "shard long, block long, roster binary",
            *(f"{name} binary" for name in fields),
        ]
    )


def build_shard_messages(
    block_id: int, shard_ids: np.ndarray, **fields: np.ndarray
) -> pa.RecordBatch:
    """Build one row per shard with its slice of every array in ``fields``. ``shard_ids`` must be sorted."""
    offsets = find_run_offsets(shard_ids)
    targets = shard_ids[offsets[:-1]].astype(np.int64)
    header = {
        "shard": targets,
        "block": np.full_like(targets, block_id),
        "roster": pa.nulls(len(targets), "binary"),
    }
    return pa.record_batch(
        header | {name: pack_arrays(values, offsets) for name, values in fields.items()}
    )


def build_block_manifest(
    block_id: int, batch: pa.RecordBatch, **fields: bytes | int
) -> pa.RecordBatch:
    """Build a block's manifest message, with ``batch`` serialised as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    record = {
        "shard": -1 - block_id,
        "block": block_id,
        "roster": sink.getvalue().to_pybytes(),
    } | fields
    return pa.RecordBatch.from_pylist([record])


def map_blocks(
    df: DataFrame,
    map_fn: Callable[[int, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Split ``df`` into numbered blocks and apply ``map_fn`` to each. ``df`` must have a ``text`` column.

    Sorting within partitions ensures that a retried task produces the same blocks regardless of input order. Otherwise,
    shards that read the lost attempt's output would be inconsistent with those that read the retry's.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            split_batches(batches, "text"), TaskContext.get().partitionId() << 32
        ):
            yield from map_fn(block_id, batch)

    return map_batches(
        df.sortWithinPartitions(xxhash64(*df.columns)), map_partition, schema
    )


def reduce_by_shard(
    messages: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group ``messages`` by shard and apply ``reduce_fn`` to each group.

    Shards are large and equally sized, so they are assigned to tasks round-robin. Hash partitioning would give some
    task three times the average load.
    """
    num_tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = messages.withColumn(
        "task", pmod("shard", lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "task")
    return df.groupBy("task", "shard").applyInArrow(
        lambda group: reduce_fn(group.drop_columns("task")), schema
    )


def reduce_by_block(
    responses: DataFrame,
    reduce_fn: Callable[[pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to each block's manifest rows and its messages, sorted by shard with the manifest first."""

    def reduce_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        return reduce_fn(
            pa.ipc.open_stream(group["roster"][0].as_buffer()).read_next_batch(), group
        )

    return responses.groupBy("block").applyInArrow(reduce_block, schema)
