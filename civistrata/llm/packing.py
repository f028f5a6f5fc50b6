"""Best-fit-decreasing packing of pieces into training sequences, in bulk-synchronous rounds.

Each round range-sorts the unassigned pieces and the gaps (remaining capacity) of open sequences by descending size.
Treating gaps as opening brackets and pieces as closing brackets, bracket matching finds each piece's best fit: the
smallest gap that fits it and is not taken by a longer piece. A row's nesting depth is derived from its rank, so rank
resolves contention for a gap and each depth is processed independently. Gap sizes are then updated for the next round.

A gap that fits several copies of the longest unassigned piece opens one bracket per copy, which keeps the number of
rounds roughly logarithmic in the capacity, regardless of the piece count. New sequences are opened only when a lower
bound shows that they are required.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    first,
    floor,
    from_json,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from civistrata.llm.batches import lengths_to_offsets
from civistrata.llm.columns import column, get_non_conflicting_columns
from civistrata.llm.tokens import Vocabulary, tokenize_into_pieces, load_word_vocabulary
from civistrata.session import checkpoint_to_shared_dir, materialize_as_parquet
from civistrata.sources.datasets import read_dataset

SEQUENCE_LENGTH = 2048
# New sequences are opened one size class at a time. Pieces are classed by how many fit in a sequence, up to this
# limit; for shorter pieces, each class extends down to half the longest length.
EXACT_CLASSES = 4
# monotonically_increasing_id() stores the row number in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33


@dataclass(frozen=True)
class _Census:
    """Size histograms of unassigned pieces and open gaps, plus the row count of each range partition."""

    pieces: np.ndarray
    gaps: np.ndarray
    rows_per_range: np.ndarray

    @classmethod
    def of(cls, ranked_df: DataFrame, capacity: int) -> "_Census":
        """Collect the counts. The input is sorted, so this collects at most one row per partition and two per size."""
        counts_df = ranked_df.groupBy(
            shiftright("row", ROW_BITS), "size", col("waiting").cast("int")
        ).count()
        partition_ids, sizes, is_waiting, row_counts = (
            np.array(counts_df.collect(), np.int64).reshape(-1, 4).T
        )
        counts_by_size = np.zeros((2, capacity + 1), np.int64)
        np.add.at(counts_by_size, (is_waiting, sizes), row_counts)
        return cls(
            counts_by_size[1],
            counts_by_size[0],
            np.bincount(partition_ids, row_counts).astype(np.int64),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The distinct lengths of the unassigned pieces, in ascending order."""
        return np.flatnonzero(self.pieces)

    def sequences_needed(self) -> int:
        """Return a lower bound on new sequences for the longest unassigned size class, by count and by total size."""
        sizes = np.arange(len(self.gaps))
        max_length = self.lengths[-1]
        capacity = sizes[-1]
        pieces_per_sequence = sizes[-1] // max_length
        class_cutoff = (
            capacity // (pieces_per_sequence + 1)
            if pieces_per_sequence <= EXACT_CLASSES
            else max_length // 2
        )
        min_length = self.lengths[self.lengths > class_cutoff][0]

        def compute_lower_bound(
            demand: np.ndarray, supply: np.ndarray, min_size: int
        ) -> int:
            deficit = np.cumsum(
                (self.pieces * demand - self.gaps * supply)[min_size:][::-1]
            ).max()
            return math.ceil(deficit / supply[capacity])

        count_bounds = (
            compute_lower_bound(np.ones_like(sizes), sizes // length, length)
            for length in (max_length, min_length)
        )
        return max(0, compute_lower_bound(sizes, sizes, min_length), *count_bounds)


def _look_up_by_index(values: np.ndarray, index: Column) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "array<long>")[index.cast("int")]


def _sort_gaps_and_pieces(state_df: DataFrame) -> DataFrame:
    """Range-sort by descending size, with gaps before pieces on ties. Including the key spreads out skewed sizes."""
    sort_cols = [desc("size"), "waiting", "key"]
    sorted_df = state_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint_to_shared_dir(
        sorted_df.withColumn("row", monotonically_increasing_id())
    )


def _build_brackets(ranked_df: DataFrame, stats: _Census, new_keys: range) -> DataFrame:
    """Return one row per piece and one per slot in a gap, each with its nesting ``depth``."""
    capacity = len(stats.gaps) - 1
    min_length = int(stats.lengths[0])
    max_length = int(stats.lengths[-1])
    sizes = np.arange(capacity, -1, -1)
    # Run lengths of rows with the same size and type, in sort order, and the depth change per row in each run.
    run_lengths = np.column_stack([stats.gaps[sizes], stats.pieces[sizes]]).ravel()
    depth_deltas = np.column_stack(
        [np.maximum(sizes // max_length, 1), np.full_like(sizes, -1)]
    ).ravel()
    num_new_slots = len(new_keys) * (capacity // max_length)
    depth_at_rank_zero = (
        num_new_slots
        + lengths_to_offsets(run_lengths * depth_deltas)[:-1]
        - lengths_to_offsets(run_lengths)[:-1] * depth_deltas
    )

    run_index = 2 * (capacity - col("size")) + col("waiting").cast("int")
    rank = _look_up_by_index(
        lengths_to_offsets(stats.rows_per_range), shiftright("row", ROW_BITS)
    ) + col("row") % (1 << ROW_BITS)
    depth_before = (
        _look_up_by_index(depth_at_rank_zero, run_index)
        + _look_up_by_index(depth_deltas, run_index) * rank
    )
    existing_df = ranked_df.filter(col("size") >= min_length).select(
        "waiting", "key", "size", depth_before.alias("before")
    )
    new_gaps_df = ranked_df.sparkSession.range(len(new_keys)).select(
        lit(False),
        -1 - new_keys.start - col("id"),
        lit(capacity),
        col("id") * (capacity // max_length),
    )
    # Prune slots at depths that all unassigned pieces combined cannot reach, keeping at least one slot per gap.
    unreachable_depth = int(
        num_new_slots
        + (stats.gaps[sizes] * (sizes // max_length)).sum()
        - stats.pieces.sum()
    )
    num_slots = when(col("waiting"), 0).otherwise(
        greatest(floor(col("size") / max_length), lit(1))
    )
    min_depth = least("top", greatest("before", lit(unreachable_depth)) + 1)
    return (
        existing_df.union(new_gaps_df)
        .withColumn("top", col("before") + num_slots)
        .select(
            "waiting",
            "key",
            "size",
            "top",
            explode(sequence(min_depth, "top")).alias("depth"),
        )
    )


def _match_pieces_to_gaps(brackets_df: DataFrame) -> DataFrame:
    """Return the next state: unassigned pieces, and each gap's updated size with its new pieces in ``taken``.

    Within a depth, gaps and pieces alternate, with at most one of each per size, so window partitions stay bounded.
    """
    depth_window = Window.partitionBy("depth").orderBy(desc("size"), "waiting")
    matched_gap_key = when(
        col("waiting"), lag(when(~col("waiting"), col("key"))).over(depth_window)
    )
    is_assigned = col("successor").isNotNull()
    return (
        brackets_df.withColumn("successor", matched_gap_key)
        .select(
            (col("waiting") & ~is_assigned).alias("waiting"),
            coalesce("successor", "key").alias("key"),
            when(is_assigned, -col("size"))
            .when(col("depth") == col("top"), col("size"))
            .alias("size"),
            when(is_assigned, struct("key", "size")).alias("taken"),
        )
        .groupBy("waiting", "key")
        .agg(F.sum("size").alias("size"), collect_list("taken").alias("taken"))
    )


def _assign_sequences(sizes_df: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (key, size) row. A sequence's ID is its smallest piece key."""
    # Two pieces longer than half the capacity cannot share a sequence, so each opens its own up front.
    opens_sequence = 2 * col("size") > capacity
    state_df = sizes_df.select(
        (~opens_sequence).alias("waiting"),
        "key",
        when(opens_sequence, capacity - col("size"))
        .otherwise(col("size"))
        .alias("size"),
        when(opens_sequence, array(struct("key", "size"))).alias("taken"),
    )
    assignment_dfs = []
    new_keys = range(0)
    num_partitions = 1
    while True:
        ranked_df = _sort_gaps_and_pieces(state_df)
        assignment_dfs.append(
            ranked_df.select(col("key").alias("sequence"), inline("taken"))
        )
        stats = _Census.of(ranked_df, capacity)
        num_partitions = max(num_partitions, len(stats.rows_per_range))
        if not stats.pieces.any():
            break
        new_keys = range(new_keys.stop, new_keys.stop + stats.sequences_needed())
        state_df = _match_pieces_to_gaps(_build_brackets(ranked_df, stats, new_keys))

    sequence_window = Window.partitionBy("sequence").orderBy("key")
    offset = F.sum("size").over(sequence_window) - col("size")
    assignments_df = reduce(DataFrame.union, assignment_dfs).coalesce(
        2 * num_partitions
    )
    return assignments_df.select(
        "key",
        first("key").over(sequence_window).alias("sequence_id"),
        offset.alias("offset"),
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH, length_col: str = "length"
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    Pieces of equal length, including duplicate rows, are processed in input order. A piece whose length is null,
    below 1 or above ``capacity`` cannot be packed and gets null in both columns.
    """
    passthrough_cols = get_non_conflicting_columns(pieces_df, ["sequence_id", "offset"])
    keyed_df = pieces_df.select(
        monotonically_increasing_id().alias("key"),
        column(length_col).cast("long").alias("size"),
        struct(*map(column, passthrough_cols)).alias("piece"),
    )
    keyed_df = materialize_as_parquet(keyed_df, "pieces")
    assignments_df = _assign_sequences(
        keyed_df.filter(col("size").between(1, capacity)).select("key", "size"),
        capacity,
    )
    return keyed_df.join(assignments_df, "key", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of the packed pieces in each sequence, and list their start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def build_packing_plan(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and assign each piece to a sequence, replacing its token IDs with their CRC-32 checksum."""
    pieces_df = tokenize_into_pieces(docs, vocabulary, capacity)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def plan_document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan for packing all documents into sequences of 2,048 tokens."""
    return build_packing_plan(
        read_dataset(spark, data_dir, "documents"), load_word_vocabulary()
    )
