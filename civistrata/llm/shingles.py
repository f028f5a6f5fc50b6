"""Shingle sets and candidate buckets (*cells*) for near-duplicate detection. Similar documents always share a cell.

With all shingles ordered globally, rarest first, two sets with a Jaccard similarity of at least ``t`` share a shingle
within the first ``n - ceil(t * n) + 1`` of each (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). Each shingle
maps to a cell, so a document is assigned only to the cells of its prefix. Shingles unique to one document are skipped,
and common passages sort last. A cell is identified by one representative document containing the shingle, so the
hundreds of shingles shared by a cluster of near-duplicates map to only a few cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from civistrata.llm import shards
from civistrata.llm.batches import (
    lengths_to_offsets,
    pack_arrays,
    find_run_offsets,
    unpack_arrays,
    to_utf8_bytes,
)
from civistrata.llm.text import mix64, hash_windows, hash_words

# Shingles sort by a 64-bit rank: the frequency class in the high bits and the cell id in the low bits.
# The lowest bits of a cell id hold a document's slot (its index within the block).
CELL_BITS = 58
SLOT_BITS = 16
MESSAGE_SCHEMA = shards.build_message_schema("keys", "slots", "counts")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``groups`` is the number of hash buckets in a count vector; it affects performance only, never the result.
    """

    width: int = 5
    percent: int = 75
    groups: int = 128

    def __post_init__(self) -> None:
        if self.width < 1 or self.groups < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs a positive width and groups, and a percent from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in ``text``.

        A text with fewer than ``width`` words has one shingle, or none if it has no words.
        """
        word_hashes = hash_words(text)
        shingle_hashes = np.sort(
            hash_windows(word_hashes, min(self.width, max(len(word_hashes), 1)))
        )
        return shingle_hashes[find_run_offsets(shingle_hashes)[:-1]]

    def count_vector(self, shingles: np.ndarray) -> np.ndarray:
        """Count the shingles in each hash bucket."""
        return np.bincount(
            (shingles % self.groups).astype(np.int64), minlength=self.groups
        ).astype(np.int32)

    def reached(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Check whether sets with these sizes and overlap meet the Jaccard threshold, using integer arithmetic."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length: the most unshared shingles a set can have and still match another, plus one."""
        return size * (100 - self.percent) // 100 + 1


def _emit_shingle_counts(
    similarity: SimilarityConfig, shard_count: int, block: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit each shingle's document count and first document slot in this block, followed by the block's manifest.

    Only the shard id and 32 bits of each shingle hash are sent. Colliding shingles share a rank, which is harmless.
    """
    shingle_sets = [similarity.shingles(text) for text in to_utf8_bytes(docs["text"])]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    slots = np.repeat(np.arange(len(shingle_sets), dtype=np.uint16), sizes)
    keys = (shards.assign_shards(hashes, shard_count) << 32) | hashes.astype(np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, slots = keys[order], slots[order]
    run_offsets = find_run_offsets(keys)
    run_starts = run_offsets[:-1]
    yield shards.build_shard_messages(
        block,
        keys[run_starts] >> 32,
        keys=keys[run_starts].astype(np.uint32),
        slots=slots[run_starts],
        counts=np.diff(run_offsets).astype(np.uint32),
    )
    doc_metadata = {
        "doc_id": docs["doc_id"],
        "n_shingles": sizes,
        "text_key": docs["text_key"],
        "set_key": [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        "count_vector": [
            similarity.count_vector(shingles).tobytes() for shingles in shingle_sets
        ],
    }
    yield shards.build_block_manifest(
        block,
        pa.record_batch(doc_metadata),
        keys=b"",
        slots=np.delete(slots, run_starts).tobytes(),
        counts=b"",
    )


def _rank_shared_shingles(received: pa.Table) -> pa.Table:
    """Return, for each block, the ranks of its shingles that occur in more than one document."""
    if received["shard"][0].as_py() < 0:
        return received
    keys, offsets = unpack_arrays(received["keys"], np.uint32)
    slots = unpack_arrays(received["slots"], np.uint16)[0]
    counts = unpack_arrays(received["counts"], np.uint32)[0]
    block_hashes = mix64(received["block"].to_numpy().astype(np.uint64)) >> (
        64 - CELL_BITS + SLOT_BITS
    )
    doc_keys = np.repeat(block_hashes << SLOT_BITS, np.diff(offsets)) | slots

    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    frequency_class = np.log2(
        np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
    ).astype(np.uint64)
    cells = np.minimum.reduceat(doc_keys[order], run_offsets[:-1])
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.repeat(
        (frequency_class << CELL_BITS) | cells, np.diff(run_offsets)
    )

    is_shared = (ranks >> CELL_BITS) > 0
    offsets = lengths_to_offsets(is_shared)[offsets]
    payload = [
        pack_arrays(values[is_shared], offsets) for values in (ranks, slots, counts)
    ]
    header = received.select(["shard", "block", "roster"]).columns
    return pa.table([*header, *payload], received.column_names).filter(
        np.diff(offsets) > 0
    )


def _choose_cells(
    similarity: SimilarityConfig, docs: pa.RecordBatch, received: pa.Table
) -> pa.Table:
    """Assign each document to the cells of its rarest shingles."""
    ranks = unpack_arrays(received["keys"], np.uint64)[0]
    counts = unpack_arrays(received["counts"], np.uint32)[0]
    # The manifest comes first and holds the slots of all but the first document containing each shingle.
    slots = unpack_arrays(received["slots"], np.uint16)[0]
    ranks = np.concatenate([np.repeat(ranks, counts - 1), ranks])[
        np.argsort(slots, kind="stable")
    ]
    n_shared = np.bincount(slots, minlength=docs.num_rows)
    sizes = docs["n_shingles"].to_numpy()
    offsets = lengths_to_offsets(n_shared)
    shared_prefix_lengths = similarity.prefix_length(sizes) - (sizes - n_shared)
    is_candidate = (shared_prefix_lengths > 0) & (sizes > 0)

    cells = [None] * docs.num_rows
    for slot in np.flatnonzero(is_candidate):
        prefix_ranks = np.sort(ranks[offsets[slot] : offsets[slot + 1]])[
            : shared_prefix_lengths[slot]
        ]
        cells[slot] = np.unique(prefix_ranks % (1 << CELL_BITS)).astype(np.int64)
    metadata = {
        name: pc.if_else(is_candidate, docs[name], None)
        for name in ("text_key", "set_key", "count_vector")
    }
    cell_ids = pa.array(cells, pa.list_(pa.int64()))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "n_shared": n_shared,
            **metadata,
            "cells": cell_ids,
        }
    )


def profile_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute ``n_shingles`` and the candidate ``cells`` for each row of ``docs`` (doc_id, text_key, text).

    ``n_shared`` is an upper bound on the number of shingles that also occur in other documents. ``set_key`` is a hash
    of the shingle set. It is null, as are ``text_key``, ``count_vector`` and ``cells``, for documents that share too
    few shingles to be similar to any other.
    """
    messages = shards.map_blocks(
        docs,
        partial(_emit_shingle_counts, similarity, shards.estimate_shard_count(docs)),
        MESSAGE_SCHEMA,
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return shards.reduce_by_block(
        shards.reduce_by_shard(messages, _rank_shared_shingles, MESSAGE_SCHEMA),
        partial(_choose_cells, similarity),
        f"doc_id {id_type}, n_shingles long, n_shared long, "
        "text_key string, set_key binary, count_vector binary, cells array<long>",
    )
