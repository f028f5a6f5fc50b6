"""Detect cliques of mutually similar near-duplicates without pairwise comparisons.

For any centroid set of ``r`` shingles, two documents missing ``m1`` and ``m2`` of them share at least ``r - m1 - m2``.
All documents close enough to the same centroid therefore form a clique. The centroid of a dense cell is chosen by
majority vote over a small sample of its members. A poor centroid yields a smaller clique and leaves more pairs to
compare, but never changes the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civistrata.llm.batches import map_batches, map_groups, split_batches, to_utf8_bytes
from civistrata.llm.shingles import SimilarityConfig
from civistrata.operators.ranking import top_per_group
from civistrata.session import checkpoint_to_shared_dir

CENTROID_SAMPLE_SIZE = 9


def _compute_centroid(
    similarity: SimilarityConfig, voters: list[dict]
) -> Iterator[tuple]:
    shingle_sets = [similarity.shingles(row["text"]) for row in voters]
    shingles, doc_counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    yield voters[0]["cell"], shingles[2 * doc_counts > len(voters)].tobytes()


def is_close(
    similarity: SimilarityConfig, shingles: np.ndarray, centre: np.ndarray
) -> bool:
    """Return whether a shingle set is close enough to the centroid to belong to its clique.

    This tests the worst case: a second set of the same size that is missing as many, but different, centroid shingles.
    The condition is linear in each set's own terms, so any two sets that satisfy it are similar to each other.
    """
    num_missing = len(centre) - len(
        np.intersect1d(shingles, centre, assume_unique=True)
    )
    return similarity.reached(
        len(centre) - 2 * num_missing, len(shingles), len(shingles)
    )


def _filter_near_centroid(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        centroids = (
            np.frombuffer(centroid.as_buffer(), np.uint64)
            for centroid in batch["centre"]
        )
        is_near_centroid = list(
            map(
                partial(is_close, similarity),
                map(similarity.shingles, to_utf8_bytes(batch["text"])),
                centroids,
            )
        )
        yield batch.select(["text_key", "copies", "cell"]).filter(
            pa.array(is_near_centroid)
        )


def find_cliques(members_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members close to their cell's centroid, with the cell id as ``clique``.

    ``members_df`` (text_key, copies, cell, text) must be checkpointed and assign each member to a single cell.
    """
    sample_df = top_per_group(members_df, ["cell"], ["text_key"], CENTROID_SAMPLE_SIZE)
    centroids_df = checkpoint_to_shared_dir(
        map_groups(
            sample_df,
            "cell",
            partial(_compute_centroid, similarity),
            "cell long, centre binary",
        )
    )
    schema_ddl = "text_key string, copies long, cell long"
    clique_members_df = map_batches(
        members_df.join(centroids_df, "cell"),
        partial(_filter_near_centroid, similarity),
        schema_ddl,
    )
    return checkpoint_to_shared_dir(
        clique_members_df.withColumnRenamed("cell", "clique")
    )
