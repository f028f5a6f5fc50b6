"""Connected components by iterative graph contraction.

Each iteration partitions the edges and finds the components within each partition. Every node is labelled with the
minimum-rank node across its local components, using a new random ranking per iteration. Edge endpoints are then
replaced by their labels, which shrinks the graph by a constant factor in expectation (randomised contraction:
Bögeholz, Brand and Todor, 2020). The number of iterations is logarithmic regardless of graph diameter, and the edges
of high-degree nodes are spread across partitions like any others.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from civistrata.session import checkpoint_to_shared_dir

EDGES_PER_TASK_SETTING = "spark.civistrata.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 250_000


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node index below ``num_nodes`` to the smallest index in its component. Runs within a single task."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _label_nodes(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Run one iteration, assigning each ``node`` a ``component`` label that is the id of a node connected to it."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        local_edges = pd.concat(frames)
        endpoints = np.concatenate([local_edges["a"], local_edges["b"]])
        ranks = np.concatenate([local_edges["a_rank"], local_edges["b_rank"]])
        # Index the nodes in rank order, so that the smallest index in a component is its minimum-rank node.
        rank_order = np.argsort(ranks)
        node_indices = np.empty(len(endpoints), dtype=np.int64)
        node_indices[rank_order], nodes = pd.factorize(endpoints[rank_order])
        root = find_local_components(len(nodes), *np.split(node_indices, 2))
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.repartitionByRange(num_tasks, "a", "b")
        .withColumns(
            {
                f"{endpoint}_rank": xxhash64(endpoint, lit(seed))
                for endpoint in ("a", "b")
            }
        )
        .mapInPandas(label_partition, f"node {node_type}, component {node_type}")
        .groupBy("node")
        .agg(min_by("component", xxhash64("component", lit(seed))).alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    relabelled = df.join(labels.toDF(column, "_label"), column, "left")
    return relabelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return checkpoint_to_shared_dir(canonical_edges.distinct())


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Add a ``component`` label to ``nodes``, shared by two rows if and only if their ``node_col`` ids are connected.

    ``edges`` must have two columns of string or integer node ids. The label is the id of some node in the component.
    """
    if edges_per_task is None:
        edges_per_task = int(
            nodes.sparkSession.conf.get(
                EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK)
            )
        )
    label_history = []
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    while num_tasks := math.ceil(edges.count() / edges_per_task):
        labels = checkpoint_to_shared_dir(
            _label_nodes(edges, num_tasks, seed=len(label_history))
        )
        label_history.append(labels)
        if num_tasks == 1:
            break
        edges = _deduplicate_edges(_relabel(_relabel(edges, "a", labels), "b", labels))

    labelled = nodes.withColumn("component", col(node_col))
    if not label_history:
        return labelled
    # Resolve labels backwards from the last (smallest) iteration, so that each label table is joined only once.
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = checkpoint_to_shared_dir(
            _relabel(previous_labels, "component", labels)
        )
    return _relabel(labelled, "component", labels)
