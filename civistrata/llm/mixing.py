"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight, with each capped at ``max_epochs`` times its size. Any excess is
redistributed by weight to the uncapped sources until no target exceeds its cap. Each document is then repeated once per
full epoch in its source's target, and the remainder is filled by sampling documents in seeded hash order.

Only sizes and hashes are shuffled. The final plan has one row per source, so applying it does not shuffle the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from civistrata.llm.columns import column
from civistrata.llm.text import words
from civistrata.operators.joins import broadcast_if_small, join_null_safe
from civistrata.operators.running import (
    with_row_index,
    build_ordered_groups,
    sum_before,
)
from civistrata.session import checkpoint_to_shared_dir, materialize_as_parquet
from civistrata.sources.datasets import read_dataset

Weights = Mapping[str | None, float] | Sequence[float]

CYCLING_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. A document gets ``epochs`` copies, plus one if its ``draw`` hash is at most ``last_draw``."""

    docs: DataFrame
    source: Column
    draw: Column
    sizes: DataFrame
    sources: DataFrame

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        return join_null_safe(df, self.sources, ["source"]).withColumn(
            "copies", col("epochs") + extra_copy
        )

    def allocation(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its sampled word and copy counts."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self.sizes).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with its columns unchanged, repeated once per planned copy."""
        row = struct(*map(column, self.docs.columns)).alias("row")
        df = self._with_copies(self.docs.select(row, self.source, self.draw))
        return (
            df.filter("copies > 0")
            .select("row", explode(sequence(lit(1), "copies")))
            .select("row.*")
        )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weight = lit([float(weight) for weight in weights])[
        (col("place") % len(weights)).cast("int")
    ]
    return (
        with_row_index(sources, [asc_nulls_last("source")], "place")
        .withColumn("weight", weight)
        .drop("place")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, computed from ``source_size`` and ``weight``. Each iteration collects one row."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap < weight * level
        [(capped_total, uncapped_weight)] = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).collect()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_total or 0)) / uncapped_weight) <= level
        ):
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's hash threshold, where the cumulative size is closest to its remaining target (``rest``)."""
    sizes_by_hash = sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    cumulative = (
        build_ordered_groups(sizes_by_hash, ["source"], ["draw"])
        .with_preceding(before=sum_before("size"))
        .rows
    )
    return (
        join_null_safe(cumulative, targets, ["source"])
        .filter("before + size / 2 < rest")
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights = CYCLING_WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    budget: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` words, defaulting to the total word count of ``docs``.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence cycled over the sources
    in code-point order, nulls last. Each source is within half a document of its target, and no document is sampled
    more than ``ceil(max_epochs)`` times. If the budget exceeds the combined caps, every weighted source gets its cap.

    A null source is treated like any other, and a null text has no words. A source with no words has target 0. The
    sampling hash depends only on the seed, id and text, so reruns are deterministic and rows with the same id and text
    are sampled as one document.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(*weight_values, max_epochs, budget or 0) < 0:
        raise ValueError(
            "a mix needs weights, and neither they, the epochs nor the budget may be negative"
        )
    source = column(source_col).cast("string").alias("source")
    sampling_hash = xxhash64(lit(seed), column(id_col), column(text_col)).alias("draw")
    size = F.size(words(column(text_col))).cast("long").alias("size")
    sizes = materialize_as_parquet(
        docs.select(column(id_col).alias("doc_id"), source, sampling_hash, size),
        "mix-sizes",
    )

    sources = checkpoint_to_shared_dir(
        _assign_source_weights(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
    )
    if budget is None:
        [(budget,)] = sources.agg(zeroifnull(F.sum("source_size"))).collect()
    targets = broadcast_if_small(
        water_fill(sources, budget, max_epochs)
        .withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn("rest", col("target") - col("epochs") * col("source_size"))
    )
    plan = targets.unionByName(
        _compute_sampling_thresholds(sizes, targets), allowMissingColumns=True
    ).groupBy("source")
    plan = plan.agg(
        *(
            F.max(name).alias(name)
            for name in ("source_size", "target", "epochs", "last_draw")
        )
    )
    return MixPlan(docs, source, sampling_hash, sizes, broadcast_if_small(plan))


def plan_document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document allocation for a corpus-sized mix with weights 1, 2, 3 and at most three epochs."""
    return plan_mix(read_dataset(spark, data_dir, "documents")).allocation()
