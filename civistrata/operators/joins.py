"""Join helpers that broadcast based on measured size and handle null join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from civistrata.session import checkpoint_to_shared_dir

BROADCAST_LIMIT_SETTING = "spark.civistrata.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
FIELD_OVERHEAD_BYTES = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Measure a checkpointed or stored DataFrame and hint a broadcast join if it is small, else a sort-merge join."""
    limit = get_broadcast_limit(df.sparkSession)
    row_bytes = octet_length(struct("*").cast("string")) + FIELD_OVERHEAD_BYTES * len(
        df.columns
    )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return broadcast(df) if (total_bytes or 0) <= limit else df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it is computed once, then apply :func:`with_join_hint`.

    The checkpoint also matters when ``df`` is too large to broadcast: adaptive execution splits a hot key on the other
    side only when both sides come directly from a shuffle, which is not the case after aggregating on the join key.
    """
    return with_join_hint(checkpoint_to_shared_dir(df))


def left_join_bypassing_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, with null-key rows bypassing the shuffle to avoid skewing one partition.

    ``left`` is read twice, so it should be checkpointed or stored.
    """
    joined = left.filter(col(key).isNotNull()).join(right, key, "left")
    return joined.unionByName(left.filter(col(key).isNull()), allowMissingColumns=True)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
