"""Bloom filter pre-filtering to avoid shuffling wide rows when only a few of them need it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from civistrata.operators.joins import get_broadcast_limit
from civistrata.session import checkpoint_to_shared_dir

SHUFFLE_LIMIT_SETTING = "spark.civistrata.shuffleLimitRows"
# Roughly 80 MB of shuffle data for typical requests.
DEFAULT_SHUFFLE_LIMIT = 250_000
BROADCAST_BYTES_PER_WORD = 64
MIN_WORDS = 1024


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for ``keys_df``, without shuffling ``df``.

    Null keys match each other. The possible matches still need an exact join or aggregation: the keys are broadcast as
    a size-bounded Bloom filter, whose false positive rate rises as it fills. If ``df`` is within the shuffle limit, the
    filter is not worth building and all rows are returned as possible matches.

    ``df`` is scanned several times, so it should be checkpointed or read from storage.
    """
    spark = df.sparkSession
    if df.count() <= int(
        spark.conf.get(SHUFFLE_LIMIT_SETTING, str(DEFAULT_SHUFFLE_LIMIT))
    ):
        return df, df.limit(0)
    # Align the key types, since equal values only produce the same hash if they have the same type.
    keys_df = keys_df.select(
        *(
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys_df.columns
        )
    )
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)})"
    num_words = max(MIN_WORDS, get_broadcast_limit(spark) // BROADCAST_BYTES_PER_WORD)
    # Each key sets three bits in one 64-bit word, so a membership test takes a single lookup.
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {num_words})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom_df = broadcast(
        checkpoint_to_shared_dir(
            keys_df.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits")
            )
        )
    )
    might_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance partitions by ``columns``, if any are given; adaptive query execution splits skewed partitions."""
    return df.hint("rebalance", *columns) if columns else df
