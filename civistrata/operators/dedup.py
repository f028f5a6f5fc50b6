"""Deterministic deduplication that keeps one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from civistrata.operators.sieve import rebalance_by, split_by_bloom_filter


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the greatest row per key by ``order_by``, breaking ties on the remaining columns. Nulls sort lowest.

    Null keys are grouped like any other value. ``count_as`` names an optional column for each key's input row count.

    Rows are packed into a struct and aggregated with ``max``. Each input partition therefore shuffles at most one row
    per key, regardless of the number of duplicates, and values from different rows are never mixed.
    """
    remaining_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    struct_fields = ", ".join(f"`{name}`" for name in (*order_by, *remaining_cols))
    count_exprs = [count("*").alias(count_as)] if count_as else []
    select_exprs = [
        f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns
    ]
    return (
        df.select(*keys, expr(f"struct({struct_fields}) AS _row"))
        .groupBy(*keys)
        .agg(F.max("_row").alias("_row"), *count_exprs)
        .selectExpr(*select_exprs, *([count_as] if count_as else []))
    )


def deduplicate_wide_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
    gather_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_key`, optimised for wide rows that are checkpointed or stored.

    Keys are counted first so that rows with a unique key can skip the shuffle and sort. Rows that are shuffled are
    then rebalanced by the ``gather_by`` columns.
    """
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*keys)
    )
    candidate_rows, unique_rows = split_by_bloom_filter(df, duplicate_keys)
    if count_as:
        unique_rows = unique_rows.withColumn(count_as, lit(1).cast("long"))
    return unique_rows.unionByName(
        rebalance_by(
            deduplicate_by_key(candidate_rows, keys, order_by, count_as), gather_by
        )
    )
