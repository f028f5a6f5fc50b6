"""Per-group and global top-N queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    row_number,
    spark_partition_id,
    struct,
)

# Maximum number of partitions whose top rows are merged in one step; above this, a two-stage merge is used.
MERGE_WIDTH = 256


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, with a one-based ``rank`` column.

    Spark applies the limit both before and after the shuffle, so a large group is never sent to one task in full.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= limit)


def _smallest_rows(
    df: DataFrame, sort_cols: Sequence[str], limit: int, merge_width: int | None
) -> DataFrame:
    order_by = [asc_nulls_last(name) for name in sort_cols]
    if merge_width:
        bucketed = df.withColumn("_lane", spark_partition_id() % merge_width)
        df = top_per_group(bucketed, ["_lane"], order_by, limit).select(*df.columns)
    return df.orderBy(*order_by).limit(limit)


def first_rows(
    df: DataFrame, sort_cols: Sequence[str], limit: int, merge_width: int = MERGE_WIDTH
) -> DataFrame:
    """Return the first ``limit`` rows of a stored table, sorted ascending by ``sort_cols`` with nulls last.

    The leading sort column is scanned first to find an upper bound. That predicate is pushed down to the full-row scan,
    which can then skip most files. No bound is applied if the result includes nulls in the leading column.
    """
    leading_df = df.select(sort_cols[0])
    width = merge_width if leading_df.rdd.getNumPartitions() > merge_width else None
    values = [
        value
        for (value,) in _smallest_rows(
            leading_df, sort_cols[:1], limit, width
        ).collect()
    ]
    if values and values[-1] is not None:
        df = df.filter(col(sort_cols[0]) <= values[-1])
    return _smallest_rows(df, sort_cols, limit, width)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the ``value_col`` value with the highest ``count_col``, breaking ties by the smallest value."""
    return F.min(struct(-col(count_col), value_col))[value_col]


def majority_vote(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the mode of ``value_col`` per ``key`` as ``winner``, with its count (``votes``) and ``share`` of rows."""
    return (
        df.groupBy(key, value_col)
        .count()
        .groupBy(key)
        .agg(
            most_frequent(value_col, "count").alias("winner"),
            F.max("count").alias("votes"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
    )
