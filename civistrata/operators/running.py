"""Running aggregates over ordered groups of any size.

A standard window sorts an entire group in one task, which fails when one lot, agency or request key accounts for a
large share of the table. Here, rows are range-partitioned by group and sort order into similarly sized *slices*. The
window runs within each slice, and groups that span slices carry over the partial aggregates from earlier ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from civistrata.session import checkpoint_to_shared_dir


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, with a function to combine two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def min_before(value: Column | str) -> RunningAggregate:
    """Define a running minimum of ``value`` over the group's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least)


def max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value`` over the group's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned by :func:`build_ordered_groups`, to which running aggregates can be added in chained calls."""

    sliced: DataFrame
    openers: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    def with_preceding(self, **columns: RunningAggregate) -> "OrderedGroups":
        """Add one running aggregate column per keyword argument. Later calls may reference these columns."""
        frame_bounds = (Window.unboundedPreceding, -1)
        slice_window = (
            Window.partitionBy("_group").orderBy("_slice").rowsBetween(*frame_bounds)
        )
        row_window = (
            Window.partitionBy(*self.keys, "_slice")
            .orderBy(*self.order)
            .rowsBetween(*frame_bounds)
        )
        df = self.sliced.withColumn("_group", struct(*self.keys))

        # Only the first group in a slice can have rows in an earlier slice, so both broadcasts hold at most two
        # rows per slice, regardless of data size.
        carryover = (
            df.join(broadcast(self.openers), "_group", "left_semi")
            .groupBy("_group", "_slice")
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in columns.items()
                )
            )
            .select(
                "_group",
                "_slice",
                struct(
                    *(
                        spec.aggregate(name).over(slice_window).alias(name)
                        for name, spec in columns.items()
                    )
                ).alias("_carried"),
            )
        )
        result = (
            df.join(broadcast(carryover), ["_group", "_slice"], "left")
            .withColumns(
                {
                    name: spec.aggregate(spec.value).over(row_window)
                    for name, spec in columns.items()
                }
            )
            .withColumns(
                {
                    name: spec.combine(col(name), col("_carried")[name])
                    for name, spec in columns.items()
                }
            )
        )
        return replace(self, sliced=result.drop("_group", "_carried"))

    @property
    def rows(self) -> DataFrame:
        """The input rows with the running aggregate columns added so far."""
        return self.sliced.drop("_slice", "_whole")


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slices: int | None = None,
) -> OrderedGroups:
    """Range-partition ``df`` for running aggregates grouped by ``keys``. With no keys, all rows form one group.

    ``order_by`` should be unique within a group, because tied rows stay in the same partition. ``slices`` sets the
    number of partitions; if omitted, adaptive execution chooses it.
    """
    partitioned = (
        df.repartitionByRange(slices, *keys, *order_by)
        if slices
        else df.repartitionByRange(*keys, *order_by)
    )
    partitioned = partitioned.withColumn("_slice", spark_partition_id())
    if not keys:
        partitioned = partitioned.withColumn("_whole", lit(True))
        keys = ["_whole"]
    # Range boundaries are sampled, so checkpoint to ensure that all readers and retries see the same slices.
    sliced = checkpoint_to_shared_dir(partitioned)
    first_groups = (
        sliced.groupBy("_slice")
        .agg(F.min(struct(*keys)).alias("_group"))
        .select("_group")
    )
    return OrderedGroups(sliced, first_groups, keys, order_by)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a zero-based row index ordered by ``order_by``, without moving all rows to one partition."""
    return (
        build_ordered_groups(df, [], order_by)
        .with_preceding(**{index_col: sum_before(lit(1))})
        .rows
    )
