"""Time travel, snapshots and diffs over retained versions of silver."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, xxhash64

from civistrata.functions.times import timestamp_ntz_literal
from civistrata.operators.sieve import split_by_bloom_filter
from civistrata.plans.layers.gold import monthly_counts
from civistrata.plans.layers.lake import Lake
from civistrata.plans.layers.silver import SILVER_SQL, create_lake_with_silver
from civistrata.plans.maintenance.upsert import (
    UPDATED_SILVER_FROM_SQL,
    UPDATED_SILVER_SQL,
    apply_updates,
)
from civistrata.schema import KEY_COLUMN, REQUEST_COLUMNS
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import Table

# Commit metadata key for the mapping from snapshot date to version number.
SNAPSHOTS_METADATA_KEY = "closings"
SNAPSHOT_DATES = (
    date(2025, 1, 1),
    date(2025, 2, 1),
    date(2025, 3, 1),
    date(2025, 4, 1),
)
DIFF_SIDES = ("before", "after")


def _row_hashes() -> list[Column]:
    """Return two 64-bit row hashes. Spark's hash functions skip nulls, so each column's null flag is hashed too."""
    hash_inputs = [
        expr for name in REQUEST_COLUMNS for expr in (isnull(name), col(name))
    ]
    return [
        xxhash64(*hash_inputs).alias("forward"),
        xxhash64(*reversed(hash_inputs)).alias("backward"),
    ]


def _find_changed_keys(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Return the keys whose ``columns`` differ between the two sides, with each side's values as a struct.

    ``columns`` must include the key column.
    """
    before, after = (
        df.filter(col("side") == side).select(struct(*columns).alias(side))
        for side in DIFF_SIDES
    )
    return (
        before.join(
            after,
            col("before")[KEY_COLUMN].eqNullSafe(col("after")[KEY_COLUMN]),
            "full",
        )
        .filter("NOT before <=> after")
        .select(
            coalesce(col("before")[KEY_COLUMN], col("after")[KEY_COLUMN]).alias(
                KEY_COLUMN
            ),
            *DIFF_SIDES,
        )
    )


def diff_versions(silver: Table, old_version: int, new_version: int) -> DataFrame:
    """Return the requests ``added``, ``removed`` or ``changed`` between two versions, with the changed columns.

    Partitions with the same files in both versions are skipped. Large versions are first compared by a 128-bit row
    hash, so only the rows that may differ are shuffled in full and compared column by column.
    """
    partitions = silver.changed_partitions(old_version, new_version)
    before, after = (
        silver.read(version, partitions).select(
            *REQUEST_COLUMNS, lit(side).alias("side")
        )
        for version, side in zip((old_version, new_version), DIFF_SIDES)
    )
    rows = before.union(after)
    candidates, _ = split_by_bloom_filter(
        rows, _find_changed_keys(rows, [KEY_COLUMN, *_row_hashes()]).select(KEY_COLUMN)
    )
    column_diff_sql = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in REQUEST_COLUMNS
    )
    change = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .otherwise("changed")
    )
    return _find_changed_keys(candidates, REQUEST_COLUMNS).select(
        KEY_COLUMN,
        change.alias("change"),
        when(change == "changed", F.expr(f"concat_ws(',', {column_diff_sql})")).alias(
            "changed_columns"
        ),
    )


def create_snapshot(
    spark: SparkSession, lake: Lake, updates: DataFrame, as_of: date
) -> None:
    """Merge updates received since the last snapshot and before ``as_of``, and tag the new version with that date."""
    silver = Table(spark, lake.silver)
    snapshots = silver.note(SNAPSHOTS_METADATA_KEY, {})
    batch = updates.filter(col("received_at") < timestamp_ntz_literal(as_of))
    if snapshots:
        last_snapshot_date = date.fromisoformat(max(snapshots))
        if as_of < last_snapshot_date:
            raise ValueError(
                f"silver is already closed as of {last_snapshot_date}, which is after {as_of}"
            )
        if as_of == last_snapshot_date:
            return
        batch = batch.filter(
            col("received_at") >= timestamp_ntz_literal(last_snapshot_date)
        )
    snapshots[as_of.isoformat()] = silver.version().number + 1
    apply_updates(spark, lake, batch, {SNAPSHOTS_METADATA_KEY: snapshots})


def read_as_of(silver: Table, as_of: date) -> DataFrame:
    """Read the latest silver snapshot dated on or before ``as_of``."""
    versions = [
        version
        for day, version in silver.note(SNAPSHOTS_METADATA_KEY, {}).items()
        if day <= as_of.isoformat()
    ]
    if not versions:
        raise LookupError(f"{silver.path} has no version as of {as_of}")
    return silver.read(max(versions))


def borough_counts_as_of(silver: Table, dates: Iterable[date]) -> DataFrame:
    """Return the monthly borough counts as of each of the given dates."""
    counts = (
        monthly_counts(read_as_of(silver, day), "borough").select(
            lit(day).alias("as_of"), "*"
        )
        for day in dates
    )
    return reduce(DataFrame.union, counts)


def silver_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff between the silver versions before and after applying the change feed."""
    lake = create_lake_with_silver(spark, data_dir)
    silver = Table(spark, lake.silver)
    old_version = silver.version().number
    apply_updates(spark, lake, read_dataset(spark, data_dir, "request_updates"))
    return diff_versions(silver, old_version, silver.version().number)


def gold_as_of_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough counts from four silver snapshots, at the start of each month from January to April 2025."""
    lake = create_lake_with_silver(spark, data_dir)
    updates = read_dataset(spark, data_dir, "request_updates")
    for as_of in SNAPSHOT_DATES:
        create_snapshot(spark, lake, updates, as_of)
    return borough_counts_as_of(Table(spark, lake.silver), SNAPSHOT_DATES)


_CHANGED_SQL = ", ".join(
    f"if(earlier.{name} IS DISTINCT FROM later.{name}, '{name}', NULL)"
    for name in REQUEST_COLUMNS
)

VERSION_DIFF_SQL = f"""
SELECT coalesce(earlier.unique_key, later.unique_key) AS unique_key,
       CASE WHEN earlier.complaint_type IS NULL THEN 'added'
            WHEN later.complaint_type IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(change = 'changed', concat_ws(',', {_CHANGED_SQL}), NULL) AS changed_columns
FROM ({SILVER_SQL}) AS earlier
FULL JOIN ({UPDATED_SILVER_SQL}) AS later ON earlier.unique_key IS NOT DISTINCT FROM later.unique_key
WHERE changed_columns IS DISTINCT FROM ''
"""


def _counts_as_of_sql(as_of: date) -> str:
    silver_sql = UPDATED_SILVER_FROM_SQL.format(
        updates=f"(FROM request_updates WHERE received_at < '{as_of}')"
    )
    return f"SELECT DATE '{as_of}' AS as_of, borough, year, month, count(*) AS count FROM ({silver_sql}) GROUP BY ALL"


BOROUGH_COUNTS_AS_OF_SQL = " UNION ALL ".join(map(_counts_as_of_sql, SNAPSHOT_DATES))
