"""Upserts into the silver table from the source's change feed (CDC) and from new bronze rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from civistrata.functions.times import timestamp_ntz_literal, with_period
from civistrata.operators.dedup import deduplicate_by_key
from civistrata.operators.joins import with_join_hint
from civistrata.operators.merge import KeyedLog, merge_greater, merge_rows
from civistrata.plans.layers.lake import Lake
from civistrata.plans.layers.silver import (
    SILVER_SQL,
    create_lake_with_silver,
    stored_to_silver,
)
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS, VERSION_ORDER
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import CommitMetadata, Table

SECOND_BATCH_START_DATE = date(2025, 2, 15)


def is_delete() -> Column:
    """Return a predicate that matches deletes in the change feed."""
    return col("change_type") == "delete"


def latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest update per key by ``update_id``, ignoring null keys and non-deletes with no complaint type."""
    valid_updates = updates.filter(
        col(KEY_COLUMN).isNotNull() & (is_delete() | col("complaint_type").isNotNull())
    )
    return deduplicate_by_key(valid_updates, [KEY_COLUMN], ["update_id"])


def _applied_updates_log(silver: Table) -> KeyedLog:
    """Return the log of each key's highest applied ``update_id`` and the silver ``build`` it was applied to."""
    return KeyedLog(
        Table(silver.spark, f"{silver.path}/_merged_updates"),
        [KEY_COLUMN],
        ["build", "update_id"],
    )


def keys_changed_by_feed(silver: Table) -> DataFrame | None:
    """Return the keys upserted or deleted by the feed since silver's last build, or None if no update log exists."""
    log_table = _applied_updates_log(silver).table
    if not log_table.exists():
        return None
    return with_join_hint(
        log_table.read()
        .filter(col("build") == silver.version().base)
        .select(KEY_COLUMN)
    )


def apply_updates(
    spark: SparkSession,
    lake: Lake,
    updates: DataFrame,
    metadata: CommitMetadata | None = None,
    replay: bool = False,
) -> None:
    """Apply upserts and deletes to silver, rewriting only the partitions in which a row is replaced or deleted.

    A log tracks each key's latest applied update, including deletes, so duplicate and stale updates are ignored.
    The log persists across rebuilds, whose exports are assumed to be newer than previously applied updates. If they
    are not, reapply the updates with ``replay``. The log is written last, so retrying a batch completes an
    interrupted run.
    """
    silver = Table(spark, lake.silver)
    version = silver.version()
    update_log = _applied_updates_log(silver)
    if version is None:
        raise FileNotFoundError(
            f"there is no silver table at {silver.path} to merge into"
        )
    columns = {
        name: data_type
        for name, data_type in version.columns.items()
        if name not in PERIOD_COLUMNS
    }
    missing_columns = {
        name: lit(None).cast(columns[name])
        for name in columns.keys() - set(updates.columns)
    }

    changes = latest_changes(
        updates.withColumns(missing_columns).selectExpr(
            "update_id", "change_type", *columns
        )
    )
    if update_log.table.exists():
        applied = update_log.current(among=updates).filter(
            col("build") >= (version.base if replay else 0)
        )
        applied = applied.select(KEY_COLUMN, col("update_id").alias("merged_id"))
        changes = changes.join(applied, KEY_COLUMN, "left").filter(
            "merged_id IS NULL OR update_id > merged_id"
        )
    changes = checkpoint_to_shared_dir(changes)
    upserts = with_period(changes.filter(~is_delete()).selectExpr(*columns))
    merge_rows(
        silver,
        upserts,
        [KEY_COLUMN],
        PERIOD_COLUMNS,
        changes.filter(is_delete()),
        metadata,
    )
    update_log.add(
        changes.select(KEY_COLUMN, lit(version.base).alias("build"), "update_id")
    )


def merge_versions(
    silver: Table, bronze_rows: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Upsert bronze rows into silver, replacing an existing record only with a newer version.

    Keys modified by the change feed are skipped until the next rebuild. ``bronze_rows`` is read several times.
    """
    latest = stored_to_silver(bronze_rows)
    if (changed_keys := keys_changed_by_feed(silver)) is not None:
        latest = latest.join(changed_keys, KEY_COLUMN, "left_anti")
    order_columns = [name for name in VERSION_ORDER if name in latest.columns]
    merge_greater(
        silver,
        checkpoint_to_shared_dir(latest) if silver.exists() else latest,
        [KEY_COLUMN],
        PERIOD_COLUMNS,
        order_columns,
        metadata,
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed in two batches and return the resulting silver table."""
    lake = create_lake_with_silver(spark, data_dir)
    updates = read_dataset(spark, data_dir, "request_updates")
    is_first_batch = col("received_at") < timestamp_ntz_literal(SECOND_BATCH_START_DATE)
    for batch in (updates.filter(is_first_batch), updates.filter(~is_first_batch)):
        apply_updates(spark, lake, batch)
    return Table(spark, lake.silver).read()


LATEST_CHANGES_SQL = """
SELECT * FROM {updates}
WHERE unique_key IS NOT NULL AND (change_type = 'delete' OR complaint_type IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY update_id DESC) = 1
"""

UPDATED_SILVER_FROM_SQL = f"""
WITH changes AS ({LATEST_CHANGES_SQL})
SELECT * FROM ({SILVER_SQL}) ANTI JOIN changes USING (unique_key)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_type, changed_at, received_at),
       month(created_date)::INT AS month, year(created_date)::INT AS year
FROM changes WHERE change_type <> 'delete'
"""

UPDATED_SILVER_SQL = UPDATED_SILVER_FROM_SQL.format(updates="request_updates")
