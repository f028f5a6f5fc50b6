"""Silver layer: the latest version of each request that has a complaint type, partitioned by year and month."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, raise_error, struct, when

from civistrata.functions.parsing import parse_iso_or_us_timestamp
from civistrata.functions.times import to_month_index, with_period
from civistrata.operators.dedup import deduplicate_wide_rows, deduplicate_by_key
from civistrata.plans.layers.lake import Lake, create_lake_with_bronze
from civistrata.plans.layers.outcome import (
    SOURCE_VERSION,
    BuildResult,
    report_missing,
    report_table,
    version_number,
)
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS, VERSION_ORDER
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import Table
from civistrata.sources.writers import unsorted_writes

WINTER_MONTH_RANGE = ((2023, 11), (2024, 2))


def coerce_main_dates(df: DataFrame) -> DataFrame:
    """Parse ``created_date`` and ``closed_date`` if they are strings; timestamps keep their time of day."""
    string_columns = [
        name
        for name, dtype in df.dtypes
        if name in ("created_date", "closed_date") and dtype == "string"
    ]
    return (
        df.withColumns(
            {name: parse_iso_or_us_timestamp(col(name)) for name in string_columns}
        )
        if string_columns
        else df
    )


def required_order_columns(columns: Collection[str]) -> tuple[str, ...]:
    """Return the prefix of ``VERSION_ORDER`` needed to determine the latest version's values for ``columns``.

    Versions that tie on this prefix have the same values in ``columns``, so later sort keys can't change the result.
    """
    required_columns = {"created_date", *columns}
    last_index = max(
        index for index, name in enumerate(VERSION_ORDER) if name in required_columns
    )
    return VERSION_ORDER[: last_index + 1]


def _prepare_bronze(bronze_df: DataFrame) -> DataFrame:
    return coerce_main_dates(
        bronze_df.filter("complaint_type IS NOT NULL").drop("file_name")
    )


def to_silver(
    bronze_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Drop rows with a null complaint type, keep the latest record per key, and add ``month`` and ``year``.

    All rows with a null key count as one request. If ``columns`` is given, the result contains only those columns, the
    key and the period, and only the columns needed to compute them are read and shuffled.
    """
    prepared_df = _prepare_bronze(bronze_df)
    if columns is None:
        return with_period(
            deduplicate_by_key(
                prepared_df,
                [KEY_COLUMN],
                [name for name in VERSION_ORDER if name in prepared_df.columns],
            )
        )
    order_columns = required_order_columns(columns)
    latest_df = with_period(
        deduplicate_by_key(
            prepared_df.select(KEY_COLUMN, *order_columns), [KEY_COLUMN], order_columns
        )
    )
    return latest_df.select(KEY_COLUMN, *columns, "month", "year")


def stored_to_silver(bronze_df: DataFrame, gather_by: Sequence[str] = ()) -> DataFrame:
    """Return the same full rows as :func:`to_silver`, optimized for materialized input that is cheap to rescan.

    For a large table, only requests with multiple versions are shuffled, and those are rebalanced by ``gather_by``.
    """
    prepared_df = with_period(_prepare_bronze(bronze_df))
    order_columns = [name for name in VERSION_ORDER if name in prepared_df.columns]
    return deduplicate_wide_rows(
        prepared_df, [KEY_COLUMN], order_columns, gather_by=gather_by
    )


def latest_versions(bronze_df: DataFrame) -> DataFrame:
    """Return the latest record per key, with or without a complaint type, and its input row count in ``source_rows``.

    Unlike in silver, rows with a null key remain separate requests; only their exact duplicates are removed.
    """
    keyed_df = bronze_df.withColumn(
        "_keyless_row", when(col(KEY_COLUMN).isNull(), struct("*"))
    )
    latest_df = deduplicate_wide_rows(
        keyed_df, [KEY_COLUMN, "_keyless_row"], VERSION_ORDER, count_as="source_rows"
    )
    return latest_df.drop("_keyless_row")


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    file_format: str | None = None,
    constraint: str | None = None,
) -> BuildResult:
    """Overwrite the silver table with cleaned, deduplicated rows from the bronze table.

    ``constraint`` is a SQL predicate that is checked on each row as it is written. The first violation fails the job
    and leaves the table unchanged.

    For a large table, each task writes one file for every month it reads; compaction merges these files.
    """
    bronze_table = Table(spark, bronze_path)
    silver_table = Table(spark, silver_path, file_format)
    if not bronze_table.exists():
        return report_missing("silver", bronze_path)
    version = version_number(bronze_table)
    silver_df = stored_to_silver(bronze_table.read(version), gather_by=PERIOD_COLUMNS)
    if constraint:
        violation_error = raise_error(
            concat_ws(
                " ", lit("request"), KEY_COLUMN, lit(f"does not meet: {constraint}")
            )
        )
        silver_df = silver_df.sortWithinPartitions(*PERIOD_COLUMNS).withColumn(
            KEY_COLUMN,
            when(expr(constraint), col(KEY_COLUMN)).otherwise(violation_error),
        )
    with unsorted_writes(spark, silver_table.overwrite_format()):
        silver_table.overwrite(
            silver_df, PERIOD_COLUMNS, {SOURCE_VERSION: version}, balance=False
        )
    return report_table("silver", silver_table)


def read_months(
    spark: SparkSession, silver_path: str, start: tuple[int, int], end: tuple[int, int]
) -> DataFrame:
    """Read silver from (year, month) ``start`` through ``end`` inclusive; all other partitions are pruned."""
    bounds = (to_month_index(lit(year), lit(month)) for year, month in (start, end))
    return Table(spark, silver_path).read().filter(to_month_index().between(*bounds))


def compute_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Compute silver on the fly from the ``service_requests`` dataset, for the given columns or all by default."""
    bronze_df = read_dataset(spark, data_dir, "service_requests")
    return to_silver(bronze_df, columns) if columns else stored_to_silver(bronze_df)


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with silver built from the ``service_requests`` dataset."""
    lake = create_lake_with_bronze(spark, data_dir)
    build_silver(spark, lake.bronze, lake.silver)
    return lake


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table and read it back."""
    return Table(spark, create_lake_with_silver(spark, data_dir).silver).read()


def silver_period_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table and read the requests from November 2023 through February 2024."""
    return read_months(
        spark, create_lake_with_silver(spark, data_dir).silver, *WINTER_MONTH_RANGE
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bronze request, treating distinct null-key rows as separate requests."""
    return latest_versions(read_dataset(spark, data_dir, "service_requests"))


NEWEST_FIRST_SQL = ", ".join(f"{name} DESC NULLS LAST" for name in VERSION_ORDER)

SILVER_FROM_SQL = f"""
SELECT *, month(created_date)::INT AS month, year(created_date)::INT AS year
FROM {{bronze}}
WHERE complaint_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY {NEWEST_FIRST_SQL}) = 1
"""

SILVER_SQL = SILVER_FROM_SQL.format(bronze="service_requests")

WINTER_REQUESTS_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE created_date >= '2023-11-01' AND created_date < '2024-03-01'"

LATEST_VERSIONS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY unique_key) AS source_rows
FROM service_requests
WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY {NEWEST_FIRST_SQL}) = 1
UNION ALL
SELECT *, count(*) FROM service_requests WHERE unique_key IS NULL GROUP BY ALL
"""
