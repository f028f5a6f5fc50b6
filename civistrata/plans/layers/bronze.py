"""Bronze layer: all raw records with their source file name, cast to the schema but otherwise unchanged."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from civistrata.plans.layers.lake import (
    create_lake_with_exports,
    ensure_raw_file_exists,
    create_lake,
)
from civistrata.plans.layers.outcome import BuildResult, report_missing, report_table
from civistrata.schema import NUMBER_COLUMNS, REQUEST_COLUMNS, TIMESTAMP_COLUMNS
from civistrata.sources.datasets import read_dataset
from civistrata.sources.export_csv import read_exports
from civistrata.sources.files import Location
from civistrata.sources.line_archive import restore_downloads
from civistrata.sources.portal_csv import read_downloads
from civistrata.sources.table import CommitMetadata, Table


def build_bronze(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    csv_options: Mapping[str, str] | None = None,
    commit_metadata: CommitMetadata | None = None,
    file_format: str | None = None,
) -> BuildResult:
    """Overwrite the bronze table with the export files at ``raw_path`` (a file, directory or glob)."""
    if not Location(spark, raw_path).has_files():
        return report_missing("bronze", raw_path)
    bronze_table = Table(spark, bronze_path, file_format)
    bronze_table.overwrite(
        read_exports(spark, raw_path, csv_options), notes=commit_metadata
    )
    return report_table("bronze", bronze_table)


def build_bronze_from_portal(
    spark: SparkSession,
    downloads_path: str,
    bronze_path: str,
    file_format: str | None = None,
) -> BuildResult:
    """Overwrite the bronze table with the portal downloads at ``downloads_path``, whose column layouts may differ."""
    if not Location(spark, downloads_path).has_files():
        return report_missing("bronze", downloads_path)
    bronze_table = Table(spark, bronze_path, file_format)
    bronze_table.overwrite(read_downloads(spark, downloads_path))
    return report_table("bronze", bronze_table)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived export files into bronze and return the loaded requests."""
    lake = create_lake_with_exports(spark, data_dir)
    build_bronze(spark, lake.raw_file, lake.bronze)
    return Table(spark, lake.bronze).read().drop("file_name")


def portal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived portal downloads into bronze and return the loaded requests."""
    lake = create_lake(spark)
    restore_downloads(read_dataset(spark, data_dir, "portal_lines"), lake.raw)
    ensure_raw_file_exists(spark, lake)
    build_bronze_from_portal(spark, lake.raw, lake.bronze)
    return Table(spark, lake.bronze).read().drop("file_name")


ISO_TIME_SQL = (
    r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')"
    " AND {0} NOT LIKE '0000%' THEN try_cast({0} AS TIMESTAMP) END"
)
NUMBER_SQL = r"CASE WHEN regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast({0} AS DOUBLE) END"
_PARSERS_SQL = dict.fromkeys(TIMESTAMP_COLUMNS, ISO_TIME_SQL) | dict.fromkeys(
    NUMBER_COLUMNS, NUMBER_SQL
)
_TYPED_FIELDS_SQL = ", ".join(
    _PARSERS_SQL.get(name, "{0}").format(f"fields[{position}]") + f" AS {name}"
    for position, name in enumerate(REQUEST_COLUMNS, 1)
)

EXPORT_RECORDS_SQL = rf"""
SELECT *, {_TYPED_FIELDS_SQL}
FROM (
    SELECT file_name, line_no, line,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM export_lines
    WHERE trim(line, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
"""

BRONZE_SQL = (
    f"SELECT * EXCLUDE (file_name, line_no, line, fields) FROM ({EXPORT_RECORDS_SQL})"
)
