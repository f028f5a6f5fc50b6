"""Helpers for building small test inputs and comparing results with DuckDB."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from civistrata.operators.joins import BROADCAST_LIMIT_SETTING
from civistrata.schema import REQUEST_SCHEMA
from civistrata.session import get_spark


def get_local_spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = get_spark("tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def disable_broadcast_joins(spark):
    """Temporarily disable broadcasting so that joins run as they would on large tables."""
    return configured(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_requests_df(spark, rows):
    """Build a bronze DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def make_request(key, created="2024-01-01", **overrides):
    """Build a request row for :func:`make_requests_df`, parsing ISO timestamp strings."""
    row = {
        "unique_key": key,
        "complaint_type": "Noise",
        "created_date": created,
    } | overrides
    timestamp_columns = (
        name for name, value in row.items() if value and name.endswith(("_date", "_at"))
    )
    return row | {name: datetime.fromisoformat(row[name]) for name in timestamp_columns}


def update(update_id, key, created="2024-01-01", **overrides):
    """Build a change feed row for :func:`make_updates_df`."""
    defaults = {
        "change_type": "upsert",
        "changed_at": "2025-01-01",
        "received_at": "2025-01-01",
    }
    return make_request(key, created, update_id=update_id, **defaults | overrides)


def make_updates_df(spark, rows):
    metadata_schema = StructType.fromDDL(
        "update_id long, change_type string, changed_at timestamp_ntz, received_at timestamp_ntz"
    )
    return spark.createDataFrame(
        rows, StructType([*metadata_schema, *REQUEST_SCHEMA])
    ).coalesce(1)


def list_data_files(path):
    """Return the relative paths of data files under ``path``, skipping hidden and metadata paths as Spark does."""
    relative_paths = (
        file.relative_to(path) for file in Path(path).rglob("*") if file.is_file()
    )
    return {
        str(file)
        for file in relative_paths
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


@contextmanager
def unreadable(path):
    """Within the block, any job that opens a data file below ``path`` fails. The damage is made up for the test."""
    original_contents = {
        Path(path, name): Path(path, name).read_bytes()
        for name in list_data_files(path)
    }
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"damaged")
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def save_dataset(df, data_dir, name):
    pq.write_table(df.toArrow(), f"{data_dir}/{name}.parquet")


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(sql)


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the DuckDB result in any row or column order, with a relative float tolerance of 1e-9."""
    cursor = run_sql(data_dir, sql)
    column_names = [column[0] for column in cursor.description]
    assert sorted(df.columns) == sorted(column_names)

    def sort_key(row):
        return repr(
            [f"{value:.4g}" if isinstance(value, float) else value for value in row]
        )

    table = df.toArrow()
    actual = sorted(
        zip(*(table.column(name).to_pylist() for name in column_names)), key=sort_key
    )
    expected = sorted(cursor.fetchall(), key=sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
                for cell in expected_row
            )
