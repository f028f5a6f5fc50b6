"""Bronze data profiling: column statistics and conflicts between rows with duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    length,
    lit,
    posexplode,
    when,
    year,
)

from civistrata.functions.text import is_blank
from civistrata.operators.joins import broadcast_if_small
from civistrata.schema import (
    KEY_COLUMN,
    NUMBER_COLUMNS,
    REQUEST_COLUMNS,
    TEXT_COLUMNS,
    TIMESTAMP_COLUMNS,
)
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset


def _profile(
    bronze: DataFrame, columns: Sequence[str], *extra_metrics: Column
) -> DataFrame:
    """Profile a group of columns with the same data type."""
    unpivoted = bronze.select(
        year("created_date").alias("year"),
        posexplode(array(*columns)).alias("place", "value"),
    )
    return (
        unpivoted.groupBy("year", "place", "value")
        .count()
        .groupBy("year", get(lit(list(columns)), "place").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(col("value").isNull()).alias("null_count"),
            count("value").alias("distinct_count"),
            *extra_metrics,
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum string length per column and creation year.

    Columns are unpivoted and partially aggregated by value before the shuffle, so skewed columns shuffle very little
    data and high-cardinality columns are distributed across all tasks.
    """
    text_metrics = _count_rows_where(is_blank("value")).alias("blank_count"), F.max(
        length("value")
    ).alias("max_length")
    non_text_profile = _profile(bronze, TIMESTAMP_COLUMNS).union(
        _profile(bronze, NUMBER_COLUMNS)
    )
    return _profile(bronze, TEXT_COLUMNS, *text_metrics).unionByName(
        non_text_profile, allowMissingColumns=True
    )


def find_key_conflicts(bronze: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and conflicting columns for each duplicate key.

    Duplicates are identified from the key column alone, so only their rows need a full comparison.
    """
    duplicate_keys = (
        bronze.filter(col(KEY_COLUMN).isNotNull())
        .groupBy(KEY_COLUMN)
        .count()
        .filter("count > 1")
        .select(KEY_COLUMN)
    )
    duplicate_rows = checkpoint_to_shared_dir(
        bronze.join(broadcast_if_small(duplicate_keys), KEY_COLUMN, "left_semi")
    )
    conflict_exprs = ", ".join(
        f"CASE WHEN min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)) THEN '{name}' END"
        for name in REQUEST_COLUMNS
        if name != KEY_COLUMN
    )
    return (
        duplicate_rows.groupBy(*REQUEST_COLUMNS)
        .count()
        .groupBy(KEY_COLUMN)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            expr(f"concat_ws(',', {conflict_exprs})").alias("differing_columns"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all bronze columns by year."""
    return profile_columns(read_dataset(spark, data_dir, "service_requests"))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in bronze and their conflicts, showing what deduplication discards."""
    return find_key_conflicts(read_dataset(spark, data_dir, "service_requests"))


_TEXT_MEASURES_SQL = "count(*) FILTER (trim({0}, ' ') = '') AS blank_count, max(length({0}))::INT AS max_length"

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT year(created_date)::INT AS year, '{name}' AS column_name, count(*) AS row_count,"
    f" count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,"
    f" {_TEXT_MEASURES_SQL.format(name) if name in TEXT_COLUMNS else 'NULL, NULL'} FROM service_requests GROUP BY 1"
    for name in REQUEST_COLUMNS
)

_DIFFERING_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in REQUEST_COLUMNS
)

KEY_CONFLICTS_SQL = f"""
SELECT unique_key, count(*) AS row_count, count(DISTINCT request) AS distinct_rows,
       concat_ws(',', {_DIFFERING_SQL}) AS differing_columns
FROM service_requests AS request
WHERE unique_key IS NOT NULL
GROUP BY unique_key
HAVING count(*) > 1
"""
