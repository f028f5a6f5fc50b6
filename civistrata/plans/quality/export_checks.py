"""Validation of raw export lines for strict loads."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    lower,
    month,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    year,
    zip_with,
)

from civistrata.functions.parsing import (
    parse_iso_or_us_timestamp,
    parse_iso_time,
    parse_number,
    parse_request_fields,
)
from civistrata.functions.text import is_blank
from civistrata.functions.times import year_month
from civistrata.operators.joins import broadcast_if_small
from civistrata.plans.layers.bronze import EXPORT_RECORDS_SQL
from civistrata.plans.layers.lake import create_lake
from civistrata.schema import (
    KEY_COLUMN,
    NUMBER_COLUMNS,
    REQUEST_COLUMNS,
    TIMESTAMP_COLUMNS,
)
from civistrata.session import checkpoint_to_shared_dir, materialize_as_parquet
from civistrata.sources.datasets import read_dataset
from civistrata.sources.export_csv import with_csv_fields
from civistrata.sources.line_archive import filter_record_lines
from civistrata.sources.table import Table

log = logging.getLogger(__name__)

MAIN_DATE_COLUMNS = ("created_date", "closed_date")


@dataclass(frozen=True)
class QuarantineCounts:
    """Counts of lines written to the bronze and quarantine tables."""

    accepted: int
    quarantined: int


def _quarantine_reason() -> Column:
    """Return the first validation error for ``line``, or null if it is valid; requires its raw field columns."""
    line_without_escaped_quotes = replace("line", lit('\\"'))
    field_count = (
        regexp_count(
            regexp_replace(line_without_escaped_quotes, '"[^"]*"', ""), lit(",")
        )
        + 1
    )
    invalid_timestamps = (
        col(name).isNotNull() & parse_iso_time(col(name)).isNull()
        for name in TIMESTAMP_COLUMNS
    )
    invalid_numbers = (
        col(name).isNotNull() & parse_number(col(name)).isNull()
        for name in NUMBER_COLUMNS
    )
    return (
        when(regexp_count(line_without_escaped_quotes, lit('"')) % 2 == 1, "open_quote")
        .when(field_count < len(REQUEST_COLUMNS), "too_few_fields")
        .when(field_count > len(REQUEST_COLUMNS), "too_many_fields")
        .when(reduce(or_, invalid_timestamps), "bad_timestamp")
        .when(reduce(or_, invalid_numbers), "bad_number")
    )


def load_with_quarantine(
    lines: DataFrame, bronze: Table, quarantine: Table
) -> QuarantineCounts:
    """Overwrite ``bronze`` with valid records, and ``quarantine`` with malformed lines and their ``reason``."""
    validated = with_csv_fields(filter_record_lines(lines)).withColumn(
        "reason", _quarantine_reason()
    )
    malformed_line = when(col("reason").isNotNull(), col("line"))
    validated = materialize_as_parquet(
        parse_request_fields(validated).withColumn("line", malformed_line),
        "checked-lines",
    )
    quarantine.overwrite(
        validated.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line", "reason"
        )
    )
    bronze.overwrite(
        validated.filter("reason IS NULL").drop("line_no", "line", "reason")
    )
    counts = QuarantineCounts(bronze.read().count(), quarantine.read().count())
    log.info("%d lines accepted, %d quarantined", counts.accepted, counts.quarantined)
    return counts


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against the request schema, ignoring case and surrounding spaces and quotes."""
    is_non_blank = ~is_blank("line")
    files = lines.groupBy("file_name").agg(
        F.min(when(is_non_blank, struct("line_no", "line")))["line"].alias("header"),
        greatest(count_if(is_non_blank) - 1, lit(0)).alias("data_lines"),
    )
    header_names = transform(
        split("header", ","), lambda name: lower(btrim(name, lit(' "')))
    )
    actual = col("names")
    expected = lit(list(REQUEST_COLUMNS))
    mismatch_position = array_position(
        zip_with(actual, expected, lambda x, y: x.eqNullSafe(y)), False
    )
    return files.withColumn("names", coalesce(header_names, array())).select(
        "file_name",
        (mismatch_position == 0).alias("accepted"),
        size(actual).alias("field_count"),
        when(mismatch_position > 0, mismatch_position.cast("int")).alias(
            "first_mismatch"
        ),
        array_join(array_except(expected, actual), ",").alias("missing_columns"),
        array_join(
            F.filter(actual, lambda name: ~array_contains(expected, name)), ","
        ).alias("unknown_columns"),
        "data_lines",
    )


def load_accepted_files(lines: DataFrame, bronze: Table) -> DataFrame:
    """Overwrite ``bronze`` with records from files with a valid header, and return each file's validation result."""
    header_results = checkpoint_to_shared_dir(check_headers(lines))
    accepted_files = broadcast_if_small(
        header_results.filter("accepted").select("file_name")
    )
    records = with_csv_fields(
        filter_record_lines(lines.join(accepted_files, "file_name", "left_semi"))
    )
    bronze.overwrite(
        parse_request_fields(records.select("file_name", *REQUEST_COLUMNS))
    )
    return header_results


def recover_dates(lines: DataFrame) -> DataFrame:
    """Parse each record's created and closed dates from ISO or US format; ``unreadable`` counts parse failures."""
    records = with_csv_fields(
        filter_record_lines(lines),
        [KEY_COLUMN, *(f"{name}_text" for name in MAIN_DATE_COLUMNS)],
    )
    parse_failures = (
        (col(f"{name}_text").isNotNull() & col(name).isNull()).cast("int")
        for name in MAIN_DATE_COLUMNS
    )
    return records.withColumns(
        {
            name: parse_iso_or_us_timestamp(col(f"{name}_text"))
            for name in MAIN_DATE_COLUMNS
        }
    ).select(
        "file_name",
        "line_no",
        KEY_COLUMN,
        *MAIN_DATE_COLUMNS,
        year_month(year("created_date"), month("created_date")).alias("year_month"),
        sum(parse_failures).alias("unreadable"),
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load of the archived export lines and return the quarantined ones."""
    lake = create_lake(spark)
    quarantine = Table(spark, lake.path("quarantine"))
    load_with_quarantine(
        read_dataset(spark, data_dir, "export_lines"),
        Table(spark, lake.bronze),
        quarantine,
    )
    return quarantine.read()


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived export files that have a valid header, and return the validation result for every file."""
    return load_accepted_files(
        read_dataset(spark, data_dir, "export_lines"),
        Table(spark, create_lake(spark).bronze),
    )


def coerce_text_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the created and closed timestamps of every archived export record, including US-format dates."""
    return recover_dates(read_dataset(spark, data_dir, "export_lines"))


def _unparsed_sql(columns: tuple[str, ...]) -> str:
    return " OR ".join(
        f"(fields[{REQUEST_COLUMNS.index(name) + 1}] IS NOT NULL AND {name} IS NULL)"
        for name in columns
    )


QUARANTINED_LINES_SQL = rf"""
SELECT file_name, line_no, line,
       CASE WHEN (len(string_split(line, '"')) - len(string_split(line, '\"'))) % 2 = 1 THEN 'open_quote'
            WHEN len(fields) < 45 THEN 'too_few_fields'
            WHEN len(fields) > 45 THEN 'too_many_fields'
            WHEN {_unparsed_sql(TIMESTAMP_COLUMNS)} THEN 'bad_timestamp'
            WHEN {_unparsed_sql(NUMBER_COLUMNS)} THEN 'bad_number' END AS reason
FROM ({EXPORT_RECORDS_SQL})
WHERE reason IS NOT NULL
"""

HEADER_CHECKS_SQL = f"""
WITH files AS (
    SELECT file_name, arg_min(line, line_no) FILTER (trim(line, ' ') <> '') AS header,
           count(*) FILTER (trim(line, ' ') <> '') AS filled
    FROM export_lines GROUP BY ALL
), named AS (
    SELECT *, coalesce([lower(trim(name, ' "')) FOR name IN string_split(header, ',')], []) AS found,
           {list(REQUEST_COLUMNS)} AS expected
    FROM files
)
SELECT file_name, found = expected AS accepted, len(found)::INT AS field_count,
       list_min([place FOR place IN range(1, 47) IF found[place] IS DISTINCT FROM expected[place]])::INT
           AS first_mismatch,
       coalesce(array_to_string([name FOR name IN expected IF name NOT IN found], ','), '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN found IF name NOT IN expected], ','), '') AS unknown_columns,
       greatest(filled - 1, 0) AS data_lines
FROM named
"""

_PARSE_TIMESTAMP_SQL = r"""
CASE WHEN regexp_full_match(fields[{position}], '\d\d/\d\d/\d\d\d\d \d\d:\d\d:\d\d [AP]M')
     THEN try_strptime(fields[{position}], '%m/%d/%Y %I:%M:%S %p')
     WHEN len(fields[{position}]) <= 26 THEN {name} END AS {name}
"""

RECOVERED_DATES_SQL = f"""
SELECT * EXCLUDE (fields), coalesce(strftime(created_date, '%Y-%m'), '') AS year_month,
       (fields[2] IS NOT NULL AND created_date IS NULL)::INT + (fields[3] IS NOT NULL AND closed_date IS NULL)::INT
           AS unreadable
FROM (
    SELECT file_name, line_no, unique_key, fields,
           {_PARSE_TIMESTAMP_SQL.format(position=2, name="created_date")},
           {_PARSE_TIMESTAMP_SQL.format(position=3, name="closed_date")}
    FROM ({EXPORT_RECORDS_SQL})
)
"""
