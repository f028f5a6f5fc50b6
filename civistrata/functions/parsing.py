"""Strict parsers for dates and numbers in raw files. Malformed values become null instead of raising an error.

Spark's built-in casts are too permissive for rows with misaligned fields. They would parse the postal code ``00176``
as a year and the flat number ``4f`` as a latitude, so each value is validated against a regex first.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, regexp_replace, when

from civistrata.functions.text import is_full_match
from civistrata.functions.times import hours
from civistrata.schema import NUMBER_COLUMNS, TIMESTAMP_COLUMNS

_YEAR_PATTERN = r"(?!0000)\d{4}"
_US_TIMESTAMP_PATTERN = (
    rf"(\d\d)/(\d\d)/({_YEAR_PATTERN}) ((?:0[1-9]|1[0-2]):\d\d:\d\d) [AP]M"
)
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def parse_iso_time(text: Column, fraction_digits: int | None = None) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm:ss`` with an optional fraction."""
    pattern = rf"{_YEAR_PATTERN}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,{fraction_digits or ''}}})?)?"
    return when(is_full_match(text, pattern), text.try_cast("timestamp_ntz"))


def parse_us_time(text: Column) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` or ``PM``, where 12 AM is midnight."""
    unadjusted_ts = regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
    half_day_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    return when(
        is_full_match(text, _US_TIMESTAMP_PATTERN),
        unadjusted_ts + hours(half_day_offset * 12),
    )


def parse_iso_or_us_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with up to microsecond precision, falling back to the US format."""
    return coalesce(parse_iso_time(text, fraction_digits=6), parse_us_time(text))


def parse_number(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent."""
    return when(is_full_match(text, _NUMBER_PATTERN), text.try_cast("double"))


def parse_request_fields(
    raw_df: DataFrame, parse_time: Callable[[Column], Column] = parse_iso_time
) -> DataFrame:
    """Parse string columns into the timestamp and numeric types of the request schema."""
    timestamp_exprs = {name: parse_time(col(name)) for name in TIMESTAMP_COLUMNS}
    numeric_exprs = {name: parse_number(col(name)) for name in NUMBER_COLUMNS}
    return raw_df.withColumns(timestamp_exprs | numeric_exprs)
