"""Column expressions for calendar periods and durations.

Request timestamps are timezone-naive wall-clock times. These helpers never use the session time zone, so results
are unaffected by daylight saving transitions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    lit,
    lpad,
    make_dt_interval,
    pmod,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours(num_hours: Column | int) -> Column:
    """Return a day-time interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def with_period(df: DataFrame, time_column: str = "created_date") -> DataFrame:
    """Add ``month`` and ``year`` columns derived from ``time_column``; both are null for a null timestamp."""
    return df.withColumns({"month": F.month(time_column), "year": F.year(time_column)})


def year_month(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Format a year and month as ``YYYY-MM``, or as an empty string if both are null."""
    return concat_ws(
        "-",
        lpad(_to_column(year).cast("string"), 4, "0"),
        lpad(_to_column(month).cast("string"), 2, "0"),
    )


def to_month_index(
    year: Column | str = "year", month: Column | str = "month"
) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one across year boundaries."""
    return _to_column(year) * 12 + _to_column(month) - 1


def format_month_index(month_index: Column | str) -> Column:
    """Format an index from :func:`to_month_index` as ``YYYY-MM``."""
    return year_month(
        floor(_to_column(month_index) / 12), _to_column(month_index) % 12 + 1
    )


def _exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return _exact_seconds_between(start, end).cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional hours."""
    return seconds_between(start, end) / 3600


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00, with no time zone conversion."""
    return (
        _exact_seconds_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp)
        * MICROS_PER_SECOND
    ).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`epoch_micros`."""
    return (
        timestamp_ntz_literal(date(1970, 1, 1))
        + expr("INTERVAL '0.000001' SECOND") * micros
    )


def time_bucket_start(micros: Column, bucket_size_micros: int) -> Column:
    """Round ``micros`` down to the start of its fixed-size time bucket."""
    return micros - pmod(micros, lit(bucket_size_micros))
