"""Predicates and normalisation helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, rlike, trim


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches ``pattern``."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return trim(text) == ""


def is_zip_code(text: Column | str) -> Column:
    """Return whether the string is exactly five ASCII digits."""
    return is_full_match(text, "[0-9]{5}")


def has_status(status: str) -> Column:
    """Return whether the ``status`` column matches the given status, ignoring case."""
    return is_full_match("status", f"(?i){status}")


def collapse_whitespace(text: Column | str, whitespace_chars: str = " ") -> Column:
    """Replace each run of ``whitespace_chars`` with a single space and trim the result."""
    return trim(regexp_replace(text, f"[{whitespace_chars}]+", " "))
