"""Building blocks for operators that are one column expression."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, crc32, inline, transform


def quote_identifier(name: str) -> str:
    """A column name as SQL needs it."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots or backticks."""
    return col(quote_identifier(name))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    An alias would not do: the optimiser may inline it into a lambda, which then computes it for every array element.
    """
    return transform(array(value), body)[0]


def get_non_conflicting_columns(df: DataFrame, added: list[str]) -> list[str]:
    """The columns of ``df`` that stay when ``added`` ones come; names that differ only in case clash too."""
    taken = {name.lower() for name in added}
    return [name for name in df.columns if name.lower() not in taken]


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add the fields of the struct ``record`` as columns.

    Unpacking it with a generator computes it once, however many fields are read and whatever filter follows.
    """
    fields = inline(array(record))
    return df.select(
        *map(column, get_non_conflicting_columns(df, df.select(fields).columns)), fields
    )


def is_in_fold(id_col: str, fold: int, folds: int) -> Column:
    """Whether the CRC-32 of the id, as text, leaves the remainder ``fold``; false for a null id."""
    return (crc32(column(id_col).cast("string")) % folds).eqNullSafe(fold)
