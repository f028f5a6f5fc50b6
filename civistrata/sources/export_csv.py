"""Readers for raw exports: CSV files with a header, one record per line and fields in request schema order.

Fields are mapped by position, regardless of the header. Missing fields are null, extra fields are dropped, and a
malformed date or number becomes null without affecting the rest of the record.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from civistrata.functions.parsing import parse_request_fields
from civistrata.functions.text import is_blank
from civistrata.schema import REQUEST_COLUMNS, REQUEST_TEXT_SCHEMA
from civistrata.sources.table import NULL_PARTITION

EXPORT_OPTIONS = {
    "header": "true",
    "escape": "\\",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
}


def export_name_column() -> Column:
    """Return a ``file_name`` column identifying each row's source export.

    An export is either a single file or a ``file_name=NAME`` directory of part files that each start with the header.
    """

    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = col("_metadata.file_path")
    partition_value = regexp_extract(path, "/file_name=([^/]+)/part=[^/]+/[^/]+$", 1)
    # The directory name is escaped twice: as a partition value, and as part of a URL.
    return (
        when(partition_value == "", unescape(substring_index(path, "/", -1)))
        .when(partition_value == NULL_PARTITION, "")
        .otherwise(unescape(unescape(partition_value)))
        .alias("file_name")
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read the text files at ``paths`` into a ``line`` column, accepting LF and CRLF line endings."""
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).withColumn(
        "line", line
    )


def split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Split a task's batches where ``path`` changes, flagging each slice that starts a new, non-empty path."""
    previous_path = None
    for batch in batches:
        start_offsets = np.flatnonzero(
            np.diff(batch["path"].dictionary_encode().indices.to_numpy(), prepend=-1)
        )
        for start, end in zip(start_offsets, [*start_offsets[1:], batch.num_rows]):
            path = batch["path"][start].as_py()
            yield batch.slice(start, end - start), bool(path) and path != previous_path
            previous_path = path


def _skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, is_file_start in split_batches_by_file(batches):
        yield batch.slice(int(is_file_start)).drop_columns("path")


def _parse_requests(raw_df: DataFrame) -> DataFrame:
    """Parse export lines into requests.

    Only the task reading a file's first split skips a header, so files stay splittable and no shuffle is needed.
    """
    first_split_path = when(
        col("_metadata.file_block_start") == 0, col("_metadata.file_path")
    ).otherwise("")
    lines_df = raw_df.filter(~is_blank("line")).select(
        export_name_column(), "line", first_split_path.alias("path")
    )
    records_df = lines_df.mapInArrow(_skip_headers, "file_name string, line string")
    return parse_request_fields(with_csv_fields(records_df).drop("line"))


def read_exports(
    spark: SparkSession,
    paths: str | list[str],
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read requests from the export files at ``paths``, adding the source ``file_name``.

    Every line after the header is a record, unless it is empty or only spaces. Pass ``csv_options`` to read another
    dialect with Spark's CSV reader, which also skips tab-only lines and treats carriage returns as line endings.
    """
    if not csv_options:
        return _parse_requests(scan_lines(spark.read, paths))
    raw_df = (
        spark.read.schema(REQUEST_TEXT_SCHEMA)
        .options(**{**EXPORT_OPTIONS, **csv_options})
        .csv(paths)
    )
    return parse_request_fields(raw_df.select(export_name_column(), "*"))


def stream_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream requests from export files arriving in ``input_dir``, parsed as in :func:`read_exports`."""
    return _parse_requests(scan_lines(spark.readStream, input_dir))


def list_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``file_name`` and ``path`` of every file under ``input_dir`` without reading its contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files_df.select(export_name_column(), "path")


def with_csv_fields(
    lines_df: DataFrame, column_names: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Parse ``line`` as CSV and add its leading fields as string columns named by ``column_names``."""
    record = from_csv(
        "line",
        ", ".join(f"{name} string" for name in column_names),
        {"escape": EXPORT_OPTIONS["escape"]},
    )
    # Use a generator to parse each line once; with a projection, a downstream filter would re-parse it per field.
    return lines_df.select("*", inline(array(record)))
