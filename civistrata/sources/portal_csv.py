"""Read portal downloads: CSV with display-name headers, US-format timestamps, doubled quotes and multi-line records."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civistrata.functions.parsing import parse_request_fields, parse_us_time
from civistrata.schema import REQUEST_COLUMNS
from civistrata.sources.export_csv import (
    export_name_column,
    split_batches_by_file,
    scan_lines,
)

PORTAL_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
}
# Headroom in the parser's column limit for malformed records that have more fields than the header.
MAX_EXTRA_FIELDS = 20_480
OUTPUT_COLUMNS = ("file_name", *REQUEST_COLUMNS)


def _estimate_header_widths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Estimate each file's column count as its header's commas plus one, following quoted fields across lines."""
    for lines, is_file_start in split_batches_by_file(batches):
        if is_file_start:
            width, quote_count, in_header = 1, 0, True
        for line in lines["line"] if in_header else ():
            width = width + line.as_py().count(",")
            quote_count = quote_count + line.as_py().count('"')
            if not (in_header := quote_count % 2 == 1):
                yield pa.record_batch({"width": [width]})
                break


def _get_max_header_width(spark: SparkSession, path: str) -> int:
    first_block_df = scan_lines(spark.read, path).filter(
        "_metadata.file_block_start = 0 AND trim(line) <> ''"
    )
    widths_df = first_block_df.selectExpr(
        "line", "_metadata.file_path AS path"
    ).mapInArrow(_estimate_header_widths, "width long")
    return widths_df.agg(F.max("width")).first()[0] or 1


def _map_columns_by_header(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for records, is_file_start in split_batches_by_file(batches):
        if is_file_start:
            header = (column[0].as_py() or "" for column in records.columns[2:])
            column_names = (
                re.sub("[^a-z0-9]+", "_", name.lower()).strip("_") for name in header
            )
            positions = {
                name: position for position, name in enumerate(column_names, 2)
            } | {"file_name": 1}
            records = records.slice(1)
        null_column = pa.nulls(len(records), records.column(0).type)
        fields = [
            records.column(positions[name]) if name in positions else null_column
            for name in OUTPUT_COLUMNS
        ]
        yield pa.RecordBatch.from_arrays(fields, names=list(OUTPUT_COLUMNS))


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read requests and their ``file_name`` from the downloads at ``path``, mapping columns by each file's header.

    Missing columns are filled with nulls and unknown columns are dropped.

    Spark's CSV reader applies one schema to all files, so every record, including the header, is read with a positional
    schema sized to the widest header. A multi-line file is not splittable and is scanned in order by one task, where
    ``mapInArrow`` selects its columns without copying. This handles any number of header layouts without a shuffle.
    """
    width = _get_max_header_width(spark, path)
    positional_schema = ", ".join(
        f"field_{position} string" for position in range(width)
    )
    raw_df = (
        spark.read.schema(positional_schema)
        .options(maxColumns=width + MAX_EXTRA_FIELDS, **PORTAL_OPTIONS)
        .csv(path)
    )
    with_source_df = raw_df.select(
        col("_metadata.file_path").alias("path"), export_name_column(), "*"
    )
    mapped_df = with_source_df.mapInArrow(
        _map_columns_by_header, ", ".join(f"{name} string" for name in OUTPUT_COLUMNS)
    )
    return parse_request_fields(mapped_df, parse_us_time)
