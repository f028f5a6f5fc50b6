"""Archive text files as a table of ``file_name``, ``line_no`` and ``line``, and restore them from it.

Each file is restored as a ``file_name=NAME`` directory of part files. Each part is a complete CSV file with a header,
so reads and writes stay parallel even when file sizes are heavily skewed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
)

from civistrata.functions.text import is_blank
from civistrata.operators.joins import broadcast_if_small
from civistrata.operators.running import (
    with_row_index,
    build_ordered_groups,
    sum_before,
)
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.export_csv import export_name_column, scan_lines

LINES_PER_PART = 500_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the text files at ``path``, numbered from 1 within each file."""
    # One task reads each split sequentially, so the split offset and a per-task counter give the line order in a file.
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines_df = scan_lines(spark.read, path).select(
        export_name_column(), sort_key.alias("place"), "line"
    )
    numbered_df = (
        build_ordered_groups(lines_df, ["file_name"], ["place"])
        .with_preceding(earlier=sum_before(lit(1)))
        .rows
    )
    return numbered_df.select(
        "file_name", (col("earlier") + 1).alias("line_no"), "line"
    )


def with_header_no(lines_df: DataFrame) -> DataFrame:
    """Add ``header_no``, the line number of the file's first non-blank line, or null if there is none."""
    headers_df = lines_df.groupBy("file_name").agg(
        F.min(when(~is_blank("line"), col("line_no"))).alias("header_no")
    )
    return lines_df.join(broadcast_if_small(headers_df), "file_name")


def filter_record_lines(lines_df: DataFrame) -> DataFrame:
    """Filter to export records: the non-blank lines after each file's header."""
    return (
        with_header_no(lines_df)
        .filter((col("line_no") > col("header_no")) & ~is_blank("line"))
        .drop("header_no")
    )


def _assign_file_numbers(lines_df: DataFrame) -> DataFrame:
    return with_row_index(
        lines_df.select("file_name").distinct(), ["file_name"], "file_no"
    )


def with_file_no(lines_df: DataFrame) -> DataFrame:
    """Add ``file_no``, the zero-based index of each line's file in file name order."""
    return lines_df.join(
        broadcast_if_small(_assign_file_numbers(lines_df)), "file_name"
    )


def split_files_in_half(lines_df: DataFrame) -> list[DataFrame]:
    """Split lines into two batches of whole files by name. The second gets the extra file if the count is odd."""
    files_df = _assign_file_numbers(lines_df)
    middle_file = files_df.filter(col("file_no") == files_df.count() // 2).first()
    is_first_half = col("file_name") < (middle_file.file_name if middle_file else "")
    return [lines_df.filter(is_first_half), lines_df.filter(~is_first_half)]


def restore_exports(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append the archived export files to ``output_dir``. Records are single-line, so a part can start at any line."""
    parts_df = lines_df.withColumn("part", floor(col("line_no") / lines_per_part))
    part_starts_df = (
        parts_df.filter(~is_blank("line"))
        .groupBy("file_name", "part")
        .agg(F.min("line_no").alias("opening"))
    )
    headerless_parts_df = (
        part_starts_df.withColumn(
            "line_no", F.min("opening").over(Window.partitionBy("file_name"))
        )
        .filter("opening > line_no")
        .drop("opening")
    )
    repeated_headers_df = lines_df.join(
        broadcast_if_small(headerless_parts_df), ["file_name", "line_no"]
    )
    _write_parts(parts_df.unionByName(repeated_headers_df), output_dir)


def restore_downloads(
    lines_df: DataFrame, output_dir: str, records_per_part: int = LINES_PER_PART
) -> None:
    """Append the archived portal downloads to ``output_dir``, splitting parts only at record boundaries.

    Records can span multiple lines. A line starts a record if it is non-empty and follows an even number of quotes.
    """
    is_record_start = ((col("quotes") % 2 == 0) & (col("line") != "")).cast("int")
    numbered_df = (
        build_ordered_groups(lines_df, ["file_name"], ["line_no"])
        .with_preceding(quotes=sum_before(regexp_count("line", lit('"'))))
        .with_preceding(earlier_records=sum_before(is_record_start))
        .rows.select(
            "file_name",
            "line_no",
            "line",
            (col("earlier_records") + is_record_start).alias("record_no"),
        )
    )
    part_no = floor(greatest(col("record_no") - 1, lit(0)) / records_per_part)
    parts_df = checkpoint_to_shared_dir(numbered_df.withColumn("part", part_no))
    headerless_parts_df = (
        parts_df.filter("part > 0").select("file_name", "part").distinct()
    )
    repeated_headers_df = (
        parts_df.filter("record_no = 1")
        .drop("part")
        .join(headerless_parts_df, "file_name")
    )
    _write_parts(parts_df.unionByName(repeated_headers_df), output_dir)


def _write_parts(parts_df: DataFrame, output_dir: str) -> None:
    # Readers strip one trailing CR as part of the line ending, so append another to preserve a CR in the data.
    line = when(col("line").endswith("\r"), concat("line", lit("\r"))).otherwise(
        col("line")
    )
    # Cast to binary: Spark adds its own sort for a string partition column, which would lose the line order.
    (
        parts_df.withColumn("file_name", col("file_name").cast("binary"))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", line)
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(output_dir)
    )
