"""Compaction of the small files that repeated loads leave in silver."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, xxhash64

from civistrata.operators.joins import join_null_safe
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.table import Table, partition_name_column

# Roughly 200 MB of Parquet for typical requests.
ROWS_PER_FILE = 3_000_000


def file_counts(silver_table: Table) -> DataFrame:
    """Return the ``row_count`` and the number of data ``files`` for each partition."""
    return (
        silver_table.read()
        .groupBy(*PERIOD_COLUMNS, "_metadata.file_path")
        .count()
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.sum("count").alias("row_count"), count("*").alias("files"))
    )


def compact(silver_table: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite partitions that exceed their target file count; return each partition's file count before and after.

    Each output file is written by its own task, so a task reads at most about ``rows_per_file`` rows. The files are
    committed atomically once all are written, so an interrupted run neither loses nor duplicates rows.
    """
    target_file_count = ceil(col("row_count") / rows_per_file).alias("needed")
    before_df = checkpoint_to_shared_dir(
        file_counts(silver_table)
        .withColumnRenamed("files", "files_before")
        .select("*", target_file_count)
    )
    # Safe to collect: at most one row per calendar month.
    fragmented_partitions = (
        before_df.filter("files_before > needed")
        .select(partition_name_column(PERIOD_COLUMNS), *PERIOD_COLUMNS, "needed")
        .collect()
    )
    if fragmented_partitions:
        partition_names, years, months, files_per_partition = zip(
            *fragmented_partitions
        )
        *task_offsets, num_tasks = accumulate(files_per_partition, initial=0)
        task_ranges_df = silver_table.spark.createDataFrame(
            list(zip(years, months, files_per_partition, task_offsets)),
            "year int, month int, needed int, first_task int",
        )
        rewrite_df = join_null_safe(
            silver_table.read(partitions=partition_names),
            broadcast(task_ranges_df),
            PERIOD_COLUMNS,
        )
        task_id = (col("first_task") + pmod(xxhash64(KEY_COLUMN), "needed")).cast("int")
        silver_table.replace_partitions(
            rewrite_df.repartitionById(num_tasks, task_id).drop("needed", "first_task"),
            partition_names,
            balance=False,
        )
    after_df = file_counts(silver_table).withColumnRenamed("files", "files_after")
    return join_null_safe(
        after_df, before_df.select(*PERIOD_COLUMNS, "files_before"), PERIOD_COLUMNS
    ).select(*PERIOD_COLUMNS, "row_count", "files_before", "files_after")
