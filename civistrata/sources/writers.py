"""Configure concurrent output writers to write wide rows to many partitions without sorting them first."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open Parquet writer buffers a dictionary and an in-progress page per column.
SMALL_BUFFER_OPTIONS = {
    "parquet.dictionary.page.size": 64 * 1024,
    "parquet.page.row.count.limit": 2000,
}
# With these settings, an open file of requests buffers about 6 MB. Spark can't spill these buffers, so they are
# limited to a third of the heap.
HEAP_MB_PER_OPEN_FILE = 18


def _get_heap_mb_per_task(spark: SparkSession) -> int:
    sc = spark.sparkContext
    conf = spark._jsc.getConf()
    if spark._jsc.isLocal():
        return conf.getSizeAsMb("spark.driver.memory", "1g") // sc.defaultParallelism
    # Exclude the driver, which is listed among the executors.
    num_executors = max(1, len(spark._jsc.sc().statusTracker().getExecutorInfos()) - 1)
    executor_cores = conf.getInt(
        "spark.executor.cores", max(1, sc.defaultParallelism // num_executors)
    )
    return conf.getSizeAsMb("spark.executor.memory", "1g") // executor_cores


@contextmanager
def unsorted_writes(spark: SparkSession, file_format: str) -> Iterator[None]:
    """Temporarily enable concurrent Parquet writers, so each task keeps one file open per output partition.

    By default a task sorts its rows by partition, which spills to disk for a full input split of wide rows. A task
    that exceeds the heap-based writer limit falls back to sorting its remaining rows, and other formats still sort.
    Settings already configured on the session are not overridden.
    """
    settings = {
        OPEN_FILES_SETTING: _get_heap_mb_per_task(spark) // HEAP_MB_PER_OPEN_FILE,
        **SMALL_BUFFER_OPTIONS,
    }
    keys_to_set = [
        key
        for key in settings
        if file_format == "parquet" and spark.conf.get(key, None) is None
    ]
    for key in keys_to_set:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)
