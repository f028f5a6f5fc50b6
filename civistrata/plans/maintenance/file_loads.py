"""Incremental bronze ingestion: load each export file exactly once across all ingestion commands."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from civistrata.operators.joins import broadcast_if_small
from civistrata.plans.layers.bronze import EXPORT_RECORDS_SQL
from civistrata.plans.layers.lake import create_lake
from civistrata.plans.layers.outcome import SOURCE_VERSION, report_missing
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.export_csv import list_exports, read_exports
from civistrata.sources.files import Location, escape_glob
from civistrata.sources.line_archive import split_files_in_half, restore_exports
from civistrata.sources.table import Table

LOAD_NOTE = "load_no"
FILES_PER_BATCH = 10_000


class LoadManifest:
    """Manifest of the files loaded into a bronze table and their load numbers, stored alongside the table's data.

    Bronze is the source of truth. If the manifest is stale, because bronze was rebuilt or a load was interrupted
    between its two writes, it is resynced from bronze's ``file_name`` column. A rebuild is load 0.
    Opening the manifest creates an empty bronze table if none exists.
    """

    def __init__(self, bronze: Table):
        self.bronze = bronze
        self._table = Table(bronze.spark, f"{bronze.path}/_loaded_files")
        if bronze.version() is None:
            bronze.append(read_exports(bronze.spark, []))
        bronze_version = bronze.version()
        synced_version = self._table.note(SOURCE_VERSION, 0)
        self.next_load_no = bronze_version.notes.get(LOAD_NOTE, 0) + 1
        if synced_version == bronze_version.number:
            return
        bronze_files = (
            bronze.read()
            .select("file_name", lit(self.next_load_no - 1).alias("load_no"))
            .distinct()
        )
        if synced_version < bronze_version.base:
            self._table.overwrite(
                bronze_files, notes={SOURCE_VERSION: bronze_version.number}
            )
        else:
            self._table.append(
                self.unloaded(bronze_files),
                notes={SOURCE_VERSION: bronze_version.number},
            )

    def files(self) -> DataFrame:
        """Return each loaded ``file_name`` with its ``load_no``."""
        return self._table.read()

    def unloaded(self, files: DataFrame) -> DataFrame:
        """Return the rows of ``files`` whose ``file_name`` is not in bronze."""
        return files.join(self.files(), "file_name", "left_anti")

    def load(
        self, requests: DataFrame, files: DataFrame, load_no: int | None = None
    ) -> None:
        """Append ``requests`` to bronze and add their source ``files``, including empty ones, to the manifest."""
        load_no = load_no or self.next_load_no
        self.bronze.append(requests, notes={LOAD_NOTE: load_no})
        entries = files.select("file_name", lit(load_no).alias("load_no")).distinct()
        self._table.append(
            entries, notes={SOURCE_VERSION: self.bronze.version().number}
        )


def append_new_files(
    spark: SparkSession,
    raw_path: str,
    bronze: Table,
    load_no: int | None = None,
    files_per_step: int = FILES_PER_BATCH,
) -> None:
    """Append the files under ``raw_path`` that are not in bronze yet, without opening any other file.

    Files are recorded under ``load_no`` (e.g. a scheduler's run number), which defaults to the next load number.
    Spark's readers take paths as a list, so the files are loaded in batches of about ``files_per_step``.
    """
    if not Location(spark, raw_path).has_files():
        report_missing("bronze", raw_path)
        return
    manifest = LoadManifest(bronze)
    pending = checkpoint_to_shared_dir(manifest.unloaded(list_exports(spark, raw_path)))
    num_batches = math.ceil(pending.count() / files_per_step)
    for batch_id in range(num_batches):
        files = pending.filter(
            pmod(xxhash64("file_name"), lit(num_batches)) == batch_id
        )
        paths = [escape_glob(path) for (path,) in files.select("path").collect()]
        manifest.load(read_exports(spark, paths), files, load_no)


def append_unloaded_rows(bronze: Table, requests: DataFrame) -> None:
    """Append the rows whose source file is not in bronze yet. ``requests`` must contain complete files."""
    manifest = LoadManifest(bronze)
    new_files = broadcast_if_small(
        manifest.unloaded(requests.select("file_name").distinct())
    )
    if not new_files.isEmpty():
        manifest.load(requests.join(new_files, "file_name", "left_semi"), new_files)


def load_summary(bronze: Table) -> DataFrame:
    """Return the load number, bronze row count and latest ``created_date`` of each loaded file."""
    files = LoadManifest(bronze).files()
    file_stats = (
        bronze.read()
        .groupBy("file_name")
        .agg(
            count("*").alias("bronze_rows"),
            F.max("created_date").alias("latest_created"),
        )
    )
    return files.join(file_stats, "file_name", "left").fillna(0, ["bronze_rows"])


def bronze_append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived exports in two loads, rerun with no new files, and return the load summary."""
    lake = create_lake(spark)
    bronze = Table(spark, lake.bronze)
    for load_no, batch in enumerate(
        split_files_in_half(read_dataset(spark, data_dir, "export_lines")), 1
    ):
        restore_exports(batch, lake.raw)
        append_new_files(spark, lake.raw, bronze, load_no)
    append_new_files(spark, lake.raw, bronze)
    return load_summary(bronze)


LOADED_FILES_SQL = f"""
WITH files AS (
    SELECT file_name, if(row_number() OVER (ORDER BY file_name) <= count(*) OVER () // 2, 1, 2) AS load_no
    FROM (SELECT DISTINCT file_name FROM export_lines)
)
SELECT file_name, load_no, count(line_no) AS bronze_rows, max(created_date) AS latest_created
FROM files LEFT JOIN ({EXPORT_RECORDS_SQL}) USING (file_name)
GROUP BY ALL
"""
