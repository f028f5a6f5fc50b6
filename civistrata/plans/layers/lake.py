"""Storage layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civistrata.session import new_work_dir
from civistrata.sources.datasets import get_dataset_path, read_dataset
from civistrata.sources.files import Location
from civistrata.sources.line_archive import restore_exports

RAW_FILE_NAME = "service_requests.csv"


@dataclass(frozen=True)
class Lake:
    """Paths to the raw input, the bronze and silver tables, and the directory of gold tables.

    A rebuild reads only ``raw_file``, which may also be a directory or glob. Incremental loads ingest any file that
    lands in the ``raw`` directory. Layers are written in ``file_format``, falling back to their existing format and
    then to Parquet.
    """

    root: str
    raw: str
    raw_file: str
    bronze: str
    silver: str
    gold: str
    file_format: str | None = None

    @classmethod
    def under(cls, root: str, **settings: str) -> "Lake":
        """Return the default layout under ``root``; keyword arguments override individual paths or the file format."""
        root = str(root).rstrip("/")
        settings = {
            name: f"{root}/{name}" for name in ("raw", "bronze", "silver", "gold")
        } | settings
        return cls(
            root, **{"raw_file": f"{settings['raw']}/{RAW_FILE_NAME}"} | settings
        )

    def path(self, name: str) -> str:
        """Return the path of an additional table or directory under the lake root."""
        return f"{self.root}/{name}"


def create_lake(spark: SparkSession, **settings: str) -> Lake:
    """Create an empty lake in the shared directory."""
    return Lake.under(new_work_dir(spark, "lake"), **settings)


def create_lake_for_exports(spark: SparkSession) -> Lake:
    """Create an empty lake whose rebuild reads every file in the raw directory."""
    root = new_work_dir(spark, "lake")
    return Lake.under(root, raw_file=f"{root}/raw")


def ensure_raw_file_exists(spark: SparkSession, lake: Lake) -> None:
    """Add an empty file if the raw directory has none, so an empty archive counts as empty input, not missing input."""
    raw_location = Location(spark, lake.raw)
    if not raw_location.has_files():
        raw_location.add_file("empty.csv", "")


def write_raw_exports(lines_df: DataFrame, lake: Lake) -> None:
    """Add archived export files to the lake's raw directory."""
    restore_exports(lines_df, lake.raw)
    ensure_raw_file_exists(lines_df.sparkSession, lake)


def create_lake_with_exports(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with the archived export files as its raw input."""
    lake = create_lake_for_exports(spark)
    write_raw_exports(read_dataset(spark, data_dir, "export_lines"), lake)
    return lake


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake that uses the ``service_requests`` dataset as its bronze table."""
    return create_lake(spark, bronze=get_dataset_path(data_dir, "service_requests"))
