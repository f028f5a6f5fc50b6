"""Input datasets, each stored as ``NAME.parquet`` in a single data directory.

``service_requests``  bronze rows from overlapping source extracts
``request_updates``   the source change feed
``agency_updates``    a second change feed, maintained by the agencies
``export_lines``      raw export files, archived line by line
``portal_lines``      portal downloads, archived line by line
``community_boards``  districts with their borough, population and boundary
"""

from pyspark.sql import DataFrame, SparkSession


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from ``data_dir``."""
    return spark.read.parquet(get_dataset_path(data_dir, name))
