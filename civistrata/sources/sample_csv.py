"""Read and write development samples as standard CSV that round-trips request values.

Quotes are escaped by doubling, and line breaks and surrounding whitespace are preserved. The only lossy case is an
empty string, which is read back as null.
"""

from pyspark.sql import DataFrame, SparkSession

from civistrata.schema import REQUEST_COLUMNS, REQUEST_SCHEMA

SAMPLE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_sample(requests_df: DataFrame, path: str) -> None:
    """Write the request columns to a new directory, as one CSV file per partition."""
    requests_df.select(*REQUEST_COLUMNS).write.options(**SAMPLE_OPTIONS).csv(path)


def read_sample(spark: SparkSession, path: str) -> DataFrame:
    """Read a sample back with the request schema."""
    return spark.read.schema(REQUEST_SCHEMA).options(**SAMPLE_OPTIONS).csv(path)
