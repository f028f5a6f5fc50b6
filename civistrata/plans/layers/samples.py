"""Deterministic development samples of bronze and silver."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, row_number, sha2

from civistrata.operators.joins import broadcast_if_small, join_null_safe
from civistrata.operators.ranking import first_rows
from civistrata.plans.layers.inspection import TABLE_ORDER_SQL
from civistrata.plans.layers.silver import SILVER_SQL, to_silver
from civistrata.schema import KEY_COLUMN, REQUEST_COLUMNS
from civistrata.session import checkpoint_to_shared_dir, new_work_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.sample_csv import read_sample, write_sample

STRATIFY_COLUMNS = ("complaint_type", "year")
BIN_DIGITS = 3


def write_first_requests(bronze_df: DataFrame, path: str, num_rows: int = 1000) -> None:
    """Write the first ``num_rows`` requests in table order as a single CSV file in the new directory ``path``."""
    write_sample(first_rows(bronze_df, REQUEST_COLUMNS, num_rows).coalesce(1), path)


def sample_stratified_keys(
    silver_df: DataFrame, downsample_factor: int = 100
) -> DataFrame:
    """Sample one in ``downsample_factor`` request keys, rounded up, for each complaint type and year.

    The keys with the smallest SHA-256 digests are selected, and ``weight`` scales the sample back to the stratum size.
    Digests are uniformly distributed over bins by prefix. The bin counts identify the few bins that contribute to the
    sample, and only those are sorted, each independently.
    """
    # "z" sorts after every hexadecimal digit, which puts the request with a null key last.
    digest = coalesce(sha2(KEY_COLUMN, 256), lit("z"))
    keys_df = checkpoint_to_shared_dir(silver_df.select(KEY_COLUMN, *STRATIFY_COLUMNS))
    binned_df = keys_df.withColumns(
        {"digest": digest, "bin": digest.substr(1, BIN_DIGITS)}
    )

    stratum_window = Window.partitionBy(*STRATIFY_COLUMNS)
    candidate_bins_df = (
        binned_df.groupBy(*STRATIFY_COLUMNS, "bin")
        .count()
        .withColumn(
            "before", F.sum("count").over(stratum_window.orderBy("bin")) - col("count")
        )
        .withColumn("size", F.sum("count").over(stratum_window))
        .withColumn("quota", ceil(col("size") / downsample_factor))
        .filter("before < quota")
    )
    rank_in_bin = row_number().over(
        Window.partitionBy(*STRATIFY_COLUMNS, "bin").orderBy("digest")
    )
    return (
        join_null_safe(
            binned_df, broadcast_if_small(candidate_bins_df), [*STRATIFY_COLUMNS, "bin"]
        )
        .withColumn("place", col("before") + rank_in_bin)
        .filter("place <= quota")
        .select(KEY_COLUMN, (col("size") / col("quota")).alias("weight"))
    )


def write_stratified_sample(
    bronze_df: DataFrame, path: str, downsample_factor: int = 100
) -> DataFrame:
    """Write a stratified sample of silver as CSV to the new directory ``path``, and return its rows with ``weight``.

    Keys are sampled from a narrow projection; full rows are deduplicated only for the sampled keys.
    """
    sampled_keys_df = broadcast_if_small(
        sample_stratified_keys(
            to_silver(bronze_df, ["complaint_type"]), downsample_factor
        )
    )
    sample_df = checkpoint_to_shared_dir(
        to_silver(join_null_safe(bronze_df, sampled_keys_df, [KEY_COLUMN]))
    )
    write_sample(sample_df, path)
    return sample_df


def dev_sample_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 1,000-row development sample of bronze to CSV and read it back."""
    path = new_work_dir(spark, "sample")
    write_first_requests(read_dataset(spark, data_dir, "service_requests"), path)
    return read_sample(spark, path)


def stratified_dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 1% stratified sample of silver and return the sampled requests with their weights."""
    sample_df = write_stratified_sample(
        read_dataset(spark, data_dir, "service_requests"), new_work_dir(spark, "sample")
    )
    return sample_df.select(
        KEY_COLUMN, *STRATIFY_COLUMNS, "created_date", "borough", "weight"
    )


FIRST_REQUESTS_SQL = f"""
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (SELECT * FROM service_requests ORDER BY {TABLE_ORDER_SQL} LIMIT 1000)
"""

STRATIFIED_SAMPLE_SQL = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY complaint_type, year) AS size FROM ({SILVER_SQL}))
SELECT unique_key, complaint_type, year, created_date, borough, size / ceil(size / 100) AS weight
FROM sized
QUALIFY row_number() OVER (PARTITION BY complaint_type, year ORDER BY sha256(unique_key) NULLS LAST) <= ceil(size / 100)
"""
