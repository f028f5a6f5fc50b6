"""Repair postal codes that have a ZIP+4 suffix, lost their leading zeros in a spreadsheet, or are missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lpad,
    nullif,
    substring_index,
    trim,
    when,
)

from civistrata.functions.text import is_zip_code, is_full_match
from civistrata.operators.joins import broadcast_if_small, left_join_bypassing_nulls
from civistrata.operators.ranking import majority_vote
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.plans.quality.repairs import PLACEHOLDER_ZIP
from civistrata.schema import KEY_COLUMN
from civistrata.session import checkpoint_to_shared_dir


def repair_postal_codes(silver: DataFrame) -> DataFrame:
    """Return requests without a valid five-digit ZIP code, with ``repaired_zip`` and the ``source`` of the repair.

    The source is ``text`` if the original value can be normalized, ``lot`` if the code is imputed from the tax lot's
    most frequent one, and ``none`` otherwise.
    """
    trimmed_zip = trim("incident_zip")
    normalized_zip = when(
        is_full_match(trimmed_zip, "[0-9]{3,5}(-[0-9]{4})?"),
        lpad(substring_index(trimmed_zip, "-", 1), 5, "0"),
    )
    requests = checkpoint_to_shared_dir(
        silver.select(
            KEY_COLUMN,
            "bbl",
            "incident_zip",
            nullif(normalized_zip, lit(PLACEHOLDER_ZIP)).alias("code"),
        )
    )
    lot_codes = majority_vote(
        requests.dropna(subset=["bbl", "code"]), "bbl", "code"
    ).select("bbl", "winner")
    source = (
        when(col("code").isNotNull(), "text")
        .when(col("winner").isNotNull(), "lot")
        .otherwise("none")
    )
    invalid_requests = requests.filter(
        col("code").isNull() | ~is_zip_code("incident_zip")
    )
    return left_join_bypassing_nulls(
        invalid_requests, broadcast_if_small(lot_codes), "bbl"
    ).select(
        KEY_COLUMN,
        "incident_zip",
        coalesce("code", "winner").alias("repaired_zip"),
        source.alias("source"),
    )


def zip_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available postal code for each silver request with a malformed or missing one."""
    return repair_postal_codes(compute_silver(spark, data_dir, "bbl", "incident_zip"))


REPAIRED_CODES_SQL = rf"""
WITH silver AS (
    SELECT *, regexp_extract(incident_zip, '^ *(\d\d\d\d?\d?)(-\d\d\d\d)? *$', 1) AS digits,
           nullif(lpad(digits, 5, '0'), '00000') AS code
    FROM ({SILVER_SQL})
), lots AS (
    SELECT bbl, first(code ORDER BY votes DESC, code) AS lot_code
    FROM (SELECT bbl, code, count(*) AS votes FROM silver WHERE code IS NOT NULL GROUP BY ALL) GROUP BY bbl
)
SELECT unique_key, incident_zip, coalesce(code, lot_code) AS repaired_zip,
       CASE WHEN code IS NOT NULL THEN 'text' WHEN lot_code IS NOT NULL THEN 'lot' ELSE 'none' END AS source
FROM silver LEFT JOIN lots USING (bbl) WHERE code IS NULL OR code <> incident_zip
"""
