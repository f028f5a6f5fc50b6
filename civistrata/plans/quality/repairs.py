"""Cleaning and imputation of missing and invalid values in silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct, when

from civistrata.functions.geo import (
    VALID_COORDINATES_SQL,
    has_valid_coordinates,
    is_valid_coordinate_pair,
)
from civistrata.functions.text import is_zip_code
from civistrata.operators.joins import broadcast_if_small
from civistrata.operators.ranking import majority_vote
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.plans.quality.validation import with_known_borough
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS, TEXT_COLUMNS
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset

# Sentinel values the source uses for missing data.
PLACEHOLDERS = ("N/A", "Unspecified", "Unknown")
PLACEHOLDER_ZIP = "00000"

_CLEANED_COLUMNS = tuple(name for name in TEXT_COLUMNS if name != KEY_COLUMN)
_DEGREES_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"
_LAT_LON_PATTERN = rf"\A\({_DEGREES_PATTERN}, {_DEGREES_PATTERN}\)\z"
_LON_LAT_PATTERN = rf"\APOINT \({_DEGREES_PATTERN} {_DEGREES_PATTERN}\)\z"


def nullify_placeholders(requests: DataFrame) -> DataFrame:
    """Trim non-key text columns, replace blanks and placeholders with null, and count those in ``nulled_fields``."""
    columns_to_clean = [name for name in requests.columns if name in _CLEANED_COLUMNS]

    def build_clean_expr(name: str) -> str:
        if name not in columns_to_clean:
            return name
        placeholders = (
            (*PLACEHOLDERS, PLACEHOLDER_ZIP) if name == "incident_zip" else PLACEHOLDERS
        )
        return rf"if(trim({name}) RLIKE r'(?i)\A(?:{'|'.join(placeholders)})?\z', NULL, trim({name})) AS {name}"

    null_count_expr = (
        " + ".join(f"int({name} IS NULL)" for name in columns_to_clean) or "0"
    )
    cleaned = requests.selectExpr(
        *map(build_clean_expr, requests.columns), f"{null_count_expr} AS nulls_before"
    )
    return cleaned.selectExpr(
        *requests.columns, f"{null_count_expr} - nulls_before AS nulled_fields"
    )


def fill_boroughs(silver: DataFrame, boards: DataFrame) -> DataFrame:
    """For each request without a known borough, impute the most frequent known borough for its postal code."""
    requests = checkpoint_to_shared_dir(
        with_known_borough(silver.select(KEY_COLUMN, "borough", "incident_zip"), boards)
    )
    has_valid_zip = is_zip_code("incident_zip") & (
        col("incident_zip") != PLACEHOLDER_ZIP
    )
    borough_by_zip = majority_vote(
        requests.filter(col("known_borough") & has_valid_zip), "incident_zip", "borough"
    )
    return (
        requests.filter("NOT known_borough")
        .join(broadcast_if_small(borough_by_zip), "incident_zip", "left")
        .selectExpr(
            KEY_COLUMN,
            "borough",
            "incident_zip",
            "winner AS filled_borough",
            "share AS vote_share",
        )
    )


def repair_coordinates(silver: DataFrame) -> DataFrame:
    """Return each request's coordinates and their ``source``, parsing ``location`` if they are missing or invalid."""

    def extract_coordinate(pattern: str, group: int) -> Column:
        return regexp_extract("location", pattern, group).try_cast("double")

    def build_pair(latitude: Column, longitude: Column, source: str) -> Column:
        return struct(
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            lit(source).alias("source"),
        )

    candidate = (
        when(
            has_valid_coordinates(),
            build_pair(col("latitude"), col("longitude"), "columns"),
        )
        .when(
            col("location").rlike(_LAT_LON_PATTERN),
            build_pair(
                extract_coordinate(_LAT_LON_PATTERN, 1),
                extract_coordinate(_LAT_LON_PATTERN, 2),
                "location",
            ),
        )
        .when(
            col("location").rlike(_LON_LAT_PATTERN),
            build_pair(
                extract_coordinate(_LON_LAT_PATTERN, 2),
                extract_coordinate(_LON_LAT_PATTERN, 1),
                "location",
            ),
        )
    )
    is_valid = is_valid_coordinate_pair(col("pair.latitude"), col("pair.longitude"))
    return (
        silver.select(KEY_COLUMN, candidate.alias("pair"))
        .withColumn("pair", when(is_valid, col("pair")))
        .select(KEY_COLUMN, "pair.*")
        .fillna("none", ["source"])
    )


def silver_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver with blanks and placeholders replaced by nulls."""
    return nullify_placeholders(compute_silver(spark, data_dir).drop(*PERIOD_COLUMNS))


def borough_fill_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the borough from the postal code for silver requests without a known borough."""
    silver = compute_silver(spark, data_dir, "borough", "incident_zip")
    return fill_boroughs(silver, read_dataset(spark, data_dir, "community_boards"))


def coordinates_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available coordinates for each silver request."""
    return repair_coordinates(
        compute_silver(spark, data_dir, "latitude", "longitude", "location")
    )


_IS_MISSING_SQL = {
    name: f"(lower(trim({name}, ' ')) IN ('', 'n/a', 'unspecified', 'unknown') AND strlen({name}) = length({name})"
    + (" OR trim(incident_zip, ' ') = '00000')" if name == "incident_zip" else ")")
    for name in _CLEANED_COLUMNS
}
_CLEANED_SQL = ", ".join(
    f"if({test}, NULL, trim({name}, ' ')) AS {name}"
    for name, test in _IS_MISSING_SQL.items()
)
_NULLED_SQL = " + ".join(f"if({test}, 1, 0)" for test in _IS_MISSING_SQL.values())

CLEANED_VALUES_SQL = f"""
SELECT * EXCLUDE (month, year) REPLACE ({_CLEANED_SQL}), {_NULLED_SQL} AS nulled_fields FROM ({SILVER_SQL})
"""

FILLED_BOROUGHS_SQL = f"""
WITH silver AS (
    SELECT *, coalesce(borough IN (SELECT borough FROM community_boards), false) AS known FROM ({SILVER_SQL})
), winners AS (
    SELECT incident_zip, borough AS filled_borough, votes / sum(votes) OVER (PARTITION BY incident_zip) AS vote_share
    FROM (
        SELECT incident_zip, borough, count(*) AS votes FROM silver
        WHERE known AND regexp_full_match(incident_zip, '[0-9]{{5}}') AND incident_zip <> '00000' GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY incident_zip ORDER BY votes DESC, borough) = 1
)
SELECT unique_key, borough, incident_zip, filled_borough, vote_share
FROM silver LEFT JOIN winners USING (incident_zip) WHERE NOT known
"""

REPAIRED_COORDINATES_SQL = f"""
WITH silver AS ({SILVER_SQL}), candidates AS (
    SELECT unique_key, latitude, longitude, 'columns' AS source FROM silver
    UNION ALL
    SELECT unique_key, try_cast(regexp_extract(location, '{_LAT_LON_PATTERN}', 1) AS DOUBLE),
           try_cast(regexp_extract(location, '{_LAT_LON_PATTERN}', 2) AS DOUBLE), 'location' FROM silver
    UNION ALL
    SELECT unique_key, try_cast(regexp_extract(location, '{_LON_LAT_PATTERN}', 2) AS DOUBLE),
           try_cast(regexp_extract(location, '{_LON_LAT_PATTERN}', 1) AS DOUBLE), 'location' FROM silver
    UNION ALL
    SELECT unique_key, NULL, NULL, 'none' FROM silver
)
SELECT * FROM candidates WHERE source = 'none' OR {VALID_COORDINATES_SQL}
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY source) = 1
"""
