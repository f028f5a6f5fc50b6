"""Data quality rules for silver rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from civistrata.functions.geo import VALID_COORDINATES_SQL, has_valid_coordinates
from civistrata.functions.text import has_status, is_blank, is_zip_code
from civistrata.plans.layers.lake import create_lake
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import KEY_COLUMN
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import Table


def with_known_borough(requests: DataFrame, boards: DataFrame) -> DataFrame:
    """Add a ``known_borough`` flag indicating whether the borough appears in the community boards table."""
    boroughs = boards.select("borough", lit(True).alias("known_borough")).distinct()
    flagged = requests.join(boroughs, "borough", "left")
    return flagged.select(
        *requests.columns, col("known_borough").isNotNull().alias("known_borough")
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    has_coordinates = col("latitude").isNotNull() | col("longitude").isNotNull()
    return {
        "missing_key": col(KEY_COLUMN).isNull(),
        "missing_created": col("created_date").isNull(),
        "blank_type": is_blank("complaint_type"),
        "closed_before_created": col("closed_date") < col("created_date"),
        "due_before_created": col("due_date") < col("created_date"),
        "closed_without_date": has_status("closed") & col("closed_date").isNull(),
        "bad_zip": ~is_zip_code("incident_zip"),
        "unknown_borough": ~col("known_borough"),
        "bad_coordinates": has_coordinates & ~has_valid_coordinates(),
    }


def with_rule_violations(silver: DataFrame, boards: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the rules each row violates."""
    violations = array(
        *(when(condition, name) for name, condition in _violation_conditions().items())
    )
    return (
        with_known_borough(silver, boards)
        .withColumn("rules", array_compact(violations))
        .drop("known_borough")
    )


def validate(
    silver: DataFrame, boards: DataFrame, validated: Table, rejects: Table
) -> None:
    """Overwrite ``validated`` with the valid rows, and ``rejects`` with the invalid rows and their violated ``rules``."""
    checked = checkpoint_to_shared_dir(with_rule_violations(silver, boards))
    validated.overwrite(checked.filter("size(rules) = 0").drop("rules"))
    rejects.overwrite(checked.filter("size(rules) > 0"))


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver and return one row per violation, with the request key and rule name."""
    lake = create_lake(spark)
    validated = Table(spark, lake.path("validated"))
    rejects = Table(spark, lake.path("rejects"))
    validate(
        compute_silver(spark, data_dir),
        read_dataset(spark, data_dir, "community_boards"),
        validated,
        rejects,
    )
    return rejects.read().select(KEY_COLUMN, explode("rules").alias("rule"))


VIOLATIONS_SQL = f"""
SELECT * FROM (
    SELECT unique_key, unnest([
        if(unique_key IS NULL, 'missing_key', NULL),
        if(created_date IS NULL, 'missing_created', NULL),
        if(trim(complaint_type, ' ') = '', 'blank_type', NULL),
        if(closed_date < created_date, 'closed_before_created', NULL),
        if(due_date < created_date, 'due_before_created', NULL),
        if(lower(status) = 'closed' AND closed_date IS NULL, 'closed_without_date', NULL),
        if(NOT regexp_full_match(incident_zip, '[0-9]{{5}}'), 'bad_zip', NULL),
        if(borough IN (SELECT borough FROM community_boards), NULL, 'unknown_borough'),
        if(coalesce(latitude, longitude) IS NOT NULL AND NOT {VALID_COORDINATES_SQL}, 'bad_coordinates', NULL)
    ]) AS rule
    FROM ({SILVER_SQL})
)
WHERE rule IS NOT NULL
"""
