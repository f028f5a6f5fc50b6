"""Outlier detection for requests routed to an unusual agency or located far from their tax lot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from civistrata.functions.geo import (
    VALID_COORDINATES_SQL,
    has_valid_coordinates,
    great_circle_distance_metres,
)
from civistrata.operators.joins import broadcast_if_small
from civistrata.operators.ranking import majority_vote
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import KEY_COLUMN
from civistrata.session import checkpoint_to_shared_dir


def find_misrouted(
    silver: DataFrame, min_share: float = 0.8, min_requests: int = 20
) -> DataFrame:
    """Return requests routed to an agency other than the usual one for their complaint type.

    The usual agency is the most frequent one, provided it has at least ``min_requests`` and ``min_share`` of the
    type's requests.
    """
    requests = checkpoint_to_shared_dir(
        silver.filter("agency IS NOT NULL").select(
            KEY_COLUMN, "complaint_type", "agency"
        )
    )
    usual_agencies = (
        majority_vote(requests, "complaint_type", "agency")
        .filter((col("votes") >= min_requests) & (col("share") >= min_share))
        .selectExpr("complaint_type", "winner AS usual_agency", "share AS usual_share")
    )
    return (
        requests.join(broadcast_if_small(usual_agencies), "complaint_type")
        .filter("agency <> usual_agency")
        .select(KEY_COLUMN, "complaint_type", "agency", "usual_agency", "usual_share")
    )


def find_misplaced(
    silver: DataFrame, max_metres: float = 100.0, min_requests: int = 3
) -> DataFrame:
    """Return requests more than ``max_metres`` from their tax lot, indicating a wrong lot number or coordinates.

    A lot's location is its most frequent coordinate pair, provided at least ``min_requests`` requests share it.
    """
    requests = checkpoint_to_shared_dir(
        silver.filter(col("bbl").isNotNull() & has_valid_coordinates()).select(
            KEY_COLUMN, "bbl", "latitude", "longitude"
        )
    )
    lot_locations = (
        majority_vote(
            requests.withColumn("position", struct("latitude", "longitude")),
            "bbl",
            "position",
        )
        .filter(col("votes") >= min_requests)
        .selectExpr(
            "bbl",
            "winner.latitude AS lot_latitude",
            "winner.longitude AS lot_longitude",
        )
    )
    return (
        requests.join(broadcast_if_small(lot_locations), "bbl")
        .withColumn(
            "metres_off",
            great_circle_distance_metres(col("lot_latitude"), col("lot_longitude")),
        )
        .filter(col("metres_off") > max_metres)
        .select(*requests.columns, "lot_latitude", "lot_longitude", "metres_off")
    )


def misrouted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver requests that were probably routed to the wrong agency."""
    return find_misrouted(compute_silver(spark, data_dir, "complaint_type", "agency"))


def misplaced_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver requests whose coordinates are inconsistent with their tax lot."""
    return find_misplaced(
        compute_silver(spark, data_dir, "bbl", "latitude", "longitude")
    )


MISROUTED_SQL = f"""
WITH silver AS (SELECT * FROM ({SILVER_SQL}) WHERE agency IS NOT NULL), usual AS (
    SELECT complaint_type, agency AS usual_agency, votes / sum(votes) OVER (PARTITION BY complaint_type) AS usual_share
    FROM (SELECT complaint_type, agency, count(*) AS votes FROM silver GROUP BY ALL)
    QUALIFY votes >= 20 AND usual_share >= 0.8
)
SELECT unique_key, complaint_type, agency, usual_agency, usual_share
FROM silver JOIN usual USING (complaint_type) WHERE agency <> usual_agency
"""

MISPLACED_SQL = f"""
WITH placed AS (
    SELECT unique_key, bbl, latitude, longitude FROM ({SILVER_SQL}) WHERE {VALID_COORDINATES_SQL}
), lots AS (
    SELECT bbl, latitude AS lot_latitude, longitude AS lot_longitude
    FROM (SELECT bbl, latitude, longitude, count(*) AS votes FROM placed GROUP BY ALL) WHERE votes >= 3
    QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY votes DESC, latitude, longitude) = 1
)
SELECT *, 2 * 6371000 * asin(sqrt(least(1, sin(radians(latitude - lot_latitude) / 2) ^ 2
          + cos(radians(latitude)) * cos(radians(lot_latitude)) * sin(radians(longitude - lot_longitude) / 2) ^ 2)))
          AS metres_off
FROM placed JOIN lots USING (bbl) WHERE metres_off > 100
"""
