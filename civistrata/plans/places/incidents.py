"""Duplicate detection and incident clustering by complaint type and spatiotemporal proximity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from civistrata.functions.geo import (
    VALID_COORDINATES_SQL,
    arc_to_chord_metres,
    has_valid_coordinates,
    cartesian_coordinates,
)
from civistrata.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    time_bucket_start,
)
from civistrata.operators.components import with_component
from civistrata.operators.joins import broadcast_if_small, left_join_bypassing_nulls
from civistrata.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    Neighbours,
    clique_cell,
    find_neighbours,
)
from civistrata.operators.running import min_before, build_ordered_groups, sum_before
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import KEY_COLUMN
from civistrata.session import checkpoint_to_shared_dir

REPORT_COLUMNS = ("complaint_type", "created_date", "latitude", "longitude")
NEAR_METRES = 100.0
NEAR_HOURS = 2


def _requests_with_points(silver: DataFrame) -> DataFrame:
    """Build a ``point`` struct for each request with a key; null if it lacks a timestamp or valid coordinates."""
    point = struct(
        col(KEY_COLUMN).alias("id"),
        col("complaint_type").alias("kind"),
        epoch_micros("created_date").alias("time"),
        *(value.alias(axis) for axis, value in cartesian_coordinates().items()),
    )
    is_valid_point = col("created_date").isNotNull() & has_valid_coordinates()
    return checkpoint_to_shared_dir(
        silver.filter(col(KEY_COLUMN).isNotNull()).select(
            KEY_COLUMN, when(is_valid_point, point).alias("point")
        )
    )


def _recency_sort_key(point_column: str) -> Column:
    """Build a sort key that orders points latest first, breaking ties by the smallest request key."""
    return struct(
        (-col(point_column)["time"]).alias("negated_time"),
        col(point_column)["id"].alias("id"),
    )


def _matches_in_covered_cells(neighbours: Neighbours, window_micros: int) -> DataFrame:
    """Count each covered cell's points within the covering point's lookback window, and find the latest one.

    Each covering point adds a probe row to the cell's timeline and reads the running aggregates before that row. In
    the point's own time bucket, the probe is at the point's timestamp and all earlier points match. In the previous
    bucket, the probe is at the start of the lookback window and all points at or after it match.
    """
    in_same_bucket = col("point.time") < col("cell.slot") + window_micros
    probes = neighbours.covers.select(
        "cell",
        when(in_same_bucket, col("point.time"))
        .otherwise(col("point.time") - window_micros)
        .alias("moment"),
        "point.id",
        "point.time",
        when(
            ~in_same_bucket, struct("size", _recency_sort_key("latest").alias("latest"))
        ).alias("previous_slot"),
    )
    members = neighbours.members.select(
        "cell",
        col("other.time").alias("moment"),
        _recency_sort_key("other").alias("member"),
    )
    timeline = probes.unionByName(members, allowMissingColumns=True)
    return (
        build_ordered_groups(
            timeline, ["cell"], ["moment", asc_nulls_first("member"), "id"]
        )
        .with_preceding(
            before=sum_before(col("member").isNotNull().cast("int")),
            latest=min_before("member"),
        )
        .rows.filter("member IS NULL")
        .select(
            "id",
            "time",
            coalesce(col("previous_slot.size") - col("before"), "before").alias(
                "matches"
            ),
            coalesce("previous_slot.latest", "latest").alias("latest"),
        )
        .filter("matches > 0")
    )


def earlier_reports(
    silver: DataFrame,
    metres: float = NEAR_METRES,
    hours: int = NEAR_HOURS,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """For each request with strictly earlier reports of its type close by: their number, and the latest of them."""
    window_micros = hours * MICROS_PER_HOUR
    neighbours = find_neighbours(
        _requests_with_points(silver).select("point").dropna(),
        arc_to_chord_metres(metres),
        window_micros,
        crowd,
    )
    matches = neighbours.pairs.filter("other.time < point.time").select(
        "point.id",
        "point.time",
        lit(1).alias("matches"),
        _recency_sort_key("other").alias("latest"),
    )
    if neighbours.covers is not None:
        matches = matches.union(_matches_in_covered_cells(neighbours, window_micros))
    return matches.groupBy(col("id").alias(KEY_COLUMN)).agg(
        F.sum("matches").alias("matches"),
        F.min("latest")["id"].alias("earlier_key"),
        (F.min(col("time") + col("latest.negated_time")) / MICROS_PER_SECOND).alias(
            "gap_seconds"
        ),
    )


def _first_and_last_per_slot(points: DataFrame, window_micros: int) -> DataFrame:
    """Keep the earliest and latest point per complaint type, location and time bucket.

    Any neighbour of a dropped point is also a neighbour of one of these two.
    """
    endpoints = array_distinct(
        array(min_by("point", "point.time"), max_by("point", "point.time"))
    )
    grouped_points = points.groupBy(
        "point.kind",
        "point.x",
        "point.y",
        "point.z",
        time_bucket_start(col("point.time"), window_micros),
    )
    return checkpoint_to_shared_dir(
        grouped_points.agg(endpoints.alias("ends")).select(
            explode("ends").alias("point")
        )
    )


def group_incidents(
    silver: DataFrame,
    metres: float = NEAR_METRES,
    hours: int = NEAR_HOURS,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Assign each request to an incident: a connected component of nearby reports, identified by its smallest key.

    Graph nodes are cells small enough that their reports form a clique, so a dense location contributes one node per
    time bucket regardless of its report count.
    """
    radius = arc_to_chord_metres(metres)
    window_micros = hours * MICROS_PER_HOUR

    def to_node_id(point_column: str) -> Column:
        return clique_cell(point_column, radius, window_micros).cast("string")

    reports = _requests_with_points(silver)
    neighbours = find_neighbours(
        _first_and_last_per_slot(reports.select("point").dropna(), window_micros),
        radius,
        window_micros,
        crowd,
        apart=True,
    )
    point_pairs = (
        neighbours.pairs
        if neighbours.covers is None
        else neighbours.pairs.union(
            neighbours.covers.filter(
                col("latest.time") >= col("point.time") - window_micros
            ).select("point", "latest")
        )
    )
    cell_pairs = point_pairs.select(
        clique_cell("point", radius, window_micros).alias("a"),
        clique_cell("other", radius, window_micros).alias("b"),
    )
    edges = cell_pairs.filter("a <> b").distinct().selectExpr("string(a)", "string(b)")

    reports = reports.select(
        KEY_COLUMN, when(col("point").isNotNull(), to_node_id("point")).alias("node")
    )
    nodes = (
        reports.dropna()
        .groupBy("node")
        .agg(F.min(KEY_COLUMN).alias("first_key"), count("*").alias("size"))
    )
    nodes = checkpoint_to_shared_dir(with_component(nodes, "node", edges))
    incidents = nodes.groupBy("component").agg(
        F.min("first_key").alias("incident_key"), F.sum("size").alias("reports")
    )
    clustered_nodes = nodes.join(
        broadcast_if_small(incidents.filter("reports > 1")), "component"
    )
    return left_join_bypassing_nulls(
        reports,
        broadcast_if_small(clustered_nodes.select("node", "incident_key", "reports")),
        "node",
    ).select(
        KEY_COLUMN,
        coalesce("incident_key", KEY_COLUMN).alias("incident_key"),
        coalesce("reports", lit(1)).alias("reports"),
    )


def nearby_earlier_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each likely duplicate in silver to the latest earlier report within 100 metres and two hours."""
    return earlier_reports(compute_silver(spark, data_dir, *REPORT_COLUMNS))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every silver request with a non-null key to an incident."""
    return group_incidents(compute_silver(spark, data_dir, *REPORT_COLUMNS))


_NEAR_PAIRS_SQL = f"""
WITH placed AS (SELECT * FROM silver WHERE unique_key IS NOT NULL AND {VALID_COORDINATES_SQL})
SELECT a.unique_key, b.unique_key AS other_key, (epoch_us(a.created_date) - epoch_us(b.created_date)) / 1e6 AS gap
FROM placed AS a JOIN placed AS b
  ON a.complaint_type = b.complaint_type
 AND b.created_date BETWEEN a.created_date - INTERVAL 2 HOUR AND a.created_date + INTERVAL 2 HOUR
WHERE sin(radians(a.latitude - b.latitude) / 2) ^ 2
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
      <= sin(100 / 6371000 / 2) ^ 2
"""

EARLIER_REPORTS_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT unique_key, count(*) AS matches, first(other_key ORDER BY gap, other_key) AS earlier_key, min(gap) AS gap_seconds
FROM ({_NEAR_PAIRS_SQL}) WHERE gap > 0 GROUP BY unique_key
"""

INCIDENTS_SQL = f"""
WITH RECURSIVE silver AS ({SILVER_SQL}), links AS MATERIALIZED ({_NEAR_PAIRS_SQL}), reach AS (
    SELECT unique_key, unique_key AS reached FROM silver WHERE unique_key IS NOT NULL
    UNION
    SELECT reach.unique_key, other_key FROM reach JOIN links ON links.unique_key = reached
)
SELECT unique_key, min(reached) AS incident_key, count(*) AS reports FROM reach GROUP BY unique_key
"""
