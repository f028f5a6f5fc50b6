"""Map grid aggregations: request counts per cell at several zoom levels, and hotspot regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
)

from civistrata.functions.geo import (
    VALID_COORDINATES_SQL,
    has_valid_coordinates,
    grid_cell_columns,
)
from civistrata.operators.components import with_component
from civistrata.operators.joins import broadcast_if_small
from civistrata.operators.ranking import most_frequent
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.session import checkpoint_to_shared_dir

CELL_COLUMNS = ("cell_y", "cell_x")


def grid_counts(
    silver: DataFrame, zoom_levels: Sequence[int] = (16, 128, 1024)
) -> DataFrame:
    """Return the request count and top complaint type per grid cell at each zoom level (cells per degree)."""
    return (
        silver.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            "cells_per_degree",
            *grid_cell_columns(col("cells_per_degree")),
            "complaint_type",
        )
        .count()
        .groupBy("cells_per_degree", *CELL_COLUMNS)
        .agg(
            F.sum("count").alias("requests"),
            most_frequent("complaint_type", "count").alias("top_type"),
            F.max("count").alias("top_count"),
        )
    )


def find_hotspots(
    silver: DataFrame, cells_per_degree: int = 256, factor: int = 2
) -> DataFrame:
    """Find each year's hotspot cells and group those that share a side or corner into regions.

    A hotspot cell has at least ``factor`` times the mean request count of that year's non-empty cells. Each region is
    identified by its first cell, ordered by ``cell_y`` and then ``cell_x``.
    """
    cell_counts = checkpoint_to_shared_dir(
        silver.filter(col("year").isNotNull() & has_valid_coordinates())
        .groupBy("year", *grid_cell_columns(cells_per_degree))
        .agg(count("*").alias("requests"))
    )
    # One row per calendar year, so it is safe to broadcast.
    thresholds = cell_counts.groupBy("year").agg(
        expr(f"({factor} * sum(requests) - 1) DIV count(*)").alias("warm")
    )
    # Cell IDs are row-major with padding, so each neighbour is at a fixed offset.
    width = 360 * cells_per_degree + 3
    cell_id = (col("year").cast("long") * width + col("cell_y")) * width + col("cell_x")
    hotspots = (
        cell_counts.join(broadcast(thresholds), "year")
        .filter("requests > warm")
        .drop("warm")
        .withColumn("number", cell_id)
    )

    neighbour_id = explode(
        array(*(col("number") + offset for offset in (1, width - 1, width, width + 1)))
    )
    edges = hotspots.select("number", neighbour_id.alias("neighbour")).join(
        hotspots.selectExpr("number AS neighbour"), "neighbour"
    )
    hotspots = checkpoint_to_shared_dir(with_component(hotspots, "number", edges))
    first_cell = F.min(struct(*CELL_COLUMNS))
    regions = hotspots.groupBy("component").agg(
        first_cell["cell_y"].alias("region_y"),
        first_cell["cell_x"].alias("region_x"),
        count("*").alias("region_cells"),
        F.sum("requests").alias("region_requests"),
    )
    return hotspots.join(broadcast_if_small(regions), "component").drop(
        "component", "number"
    )


def map_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver requests per grid cell at three zoom levels."""
    return grid_counts(
        compute_silver(spark, data_dir, "complaint_type", "latitude", "longitude")
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's hotspot cells with their regions."""
    return find_hotspots(compute_silver(spark, data_dir, "latitude", "longitude"))


GRID_COUNTS_SQL = f"""
WITH counts AS (
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
           floor(longitude * cells_per_degree)::INT AS cell_x, complaint_type, count(*) AS count
    FROM (SELECT *, unnest([16, 128, 1024]) AS cells_per_degree FROM ({SILVER_SQL}) WHERE {VALID_COORDINATES_SQL})
    GROUP BY ALL
)
SELECT cells_per_degree, cell_y, cell_x, sum(count)::BIGINT AS requests,
       first(complaint_type ORDER BY count DESC, complaint_type) AS top_type, max(count) AS top_count
FROM counts GROUP BY ALL
"""

HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE hot AS (
    SELECT * FROM (
        SELECT year, floor(latitude * 256)::INT AS cell_y, floor(longitude * 256)::INT AS cell_x, count(*) AS requests
        FROM ({SILVER_SQL}) WHERE year IS NOT NULL AND {VALID_COORDINATES_SQL} GROUP BY ALL
    )
    QUALIFY requests * count(*) OVER (PARTITION BY year) >= 2 * sum(requests) OVER (PARTITION BY year)
), reach AS (
    SELECT *, cell_y AS y, cell_x AS x, requests AS reached FROM hot
    UNION
    SELECT reach.* EXCLUDE (y, x, reached), hot.cell_y, hot.cell_x, hot.requests
    FROM reach JOIN hot ON hot.year = reach.year AND abs(hot.cell_y - y) <= 1 AND abs(hot.cell_x - x) <= 1
)
SELECT year, cell_y, cell_x, requests, min(y) AS region_y, first(x ORDER BY y, x) AS region_x,
       count(*) AS region_cells, sum(reached)::BIGINT AS region_requests
FROM reach GROUP BY ALL
"""
