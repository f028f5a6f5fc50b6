"""Spatial join of requests to community boards, and per-capita request rates by board."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc_nulls_last,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    width_bucket,
    zip_with,
)

from civistrata.operators.joins import broadcast_if_small
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import KEY_COLUMN
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset

# Number of rows and columns in the spatial index grid covering all boards.
GRID_SIZE = 48


def is_finite_vertex(vertex: Column) -> Column:
    """Check whether both coordinates of a boundary vertex are non-null and finite."""
    is_finite = (F.abs(vertex["longitude"]) < float("inf")) & (
        F.abs(vertex["latitude"]) < float("inf")
    )
    return coalesce(is_finite, lit(False))


def _polygons(boards: DataFrame) -> DataFrame:
    """Return the ``edges`` and bounding box of each board that has a valid boundary."""
    ring = col("boundary")
    next_vertices = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    return boards.filter((size(ring) >= 3) & forall(ring, is_finite_vertex)).select(
        "community_board",
        "borough",
        zip_with(
            ring,
            next_vertices,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        ).alias("edges"),
        array_min("boundary.longitude").alias("west"),
        array_max("boundary.longitude").alias("east"),
        array_min("boundary.latitude").alias("south"),
        array_max("boundary.latitude").alias("north"),
    )


def _ray_crosses_edge(edge: Column) -> Column:
    """Check whether a ray cast east from the row's coordinates crosses the edge."""
    x, y = col("longitude"), col("latitude")
    (x1, y1), (x2, y2) = (
        (edge[end]["longitude"], edge[end]["latitude"]) for end in ("start", "end")
    )
    return ((y1 > y) != (y2 > y)) & (x < x1 + (x2 - x1) * try_divide(y - y1, y2 - y1))


def locate_boards(silver: DataFrame, boards: DataFrame) -> DataFrame:
    """Find the board containing each request with coordinates, and flag whether it matches the reported board.

    A grid index maps each cell to its candidate boards, keeping only the edges that overlap the cell's latitude range.
    Each request is joined to its cell and tested against those edges with the even-odd point-in-polygon rule. If
    several boards contain the request, the lowest ``community_board`` is chosen.
    """
    polygons = _polygons(boards)
    west, east, south, north = polygons.agg(
        F.min("west"), F.max("east"), F.min("south"), F.max("north")
    ).first()

    def to_bucket(value: Column | str, low: float | None, high: float | None) -> Column:
        return width_bucket(
            value, lit(low).cast("double"), lit(high).cast("double"), GRID_SIZE
        )

    def overlaps_grid_row(edge: Column) -> Column:
        start_row, end_row = (
            to_bucket(edge[end]["latitude"], south, north) for end in ("start", "end")
        )
        return col("grid_row").between(
            least(start_row, end_row), greatest(start_row, end_row)
        )

    grid_index = (
        polygons.withColumn(
            "grid_row",
            explode(
                sequence(
                    to_bucket("south", south, north), to_bucket("north", south, north)
                )
            ),
        )
        .withColumn("edges", F.filter("edges", overlaps_grid_row))
        .withColumn(
            "grid_column",
            explode(
                sequence(to_bucket("west", west, east), to_bucket("east", west, east))
            ),
        )
        .groupBy("grid_row", "grid_column")
        .agg(
            sort_array(
                collect_list(struct("community_board", "borough", "edges"))
            ).alias("candidates")
        )
    )
    containing_boards = F.filter(
        "candidates",
        lambda board: size(F.filter(board["edges"], _ray_crosses_edge)) % 2 == 1,
    )
    return (
        silver.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .withColumns(
            {
                "grid_row": to_bucket("latitude", south, north),
                "grid_column": to_bucket("longitude", west, east),
            }
        )
        .join(broadcast_if_small(grid_index), ["grid_row", "grid_column"], "left")
        .select(
            KEY_COLUMN, "community_board", get(containing_boards, 0).alias("located")
        )
        .select(
            KEY_COLUMN,
            "community_board",
            col("located.community_board").alias("located_board"),
            col("located.borough").alias("located_borough"),
            coalesce(
                col("community_board") == col("located.community_board"), lit(False)
            ).alias("agrees"),
        )
    )


def rates_per_resident(silver: DataFrame, boards: DataFrame) -> DataFrame:
    """Rank each borough's boards by yearly requests per 1,000 residents; boards without residents rank last."""
    counts = checkpoint_to_shared_dir(
        silver.filter("year IS NOT NULL")
        .groupBy("community_board", "year")
        .agg(count("*").alias("requests"))
    )
    years = counts.agg(collect_set("year")).scalar()
    rank_window = Window.partitionBy("borough", "year").orderBy(
        desc_nulls_last("per_thousand"), "community_board"
    )
    return (
        boards.select(
            "community_board", "borough", "population", explode(years).alias("year")
        )
        .join(counts, ["community_board", "year"], "left")
        .fillna(0, ["requests"])
        .withColumn(
            "per_thousand",
            when(col("population") > 0, 1000 * col("requests") / col("population")),
        )
        .withColumn("rank", row_number().over(rank_window))
        .drop("population")
    )


def board_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported board and the containing board for each silver request with coordinates."""
    silver = compute_silver(spark, data_dir, "community_board", "latitude", "longitude")
    return locate_boards(silver, read_dataset(spark, data_dir, "community_boards"))


def board_rates_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly request rates for all community boards."""
    silver = compute_silver(spark, data_dir, "community_board")
    return rates_per_resident(silver, read_dataset(spark, data_dir, "community_boards"))


LOCATED_BOARDS_SQL = f"""
WITH points AS (
    SELECT unique_key, community_board, longitude AS x, latitude AS y FROM ({SILVER_SQL})
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), edges AS (
    SELECT community_board, borough, boundary[i].longitude AS x1, boundary[i].latitude AS y1,
           boundary[i % len(boundary) + 1].longitude AS x2, boundary[i % len(boundary) + 1].latitude AS y2
    FROM (SELECT *, generate_subscripts(boundary, 1) AS i FROM community_boards)
    WHERE len(boundary) >= 3 AND len([v FOR v IN boundary IF isfinite(v.longitude + v.latitude)]) = len(boundary)
), inside AS (
    SELECT x, y, edges.community_board AS located_board, borough AS located_borough
    FROM (SELECT DISTINCT x, y FROM points) JOIN edges ON y >= least(y1, y2) AND y < greatest(y1, y2)
    WHERE x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    GROUP BY 1, 2, 3, 4 HAVING count(*) % 2 = 1
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY located_board) = 1
)
SELECT unique_key, community_board, located_board, located_borough,
       coalesce(community_board = located_board, false) AS agrees
FROM points LEFT JOIN inside USING (x, y)
"""

BOARD_RATES_SQL = f"""
WITH silver AS (SELECT * FROM ({SILVER_SQL}) WHERE year IS NOT NULL), grid AS (
    SELECT community_board, borough, population, unnest((SELECT list(DISTINCT year) FROM silver)) AS year
    FROM community_boards
), rates AS (
    SELECT community_board, year, grid.borough, count(complaint_type) AS requests,
           if(population > 0, 1000 * requests / population, NULL) AS per_thousand
    FROM grid LEFT JOIN silver USING (community_board, year)
    GROUP BY community_board, year, grid.borough, population
)
SELECT *, row_number() OVER (PARTITION BY borough, year ORDER BY per_thousand DESC NULLS LAST, community_board)::INT
          AS rank
FROM rates
"""
