"""Exact fixed-radius search for earlier points, avoiding all-pairs comparisons in dense areas.

Points are indexed in grid cells keyed by kind, time bucket and spatial cube. Each point probes the few cells within its
search range. Sparse cells are compared pairwise. Dense cells are subdivided and pruned by the bounding box of each
child cell's points: a box outside the radius is dropped, a box fully inside is reported as a single *cover*, and only
boxes that cross the boundary are searched further.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from civistrata.functions.times import time_bucket_start
from civistrata.operators.joins import broadcast_if_small
from civistrata.session import checkpoint_to_shared_dir

AXES = ("x", "y", "z")
DENSE_CELL_THRESHOLD = 128
# Initial cell size in multiples of the radius and time span, so that a point probes two or three cells on average.
INITIAL_CELL_RADII = 8
INITIAL_CELL_SPANS = 4
# Cells with a shorter side are not subdivided; distances are accurate to well within a millimetre.
MIN_CELL_SIDE_METRES = 0.0003


@dataclass(frozen=True)
class Neighbours:
    """Result of a neighbour search. Each neighbour of a point appears in exactly one pair or one covered cell.

    ``pairs`` has a ``point`` and an ``other`` point within the radius that is simultaneous or at most one span earlier.
    ``covers`` has a ``point`` and a ``cell`` in the same or previous time bucket whose points are all within the
    radius, with the cell's ``size`` and ``latest`` point; their times are not yet checked. ``members`` lists each such
    ``cell``'s points as ``other``. ``covers`` and ``members`` are None if there are no dense cells.
    """

    pairs: DataFrame
    covers: DataFrame | None
    members: DataFrame | None


def _build_cell_key(
    kind: Column, time_bucket: Column, cell_size: float, indices: list[Column]
) -> Column:
    coords = (index.alias(axis) for axis, index in zip(AXES, indices))
    return struct(
        kind.alias("kind"),
        time_bucket.alias("slot"),
        lit(round(cell_size * 1e6)).alias("microns"),
        *coords,
    )


def _containing_cell(point_col: str, cell_size: float, span: int) -> Column:
    indices = [floor(col(point_col)[axis] / cell_size) for axis in AXES]
    return _build_cell_key(
        col(point_col)["kind"],
        time_bucket_start(col(point_col)["time"], span),
        cell_size,
        indices,
    )


def clique_cell(point_col: str, radius: float, span: int) -> Column:
    """Return the point's cell in a grid fine enough that all points in a cell are neighbours.

    A covered cell always lies within a single clique cell.
    """
    return _containing_cell(point_col, radius / 2, span)


def _initial_candidate_cells(points: DataFrame, radius: float, span: int) -> DataFrame:
    """Pair each point with every top-level cell that could contain one of its neighbours."""
    point = col("point")
    cell_size = INITIAL_CELL_RADII * radius
    cell_span = INITIAL_CELL_SPANS * span
    first, last = (
        time_bucket_start(point["time"] - offset, cell_span) for offset in (span, 0)
    )
    probes = points.withColumn("slot", explode(sequence(first, last, lit(cell_span))))
    for axis in AXES:
        first, last = (
            floor((point[axis] + offset) / cell_size) for offset in (-radius, radius)
        )
        probes = probes.withColumn(axis, explode(sequence(first, last)))
    return probes.select(
        "point",
        _build_cell_key(point["kind"], col("slot"), cell_size, [*map(col, AXES)]).alias(
            "cell"
        ),
    )


def _join_on_cell(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Join each probe to the points in its cell. The leading hash key avoids struct comparisons during the sort."""
    probes, members = (
        df.withColumn("hash", xxhash64("cell")) for df in (probes, members)
    )
    return probes.join(members, ["hash", "cell"]).select("point", "other")


def _is_within_radius(radius: float, offsets: list[Column]) -> Column:
    return sum(offset * offset for offset in offsets) <= radius * radius


def _expand_to_child_cells(
    probes: DataFrame, members: DataFrame, radius: float, span: int, is_last: bool
) -> DataFrame:
    """Expand probes from a ``parent`` cell to its child cells in range; ``whole`` flags the fully covered ones."""
    other, point = col("other"), col("point")
    bounding_boxes = members.groupBy("parent", "cell").agg(
        count("*").alias("size"),
        min_by(other, struct(-other["time"], other["id"])).alias("latest"),
        *(F.min(other[axis]).alias(f"low_{axis}") for axis in AXES),
        *(F.max(other[axis]).alias(f"high_{axis}") for axis in AXES),
    )
    margins = [
        (col(f"low_{axis}") - point[axis], point[axis] - col(f"high_{axis}"))
        for axis in AXES
    ]
    intersects = _is_within_radius(
        radius, [greatest(below, above, lit(0.0)) for below, above in margins]
    )
    is_covered = _is_within_radius(
        radius, [least(below, above) for below, above in margins]
    ) | lit(is_last)
    in_time_range = (time_bucket_start(point["time"], span) - col("cell.slot")).between(
        0, span
    )
    child_probes = probes.withColumnRenamed("cell", "parent").join(
        broadcast_if_small(bounding_boxes), "parent"
    )
    return child_probes.filter(in_time_range & intersects).select(
        "point", "cell", "size", "latest", is_covered.alias("whole")
    )


def find_neighbours(
    points: DataFrame,
    radius: float,
    span: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
    apart: bool = False,
) -> Neighbours:
    """Find the points of the same kind within ``radius`` metres and at most ``span`` time units before each point.

    ``points`` must be checkpointed or stored and have one struct column ``point`` with a unique ``id``, ``kind``, an
    integer ``time``, and ``x``, ``y`` and ``z``. ``dense_threshold`` only selects the search strategy for a cell and
    never affects the result. If ``apart`` is set, neighbours in a point's own :func:`clique_cell` are neither searched
    nor reported.
    """

    def clique_filter(other_col: str) -> Column:
        return (
            clique_cell("point", radius, span) != clique_cell(other_col, radius, span)
            if apart
            else lit(True)
        )

    members = points.toDF("other").withColumn(
        "cell",
        _containing_cell(
            "other", INITIAL_CELL_RADII * radius, INITIAL_CELL_SPANS * span
        ),
    )
    probes = _initial_candidate_cells(points, radius, span)
    candidates, covers, split_members = [], [], []
    cell_size = radius / 2
    while True:
        dense_cells = (
            members.groupBy("cell")
            .count()
            .filter(col("count") > dense_threshold)
            .select("cell")
        )
        dense_cells = broadcast_if_small(
            dense_cells.join(probes.select("cell").distinct(), "cell")
            if covers
            else dense_cells
        )
        if dense_cells.isEmpty():
            candidates.append(_join_on_cell(probes, members))
            break
        candidates.append(
            _join_on_cell(
                probes.join(dense_cells, "cell", "left_anti"),
                members.join(dense_cells, "cell", "left_anti"),
            )
        )
        members = members.join(dense_cells, "cell", "left_semi").withColumnRenamed(
            "cell", "parent"
        )
        members = checkpoint_to_shared_dir(
            members.withColumn("cell", _containing_cell("other", cell_size, span))
        )
        child_probes = _expand_to_child_cells(
            probes, members, radius, span, is_last=cell_size < MIN_CELL_SIDE_METRES
        )
        child_probes = checkpoint_to_shared_dir(
            child_probes.filter(clique_filter("latest"))
        )
        members = members.drop("parent")
        probes = child_probes.filter("NOT whole").select("point", "cell")
        covers.append(child_probes.filter("whole").drop("whole"))
        split_members.append(members)
        cell_size /= 4

    point, other = col("point"), col("other")
    is_near = _is_within_radius(radius, [point[axis] - other[axis] for axis in AXES])
    is_recent = (point["time"] - other["time"]).between(0, span)
    pairs = reduce(DataFrame.unionByName, candidates).filter(
        is_recent & is_near & (point["id"] != other["id"])
    )
    pairs = pairs.filter(clique_filter("other"))
    if not covers:
        return Neighbours(pairs, None, None)
    return Neighbours(
        pairs, *(reduce(DataFrame.unionByName, dfs) for dfs in (covers, split_members))
    )
