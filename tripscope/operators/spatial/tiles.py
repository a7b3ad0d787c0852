"""Point-in-polygon as an equi-join.

A *tile* is the part of a polygon within one grid cell. Interior tiles have no nearby edges and
store null ``edges``, so their points need no containment test. Boundary tiles store only the edges
that a ray cast to the right from one of their points can intersect.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, size

from tripscope.functions.planar import segment_max, segment_min, strictly_inside
from tripscope.operators.spatial.grid import cell_size
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.limits import get_max_group_rows
from tripscope.scaling.tasks import evaluate_once

# In-memory size of an edge, and a SQL expression for the size of a whole tile.
EDGE_BYTES = 48
TILE_BYTES = f"96 + {EDGE_BYTES} * coalesce(array_size(edges), 0)"

# Edge limit for tiling a polygon without a shuffle, as a fraction of the per-task group row limit.
_IN_PLACE_FRACTION = 1 / 32


class Tiles(NamedTuple):
    """Polygon tiles with their total size in bytes and the grid levels they occupy."""

    rows: DataFrame
    n_bytes: int
    levels: Sequence[int]


def polygon_tiles(polygons: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Split polygons with ``shape``, ``cell_size`` and ``segments`` columns into tiles.

    The result has ``shape``, ``cell_size``, ``_column``, ``_row`` and ``edges``. The cell size must
    be a power of two, so that dividing by it is exact.

    If cell sizes are scaled to each polygon, pass the largest edge count as ``max_edges``.
    Polygons with few edges then span few cells and are tiled without a shuffle.
    """
    edge_threshold = int(get_max_group_rows(polygons.sparkSession) * _IN_PLACE_FRACTION)
    if max_edges is None:
        bands = _shuffled_bands(polygons)
    elif max_edges <= edge_threshold:
        bands = _bands_in_place(polygons)
    else:
        is_small = size("segments") <= edge_threshold
        small = polygons.filter(is_small)
        large = polygons.filter(~is_small)
        bands = _bands_in_place(small).unionByName(_shuffled_bands(large))
    candidate_edges = (
        f"filter(band, e -> {segment_max('e.', 'x')} >= column * cell_size)"
    )
    tiles = (
        f"transform(sequence(first, last), column -> struct(column, {candidate_edges}))"
    )
    cells = bands.selectExpr(
        "shape", "cell_size", "_row", f"inline({tiles}) AS (_column, ahead)"
    )
    on_boundary = expr(
        f"exists(ahead, e -> {segment_min('e.', 'x')} < (_column + 1) * cell_size)"
    )
    corner_inside = strictly_inside(
        "ahead", "(_column * cell_size)", "(_row * cell_size)"
    )
    return (
        evaluate_once(cells, on_border=on_boundary)
        .filter(f"on_border OR {corner_inside}")
        .selectExpr(
            "shape",
            "cell_size",
            "_column",
            "_row",
            "IF(on_border, ahead, NULL) AS edges",
        )
    )


def tile_contains(edges: str, x: str, y: str) -> str:
    """Return SQL that checks whether a tile's polygon strictly contains a lattice point.

    The point must lie in the tile's cell.
    """
    return f"({edges} IS NULL OR {strictly_inside(edges, x, y)})"


def points_in_tiles(points: DataFrame, x: str, y: str, tiles: Tiles) -> DataFrame:
    """Join each lattice point to every polygon that strictly contains it, adding ``shape``."""
    cell_sizes = ", ".join(cell_size(str(level)) for level in tiles.levels or [0])
    point_cells = points.selectExpr(
        "*", f"explode(array({cell_sizes})) AS cell_size"
    ).selectExpr(
        "*", f"floor({x} / cell_size) AS _column", f"floor({y} / cell_size) AS _row"
    )
    candidates = size_aware_join(
        point_cells, tiles.rows, ["cell_size", "_column", "_row"], tiles.n_bytes
    )
    flagged = evaluate_once(candidates, _inside=expr(tile_contains("edges", x, y)))
    return flagged.filter("_inside").select(*points.columns, "shape")


def _orient_upward(s: str) -> str:
    """Return SQL that orients a segment upward, so that ``y1 <= y2``."""
    return f"""IF({s}y1 <= {s}y2, struct({s}x1 AS x1, {s}y1 AS y1, {s}x2 AS x2, {s}y2 AS y2),
                  struct({s}x2 AS x1, {s}y2 AS y1, {s}x1 AS x2, {s}y1 AS y2))"""


def _grid_rows(s: str) -> str:
    """Return SQL for the grid rows that a segment spans."""
    return f"sequence(floor({segment_min(s, 'y')} / cell_size), floor({segment_max(s, 'y')} / cell_size))"


def _shuffled_bands(polygons: DataFrame) -> DataFrame:
    """Group edges by polygon and ``_row`` into a ``band``, with its ``first`` and ``last`` column.

    A band is a subset of one polygon's edges, so it is no larger than its input row. The shuffle
    distributes the bands of a large polygon across many tasks.
    """
    return (
        polygons.select("shape", "cell_size", inline("segments"))
        .selectExpr("*", f"explode({_grid_rows('')}) AS _row")
        .groupBy("shape", "cell_size", "_row")
        .agg(
            expr(f"collect_list({_orient_upward('')}) AS band"),
            expr(f"floor(min({segment_min('', 'x')}) / cell_size) AS first"),
            expr(f"floor(max({segment_max('', 'x')}) / cell_size) AS last"),
        )
    )


def _bands_in_place(polygons: DataFrame) -> DataFrame:
    """Build the same bands as ``_shuffled_bands`` without a shuffle, by filtering edge arrays."""
    grid_rows = f"array_distinct(flatten(transform(segments, s -> {_grid_rows('s.')})))"
    edges = f"transform(segments, s -> {_orient_upward('s.')})"
    overlaps_row = "floor(e.y1 / cell_size) <= _row AND _row <= floor(e.y2 / cell_size)"
    return (
        polygons.selectExpr("shape", "cell_size", f"{edges} AS segments")
        .selectExpr("*", f"explode({grid_rows}) AS _row")
        .selectExpr(
            "shape",
            "cell_size",
            "_row",
            f"filter(segments, e -> {overlaps_row}) AS band",
        )
        .selectExpr(
            "*",
            "floor(array_min(concat(band.x1, band.x2)) / cell_size) AS first",
            "floor(array_max(concat(band.x1, band.x2)) / cell_size) AS last",
        )
    )
