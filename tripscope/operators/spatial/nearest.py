"""Nearest-zone lookup for points, with no distance limit.

Points are bucketed into grid cells that grow with distance from the map, and zone boundaries are
split into short *runs* of edges. The grid is refined from coarse to fine, and each cell prunes a
run if some other vertex is closer to every point in the cell. Exact distances are then computed
only between each point and the few candidate runs remaining in its cell.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, min_by

from tripscope.functions.columns import double
from tripscope.functions.planar import (
    UNITS_PER_DEGREE,
    squared_distance,
    to_degrees,
    to_lattice,
)
from tripscope.operators.spatial.tiles import EDGE_BYTES
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint, checkpoint_with_count
from tripscope.scaling.tasks import evaluate_once

# Features whose distances differ by at most this many degrees are treated as tied.
TIE_TOLERANCE_DEGREES = 1e-10

_EDGES_PER_RUN = 16
_SPLIT_FACTOR = 8
_N_GRID_LEVELS = 3
_CELLS_ACROSS = _SPLIT_FACTOR**_N_GRID_LEVELS
_ROW_BYTES = 96
_SEGMENT_BYTES = 2 * EDGE_BYTES
_SIDES = tuple(product(("min", "max"), "xy"))


def nearest_zone(
    points: DataFrame, key: str, x: str, y: str, zones: ZoneMap
) -> DataFrame:
    """Return ``key``, the nearest ``zone`` and its ``distance`` for each point not inside a zone.

    ``key`` must be unique. The distance is in degrees and is 0 on a boundary. Ties are broken by
    feature priority.
    """
    unmatched_points = checkpoint(
        zones.containing(points.select(key, x, y), x, y, "_zones")
        .filter("size(_zones) = 0")
        .selectExpr(key, f"{to_lattice(x)} AS _x", f"{to_lattice(y)} AS _y")
        .withColumn("_column", expr(_cell("_x", zones.centre[0], zones.extent)))
        .withColumn("_row", expr(_cell("_y", zones.centre[1], zones.extent)))
    )
    occupied_cells = checkpoint(
        unmatched_points.groupBy("_column", "_row").agg(
            *[expr(f"{bound}(_{axis}) AS {bound}_{axis}") for bound, axis in _SIDES]
        )
    )
    candidates, n_bytes = checkpoint_with_count(
        _candidate_runs(occupied_cells, zones),
        f"{_ROW_BYTES} + {_SEGMENT_BYTES} * size(run)",
    )
    feature_distances = (
        size_aware_join(unmatched_points, candidates, ["_column", "_row"], n_bytes)
        .select(key, "_x", "_y", "feature_idx", inline("run"))
        .groupBy(key, "feature_idx")
        .agg(expr(f"min({squared_distance('', '_x', '_y')}) AS squared"))
        .selectExpr(key, "feature_idx", f"{to_degrees('sqrt(squared)')} AS own")
    )
    zone_lookup = zones.features.select("feature_idx", "precedence", "zone")
    lookup_bytes = zones.n_features * (_ROW_BYTES + zones.name_bytes)
    return (
        size_aware_join(feature_distances, zone_lookup, ["feature_idx"], lookup_bytes)
        .withColumn("distance", F.min("own").over(Window.partitionBy(key)))
        .filter(col("own") <= col("distance") + TIE_TOLERANCE_DEGREES)
        .groupBy(key)
        .agg(
            min_by("zone", "precedence").alias("zone"),
            F.min("distance").alias("distance"),
        )
    )


def _cell(coordinate: str, centre: float, extent: float) -> str:
    """Return SQL for the finest-level cell index. ``atan`` maps the whole plane onto the grid."""
    angle = f"atan(({coordinate} - {double(centre)}) / {double(extent / 2)})"
    return (
        f"least(floor(({angle} / pi() + 0.5) * {_CELLS_ACROSS}), {_CELLS_ACROSS - 1})"
    )


def _candidate_runs(occupied_cells: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return candidate runs per occupied cell: ``_column``, ``_row``, ``feature_idx``, ``run``."""
    runs_sql = f"""transform(sequence(1, size(segments), {_EDGES_PER_RUN}),
                        start -> slice(segments, start, {_EDGES_PER_RUN}))"""
    runs = zones.features.filter("size(segments) > 0").selectExpr(
        "feature_idx", f"posexplode({runs_sql}) AS (run_no, run)"
    )
    bbox = ", ".join(
        f"array_{bound}(run.{c}1 || run.{c}2) AS {bound}_{c}" for bound, c in _SIDES
    )
    candidates = runs.selectExpr(
        "feature_idx",
        "run_no",
        f"struct({bbox}) AS box",
        "run[size(run) div 2] AS middle",
        "0L AS _column",
        "0L AS _row",
    )
    for level in reversed(range(_N_GRID_LEVELS)):
        candidates = _refine_candidates(
            candidates, occupied_cells, shrink=_SPLIT_FACTOR**level
        )
    joined = size_aware_join(
        candidates, runs, ["feature_idx", "run_no"], zones.n_segments * _SEGMENT_BYTES
    )
    return joined.select("_column", "_row", "feature_idx", "run")


def _refine_candidates(
    candidates: DataFrame, occupied_cells: DataFrame, shrink: int
) -> DataFrame:
    """Propagate each cell's candidate runs to its occupied child cells and prune dominated runs.

    The region where a vertex is closer than every point of a run, by a margin, is convex. If it
    contains all four corners of the bounding box of a cell's points, it contains all those points.
    """
    child_cells = (
        occupied_cells.groupBy(
            expr(f"_column div {shrink} AS child_x"),
            expr(f"_row div {shrink} AS child_y"),
        )
        .agg(
            *[
                expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
                for bound, axis in _SIDES
            ]
        )
        .selectExpr(
            "*",
            f"child_x div {_SPLIT_FACTOR} AS _column",
            f"child_y div {_SPLIT_FACTOR} AS _row",
        )
    )
    child_cells_bytes = (_CELLS_ACROSS // shrink) ** 2 * _ROW_BYTES
    centre_dist = expr(
        "hypot(middle.x1 - (min_x + max_x) / 2, middle.y1 - (min_y + max_y) / 2)"
    )
    child_candidates = size_aware_join(
        candidates, child_cells, ["_column", "_row"], child_cells_bytes
    ).withColumn(
        "rival",
        min_by("middle", centre_dist).over(Window.partitionBy("child_x", "child_y")),
    )

    def is_dominated_at(x: str, y: str) -> str:
        run_dist = f"""hypot(greatest(box.min_x - {x}, {x} - box.max_x, 0),
                           greatest(box.min_y - {y}, {y} - box.max_y, 0))"""
        vertex_dist = f"hypot({x} - rival.x1, {y} - rival.y1)"
        # The margins allow for floating-point error and the tie tolerance.
        return f"{vertex_dist} * (1 + 1e-12) + {double(2 * TIE_TOLERANCE_DEGREES * UNITS_PER_DEGREE)} < {run_dist}"

    corners = product(("min_x", "max_x"), ("min_y", "max_y"))
    return (
        evaluate_once(
            child_candidates,
            beaten=expr(" AND ".join(is_dominated_at(x, y) for x, y in corners)),
        )
        .filter("NOT beaten")
        .withColumns({"_column": col("child_x"), "_row": col("child_y")})
        .select(*candidates.columns)
    )
