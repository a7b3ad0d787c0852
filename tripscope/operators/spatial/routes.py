"""Zone boundary crossings for straight-line routes from pickup to drop-off."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, inline

from tripscope.functions.columns import double
from tripscope.functions.planar import (
    boxes_intersect,
    segment_max,
    segment_min,
    straddle,
    to_lattice,
)
from tripscope.operators.spatial.nodes import classify_subsegments, with_nodes
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint, checkpoint_with_count

# Routes are much longer than boundary edges, so they use a coarser grid than the zone index.
_CELL_SCALE_FACTOR = 2
_MAX_CELLS_ACROSS = 1024
_EDGE_ROW_BYTES = 96
_ENDPOINT_COLUMNS = {
    "x1": "pickup_x",
    "y1": "pickup_y",
    "x2": "dropoff_x",
    "y2": "dropoff_y",
}
_TRIP_COLUMNS = ("trip_id", *_ENDPOINT_COLUMNS.values())


def route_crossings(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Pair each trip with each ``zone`` where its route is both inside and outside one polygon.

    Rows include ``trip_id`` and the four coordinates. Only routes that intersect a boundary are
    shuffled. Nearly all have only proper intersections and need no further check; the few that hit
    a vertex, end on an edge or overlap one are resolved by classifying their subsegments.
    """
    edges = zones.features.select("feature_idx", "zone", inline("segments")).selectExpr(
        "feature_idx",
        "zone",
        *[f"{name} AS other_{name}" for name in _ENDPOINT_COLUMNS],
    )
    edge_index, n_index_rows = checkpoint_with_count(
        _cells_along(edges, "other_", zones)
    )

    def join_intersecting_edges(df: DataFrame) -> DataFrame:
        routes = df.selectExpr(
            "*",
            *[
                f"{to_lattice(column)} AS route_{name}"
                for name, column in _ENDPOINT_COLUMNS.items()
            ],
        )
        index_bytes = n_index_rows * (_EDGE_ROW_BYTES + zones.name_bytes)
        candidates = size_aware_join(
            _cells_along(routes, "route_", zones),
            edge_index,
            ["_column", "_row"],
            index_bytes,
        )
        return candidates.filter(
            f"{boxes_intersect('route_', 'other_')} AND {straddle('route_', 'other_')}"
        )

    matches = checkpoint(
        join_intersecting_edges(trips.select(*_TRIP_COLUMNS))
        .groupBy(*_TRIP_COLUMNS, "zone")
        .agg(
            expr(f"bool_and({straddle('route_', 'other_', strictly=True)}) AS cleanly")
        )
    )
    ambiguous = matches.filter("NOT cleanly").withColumnRenamed("zone", "doubtful_zone")
    confirmed = _find_boundary_crossings(
        join_intersecting_edges(ambiguous).filter("zone = doubtful_zone")
    )
    return matches.filter("cleanly").drop("cleanly").union(confirmed)


def _find_boundary_crossings(segment_pairs: DataFrame) -> DataFrame:
    """Return trip-zone pairs with route subsegments on both sides of one polygon's boundary."""

    def directed_route_sql(is_forward: str, start: int, end: int) -> str:
        fields = [
            f"route_{c}{old} AS own_{c}{new}"
            for new, old in ((1, start), (2, end))
            for c in "xy"
        ]
        return f"struct({is_forward} AS onward, {', '.join(fields)})"

    # Classify in both directions so the subsegment before the first node is included.
    intersections = with_nodes(
        segment_pairs.repartition("trip_id"), "route_", "other_"
    ).selectExpr(
        "*",
        f"inline(array({directed_route_sql('true', 1, 2)}, {directed_route_sql('false', 2, 1)}))",
    )
    return (
        classify_subsegments(
            intersections,
            [*_TRIP_COLUMNS, "zone", "feature_idx", "onward"],
            is_polygon="true",
        )
        .groupBy(*_TRIP_COLUMNS, "zone", "feature_idx")
        .agg(
            expr("bool_or(place = 'inside') AND bool_or(place = 'outside') AS crosses")
        )
        .filter("crosses")
        .select(*_TRIP_COLUMNS, "zone")
        .distinct()
    )


def routes_crossing_zones(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count the trips crossing each zone's boundary, and those with neither endpoint inside it."""
    crossings = zones.containing(
        route_crossings(trips, zones), "pickup_x", "pickup_y", "at_pickup"
    )
    crossings = zones.containing(crossings, "dropoff_x", "dropoff_y", "at_dropoff")
    flagged_crossings = crossings.selectExpr(
        "zone", "NOT array_contains(concat(at_pickup, at_dropoff), zone) AS through"
    )
    all_zones = zones.features.selectExpr("zone", "boolean(NULL)")
    return (
        flagged_crossings.union(all_zones)
        .groupBy("zone")
        .agg(
            count("through").alias("n_crossing"), count_if("through").alias("n_through")
        )
    )


def _cells_along(segments: DataFrame, s: str, zones: ZoneMap) -> DataFrame:
    """Explode each segment into one row per grid cell it passes through, clipped to the map.

    Segments are traversed column by column, with a margin to allow for rounding error.
    """
    min_cell_size = max(
        zones.cell_size * _CELL_SCALE_FACTOR, zones.extent / _MAX_CELLS_ACROSS
    )
    cell_size = 2.0 ** math.ceil(math.log2(min_cell_size))
    margin = double(cell_size / 1024)

    def explode_cells_sql(start: str, end: str, centre: float) -> str:
        lower, upper = (
            double(centre + sign * (zones.extent / 2 + cell_size)) for sign in (-1, 1)
        )
        first = f"floor(greatest({start}, {lower}) / {double(cell_size)})"
        last = f"floor(least({end}, {upper}) / {double(cell_size)})"
        return f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL))"

    def interpolate_y_sql(column: str, y_if_vertical: str) -> str:
        x = f"least(greatest({column} * {double(cell_size)}, {segment_min(s, 'x')}), {segment_max(s, 'x')})"
        interpolated_y = f"{s}y1 + ({x} - {s}x1) / ({s}x2 - {s}x1) * ({s}y2 - {s}y1)"
        return f"IF({s}x1 = {s}x2, {y_if_vertical}, {interpolated_y})"

    min_y = f"least(_entry, _exit) - {margin}"
    max_y = f"greatest(_entry, _exit) + {margin}"
    return (
        segments.selectExpr(
            "*",
            f"{explode_cells_sql(segment_min(s, 'x'), segment_max(s, 'x'), zones.centre[0])} AS _column",
        )
        .selectExpr(
            "*",
            f"{interpolate_y_sql('_column', f'{s}y1')} AS _entry",
            f"{interpolate_y_sql('(_column + 1)', f'{s}y2')} AS _exit",
        )
        .selectExpr("*", f"{explode_cells_sql(min_y, max_y, zones.centre[1])} AS _row")
        .drop("_entry", "_exit")
    )
