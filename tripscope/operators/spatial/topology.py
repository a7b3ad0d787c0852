"""Topological relations between shapes, derived from the locations of their subsegments.

Subsegments that start at a node are classified by ``nodes``, and those at the start of a path by
a point-in-polygon join. All named relations of the DE-9IM model (Clementini, Di Felice and
van Oosterom, 1993) follow from which subsegment locations occur.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.planar import straddle
from tripscope.operators.spatial.grid import nearby_segments
from tripscope.operators.spatial.nodes import (
    NODE,
    is_at_endpoint,
    classify_subsegments,
    with_nodes,
)
from tripscope.operators.spatial.shapes import ShapeSet
from tripscope.operators.spatial.tiles import points_in_tiles
from tripscope.scaling.tasks import run_concurrently

_PAIR_COLUMNS = ("a_id", "b_id", "a_dim", "b_dim", "a_n_paths", "b_n_paths")
_SEGMENT_COLUMNS = ("seq", "x1", "y1", "x2", "y2", "opens", "closes")


def relate(left: ShapeSet, right: ShapeSet | None = None) -> DataFrame:
    """Return one row per intersecting pair of deduplicated shapes.

    ``left`` is self-joined if ``right`` is omitted. The result has ``a_id``, ``b_id``, ``a_dim``,
    ``b_dim`` and four flags: ``interiors_meet``, ``share_stretch`` (their lines overlap),
    ``a_sticks_out`` (a has a point outside b) and ``b_sticks_out`` (b has a point outside a).
    """
    node_flags, contained_starts = run_concurrently(
        left.members.sparkSession,
        [
            lambda: _aggregate_by_node(find_intersecting_segments(left, right)),
            lambda: find_contained_starts(left, right),
        ],
    )
    start_flags = contained_starts.selectExpr(
        *_PAIR_COLUMNS,
        "of_a AS a_inside",
        "NOT of_a AS b_inside",
        "bigint(of_a) AS a_starts",
        "bigint(NOT of_a) AS b_starts",
    )
    flag_columns = (
        "a_inside",
        "b_inside",
        "a_outside",
        "b_outside",
        "along",
        "against",
        "inner_node",
    )
    pair_flags = (
        node_flags.unionByName(start_flags, allowMissingColumns=True)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            *[F.expr(f"bool_or({flag}) IS TRUE AS {flag}") for flag in flag_columns],
            *[F.sum(name).alias(name) for name in ("a_starts", "b_starts")],
        )
    )
    both_polygons = "a_dim = 2 AND b_dim = 2"

    def intersects_exterior_sql(own: str, other: str) -> str:
        # A path that starts neither on nor inside the other shape starts in its exterior. A polygon
        # also has area outside the other if the other's boundary passes through its interior or
        # overlaps its boundary in the opposite direction.
        return f"""{own}_outside OR {own}_starts < {own}_n_paths OR {own}_dim > {other}_dim
                   OR ({both_polygons} AND ({other}_inside OR against)) AS {own}_sticks_out"""

    return pair_flags.selectExpr(
        *_PAIR_COLUMNS[:4],
        f"""a_inside OR b_inside OR ({both_polygons} AND along)
            OR (a_dim < 2 AND b_dim < 2 AND (inner_node OR along OR against)) AS interiors_meet""",
        "along OR against AS share_stretch",
        intersects_exterior_sql("a", "b"),
        intersects_exterior_sql("b", "a"),
    )


def find_intersecting_segments(
    left: ShapeSet, right: ShapeSet | None = None
) -> DataFrame:
    """Return the pairs of segments that intersect."""
    return nearby_segments(
        left.segments, right and right.segments, condition=straddle("a_", "b_")
    )


def find_contained_starts(left: ShapeSet, right: ShapeSet | None = None) -> DataFrame:
    """Return one row per path that starts strictly inside the other shape.

    ``of_a`` is true if the path belongs to shape a.
    """
    if right is None:
        matches = _join_starts_to_polygons(left, left).filter("id != shape.id")
        matches = matches.selectExpr("*", "id < shape.id AS of_a")
    else:
        matches = _join_starts_to_polygons(left, right).selectExpr("*", "true AS of_a")
        matches = matches.union(
            _join_starts_to_polygons(right, left).selectExpr("*", "false AS of_a")
        )
    polygon_exprs = {"id": "shape.id", "dim": "2", "n_paths": "shape.n_paths"}
    return matches.selectExpr(
        *[
            f"IF(of_a, {name}, {expr}) AS a_{name}"
            for name, expr in polygon_exprs.items()
        ],
        *[
            f"IF(of_a, {expr}, {name}) AS b_{name}"
            for name, expr in polygon_exprs.items()
        ],
        "of_a",
    )


def _join_starts_to_polygons(paths: ShapeSet, polygons: ShapeSet) -> DataFrame:
    start_points = paths.segments.rows.filter("opens").select(
        "id", "dim", "n_paths", "x1", "y1"
    )
    return points_in_tiles(start_points, "x1", "y1", polygons.tiles)


def _aggregate_by_node(segment_pairs: DataFrame) -> DataFrame:
    """Aggregate subsegment location flags and path-start counts per shape pair and node."""

    def role_struct_sql(of_a: str, own: str, other: str) -> str:
        fields = [
            f"{own}{name} AS own_{name}, {other}{name} AS other_{name}"
            for name in _SEGMENT_COLUMNS
        ]
        return f"struct({of_a} AS of_a, {', '.join(fields)})"

    # Repartition by shape pair once so the aggregations below need no further shuffle.
    intersections = with_nodes(
        segment_pairs.repartition("a_id", "b_id"), "a_", "b_"
    ).selectExpr(
        *_PAIR_COLUMNS,
        *NODE,
        f"inline(array({role_struct_sql('true', 'a_', 'b_')}, {role_struct_sql('false', 'b_', 'a_')}))",
    )
    endpoint_count = f"""int(other_opens AND {is_at_endpoint("other_", 1)})
               + int(other_closes AND {is_at_endpoint("other_", 2)})"""
    subsegments = classify_subsegments(
        intersections,
        [*_PAIR_COLUMNS, "of_a", "own_seq"],
        "IF(of_a, b_dim, a_dim) = 2",
        F.expr(f"bool_or(own_opens AND {is_at_endpoint('own_', 1)}) AS starts"),
        F.expr(f"sum({endpoint_count}) AS other_ends"),
    )
    shape_aggregates = [
        F.expr(sql)
        for side, side_filter in (("a", "of_a"), ("b", "NOT of_a"))
        for sql in (
            f"bool_or({side_filter} AND place = 'inside') AS {side}_inside",
            f"bool_or({side_filter} AND place = 'outside') AS {side}_outside",
            f"count_if({side_filter} AND starts) AS {side}_starts",
        )
    ]
    return subsegments.groupBy(*_PAIR_COLUMNS, *NODE).agg(
        *shape_aggregates,
        F.expr("bool_or(place = 'along') AS along"),
        F.expr("bool_or(place = 'against') AS against"),
        # Mod-2 rule: a node is on a line's boundary if an odd number of its endpoints lie there.
        F.expr("bool_and(other_ends % 2 = 0) AS inner_node"),
    )
