"""Slow reference planar geometry in exact rational arithmetic, used to verify spatial joins.

The algorithm is independent of the library's. It samples a point from every vertex, edge and face
of the overlay of two shapes, then locates that point relative to each shape.
"""

import json
import math
from fractions import Fraction
from itertools import combinations, pairwise

INTERIOR = "interior"
BOUNDARY = "boundary"
EXTERIOR = "exterior"
_UNITS_PER_DEGREE = 10**6


class Shape:
    """A non-empty GeoJSON geometry whose coordinates have up to six decimal places."""

    def __init__(self, geojson: dict):
        geometry_type = geojson["type"]
        coordinates = geojson["coordinates"]
        parts = coordinates if geometry_type.startswith("Multi") else [coordinates]
        self.dim = ["Point", "LineString", "Polygon"].index(
            geometry_type.removeprefix("Multi")
        )
        if self.dim == 0:
            parts = [[point, point] for point in parts]
        elif self.dim == 2:
            parts = [ring for rings in parts for ring in rings]
        paths = [
            [
                (round(x * _UNITS_PER_DEGREE), round(y * _UNITS_PER_DEGREE))
                for x, y in path
            ]
            for path in parts
        ]
        self.ends = [endpoint for path in paths for endpoint in (path[0], path[-1])]
        self.segments = [segment for path in paths for segment in pairwise(path)]
        self.box = _bounding_box([point for path in paths for point in path])

    def locate(self, point) -> str:
        """Classify the point as ``INTERIOR``, ``BOUNDARY`` or ``EXTERIOR``."""
        y = point[1]
        y_ceil, y_floor = math.ceil(y), math.floor(y)
        candidate_segments = [
            (a, b)
            for a, b in self.segments
            if min(a[1], b[1]) <= y_floor and y_ceil <= max(a[1], b[1])
        ]
        if any(_is_on_segment(point, segment) for segment in candidate_segments):
            return BOUNDARY if self.dim == 2 or self.ends.count(point) % 2 else INTERIOR
        crossings = sum(
            a[0] + Fraction(b[0] - a[0], b[1] - a[1]) * (y - a[1]) > point[0]
            for a, b in candidate_segments
            if (a[1] > y) != (b[1] > y)
        )
        return INTERIOR if self.dim == 2 and crossings % 2 else EXTERIOR


def parse_shapes(rows) -> dict[int, Shape]:
    """Parse ``(id, GeoJSON text)`` pairs into shapes by id, skipping null and empty geometries."""
    parsed = {shape_id: json.loads(text) for shape_id, text in rows if text}
    return {
        shape_id: Shape(geojson)
        for shape_id, geojson in parsed.items()
        if geojson["coordinates"]
    }


def relations(a: Shape, b: Shape) -> set[str]:
    """Return the spatial predicates that hold for ``(a, b)``; ``meets`` means they intersect."""
    if not boxes_within_distance(a.box, b.box):
        return set()
    intersection_matrix: dict[tuple[str, str], int] = {}
    for dim, point in _sample_points(a, b):
        intersection_matrix[a.locate(point), b.locate(point)] = dim
    if all(EXTERIOR in locations for locations in intersection_matrix):
        return set()
    interior_dim = intersection_matrix.get((INTERIOR, INTERIOR), -1)
    a_beyond_b = not _box_covers(b.box, a.box) or any(
        (location, EXTERIOR) in intersection_matrix for location in (INTERIOR, BOUNDARY)
    )
    b_beyond_a = not _box_covers(a.box, b.box) or any(
        (EXTERIOR, location) in intersection_matrix for location in (INTERIOR, BOUNDARY)
    )
    predicates = {
        "meets": True,
        "touches": interior_dim < 0,
        "contains": interior_dim >= 0 and not b_beyond_a,
        "within": interior_dim >= 0 and not a_beyond_b,
        "overlaps": a.dim == b.dim == interior_dim and a_beyond_b and b_beyond_a,
        "crosses": (a.dim == b.dim == 1 and interior_dim == 0)
        or (
            a.dim != b.dim
            and interior_dim >= 0
            and (a_beyond_b if a.dim < b.dim else b_beyond_a)
        ),
    }
    return {name for name, is_satisfied in predicates.items() if is_satisfied}


def distance(a: Shape, b: Shape) -> float:
    """Return the minimum distance between two shapes, in degrees."""
    if relations(a, b):
        return 0.0
    squared_distances = (
        _squared_distance(point, segment)
        for source, target in ((a, b), (b, a))
        for point in {point for segment in source.segments for point in segment}
        for segment in target.segments
    )
    return math.sqrt(min(squared_distances)) / _UNITS_PER_DEGREE


def route_crosses(route: Shape, polygon: Shape) -> bool:
    """Check if a single-segment route passes strictly inside and strictly outside the polygon."""
    if not boxes_within_distance(route.box, polygon.box):
        return False
    (segment,) = route.segments
    split_points = {
        *segment,
        *(a for a, _ in polygon.segments if _is_on_segment(a, segment)),
    }
    split_points.update(
        point
        for edge in polygon.segments
        if (point := _segment_intersection(edge, segment))
    )
    midpoints = [
        (Fraction(p[0] + q[0], 2), Fraction(p[1] + q[1], 2))
        for p, q in pairwise(sorted(split_points))
    ]
    return {INTERIOR, EXTERIOR} <= set(map(polygon.locate, midpoints))


def boxes_within_distance(a, b, degrees: float = 0) -> bool:
    """Check if two bounding boxes are at most ``degrees`` apart on both axes."""
    return all(
        max(a[i], b[i]) - min(a[i + 2], b[i + 2]) <= degrees * _UNITS_PER_DEGREE
        for i in (0, 1)
    )


def _sample_points(a: Shape, b: Shape):
    """Yield ``(dimension, point)`` for vertices, edges, then faces near the bounding box overlap."""
    left, bottom = (max(a.box[i], b.box[i]) - 1 for i in (0, 1))
    right, top = (min(a.box[i], b.box[i]) + 1 for i in (2, 3))
    window = (left, bottom, right, top)
    window_edges = pairwise(
        [(left, bottom), (right, bottom), (right, top), (left, top), (left, bottom)]
    )
    segments = [
        s
        for s in (*a.segments, *b.segments, *window_edges)
        if boxes_within_distance(_bounding_box(s), window)
    ]
    vertices = {point for segment in segments for point in segment}
    vertices.update(
        point
        for s, t in combinations(segments, 2)
        if (point := _segment_intersection(s, t))
    )
    vertices = {
        point for point in vertices if _box_covers(window, _bounding_box([point]))
    }
    yield from ((0, point) for point in vertices)
    for segment in segments:
        for p, q in pairwise(
            sorted(point for point in vertices if _is_on_segment(point, segment))
        ):
            yield 1, (Fraction(p[0] + q[0], 2), Fraction(p[1] + q[1], 2))
    if a.dim == b.dim == 2:
        for x1, x2 in pairwise(sorted({x for x, _ in vertices})):
            x = Fraction(x1 + x2, 2)
            crossing_ys = {
                p[1] + Fraction(q[1] - p[1], q[0] - p[0]) * (x - p[0])
                for p, q in segments
                if (p[0] < x) != (q[0] < x)
            }
            yield from (
                (2, (x, (y1 + y2) / 2)) for y1, y2 in pairwise(sorted(crossing_ys))
            )


def _bounding_box(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def _box_covers(outer, inner) -> bool:
    return all(outer[i] <= inner[i] and inner[i + 2] <= outer[i + 2] for i in (0, 1))


def _orientation(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _is_on_segment(point, segment) -> bool:
    return min(segment) <= point <= max(segment) and _orientation(*segment, point) == 0


def _segment_intersection(s, t):
    start_side = _orientation(*t, s[0])
    end_side = _orientation(*t, s[1])
    if (
        start_side * end_side >= 0
        or _orientation(*s, t[0]) * _orientation(*s, t[1]) >= 0
    ):
        return None
    return tuple(
        s[0][i] + Fraction(start_side, start_side - end_side) * (s[1][i] - s[0][i])
        for i in (0, 1)
    )


def _squared_distance(point, segment):
    (x1, y1), (x2, y2) = segment
    dx = x2 - x1
    dy = y2 - y1
    ox = point[0] - x1
    oy = point[1] - y1
    projection = min(max(Fraction(ox * dx + oy * dy, dx * dx + dy * dy or 1), 0), 1)
    return (ox - projection * dx) ** 2 + (oy - projection * dy) ** 2
