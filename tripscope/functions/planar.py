"""SQL fragments for planar geometry, used by the spatial operators to build expressions.

Coordinates are first snapped to a lattice of 1e-12 degrees and stored as integer-valued doubles.
The point (0.1, 0.3) then lies exactly on the line from (0, 0) to (1, 3), which it does not in
binary floating point. On the lattice, subtraction is exact and rounding of products is monotonic,
so ``orientation`` never has the wrong sign and is 0 for every collinear point.
With up to six decimal places and spans of up to 60 degrees it is 0 only for collinear points;
beyond that it can also be 0 for a point less than one lattice unit from the line.

A segment is identified by the prefix of its ``x1, y1, x2, y2`` columns, e.g. ``a_`` or ``edge.``.
"""

from tripscope.functions.columns import double

UNITS_PER_DEGREE = 1e12


def to_lattice(degrees: str) -> str:
    """Convert a coordinate from degrees to the nearest lattice unit."""
    return f"rint({degrees} * {double(UNITS_PER_DEGREE)})"


def to_degrees(units: str) -> str:
    """Convert a length from lattice units to degrees."""
    return f"({units} / {double(UNITS_PER_DEGREE)})"


def segment_min(s: str, axis: str) -> str:
    """Return the minimum coordinate of a segment on axis ``x`` or ``y``."""
    return f"least({s}{axis}1, {s}{axis}2)"


def segment_max(s: str, axis: str) -> str:
    """Return the maximum coordinate of a segment on axis ``x`` or ``y``."""
    return f"greatest({s}{axis}1, {s}{axis}2)"


def extent(s: str) -> str:
    """Return the length of the longer side of a segment's bounding box."""
    return f"greatest(abs({s}x2 - {s}x1), abs({s}y2 - {s}y1))"


def orientation(s: str, x: str, y: str) -> str:
    """Compute a point's orientation: positive left of the segment, negative right, 0 collinear."""
    return f"(({s}x2 - {s}x1) * ({y} - {s}y1) - ({s}y2 - {s}y1) * ({x} - {s}x1))"


def cross(s: str, t: str) -> str:
    """Compute the cross product of two segments' direction vectors; 0 if they are parallel."""
    return f"(({s}x2 - {s}x1) * ({t}y2 - {t}y1) - ({s}y2 - {s}y1) * ({t}x2 - {t}x1))"


def dot(s: str, t: str) -> str:
    """Compute the dot product of two segments' direction vectors."""
    return f"(({s}x2 - {s}x1) * ({t}x2 - {t}x1) + ({s}y2 - {s}y1) * ({t}y2 - {t}y1))"


def boxes_intersect(s: str, t: str) -> str:
    """Check whether the bounding boxes of two segments overlap or touch."""
    return " AND ".join(
        f"{segment_min(s, axis)} <= {segment_max(t, axis)} AND {segment_min(t, axis)} <= {segment_max(s, axis)}"
        for axis in "xy"
    )


def straddle(s: str, t: str, strictly: bool = False) -> str:
    """Check whether each segment touches or crosses the other's line.

    If their bounding boxes also intersect, the segments intersect. ``strictly`` requires a proper
    crossing, in the interior of both segments.
    """
    comparison = "< 0" if strictly else "<= 0"
    return " AND ".join(
        f"{orientation(p, q + 'x1', q + 'y1')} * {orientation(p, q + 'x2', q + 'y2')} {comparison}"
        for p, q in ((s, t), (t, s))
    )


def squared_distance(s: str, x: str, y: str) -> str:
    """Compute the squared distance from a point to a segment; exactly 0 on the segment."""

    def project_from(end: int) -> str:
        return (
            f"({x} - {s}x{end}) * ({s}x2 - {s}x1) + ({y} - {s}y{end}) * ({s}y2 - {s}y1)"
        )

    def squared_distance_to(end: int) -> str:
        return f"pow({x} - {s}x{end}, 2) + pow({y} - {s}y{end}, 2)"

    return f"""CASE WHEN {project_from(1)} <= 0 THEN {squared_distance_to(1)}
                    WHEN {project_from(2)} >= 0 THEN {squared_distance_to(2)}
                    ELSE pow({orientation(s, x, y)}, 2) / {dot(s, s)} END"""


def strictly_inside(edges: str, x: str, y: str) -> str:
    """Test point-in-polygon by ray casting: a rightward ray must cross an odd number of ``edges``.

    Edges must point upward. Each includes its lower endpoint and excludes its upper endpoint,
    so a ray through a vertex is counted correctly. A point on an edge is not inside.
    """
    side = orientation("edge.", x, y)
    return f"""(aggregate({edges}, false, (odd, edge) -> CASE
        WHEN {y} < edge.y1 OR {y} > edge.y2 OR {x} > {segment_max("edge.", "x")} THEN odd
        WHEN {x} < {segment_min("edge.", "x")} OR {side} > 0 THEN odd != ({y} < edge.y2)
        WHEN {side} < 0 THEN odd
    END) IS TRUE)"""
