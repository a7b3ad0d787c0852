"""Segment noding and subsegment classification for pairs of shapes.

A *node* is a point where one shape's lines start or stop touching the other's. Splitting the lines
at every node yields *subsegments* that lie entirely inside the other shape, entirely outside it,
or along its lines. The segment directions at a subsegment's start node determine which.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripscope.functions.columns import double
from tripscope.functions.planar import cross, dot, orientation

NODE = ("node_x", "node_y")


def with_nodes(segment_pairs: DataFrame, s: str, t: str) -> DataFrame:
    """Explode each intersecting segment pair into its nodes: two if they overlap, otherwise one.

    Crossing points are snapped to the lattice, so they share a node with any vertex at that point.
    """

    def endpoint_sql(prefix: str, endpoint: int) -> str:
        return f"struct({prefix}x{endpoint} AS node_x, {prefix}y{endpoint} AS node_y)"

    def endpoints_sql(prefix: str) -> str:
        return f"{endpoint_sql(prefix, 1)}, {endpoint_sql(prefix, 2)}"

    orientations = {
        f"_off_{own}{endpoint}": orientation(
            other, f"{own}x{endpoint}", f"{own}y{endpoint}"
        )
        for own, other in ((s, t), (t, s))
        for endpoint in (1, 2)
    }
    fraction = f"_off_{s}1 / (_off_{s}1 - _off_{s}2)"
    intersection = ", ".join(
        f"rint({s}{c}1 + {fraction} * ({s}{c}2 - {s}{c}1)) AS node_{c}" for c in "xy"
    )
    nodes_sql = f"""CASE
        WHEN _off_{s}1 = 0 AND _off_{s}2 = 0 THEN array_distinct(array(
            greatest(least({endpoints_sql(s)}), least({endpoints_sql(t)})),
            least(greatest({endpoints_sql(s)}), greatest({endpoints_sql(t)}))))
        WHEN _off_{t}1 = 0 THEN array({endpoint_sql(t, 1)})
        WHEN _off_{t}2 = 0 THEN array({endpoint_sql(t, 2)})
        ELSE array(struct({intersection})) END"""
    return (
        segment_pairs.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in orientations.items()]
        )
        .selectExpr("*", f"inline({nodes_sql})")
        .drop(*orientations)
    )


def is_at_endpoint(prefix: str, endpoint: int) -> str:
    """Return SQL that checks whether the node is the segment's start (1) or end (2)."""
    return f"(node_x = {prefix}x{endpoint} AND node_y = {prefix}y{endpoint})"


def classify_subsegments(
    intersections: DataFrame,
    segment_keys: Sequence[str],
    is_polygon: str,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per segment and node, with the ``place`` of the subsegment starting there.

    ``intersections`` has one row per node of an ``own_`` and an ``other_`` segment. The columns in
    ``segment_keys`` identify the ``own_`` segment and the other shape. ``place`` is ``inside``,
    ``outside``, ``along`` (overlap in the same direction), ``against`` (overlap in the opposite
    direction), or null if no new subsegment starts at the node.
    """

    def angle_sql(sign: str, excluded_endpoint: int) -> str:
        """Return SQL for the anticlockwise angle from the ``own_`` direction to an ``other_`` ray.

        The angle is null if the other segment does not extend from the node along that ray.
        """
        cross_product = sign + cross("own_", "other_")
        dot_product = sign + dot("own_", "other_")
        angle = f"atan2({cross_product}, {dot_product}) + IF({cross_product} < 0, {double(math.tau)}, 0)"
        return f"IF({is_at_endpoint('own_', 2)} OR {is_at_endpoint('other_', excluded_endpoint)}, NULL, {angle})"

    def offset_sql(x: str, y: str) -> str:
        """Return SQL for a collinear point's exact, signed Manhattan distance along ``own_``."""
        return f"({x} - own_x1) * sign(own_x2 - own_x1) + ({y} - own_y1) * sign(own_y2 - own_y1)"

    overlap_end = f"greatest({offset_sql('other_x1', 'other_y1')}, {offset_sql('other_x2', 'other_y2')})"
    subsegments = (
        intersections.selectExpr(
            "*",
            f"{is_at_endpoint('own_', 2)} AS stops",
            f"{offset_sql(*NODE)} AS progress",
            f"{angle_sql('', 2)} AS to_outgoing",
            f"{angle_sql('-', 1)} AS to_incoming",
            f"IF({cross('own_', 'other_')} = 0, {overlap_end}, NULL) AS together_until",
        )
        .groupBy(*segment_keys, *NODE)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("stops", "progress", "together_until")
            ],
            *[F.min(name).alias(name) for name in ("to_outgoing", "to_incoming")],
            *aggregates,
        )
    )
    # A third segment can create a node in the middle of a collinear overlap.
    running_window = Window.partitionBy(*segment_keys).orderBy("progress")
    # A polygon's interior is to the left of its edges, so an anticlockwise sweep that starts in
    # the interior reaches an incoming edge first.
    location_sql = f"""CASE WHEN to_outgoing = 0 THEN 'along'
                     WHEN to_incoming = 0 THEN 'against'
                     WHEN stops OR progress < together_until THEN NULL
                     WHEN {is_polygon} AND to_incoming < to_outgoing THEN 'inside'
                     ELSE 'outside' END"""
    return subsegments.withColumn(
        "together_until", F.max("together_until").over(running_window)
    ).withColumn("place", expr(location_sql))
