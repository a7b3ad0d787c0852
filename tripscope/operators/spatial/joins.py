"""Spatial joins on planar predicates, evaluated with no tolerance.

Each join takes one or two ``ShapeSet`` inputs and returns ``a_id``, ``b_id`` pairs. Self-joins do
not pair a shape with itself, and return each pair once for symmetric relations, lower id first.

A shape's *interior* excludes its boundary: a polygon's rings, or the points where an odd number of
a line's endpoints coincide (the mod-2 rule). Holes belong to the exterior, and a multi-part
geometry is treated as one shape.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
)

from tripscope.functions.planar import (
    UNITS_PER_DEGREE,
    boxes_intersect,
    squared_distance,
    straddle,
    to_degrees,
)
from tripscope.operators.spatial.grid import nearby_segments
from tripscope.operators.spatial.shapes import ShapeSet
from tripscope.operators.spatial.topology import (
    find_intersecting_segments,
    relate,
    find_contained_starts,
)
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint_with_metrics
from tripscope.scaling.tasks import evaluate_once

# Spatial predicates, expressed over the flags returned by ``relate``.
CONTAINS = "interiors_meet AND NOT b_sticks_out"
WITHIN = "interiors_meet AND NOT a_sticks_out"
TOUCHES = "NOT interiors_meet"
OVERLAPS = """a_dim = b_dim AND IF(a_dim = 1, share_stretch, interiors_meet)
              AND a_sticks_out AND b_sticks_out"""
CROSSES = """interiors_meet AND CASE WHEN a_dim < b_dim THEN a_sticks_out
                                     WHEN a_dim > b_dim THEN b_sticks_out
                                     ELSE a_dim = 1 AND NOT share_stretch END"""

_GROUPS_PER_BLOCK = 1024


def join_contains(left: ShapeSet, right: ShapeSet | None = None) -> DataFrame:
    """Return pairs where a contains b: their interiors intersect and no point of b is outside a."""
    relations = relate(left, right)
    if right:
        return _expand_duplicates(
            relations.filter(CONTAINS).select("a_id", "b_id"), left, right
        )
    directed_pairs = relations.selectExpr(
        f"stack(2, a_id, b_id, {CONTAINS}, b_id, a_id, {WITHIN}) AS (a_id, b_id, holds)"
    )
    pairs = (
        directed_pairs.filter("holds").drop("holds").union(_duplicate_self_pairs(left))
    )
    return _expand_duplicates(pairs, left, left).filter("a_id != b_id")


def join_within(left: ShapeSet, right: ShapeSet | None = None) -> DataFrame:
    """Return pairs where b contains a."""
    if right:
        return _expand_duplicates(
            relate(left, right).filter(WITHIN).select("a_id", "b_id"), left, right
        )
    return join_contains(left).selectExpr("b_id AS a_id", "a_id AS b_id")


def join_overlaps(left: ShapeSet, right: ShapeSet | None = None) -> DataFrame:
    """Return overlapping pairs with their ``dimension``.

    Both shapes and the intersection of their interiors must have the same dimension, and neither
    shape may cover the other.
    """
    pairs = (
        relate(left, right)
        .filter(OVERLAPS)
        .selectExpr("a_id", "b_id", "a_dim AS dimension")
    )
    return _expand_symmetric_pairs(pairs, left, right)


def join_touches(left: ShapeSet, right: ShapeSet | None = None) -> DataFrame:
    """Return pairs that intersect but have disjoint interiors."""
    return _expand_symmetric_pairs(
        relate(left, right).filter(TOUCHES).select("a_id", "b_id"), left, right
    )


def join_crosses(left: ShapeSet, right: ShapeSet | None = None) -> DataFrame:
    """Return pairs that cross.

    Two lines cross if their interiors intersect only at points. A shape crosses one of higher
    dimension if it lies partly inside and partly outside it.
    """
    return _expand_symmetric_pairs(
        relate(left, right).filter(CROSSES).select("a_id", "b_id"), left, right
    )


def join_distance(
    left: ShapeSet, max_distance: float, right: ShapeSet | None = None
) -> DataFrame:
    """Return pairs at most ``max_distance`` degrees apart with ``distance`` (0 if intersecting)."""
    if max_distance < 0:
        raise ValueError(f"max_distance must not be negative: {max_distance}")
    candidates = nearby_segments(
        left.segments, right and right.segments, max_distance * UNITS_PER_DEGREE
    )
    # The minimum distance between non-intersecting segments occurs at one of their endpoints.
    endpoint_distances = [
        squared_distance(
            segment_prefix, f"{point_prefix}x{endpoint}", f"{point_prefix}y{endpoint}"
        )
        for point_prefix, segment_prefix in (("a_", "b_"), ("b_", "a_"))
        for endpoint in (1, 2)
    ]
    intersects = expr(f"{boxes_intersect('a_', 'b_')} AND {straddle('a_', 'b_')}")
    squared_distances = (
        evaluate_once(candidates, meet=intersects)
        .selectExpr(
            "a_id",
            "b_id",
            f"IF(meet, 0, least({', '.join(endpoint_distances)})) AS squared",
        )
        .union(find_contained_starts(left, right).selectExpr("a_id", "b_id", "0D"))
    )
    pairs = (
        squared_distances.groupBy("a_id", "b_id")
        .agg(expr(f"{to_degrees('sqrt(min(squared))')} AS distance"))
        .filter(col("distance") <= max_distance)
    )
    if right:
        return _expand_duplicates(pairs, left, right)
    return _expand_symmetric_pairs(pairs, left, None).union(
        _pairs_among_duplicates(left).selectExpr("*", "0D")
    )


def join_relations(left: ShapeSet, right: ShapeSet | None = None) -> DataFrame:
    """Return each intersecting pair with the first matching ``relation`` of a to b.

    The order is ``touches``, ``equals``, ``contains``, ``within``, ``crosses``, ``overlaps``.
    """
    preserves_order = "true" if right else "a_id < b_id"
    relation_sql = f"""CASE WHEN {TOUCHES} THEN 'touches'
                        WHEN {CONTAINS} AND {WITHIN} THEN 'equals'
                        WHEN {CONTAINS} THEN IF({preserves_order}, 'contains', 'within')
                        WHEN {WITHIN} THEN IF({preserves_order}, 'within', 'contains')
                        WHEN {CROSSES} THEN 'crosses'
                        ELSE 'overlaps' END AS relation"""
    pairs = _expand_duplicates(relate(left, right), left, right or left)
    labeled_pairs = pairs.selectExpr("a_id", "b_id", relation_sql)
    if right:
        return labeled_pairs
    return _lower_id_first(labeled_pairs).union(
        _pairs_among_duplicates(left).selectExpr("*", "'equals'")
    )


def join_intersects_deduplicated(
    left: ShapeSet, right: ShapeSet | None = None
) -> DataFrame:
    """Return intersecting pairs without expanding duplicate shapes, to keep the result small."""
    segment_matches = find_intersecting_segments(left, right).select("a_id", "b_id")
    return segment_matches.union(
        find_contained_starts(left, right).select("a_id", "b_id")
    ).distinct()


def disjoint_from_all(left: ShapeSet, right: ShapeSet) -> DataFrame:
    """Return the ``a_id`` of each shape in ``left`` that intersects no shape in ``right``."""
    intersecting_pairs = join_intersects_deduplicated(left, right).hint("merge")
    return left.with_copies(
        left.originals.selectExpr("id AS a_id").join(
            intersecting_pairs, "a_id", "anti"
        ),
        "a_id",
    )


def join_disjoint(
    left: ShapeSet, right: ShapeSet, groups: DataFrame | None = None
) -> DataFrame:
    """Pair each ``a_id`` in ``left`` with every ``group`` in ``right`` that it does not intersect.

    ``groups`` maps each ``b_id`` to a ``group``; by default, each shape is its own group. The
    output is inherently large, but geometry is only evaluated for intersecting shapes: the groups
    a shape intersects are subtracted from the set of all groups, one block of groups at a time.
    """
    if groups is None:
        groups = right.members.selectExpr("id AS b_id", "id AS group")
    groups, metrics = checkpoint_with_metrics(
        groups,
        n_rows="count(*)",
        n_bytes="coalesce(sum(64 + octet_length(string(group))), 0)",
    )
    n_blocks = metrics["n_rows"] // _GROUPS_PER_BLOCK + 1
    groups = groups.withColumn("block", expr(f"int(pmod(xxhash64(group), {n_blocks}))"))
    groups_by_block = groups.groupBy("block").agg(collect_set("group").alias("listed"))

    intersecting_pairs = size_aware_join(
        right.with_copies(join_intersects_deduplicated(left, right), "b_id"),
        groups,
        ["b_id"],
        metrics["n_bytes"],
    )
    shape_blocks = left.originals.selectExpr(
        "id AS a_id", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    intersecting_groups = (
        shape_blocks.unionByName(intersecting_pairs, allowMissingColumns=True)
        .groupBy("a_id", "block")
        .agg(collect_set("group").alias("met"))
    )
    joined = size_aware_join(
        left.with_copies(intersecting_groups, "a_id"),
        groups_by_block,
        ["block"],
        metrics["n_bytes"],
    )
    return joined.select("a_id", explode(array_except("listed", "met")).alias("group"))


def _expand_duplicates(pairs: DataFrame, left: ShapeSet, right: ShapeSet) -> DataFrame:
    return right.with_copies(left.with_copies(pairs, "a_id"), "b_id")


def _expand_symmetric_pairs(
    pairs: DataFrame, left: ShapeSet, right: ShapeSet | None
) -> DataFrame:
    if right:
        return _expand_duplicates(pairs, left, right)
    return _lower_id_first(_expand_duplicates(pairs, left, left))


def _lower_id_first(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"a_id": least("a_id", "b_id"), "b_id": greatest("a_id", "b_id")}
    )


def _duplicate_self_pairs(shapes: ShapeSet) -> DataFrame:
    """Return a self-pair for each original shape that has duplicates."""
    return shapes.copies.filter("copy = original").selectExpr(
        "original AS a_id", "original AS b_id"
    )


def _pairs_among_duplicates(shapes: ShapeSet) -> DataFrame:
    return _expand_duplicates(_duplicate_self_pairs(shapes), shapes, shapes).filter(
        "a_id < b_id"
    )
