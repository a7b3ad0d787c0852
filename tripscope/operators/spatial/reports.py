"""Reports on trips and map features, built on the spatial joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tripscope.functions.planar import to_lattice
from tripscope.operators.components import with_component
from tripscope.operators.density import trip_ends
from tripscope.operators.spatial.joins import join_intersects_deduplicated
from tripscope.operators.spatial.shapes import ShapeSet
from tripscope.operators.spatial.tiles import points_in_tiles
from tripscope.scaling.joins import size_aware_join

_BLOCK_BYTES = 64


def trips_per_shape(trips: DataFrame, shapes: ShapeSet) -> DataFrame:
    """Count pickups and drop-offs strictly inside each polygon and average the drop-offs' tips."""
    endpoints = trip_ends(trips, keep=["tip_amount"]).selectExpr(
        "is_pickup", "tip_amount", f"{to_lattice('x')} AS x", f"{to_lattice('y')} AS y"
    )
    matched_points = points_in_tiles(endpoints, "x", "y", shapes.tiles).select(
        "shape.id", "is_pickup", "tip_amount"
    )
    polygon_ids = shapes.originals.filter("dim = 2").select("id")
    counts = (
        matched_points.unionByName(polygon_ids, allowMissingColumns=True)
        .groupBy(col("id").alias("shape_id"))
        .agg(
            expr("count_if(is_pickup) AS n_pickups"),
            expr("count_if(NOT is_pickup) AS n_dropoffs"),
            expr("avg(tip_amount) FILTER (WHERE NOT is_pickup) AS mean_tip"),
        )
    )
    return shapes.with_copies(counts, "shape_id")


def connected_blocks(shapes: ShapeSet) -> DataFrame:
    """Group shapes into blocks, the connected components of their intersection graph.

    Each ``shape_id`` gets ``block_id``, the lowest id in its block, and ``n_shapes``, the block
    size. Duplicates are linked only to their original, not to each other.
    """
    edges = join_intersects_deduplicated(shapes).union(
        shapes.copies.filter("copy != original")
    )
    labelled = with_component(
        shapes.members.selectExpr("id AS shape_id"), "shape_id", edges
    )
    blocks = labelled.groupBy("component").agg(
        F.min("shape_id").alias("block_id"), count("*").alias("n_shapes")
    )
    return size_aware_join(
        labelled, blocks, ["component"], shapes.count * _BLOCK_BYTES
    ).drop("component")
