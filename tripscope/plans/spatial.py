"""Spatial joins between map features, boroughs and trips."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.documents import feature_property
from tripscope.operators.spatial import joins, reports
from tripscope.operators.spatial.shapes import ShapeSet
from tripscope.operators.zones import NAME_PROPERTY
from tripscope.plans import inputs
from tripscope.plans import shared_sql as sql
from tripscope.scaling.tasks import run_concurrently
from tripscope.sources.tables import read_table

# Maximum distance between neighbouring map features, in degrees (about five metres).
NEIGHBOUR_DISTANCE = 0.0000505


def _borough_shapes(spark: SparkSession, data_dir: str) -> ShapeSet:
    return ShapeSet(read_table(spark, data_dir, "boroughs"), "feature_idx")


def _shapes_and_boroughs(spark: SparkSession, data_dir: str) -> list[ShapeSet]:
    return run_concurrently(
        spark,
        [
            partial(loader, spark, data_dir)
            for loader in (inputs.shapes, _borough_shapes)
        ],
    )


def _borough_names(
    spark: SparkSession, data_dir: str, key: str, name: str
) -> DataFrame:
    borough = feature_property(
        "properties_json", NAME_PROPERTY, "string", required=True
    )
    return (
        read_table(spark, data_dir, "boroughs")
        .select("feature_idx", borough)
        .toDF(key, name)
    )


def join_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature pairs where the first contains the second, e.g. a lot and its building."""
    return joins.join_contains(inputs.shapes(spark, data_dir))


def join_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature pairs of the same dimension that partially overlap."""
    return joins.join_overlaps(inputs.shapes(spark, data_dir))


def join_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature pairs that intersect only at their boundaries, e.g. adjacent lots."""
    return joins.join_touches(inputs.shapes(spark, data_dir))


def join_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature pairs that cross, e.g. a lot and a lane that extends beyond it."""
    return joins.join_crosses(inputs.shapes(spark, data_dir))


def join_distance(
    spark: SparkSession, data_dir: str, max_distance: float = NEIGHBOUR_DISTANCE
) -> DataFrame:
    """Return feature pairs at most ``max_distance`` degrees apart, with their distance."""
    return joins.join_distance(inputs.shapes(spark, data_dir), max_distance)


def join_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each map feature to every borough polygon that contains it."""
    pairs = joins.join_within(*_shapes_and_boroughs(spark, data_dir))
    named_pairs = pairs.join(_borough_names(spark, data_dir, "b_id", "borough"), "b_id")
    return named_pairs.selectExpr("a_id AS shape_id", "b_id AS feature_idx", "borough")


def join_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each map feature to every borough that it does not intersect."""
    shapes, boroughs = _shapes_and_boroughs(spark, data_dir)
    borough_names = _borough_names(spark, data_dir, "b_id", "group")
    return joins.join_disjoint(shapes, boroughs, borough_names).toDF(
        "shape_id", "borough"
    )


def shapes_outside_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map features that do not intersect any borough."""
    outside_ids = joins.disjoint_from_all(*_shapes_and_boroughs(spark, data_dir)).toDF(
        "shape_id"
    )
    shapes = read_table(spark, data_dir, "shapes").select(
        "shape_id", "sheet_id", "layer"
    )
    return shapes.join(outside_ids, "shape_id", "semi")


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the borough map for adjacent, overlapping and duplicate polygons."""
    return (
        joins.join_relations(_borough_shapes(spark, data_dir))
        .join(_borough_names(spark, data_dir, "a_id", "a_borough"), "a_id")
        .join(_borough_names(spark, data_dir, "b_id", "b_borough"), "b_id")
        .selectExpr(
            "a_id AS a_idx", "b_id AS b_idx", "a_borough", "b_borough", "relation"
        )
    )


def trips_per_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs inside each lot, building and permit area."""
    return reports.trips_per_shape(
        inputs.load_clean_trips(spark, data_dir), inputs.shapes(spark, data_dir)
    )


TRIPS_PER_SHAPE_SQL = f"""
WITH {sql.CLEAN}, {sql.polygon_edges("shapes", "shape_id")}, {sql.endpoints_in_polygons("clean")},
pickups AS (
    SELECT id, count(*) AS n FROM clean JOIN inside ON x = pickup_x AND y = pickup_y GROUP BY id
),
dropoffs AS (
    SELECT id, count(*) AS n, avg(tip_amount) AS mean_tip
    FROM clean JOIN inside ON x = dropoff_x AND y = dropoff_y GROUP BY id
)
SELECT id AS shape_id, coalesce(p.n, 0) AS n_pickups, coalesce(d.n, 0) AS n_dropoffs, mean_tip
FROM areas LEFT JOIN pickups p USING (id) LEFT JOIN dropoffs d USING (id)"""


def connected_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lots into blocks, defined as the connected components of adjacent lots."""
    lots = ShapeSet(
        inputs.load_geojson_table(spark, data_dir, "shapes").filter("layer = 'lot'")
    )
    return reports.connected_blocks(lots).withColumnRenamed("n_shapes", "n_lots")
