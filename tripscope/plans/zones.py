"""Zone assignment and borough-level trip reports."""

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import cleaning, traffic
from tripscope.operators.spatial import nearest, routes
from tripscope.plans import inputs
from tripscope.plans import shared_sql as sql
from tripscope.sources.tables import read_table


def rank_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the borough polygons by the priority used to resolve overlaps."""
    ranked_zones = inputs.load_boroughs(spark, data_dir).ranked()
    return ranked_zones.withColumnsRenamed({"code": "borough_code", "zone": "borough"})


RANK_ZONES_SQL = f"""
WITH {sql.ZONES}
SELECT id AS feature_idx, code AS borough_code, zone AS borough, area, priority FROM zones"""


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pickup and drop-off boroughs to each trip, using ``NA`` where none matches."""
    zoned_trips = inputs.load_boroughs(spark, data_dir).assign_ends(
        read_table(spark, data_dir, "trips")
    )
    return zoned_trips.select("trip_id", "pickup_zone", "dropoff_zone")


ASSIGN_ZONES_SQL = (
    f"WITH {sql.zoned('trips')} SELECT trip_id, pickup_zone, dropoff_zone FROM zoned"
)


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per borough before and after removing trips with a zero coordinate."""
    trips = cleaning.filter_duration(read_table(spark, data_dir, "trips"))
    return traffic.trips_by_zone(trips, inputs.load_boroughs(spark, data_dir))


TRIPS_BY_ZONE_SQL = f"""
WITH {sql.zoned("trips")}
SELECT dropoff_zone AS zone, count(*) AS n_trips, count(*) FILTER ({sql.HAS_COORDINATES}) AS n_clean
FROM zoned WHERE {sql.HAS_PLAUSIBLE_DURATION} GROUP BY ALL"""


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, tips and gain by origin-destination borough pair."""
    return traffic.zone_flows(
        inputs.load_clean_trips(spark, data_dir), inputs.load_boroughs(spark, data_dir)
    )


ZONE_FLOWS_SQL = f"""
WITH {sql.CLEAN}, {sql.zoned("clean")}
SELECT pickup_zone, dropoff_zone, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS origin_share,
       avg({sql.SECONDS}) AS avg_seconds, avg(tip_amount) AS avg_tip,
       avg(total_amount - 0.61 * trip_distance) AS avg_gain
FROM zoned GROUP BY pickup_zone, dropoff_zone"""


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct driver count by pickup borough, per day and over the whole period."""
    trips = inputs.load_clean_trips(spark, data_dir)
    return traffic.approx_active_drivers(trips, inputs.load_boroughs(spark, data_dir))


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest borough and its distance in degrees for drop-offs outside all boroughs."""
    trips = inputs.load_clean_trips(spark, data_dir)
    zones = inputs.load_boroughs(spark, data_dir)
    return nearest.nearest_zone(trips, "trip_id", "dropoff_x", "dropoff_y", zones)


NEAREST_ZONE_SQL = f"""
WITH {sql.CLEAN}, {sql.ZONES}, {sql.endpoints_in_polygons("clean")},
offsets AS (
    SELECT trip_id, id, (px - x1)::DOUBLE AS ox, (py - y1)::DOUBLE AS oy,
           (x2 - x1)::DOUBLE AS dx, (y2 - y1)::DOUBLE AS dy,
           IF(dx = 0 AND dy = 0, 0,
              greatest(0, least(1, (ox * dx + oy * dy) / (dx * dx + dy * dy)))) AS t
    FROM clean JOIN (FROM points ANTI JOIN inside USING (x, y))
         ON x = dropoff_x AND y = dropoff_y, edges
),
distances AS (
    SELECT trip_id, id, min(sqrt((ox - t * dx) ** 2 + (oy - t * dy) ** 2)) / 1e9 AS own
    FROM offsets GROUP BY trip_id, id
    QUALIFY own <= min(own) OVER (PARTITION BY trip_id) + 1e-10
)
SELECT trip_id, arg_min(zone, priority) AS zone, min(own) AS distance
FROM distances JOIN zones USING (id) GROUP BY trip_id"""


def routes_crossing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count straight-line routes crossing each borough's border, and those only passing through."""
    trips = inputs.load_clean_trips(spark, data_dir)
    zones = inputs.load_boroughs(spark, data_dir)
    return routes.routes_crossing_zones(trips, zones).withColumnRenamed(
        "zone", "borough"
    )
