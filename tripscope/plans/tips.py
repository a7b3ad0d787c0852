"""Tip distribution reports, and maps of tips and demand."""

from pyspark.sql import DataFrame, SparkSession

from tripscope.models import clusters
from tripscope.operators import density, tips
from tripscope.plans import inputs
from tripscope.plans import shared_sql as sql
from tripscope.scaling.lineage import checkpoint

_BIN_EDGES_CTE = """
edges AS (
    SELECT i::INT AS i, lo, hi, IF(i = 15, hi, lo + (i * (hi - lo)) / 15) AS edge
    FROM (SELECT min(tip_amount) AS lo, max(tip_amount) AS hi, unnest(range(16)) AS i
          FROM clean WHERE tip_amount <= 20 HAVING count(*) > 0)
)"""
_CITY_BOUNDS_FILTER = "x > -74.2 AND x < -73.6 AND y > 40.5 AND y < 41"
_GRID_CELL_COLUMNS = "floor(256 * x)::INT AS cell_x, floor(256 * y)::INT AS cell_y"
_TIP_BUCKETS_CTE = f"""{_BIN_EDGES_CTE},
mapped AS (
    SELECT trip_id, dropoff_x AS x, dropoff_y AS y, tip_amount,
           (SELECT max(i) FROM edges WHERE edge <= tip_amount AND tip_amount <= 1000) AS tip_bucket
    FROM clean WHERE {_CITY_BOUNDS_FILTER}
)"""
_ENDPOINTS_CTE = f"""
ends AS (
    SELECT *, {_GRID_CELL_COLUMNS}
    FROM (SELECT *, true AS is_pickup, pickup_ts AS ts, pickup_x AS x, pickup_y AS y FROM clean
          UNION ALL SELECT *, false, dropoff_ts, dropoff_x, dropoff_y FROM clean)
    WHERE {_CITY_BOUNDS_FILTER}
)"""


def mean_tip_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip and evaluate it as a baseline prediction for every trip."""
    return tips.mean_baseline(inputs.load_clean_trips(spark, data_dir))


MEAN_TIP_BASELINE_SQL = f"""
WITH {sql.CLEAN},
errors AS (SELECT tip_amount, tip_amount - avg(tip_amount) OVER () AS miss FROM clean)
SELECT count(*) AS n_trips, avg(tip_amount) AS mean_tip, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae
FROM errors"""


def tip_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of tips up to 20 dollars, using 15 equal-width bins."""
    return tips.histogram(inputs.load_clean_trips(spark, data_dir))


TIP_HISTOGRAM_SQL = f"""
WITH {sql.CLEAN}, {_BIN_EDGES_CTE}
SELECT a.i AS bin_no, a.edge AS lower_edge, b.edge AS upper_edge,
       (SELECT count(*) FROM clean
        WHERE tip_amount >= a.edge
          AND (tip_amount < b.edge OR (tip_amount = a.hi AND (a.i = 14 OR a.lo = a.hi)))) AS n_trips
FROM edges a JOIN edges b ON b.i = a.i + 1
WHERE a.lo < a.hi OR a.i = 0"""


def tip_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drop-off in the city with its tip bucket, starting from the raw merged rows."""
    trips = inputs.load_clean_merged_trips(spark, data_dir)
    return tips.tip_map(
        checkpoint(trips.select("trip_id", "dropoff_x", "dropoff_y", "tip_amount"))
    )


TIP_MAP_REPORT_SQL = f"""
WITH {sql.CLEAN_PARSED}, {_TIP_BUCKETS_CTE}
SELECT trip_id, x AS dropoff_x, y AS dropoff_y, tip_amount, tip_bucket FROM mapped"""


def tip_bucket_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per grid cell and tip bucket, so the map can be plotted at any data size."""
    dropoffs = tips.tip_map(inputs.load_clean_trips(spark, data_dir))
    return density.grid_density(dropoffs, "dropoff_x", "dropoff_y", by=["tip_bucket"])


TIP_BUCKET_GRID_SQL = f"""
WITH {sql.CLEAN}, {_TIP_BUCKETS_CTE}
SELECT {_GRID_CELL_COLUMNS}, tip_bucket, count(*) AS n_trips FROM mapped GROUP BY ALL"""


def pickup_dropoff_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs by grid cell and hour of day."""
    return density.pickup_dropoff_heatmap(inputs.load_clean_trips(spark, data_dir))


PICKUP_DROPOFF_HEATMAP_SQL = f"""
WITH {sql.CLEAN}, {_ENDPOINTS_CTE}
SELECT cell_x, cell_y, strftime(ts, '%H') AS hour_of_day,
       count(*) FILTER (is_pickup) AS n_pickups, count(*) FILTER (NOT is_pickup) AS n_dropoffs
FROM ends GROUP BY ALL"""


def home_work_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify grid cells as home, work or mixed from commute-hour pickups and drop-offs."""
    return density.home_work_cells(inputs.load_clean_trips(spark, data_dir))


HOME_WORK_CELLS_SQL = f"""
WITH {sql.CLEAN}, {_ENDPOINTS_CTE}
SELECT cell_x, cell_y,
       count(*) FILTER (is_pickup = (hour(pickup_ts) > 12)) AS work_score,
       count(*) FILTER (is_pickup = (hour(pickup_ts) < 12)) AS home_score,
       CASE sign(work_score - home_score) WHEN 1 THEN 'work' WHEN -1 THEN 'home' ELSE 'mixed' END
           AS cell_kind
FROM ends
WHERE isodow(pickup_ts) <= 5 AND hour(pickup_ts) IN (6, 7, 8, 9, 17, 18, 19, 20)
GROUP BY cell_x, cell_y"""


def dropoff_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of high drop-off density and compute the mean tip in each."""
    return density.dropoff_hotspots(inputs.load_clean_trips(spark, data_dir))


DROPOFF_HOTSPOTS_SQL = f"""
WITH RECURSIVE {sql.CLEAN}, {_ENDPOINTS_CTE},
dense AS (
    SELECT cell_x, cell_y, count(*) AS n, sum(tip_amount) AS tips
    FROM ends WHERE NOT is_pickup GROUP BY cell_x, cell_y
    QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()
),
reached AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM dense
    UNION
    SELECT d.cell_x, d.cell_y, origin
    FROM reached r JOIN dense d ON abs(d.cell_x - r.cell_x) + abs(d.cell_y - r.cell_y) = 1
    WHERE origin < [d.cell_x, d.cell_y]
)
SELECT origin[1] AS cell_x, origin[2] AS cell_y, count(*) AS n_cells, sum(n)::BIGINT AS n_trips,
       sum(tips) / sum(n) AS mean_tip
FROM dense JOIN (SELECT cell_x, cell_y, min(origin) AS origin FROM reached GROUP BY ALL)
     USING (cell_x, cell_y)
GROUP BY origin"""


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations into eight centres of demand."""
    return clusters.pickup_clusters(inputs.load_clean_trips(spark, data_dir))
