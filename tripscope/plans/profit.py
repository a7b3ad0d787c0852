"""Profit queries by driver, vehicle, hour, borough and vendor."""

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.money import COST_PER_MILE
from tripscope.jobs import analysis, deliveries
from tripscope.operators import profit
from tripscope.operators.ranking import ordered_report
from tripscope.plans import inputs
from tripscope.plans import shared_sql as sql
from tripscope.scaling.lineage import new_scratch_path
from tripscope.sources.stored import StoredTable
from tripscope.sources.tables import read_table

_HOURLY = """strftime(pickup_ts, '%H') AS pickup_hour, count(*) AS n_trips,
       avg(total_amount) AS avg_amount, avg(surcharge) AS avg_surcharge,
       avg(trip_distance) AS avg_distance, 0.61 * avg(trip_distance) AS cost,
       avg(total_amount) - 0.61 * avg(trip_distance) AS gain"""

_REPORT = f"""{sql.zoned("clean")},
report AS (
    SELECT 'driver' AS breakdown, license AS subject, NULL AS pickup_hour, count(*) AS n_trips,
           sum(total_amount) AS amount, sum(surcharge) AS surcharge, sum(trip_distance) AS distance,
           0.61 * distance AS cost, amount - cost AS gain
    FROM zoned GROUP BY license
    UNION ALL SELECT 'hour', NULL, {_HOURLY} FROM zoned GROUP BY ALL
    UNION ALL SELECT 'vendor_hour', vendor_id, {_HOURLY} FROM zoned GROUP BY ALL
    UNION ALL SELECT 'zone_hour', pickup_zone, {_HOURLY}
              FROM zoned WHERE pickup_zone = dropoff_zone GROUP BY ALL
)"""


def driver_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, distance, operating cost and profit (``gain``) by license."""
    return profit.driver_profit(inputs.load_clean_trips(spark, data_dir))


DRIVER_PROFIT_SQL = f"""
WITH {sql.CLEAN}
SELECT license, count(*) AS n_trips, sum(total_amount) AS sum_amount,
       sum(trip_distance) AS sum_distance, 0.61 * sum_distance AS cost, sum_amount - cost AS gain
FROM clean GROUP BY license"""


def top_bottom_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 and bottom 20 licenses by profit."""
    return profit.top_bottom_drivers(driver_profit(spark, data_dir))


TOP_BOTTOM_DRIVERS_SQL = f"""
SELECT side,
       row_number() OVER (
           PARTITION BY side ORDER BY IF(side = 'top', -gain, gain), license NULLS FIRST
       )::INT AS place,
       license, gain
FROM (SELECT unnest(['top', 'bottom']) AS side, license, round(gain, 4) AS gain
      FROM ({DRIVER_PROFIT_SQL}))
QUALIFY place <= 20"""


def profit_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue, cost and profit per trip by hour of day."""
    return profit.profit_by_hour(inputs.load_clean_trips(spark, data_dir))


PROFIT_BY_HOUR_SQL = f"WITH {sql.CLEAN} SELECT {_HOURLY} FROM clean GROUP BY ALL"


def profit_by_vendor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean profit per trip by vendor and hour of day."""
    return profit.profit_by_vendor_hour(inputs.load_clean_trips(spark, data_dir))


PROFIT_BY_VENDOR_HOUR_SQL = (
    f"WITH {sql.CLEAN} SELECT vendor_id, {_HOURLY} FROM clean GROUP BY ALL"
)


def profit_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean profit by borough and hour for trips that start and end in the same borough."""
    return profit.profit_by_zone_hour(
        inputs.load_clean_trips(spark, data_dir), inputs.load_boroughs(spark, data_dir)
    )


PROFIT_BY_ZONE_HOUR_SQL = f"""
WITH {sql.CLEAN}, {sql.zoned("clean")}
SELECT pickup_zone AS zone, {_HOURLY} FROM zoned WHERE pickup_zone = dropoff_zone GROUP BY ALL"""


def best_zone_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top borough by intra-borough trip profit, and the runner-up's profit."""
    return profit.best_zone_by_hour(profit_by_zone_hour(spark, data_dir))


BEST_ZONE_BY_HOUR_SQL = f"""
WITH {sql.CLEAN}, {sql.zoned("clean")},
hours AS (
    SELECT pickup_zone AS zone, {_HOURLY}
    FROM zoned WHERE pickup_zone = dropoff_zone GROUP BY ALL HAVING min(dropoff_zone) != 'NA'
),
leaders AS (
    SELECT pickup_hour, min(zone) AS leader
    FROM (FROM hours QUALIFY gain >= max(gain) OVER (PARTITION BY pickup_hour) - 1e-9) GROUP BY ALL
)
SELECT pickup_hour, leader AS zone, max(n_trips) FILTER (h.zone = leader) AS n_trips,
       max(h.gain) FILTER (h.zone = leader) AS gain,
       max(h.gain) FILTER (h.zone != leader) AS runner_up_gain
FROM hours h JOIN leaders USING (pickup_hour) GROUP BY pickup_hour, leader"""


def profit_report(
    spark: SparkSession, data_dir: str, cost_per_mile: float = COST_PER_MILE
) -> DataFrame:
    """Build a single report of all profit breakdowns from the raw merged rows, sorted by key.

    The top 20 and bottom 20 licenses by profit are written alongside the report.
    """
    trips = inputs.load_clean_merged_trips(spark, data_dir)
    zones = inputs.load_boroughs(spark, data_dir)
    reports = analysis.publish_profit_reports(
        trips, zones, new_scratch_path(spark, "profit"), cost_per_mile
    )
    return ordered_report(
        reports["profit_report"].read(), ["breakdown", "subject", "pickup_hour"]
    )


PROFIT_REPORT_SQL = f"WITH {sql.CLEAN_PARSED}, {_REPORT} SELECT * FROM report"


def profit_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and IQR of profit across drivers and across hours.

    Variation across hours is reported citywide, per borough and per vendor.
    """
    trips = inputs.load_clean_trips(spark, data_dir)
    zones = inputs.load_boroughs(spark, data_dir)
    return profit.profit_spread(profit.profit_report(trips, zones))


PROFIT_SPREAD_SQL = f"""
WITH {sql.CLEAN}, {_REPORT}
SELECT breakdown, IF(breakdown = 'driver', NULL, subject) AS subject, count(*) AS n_values,
       min(gain) AS min_gain, max(gain) AS max_gain, max(gain) - min(gain) AS gain_range,
       quantile_cont(gain, 0.75) - quantile_cont(gain, 0.25) AS gain_iqr
FROM report GROUP BY 1, 2"""


def sampled_profit_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean profit by hour from a 25% sample of trips and report the sampling error."""
    return profit.sampled_profit_estimate(inputs.load_clean_trips(spark, data_dir))


def vehicle_cost_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit per vehicle using its own cost per mile instead of the flat rate."""
    trips, fares = inputs.load_trip_and_fare_files(spark, data_dir)
    return profit.vehicle_cost_profit(
        trips, fares, read_table(spark, data_dir, "vehicle_costs")
    )


VEHICLE_COST_PROFIT_SQL = f"""
WITH {sql.PAIRS},
rates AS (SELECT medallion, max(cost_per_mile) AS rate FROM vehicle_costs GROUP BY ALL)
SELECT medallion, count(*) AS n_trips, coalesce(rate, 0.61) AS cost_per_mile,
       sum(coalesce(total_amount, 0)) AS sum_amount,
       sum(coalesce(trip_distance, 0)) AS sum_distance,
       cost_per_mile * sum_distance AS cost, sum_amount - cost AS gain
FROM pairs LEFT JOIN rates USING (medallion)
WHERE coalesce(epoch(dropoff_datetime), 0) - coalesce(epoch(pickup_datetime), 0)
      BETWEEN -3599 AND 14399
  AND 0 NOT IN (pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude)
GROUP BY medallion, rate"""


def upsert_driver_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-license profit table from the trip table, then upsert the merged rows' totals.

    The batch is applied twice to simulate a retry. The upsert is idempotent, so the retry is a
    no-op.
    """
    table = StoredTable(spark, new_scratch_path(spark, "driver-profit"))
    deliveries.upsert_driver_profit(
        table, inputs.load_clean_trips(spark, data_dir), "opening"
    )
    new_trips = inputs.load_clean_merged_trips(spark, data_dir)
    for _ in range(2):
        deliveries.upsert_driver_profit(table, new_trips, "new month")
    return table.read()


UPSERT_DRIVER_PROFIT_SQL = f"""
WITH {sql.PARSED}
SELECT license, count(*) AS n_trips, sum(total_amount) AS sum_amount,
       sum(trip_distance) AS sum_distance, sum_amount - 0.61 * sum_distance AS gain,
       CASE WHEN min(month) = 2 THEN 'inserted' WHEN max(month) = 2 THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT *, 1 AS month FROM trips UNION ALL SELECT *, 2 FROM parsed)
WHERE {sql.HAS_PLAUSIBLE_DURATION} AND {sql.HAS_COORDINATES}
GROUP BY license"""
