"""Driver timeline reports: idle time between trips, potential conflicts and shifts."""

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.sql import register_functions
from tripscope.operators import conflicts, idle, shifts, timeline
from tripscope.operators.cleaning import MAX_HOURS, MIN_HOURS, filter_has_coordinates
from tripscope.plans import inputs
from tripscope.plans import shared_sql as sql
from tripscope.scaling.lineage import checkpoint
from tripscope.sources.tables import read_table


def _gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.idle_gaps(inputs.load_clean_trips(spark, data_dir))


def _gaps_of_merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = inputs.load_clean_merged_trips(spark, data_dir)
    return timeline.idle_gaps(
        checkpoint(
            trips.select("license", *timeline.TRIP_ORDER, "dropoff_x", "dropoff_y")
        )
    )


def _conflicts_by_license(gaps: DataFrame) -> DataFrame:
    return conflicts.conflicts_by_license(
        conflicts.find_conflicts(gaps.select("license", "gap_seconds"))
    )


def driver_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each license's clean trips in chronological order."""
    trips = inputs.load_clean_trips(spark, data_dir)
    return timeline.driver_timeline(
        trips.select("trip_id", "license", "pickup_ts", "dropoff_ts")
    )


DRIVER_TIMELINE_SQL = f"""
WITH {sql.CLEAN}
SELECT trip_id, license, pickup_ts, dropoff_ts, row_number() OVER ({sql.TIMELINE}) AS trip_seq
FROM clean"""


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap between consecutive trips, in seconds, and the borough where it began."""
    gaps = timeline.idle_gaps(
        inputs.load_clean_trips(spark, data_dir), of_next=["trip_id"]
    )
    zoned_gaps = inputs.load_boroughs(spark, data_dir).assign(
        gaps, "dropoff_x", "dropoff_y"
    )
    return zoned_gaps.select(
        "trip_id", "next_trip_id", "license", "zone", "gap_seconds"
    )


IDLE_GAPS_SQL = f"""
WITH {sql.CLEAN}, {sql.zoned("clean")}, {sql.gaps("zoned")}
SELECT trip_id, next_trip_id, license, dropoff_zone AS zone, gap_seconds FROM gaps"""


def idle_time_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate idle time between trips by drop-off borough."""
    return idle.idle_time_by_zone(
        _gaps(spark, data_dir), inputs.load_boroughs(spark, data_dir)
    )


def idle_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``idle_time_by_zone`` end to end from the raw merged rows."""
    return idle.idle_time_by_zone(
        _gaps_of_merged_rows(spark, data_dir), inputs.load_boroughs(spark, data_dir)
    )


_IDLE_TIME = f"""{sql.zoned("clean")}, {sql.gaps("zoned")}
SELECT dropoff_zone AS zone, count(*) AS n_gaps, avg(gap_seconds) AS mean_seconds,
       stddev_samp(gap_seconds) AS stddev_seconds
FROM gaps WHERE gap_seconds > 0 GROUP BY ALL"""
IDLE_TIME_BY_ZONE_SQL = f"WITH {sql.CLEAN}, {_IDLE_TIME}"
IDLE_TIME_REPORT_SQL = f"WITH {sql.CLEAN_PARSED}, {_IDLE_TIME}"


def idle_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate idle time by route.

    Shows whether trips that leave a borough lead to a longer wait or an empty return trip.
    """
    return idle.idle_time_by_route(
        inputs.load_clean_trips(spark, data_dir), inputs.load_boroughs(spark, data_dir)
    )


IDLE_TIME_BY_ROUTE_SQL = f"""
WITH {sql.CLEAN}, {sql.zoned("clean")}, {sql.gaps("zoned")}
SELECT w.pickup_zone, w.dropoff_zone, count(*) AS n_gaps, avg(gap_seconds) AS mean_seconds,
       list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS median_seconds,
       count(*) FILTER (n.pickup_zone != w.dropoff_zone) AS n_moved
FROM waits w JOIN zoned n ON n.trip_id = w.next_trip_id GROUP BY 1, 2"""


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate idle time percentiles, per borough and city-wide."""
    return idle.approx_gap_quantiles(
        inputs.load_clean_trips(spark, data_dir), inputs.load_boroughs(spark, data_dir)
    )


def short_gap_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th percentile of idle time. Shorter waits are potential conflicts."""
    return conflicts.short_gap_threshold(_gaps(spark, data_dir))


SHORT_GAP_THRESHOLD_SQL = f"""
WITH {sql.CLEAN}, {sql.gaps("clean")}
SELECT count(*) AS n_gaps, (FROM threshold) AS threshold_seconds,
       count(*) FILTER (gap_seconds < (FROM threshold)) AS n_below,
       count(*) FILTER (gap_seconds = (FROM threshold)) AS n_equal
FROM waits"""


def top_conflict_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 licenses with the most conflicts (suspiciously short gaps between trips)."""
    return conflicts.top_conflicts(_conflicts_by_license(_gaps(spark, data_dir)))


TOP_CONFLICT_DRIVERS_SQL = f"""
WITH {sql.CLEAN}, {sql.gaps("clean")}
SELECT row_number() OVER (ORDER BY count(*) DESC, license NULLS FIRST)::INT AS place,
       license, count(*) AS conflicts
FROM short GROUP BY license QUALIFY place <= 20"""


def conflicts_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts in the trip table by the borough of the preceding drop-off."""
    short_gaps = conflicts.find_conflicts(
        _gaps(spark, data_dir).select("dropoff_x", "dropoff_y", "gap_seconds")
    )
    return conflicts.conflicts_by_zone(
        short_gaps, inputs.load_boroughs(spark, data_dir)
    )


CONFLICTS_BY_ZONE_SQL = f"""
WITH {sql.CLEAN}, {sql.zoned("clean")}, {sql.gaps("zoned")}
SELECT dropoff_zone AS zone, count(*) AS conflicts FROM short GROUP BY ALL"""


def conflict_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts through the SQL interface, using the ``hours`` function and a view."""
    register_functions(spark)
    duration_filter = (
        f"hours(pickup_ts, dropoff_ts) BETWEEN {MIN_HOURS} AND {MAX_HOURS}"
    )
    trips = filter_has_coordinates(
        read_table(spark, data_dir, "trips").filter(duration_filter)
    )
    return conflicts.conflict_total(_conflicts_by_license(timeline.idle_gaps(trips)))


CONFLICT_TOTAL_SQL = f"""
WITH {sql.CLEAN}, {sql.gaps("clean")}, counts AS (SELECT count(*) AS n FROM short GROUP BY license)
SELECT count(*) AS n_licenses, coalesce(sum(n), 0)::BIGINT AS conflicts FROM counts"""


def conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts per license, per borough and in total, starting from the raw merged rows."""
    return conflicts.conflict_report(
        _gaps_of_merged_rows(spark, data_dir), inputs.load_boroughs(spark, data_dir)
    )


CONFLICT_REPORT_SQL = f"""
WITH {sql.CLEAN_PARSED}, {sql.zoned("clean")}, {sql.gaps("zoned")}
SELECT *, conflicts / nullif((SELECT count(*) FROM short), 0) AS conflict_share,
       (FROM threshold) AS threshold_seconds
FROM (SELECT 'license' AS breakdown, license AS subject, count(*) AS conflicts FROM short GROUP BY 2
      UNION ALL SELECT 'zone', dropoff_zone, count(*) FROM short GROUP BY 2
      UNION ALL SELECT 'total', NULL, count(*) FROM short)"""


def short_trip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips below the overall 5th percentile of duration, by license and pickup borough."""
    trips = inputs.load_clean_trips(spark, data_dir)
    return conflicts.short_trip_conflicts(trips, inputs.load_boroughs(spark, data_dir))


SHORT_TRIP_CONFLICTS_SQL = f"""
WITH {sql.CLEAN}, {sql.zoned("clean")},
rides AS (SELECT *, {sql.SECONDS} AS seconds FROM zoned WHERE seconds > 0),
threshold AS (SELECT list_sort(list(seconds))[(count(*) + 19) // 20] FROM rides)
SELECT license, pickup_zone AS zone, count(*) FILTER (seconds < (FROM threshold)) AS n_short,
       count(*) AS n_trips, (FROM threshold) AS threshold_seconds
FROM rides GROUP BY 1, 2 HAVING n_short > 0"""


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each license's trips into shifts and compute the gain per hour.

    A break of more than four hours ends a shift.
    """
    return shifts.driver_shifts(inputs.load_clean_trips(spark, data_dir))


# The ``shifted`` CTE adds a shift number to each clean trip.
SHIFTS_CTE = f"""{sql.CLEAN},
rested AS (
    SELECT *, pickup_ts > INTERVAL 4 HOUR + max(dropoff_ts) OVER (
        {sql.TIMELINE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_break
    FROM clean
),
shifted AS (
    SELECT *, (1 + count(*) FILTER (after_break) OVER ({sql.TIMELINE}))::INT AS shift_no FROM rested
)"""
DRIVER_SHIFTS_SQL = f"""
WITH {SHIFTS_CTE}
SELECT license, shift_no, min(pickup_ts) AS shift_start, max(dropoff_ts) AS shift_end,
       count(*) AS n_trips, sum(total_amount - 0.61 * trip_distance) AS gain,
       IF(shift_end > shift_start, gain * 3600 / date_diff('second', shift_start, shift_end), NULL)
           AS gain_per_hour
FROM shifted GROUP BY license, shift_no"""


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that overlap an earlier trip of the same license, causing negative gaps."""
    return timeline.overlapping_trips(inputs.load_clean_trips(spark, data_dir))


OVERLAPPING_TRIPS_SQL = f"""
WITH {sql.CLEAN}
SELECT trip_id, license,
       max(dropoff_ts) OVER ({sql.TIMELINE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS busy_until,
       date_diff('second', pickup_ts, busy_until) AS overlap_seconds,
       trip_id > min(trip_id) OVER (PARTITION BY license, pickup_ts, dropoff_ts) AS same_times
FROM clean QUALIFY pickup_ts < busy_until"""
