"""Queries for ingesting, joining, validating and sampling the raw data."""

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.temporal import trip_hours
from tripscope.jobs import deliveries, fleet, preparation
from tripscope.operators import cleaning, merging, parsing, profiling, sampling
from tripscope.plans import inputs
from tripscope.plans import shared_sql as sql
from tripscope.scaling.lineage import new_scratch_path
from tripscope.schemas import FARE_FILE_SCHEMA, TRIP_FILE_SCHEMA
from tripscope.sources.csv import select_data_lines, parse_and_validate_lines, write_csv
from tripscope.sources.quarantine import filter_rejected
from tripscope.sources.stored import StoredTable
from tripscope.sources.tables import read_table

# File name prefixes of the trip and fare files.
TRIP_FILES = "trip_data"
FARE_FILES = "trip_fare"


def _lines(spark: SparkSession, data_dir: str, file_prefix: str) -> DataFrame:
    return select_data_lines(read_table(spark, data_dir, "csv_lines"), file_prefix)


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files, quarantine malformed lines and return the stored, typed records."""
    lines = _lines(spark, data_dir, TRIP_FILES)
    return preparation.load_lines(
        lines, TRIP_FILE_SCHEMA, new_scratch_path(spark, "trip-lines")
    ).read()


READ_TRIP_FILES_SQL = sql.select_valid_lines(TRIP_FILES, TRIP_FILE_SCHEMA)


def read_fare_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fare files, quarantine malformed lines and return the stored, typed records.

    The file headers are ignored because they contain extra whitespace.
    """
    lines = _lines(spark, data_dir, FARE_FILES)
    return preparation.load_lines(
        lines, FARE_FILE_SCHEMA, new_scratch_path(spark, "fare-lines")
    ).read()


READ_FARE_FILES_SQL = sql.select_valid_lines(FARE_FILES, FARE_FILE_SCHEMA)


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of the trip and fare files with their rejection reasons."""
    rejected_trips = filter_rejected(
        parse_and_validate_lines(_lines(spark, data_dir, TRIP_FILES), TRIP_FILE_SCHEMA)
    )
    return rejected_trips.union(
        filter_rejected(
            parse_and_validate_lines(
                _lines(spark, data_dir, FARE_FILES), FARE_FILE_SCHEMA
            )
        )
    )


def prepare_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trip and fare files, write a 25% random sample as CSV and read it back."""
    trip_lines = _lines(spark, data_dir, TRIP_FILES)
    fare_lines = _lines(spark, data_dir, FARE_FILES)
    return preparation.prepare_lines(
        trip_lines, fare_lines, new_scratch_path(spark, "prepared")
    ).merged.read()


def fleet_utilization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly utilization per vendor from the trip and fare files, via the merged CSV."""
    trip_lines = _lines(spark, data_dir, TRIP_FILES)
    fare_lines = _lines(spark, data_dir, FARE_FILES)
    return fleet.report_utilization(
        trip_lines, fare_lines, new_scratch_path(spark, "fleet")
    ).read()


FLEET_UTILIZATION_REPORT_SQL = f"""
WITH raw_trips AS ({READ_TRIP_FILES_SQL}), raw_fares AS ({READ_FARE_FILES_SQL}), {sql.PAIRS},
merged_rows AS (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM pairs),
{sql.CLEAN_PARSED},
timed AS (
    SELECT vendor_id, total_amount - 0.61 * trip_distance AS gain,
           epoch(pickup_ts)::BIGINT AS up, epoch(dropoff_ts)::BIGINT AS down,
           lead(up) OVER (PARTITION BY license ORDER BY up, down, vendor_id NULLS FIRST) AS next,
           IF(next - down < 14400, next, down) AS free
    FROM clean
),
hours AS (
    SELECT *, greatest(least(down, h + 3600) - greatest(up, h), 0) AS occupied,
           greatest(least(free, h + 3600) - greatest(down, h), 0) AS waiting,
           up BETWEEN h AND h + 3599 AS starts
    FROM (SELECT *, (floor(up / 3600)::BIGINT + unnest(range(-1, 10))) * 3600 AS h FROM timed)
    WHERE occupied > 0 OR waiting > 0 OR starts
),
totals AS (
    SELECT vendor_id, h, sum(occupied)::BIGINT AS o, sum(waiting)::BIGINT AS w,
           sum(IF(starts, gain, 0)) AS g,
           list([greatest(up, h), down]) FILTER (occupied > 0) AS rides
    FROM hours GROUP BY ALL
)
SELECT vendor_id, make_timestamp(h * 1000000) AS hour_start,
       o AS occupied_seconds, w AS waiting_seconds,
       ifnull(list_max([len([r FOR r IN rides IF r[1] <= t[1] AND t[1] < r[2]]) FOR t IN rides]), 0)
           AS peak_trips,
       g AS gain, o / nullif(o + w, 0) AS utilization, 3600 * g / nullif(o + w, 0) AS gain_per_hour
FROM totals"""


def merge_trips_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all trips to their fares, write the result as CSV and read it back."""
    merged = merging.merge_trips_fares(
        *inputs.load_trip_and_fare_files(spark, data_dir)
    )
    return write_csv(merged, new_scratch_path(spark, "merged")).read()


MERGE_TRIPS_FARES_SQL = f"WITH {sql.PAIRS} SELECT * FROM pairs"


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and fares that the join matches, drops or fans out, per vendor."""
    return merging.merge_audit(*inputs.load_trip_and_fare_files(spark, data_dir))


MERGE_AUDIT_SQL = """
WITH links AS (
    SELECT vendor_id, count_if(is_trip) AS t, count_if(NOT is_trip) AS f
    FROM (SELECT *, true AS is_trip FROM raw_trips
          UNION ALL BY NAME SELECT *, false AS is_trip FROM raw_fares)
    GROUP BY medallion, hack_license, vendor_id, pickup_datetime
)
SELECT vendor_id,
       CASE WHEN f = 0 THEN 'trip_only' WHEN t = 0 THEN 'fare_only'
            WHEN t * f = 1 THEN 'matched' ELSE 'multiplied' END AS outcome,
       count(*) AS n_links, sum(t)::BIGINT AS trip_rows, sum(f)::BIGINT AS fare_rows,
       sum(t * f)::BIGINT AS merged_count
FROM links GROUP BY ALL"""


def parse_rejects(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the merged rows that fail to parse, with their invalid columns.

    If ``strict`` is set, any such row fails the query instead.
    """
    validated = parsing.screen_trips(read_table(spark, data_dir, "merged_rows"), strict)
    return filter_rejected(validated).selectExpr(
        "row_id",
        "size(bad_columns) AS n_errors",
        "array_join(bad_columns, ',') AS bad_columns",
        "first_bad_value",
    )


PARSE_REJECTS_SQL = f"""
WITH {sql.PARSED},
checked AS (
    SELECT row_id, list_filter([
        ['pickup_datetime', IF(c.pickup_ts IS NULL, m.pickup_datetime, NULL)],
        ['dropoff_datetime', IF(c.dropoff_ts IS NULL, m.dropoff_datetime, NULL)],
        ['passenger_count', IF(c.passenger_count IS NULL, m.passenger_count, NULL)],
        ['trip_time_in_secs', IF(c.trip_time_secs IS NULL, m.trip_time_in_secs, NULL)],
        ['trip_distance', IF(c.trip_distance IS NULL, m.trip_distance, NULL)],
        ['pickup_longitude', IF(c.pickup_x IS NULL, m.pickup_longitude, NULL)],
        ['pickup_latitude', IF(c.pickup_y IS NULL, m.pickup_latitude, NULL)],
        ['dropoff_longitude', IF(c.dropoff_x IS NULL, m.dropoff_longitude, NULL)],
        ['dropoff_latitude', IF(c.dropoff_y IS NULL, m.dropoff_latitude, NULL)],
        ['surcharge', IF(c.surcharge IS NULL, m.surcharge, NULL)],
        ['tip_amount', IF(c.tip_amount IS NULL, m.tip_amount, NULL)],
        ['total_amount', IF(c.total_amount IS NULL, m.total_amount, NULL)]
    ], lambda cell: cell[2] IS NOT NULL) AS bad
    FROM merged_rows m JOIN cells c ON trip_id = row_id
)
SELECT row_id, len(bad)::INT AS n_errors,
       array_to_string([cell[1] FOR cell IN bad], ',') AS bad_columns, bad[1][2] AS first_bad_value
FROM checked WHERE len(bad) > 0"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged rows per vendor as rejected, invalid duration, missing coordinates or clean."""
    return cleaning.cleaning_funnel(
        parsing.screen_trips(read_table(spark, data_dir, "merged_rows"))
    )


CLEANING_FUNNEL_SQL = f"""
WITH {sql.PARSED},
outcomes AS (
    SELECT vendor_id, CASE WHEN trip_id NOT IN (SELECT trip_id FROM parsed) THEN 1
                           WHEN NOT ({sql.HAS_PLAUSIBLE_DURATION}) THEN 2
                           WHEN NOT ({sql.HAS_COORDINATES}) THEN 3 ELSE 4 END AS stage
    FROM cells
)
SELECT vendor_id, count(*) AS n_rows,
       count(*) FILTER (stage = 1) AS n_rejected, count(*) FILTER (stage = 2) AS n_bad_duration,
       count(*) FILTER (stage = 3) AS n_unlocated, count(*) FILTER (stage = 4) AS n_clean
FROM outcomes GROUP BY ALL"""


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip file's row count and the frequency of each vendor and rate code."""
    return profiling.profile_counts(
        read_table(spark, data_dir, "raw_trips"), ["vendor_id", "rate_code"]
    )


PROFILE_COUNTS_SQL = """
SELECT 'vendor_id' AS column_name, vendor_id AS value_text, count(*) AS n_rows
FROM raw_trips GROUP BY 2
UNION ALL SELECT 'rate_code', rate_code::VARCHAR, count(*) FROM raw_trips GROUP BY 2
UNION ALL SELECT '*', NULL, count(*) FROM raw_trips"""


def distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vendors that remain after joining trips to fares."""
    key_totals = merging.totals_by_join_key(
        *inputs.load_trip_and_fare_files(spark, data_dir)
    )
    return profiling.distinct_values(
        key_totals.filter("trip_rows > 0 AND fare_rows > 0"), "vendor_id"
    )


DISTINCT_VENDORS_SQL = f"WITH {sql.PAIRS} SELECT DISTINCT vendor_id FROM pairs"


def sample_whole_drivers(
    spark: SparkSession,
    data_dir: str,
    fraction: float = sampling.SAMPLE_FRACTION,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Randomly sample licenses, keeping all their trips to preserve the gaps between trips."""
    return sampling.sample_by_key(
        read_table(spark, data_dir, "trips"), "license", fraction, seed
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips used by all reports, with their duration in whole hours."""
    return inputs.load_clean_trips(spark, data_dir).withColumn(
        "duration_hours", trip_hours()
    )


CLEAN_TRIPS_SQL = (
    f"WITH {sql.CLEAN} SELECT *, {sql.SECONDS} // 3600 AS duration_hours FROM clean"
)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by duration in whole hours, before cleaning."""
    return cleaning.duration_histogram(read_table(spark, data_dir, "trips"))


DURATION_HISTOGRAM_SQL = f"""
SELECT {sql.SECONDS} // 3600 AS duration_hours, count(*) AS n_trips FROM trips GROUP BY ALL"""


def load_monthly_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trip and fare files to a versioned trip table and summarise it by pickup date.

    The batch is loaded twice to simulate a retry. The load is idempotent, so the retry is a no-op.
    """
    table = StoredTable(spark, new_scratch_path(spark, "trip-store"))
    deliveries.append_trips(table, read_table(spark, data_dir, "trips"), "opening")
    for _ in range(2):
        deliveries.load_delivery(
            table, *inputs.load_trip_and_fare_files(spark, data_dir), "new month"
        )
    return deliveries.daily_summary(table, "new month")


LOAD_MONTHLY_DELIVERY_SQL = f"""
WITH {sql.PAIRS},
store AS (
    SELECT pickup_ts, false AS added, license, passenger_count, total_amount FROM trips
    UNION ALL
    SELECT coalesce(pickup_datetime, TIMESTAMP '1970-01-01'), true, hack_license,
           coalesce(passenger_count, 1), coalesce(total_amount, 0)
    FROM pairs
)
SELECT pickup_ts::DATE AS pickup_date, count(*) AS n_trips, count(*) FILTER (added) AS n_added,
       count(DISTINCT license) AS n_licenses, sum(passenger_count)::BIGINT AS passengers,
       sum(total_amount) AS sum_amount
FROM store GROUP BY ALL"""
