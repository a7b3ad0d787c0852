"""Join trips with their fares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripscope.scaling.joins import salted_many_to_many_join
from tripscope.schemas import TRIP_FARE_JOIN_KEYS, MERGED_FILE_SCHEMA


def merge_trips_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner join trips and fares on vehicle, driver, vendor and pickup time.

    The join is null-safe. Duplicate join keys fan out, and unmatched rows are dropped.
    """
    return salted_many_to_many_join(trips, fares, TRIP_FARE_JOIN_KEYS).select(
        *MERGED_FILE_SCHEMA
    )


def totals_by_join_key(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Aggregate ``trip_rows``, ``fare_rows``, trip ``distance`` and fare ``amount`` per join key.

    Totals over the joined rows can be derived by multiplying these values, without materializing
    the join. Even a heavily duplicated key shuffles only one row per task.
    """
    trip_values = trips.selectExpr(
        *TRIP_FARE_JOIN_KEYS, "true AS is_trip", "coalesce(trip_distance, 0) AS value"
    )
    fare_values = fares.selectExpr(
        *TRIP_FARE_JOIN_KEYS, "false AS is_trip", "coalesce(total_amount, 0) AS value"
    )
    return (
        trip_values.unionByName(fare_values)
        .groupBy(*TRIP_FARE_JOIN_KEYS)
        .agg(
            expr("count_if(is_trip) AS trip_rows"),
            expr("count_if(NOT is_trip) AS fare_rows"),
            expr("sum(IF(is_trip, value, 0)) AS distance"),
            expr("sum(IF(is_trip, 0, value)) AS amount"),
        )
    )


def merge_audit(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Count each vendor's join keys that match one-to-one, fan out or exist on only one side."""
    outcome = expr("""CASE WHEN fare_rows = 0 THEN 'trip_only'
                WHEN trip_rows = 0 THEN 'fare_only'
                WHEN trip_rows = 1 AND fare_rows = 1 THEN 'matched'
                ELSE 'multiplied' END""")
    return (
        totals_by_join_key(trips, fares)
        .groupBy("vendor_id", outcome.alias("outcome"))
        .agg(
            expr("count(*) AS n_links"),
            expr("sum(trip_rows) AS trip_rows"),
            expr("sum(fare_rows) AS fare_rows"),
            expr("sum(trip_rows * fare_rows) AS merged_count"),
        )
    )
