"""Filters for implausible trips, and data quality reports on the dropped rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from tripscope.functions.temporal import SECONDS_PER_HOUR, trip_hours

# Plausible trip duration in whole hours. Hours are truncated toward zero, so a clean trip lasts
# more than SHORTEST_SECONDS and less than LONGEST_SECONDS.
MIN_HOURS = 0
MAX_HOURS = 3
SHORTEST_SECONDS = (MIN_HOURS - 1) * SECONDS_PER_HOUR
LONGEST_SECONDS = (MAX_HOURS + 1) * SECONDS_PER_HOUR


def has_plausible_duration(
    min_hours: int = MIN_HOURS, max_hours: int = MAX_HOURS
) -> Column:
    """Check that the trip duration in whole hours is within the inclusive bounds."""
    # Unlike ``between``, comparing the distance from the midpoint evaluates the duration only once.
    return F.abs(trip_hours() * 2 - (min_hours + max_hours)) <= max_hours - min_hours


def has_coordinates() -> Column:
    """Check that pickup and dropoff coordinates are present; missing values are recorded as 0."""
    return expr("pickup_x != 0 AND pickup_y != 0 AND dropoff_x != 0 AND dropoff_y != 0")


def filter_duration(
    trips: DataFrame, min_hours: int = MIN_HOURS, max_hours: int = MAX_HOURS
) -> DataFrame:
    """Keep trips with a plausible duration."""
    return trips.filter(has_plausible_duration(min_hours, max_hours))


def filter_has_coordinates(trips: DataFrame) -> DataFrame:
    """Keep trips with all four coordinates."""
    return trips.filter(has_coordinates())


def clean(trips: DataFrame) -> DataFrame:
    """Keep trips valid for reporting: those with a plausible duration and complete coordinates."""
    return filter_has_coordinates(filter_duration(trips))


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Count trips by duration in whole hours, to help choose the duration thresholds."""
    return (
        trips.groupBy(trip_hours().alias("duration_hours"))
        .agg(count("*").alias("n_trips"))
        .orderBy("duration_hours")
    )


def cleaning_funnel(validated_trips: DataFrame) -> DataFrame:
    """Count, per vendor, the rows dropped at each check and the rows that pass all checks."""
    outcome = (
        when(expr("reject IS NOT NULL"), "rejected")
        .when(~has_plausible_duration(), "bad_duration")
        .when(~has_coordinates(), "unlocated")
        .otherwise("clean")
    )
    counts = [
        expr(f"count_if(outcome = '{name}') AS n_{name}")
        for name in ("rejected", "bad_duration", "unlocated", "clean")
    ]
    return (
        validated_trips.select("vendor_id", outcome.alias("outcome"))
        .groupBy("vendor_id")
        .agg(count("*").alias("n_rows"), *counts)
    )
