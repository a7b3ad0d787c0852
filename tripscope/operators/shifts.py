"""Sessionize each driver's trips into shifts separated by long breaks.

A *span* is a work interval known to fall within a single shift, with the columns ``license``,
``shift_start``, ``shift_end``, ``n_trips``, ``sum_amount`` and ``sum_distance``. A shift is
itself a span, so existing shifts can be merged incrementally with the spans of new trips.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tripscope.functions.money import COST_PER_MILE, gain
from tripscope.functions.temporal import SECONDS_PER_HOUR, seconds_between, time_block
from tripscope.operators.cleaning import SHORTEST_SECONDS
from tripscope.scaling.ordered import preceding_rows_frame

MAX_BREAK_SECONDS = 4 * SECONDS_PER_HOUR


def work_spans(
    trips: DataFrame, max_break_seconds: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Pre-aggregate cleaned trips into one span per license and time bucket.

    Buckets are too short to contain a break between shifts. Each license produces only a few
    spans per day, regardless of its trip count.
    """
    if max_break_seconds < -SHORTEST_SECONDS:
        raise ValueError(f"max_break must be at least {-SHORTEST_SECONDS} seconds")
    spans = trips.selectExpr(
        "license",
        "pickup_ts AS shift_start",
        "dropoff_ts AS shift_end",
        "1L AS n_trips",
        "total_amount AS sum_amount",
        "trip_distance AS sum_distance",
    )
    time_bucket = time_block(
        "shift_start", max(max_break_seconds + SHORTEST_SECONDS, 1)
    ).alias("period")
    return _aggregate_spans(spans.groupBy("license", time_bucket)).drop("period")


def join_spans(
    spans: DataFrame, max_break_seconds: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Merge spans at most ``max_break_seconds`` apart into shifts, numbered by ``shift_no``."""
    license_window = Window.partitionBy("license").orderBy("shift_start")
    break_seconds = seconds_between(
        F.max("shift_end").over(preceding_rows_frame(license_window)), "shift_start"
    )
    sessionized = spans.withColumn(
        "after_break", break_seconds > max_break_seconds
    ).withColumn(
        "shift_no", (count_if("after_break").over(license_window) + 1).cast("int")
    )
    return _aggregate_spans(sessionized.groupBy("license", "shift_no"))


def driver_shifts(
    trips: DataFrame,
    max_break_seconds: int = MAX_BREAK_SECONDS,
    cost_per_mile: float = COST_PER_MILE,
) -> DataFrame:
    """Aggregate cleaned trips into one row per shift, with total gain and gain per hour worked."""
    shift_hours = seconds_between("shift_start", "shift_end") / SECONDS_PER_HOUR
    return (
        join_spans(work_spans(trips, max_break_seconds), max_break_seconds)
        .withColumn("gain", gain("sum_amount", "sum_distance", cost_per_mile))
        .withColumn("gain_per_hour", when(shift_hours > 0, col("gain") / shift_hours))
        .drop("sum_amount", "sum_distance")
    )


def _aggregate_spans(grouped_spans: GroupedData) -> DataFrame:
    return grouped_spans.agg(
        F.min("shift_start").alias("shift_start"),
        F.max("shift_end").alias("shift_end"),
        *[
            F.sum(name).alias(name)
            for name in ("n_trips", "sum_amount", "sum_distance")
        ],
    )
