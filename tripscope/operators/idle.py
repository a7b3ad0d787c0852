"""Driver idle time between trips, aggregated by drop-off location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
)

from tripscope.functions.temporal import SECONDS_PER_HOUR
from tripscope.operators.timeline import filter_gaps, idle_gaps
from tripscope.operators.zones import ZoneMap

# Gaps at least this long count as off-duty time rather than wait time.
OFF_DUTY_SECONDS = 4 * SECONDS_PER_HOUR
PERCENTILES = (5, 25, 50, 75, 95)


def compute_wait_times(trips: DataFrame, of_next: Sequence[str] = ()) -> DataFrame:
    """Return the positive gaps shorter than ``OFF_DUTY_SECONDS``."""
    return filter_gaps(idle_gaps(trips, of_next), below=OFF_DUTY_SECONDS)


def idle_time_by_zone(gaps: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute the mean and sample standard deviation of positive gaps per drop-off zone.

    Off-duty gaps are included.
    """
    return (
        zones.assign_dropoff(filter_gaps(gaps))
        .groupBy("zone")
        .agg(
            count("*").alias("n_gaps"),
            avg("gap_seconds").alias("mean_seconds"),
            stddev_samp("gap_seconds").alias("stddev_seconds"),
        )
    )


def idle_time_by_route(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Summarize the wait time after a trip by pickup and drop-off zone.

    ``n_moved`` counts how often the next pickup is outside the drop-off zone. The median is exact.
    Its aggregation buffer holds one counter per distinct wait time, so it has fewer than
    ``OFF_DUTY_SECONDS`` entries.
    """
    waits_with_zones = zones.assign_ends(
        compute_wait_times(trips, of_next=["pickup_x", "pickup_y"])
    )
    return (
        zones.assign(waits_with_zones, "next_pickup_x", "next_pickup_y", "next_zone")
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            expr("count(*) AS n_gaps"),
            expr("avg(gap_seconds) AS mean_seconds"),
            expr(
                "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_seconds)) AS median_seconds"
            ),
            expr("count_if(next_zone != dropoff_zone) AS n_moved"),
        )
    )


def approx_gap_quantiles(
    trips: DataFrame,
    zones: ZoneMap,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate wait time percentiles per drop-off zone and city-wide (null zone).

    Each result is an observed wait time with a rank error of at most ``n_gaps / accuracy``.
    """
    estimates = percentile_approx(
        "gap_seconds", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        zones.assign_dropoff(compute_wait_times(trips))
        .rollup("zone")
        .agg(count("*").alias("n_gaps"), estimates.alias("gap_seconds"))
        .withColumn("pct", lit(list(percentiles)))
        .select("zone", "n_gaps", inline(arrays_zip("pct", "gap_seconds")))
        .select("zone", "pct", "n_gaps", "gap_seconds")
    )
