"""Per-driver trip timelines. Trips without a license are grouped as a single driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tripscope.functions.temporal import seconds_between
from tripscope.scaling.ordered import (
    WindowScan,
    lead_scan,
    prefix_max_scan,
    lag_scan,
    row_index_scan,
    scan_groups,
)

TRIP_ORDER = ("pickup_ts", "dropoff_ts", "trip_id")


def _scan_timeline(trips: DataFrame, **scans: WindowScan) -> DataFrame:
    return scan_groups(trips, ["license"], TRIP_ORDER, **scans)


def driver_timeline(trips: DataFrame) -> DataFrame:
    """Add ``trip_seq``, the trip's 1-based row number per license in time order."""
    numbered = _scan_timeline(trips, trip_seq=row_index_scan())
    return numbered.withColumn("trip_seq", col("trip_seq") + 1)


def idle_gaps(trips: DataFrame, of_next: Sequence[str] = ()) -> DataFrame:
    """Add ``gap_seconds`` from each drop-off to the next pickup, dropping each driver's last trip.

    The next trip's ``of_next`` columns are added with the prefix ``next_``. Gaps are zero for
    back-to-back trips and negative for overlapping trips.
    """
    lead_columns = dict.fromkeys(["pickup_ts", *of_next])
    with_next = _scan_timeline(trips, _next=lead_scan(struct(*lead_columns)))
    return (
        with_next.filter("_next IS NOT NULL")
        .withColumns({f"next_{name}": col(f"_next.{name}") for name in of_next})
        .withColumn("gap_seconds", seconds_between("dropoff_ts", "_next.pickup_ts"))
        .drop("_next")
    )


def filter_gaps(gaps: DataFrame, below: int | None = None) -> DataFrame:
    """Keep positive gaps, with an optional exclusive upper bound of ``below`` seconds."""
    positive = gaps.filter("gap_seconds > 0")
    return positive if below is None else positive.filter(col("gap_seconds") < below)


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that start while any earlier trip with the same license is still in progress.

    ``same_times`` flags trips with the same timestamps as an earlier one, e.g. duplicate records.
    """
    timestamps = struct("pickup_ts", "dropoff_ts")
    scanned = _scan_timeline(
        trips,
        busy_until=prefix_max_scan(col("dropoff_ts")),
        _previous=lag_scan(timestamps),
    )
    return scanned.filter("pickup_ts < busy_until").select(
        "trip_id",
        "license",
        "busy_until",
        seconds_between("pickup_ts", "busy_until").alias("overlap_seconds"),
        (col("_previous") == timestamps).alias("same_times"),
    )
