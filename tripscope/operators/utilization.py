"""Hourly fleet utilization metrics per vendor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripscope.functions.money import COST_PER_MILE, gain
from tripscope.functions.temporal import EPOCH, SECONDS_PER_HOUR, time_block
from tripscope.operators.idle import OFF_DUTY_SECONDS
from tripscope.scaling.ordered import lead_scan, scan_groups

_HOUR = SECONDS_PER_HOUR


def fleet_utilization(
    trips: DataFrame, cost_per_mile: float = COST_PER_MILE
) -> DataFrame:
    """Aggregate occupied time, wait time, peak concurrent trips and profit by vendor and hour.

    A cab is occupied from pickup (inclusive) to drop-off (exclusive). It then counts as waiting
    until the same license's next pickup, unless the gap is four hours or more. A trip's profit
    (``gain``) is attributed to its pickup hour. ``trips`` must already be cleaned, so that each
    trip spans only a few hourly buckets.
    """
    trip_times = trips.select(
        "license",
        "vendor_id",
        "trip_id",
        time_block("pickup_ts", 1).alias("pickup"),
        time_block("dropoff_ts", 1).alias("dropoff"),
        gain(cost_per_mile=cost_per_mile).alias("gain"),
    )
    order_cols = ["pickup", "dropoff", "vendor_id", "trip_id"]
    with_next_pickup = scan_groups(
        trip_times, ["license"], order_cols, next=lead_scan(col("pickup"))
    )
    # Model each pickup as a one-second interval used only to attribute the trip's profit.
    intervals = with_next_pickup.selectExpr(
        "vendor_id",
        f"""stack(3,
            'pickup', pickup, pickup + 1, gain,
            'occupied', pickup, dropoff, 0D,
            'waiting', dropoff, IF(next < dropoff + {OFF_DUTY_SECONDS}, next, NULL), 0D
        ) AS (state, start, stop, gain)""",
    ).filter("start < stop")
    # Split intervals at hour boundaries and emit a start (+1) and an end (-1) event in each hour.
    events = intervals.selectExpr(
        "*",
        f"explode(sequence(floor(start / {_HOUR}), floor((stop - 1) / {_HOUR}))) AS hour",
    ).selectExpr(
        "*",
        f"""stack(2, greatest(start - hour * {_HOUR}, 0), 1,
                     least(stop - hour * {_HOUR}, {_HOUR}), -1) AS (second, step)""",
    )
    # Pre-aggregating by second caps each window partition at 3,601 rows, regardless of fleet size.
    deltas_by_second = events.groupBy("vendor_id", "hour", "second").agg(
        expr("sum(IF(state = 'occupied', step, 0)) AS occupied"),
        expr("sum(IF(state = 'waiting', step, 0)) AS waiting"),
        expr("sum(IF(step > 0, gain, 0)) AS gain"),
    )
    concurrent_trips = F.sum("occupied").over(
        Window.partitionBy("vendor_id", "hour").orderBy("second")
    )
    return (
        deltas_by_second.withColumn("at_once", concurrent_trips)
        .groupBy("vendor_id", "hour")
        .agg(
            expr("-sum(occupied * second) AS occupied_seconds"),
            expr("-sum(waiting * second) AS waiting_seconds"),
            F.max("at_once").alias("peak_trips"),
            F.sum("gain").alias("gain"),
        )
        .selectExpr(
            "vendor_id",
            f"{EPOCH} + make_dt_interval(0, int(hour)) AS hour_start",
            "* EXCEPT (vendor_id, hour)",
            "try_divide(occupied_seconds, occupied_seconds + waiting_seconds) AS utilization",
            f"try_divide({_HOUR} * gain, occupied_seconds + waiting_seconds) AS gain_per_hour",
        )
    )
