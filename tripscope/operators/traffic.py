"""Trip and driver counts by zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    to_date,
)

from tripscope.functions.money import COST_PER_MILE, gain
from tripscope.functions.temporal import seconds_between
from tripscope.operators.cleaning import has_coordinates
from tripscope.operators.zones import ZoneMap

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def trips_by_zone(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count drop-offs per zone. ``n_clean`` excludes trips with a missing coordinate."""
    return (
        zones.assign_dropoff(trips)
        .groupBy("zone")
        .agg(count("*").alias("n_trips"), count_if(has_coordinates()).alias("n_clean"))
    )


def zone_flows(
    trips: DataFrame, zones: ZoneMap, cost_per_mile: float = COST_PER_MILE
) -> DataFrame:
    """Return the trip count and mean duration, tip and gain per origin-destination zone pair.

    ``origin_share`` is the pair's fraction of all trips from its pickup zone.
    """
    flows = (
        zones.assign_ends(trips)
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            count("*").alias("n_trips"),
            avg(seconds_between("pickup_ts", "dropoff_ts")).alias("avg_seconds"),
            avg("tip_amount").alias("avg_tip"),
            avg(gain(cost_per_mile=cost_per_mile)).alias("avg_gain"),
        )
    )
    origin_total = F.sum("n_trips").over(Window.partitionBy("pickup_zone"))
    origin_share = (col("n_trips") / origin_total).alias("origin_share")
    return flows.select(*flows.columns[:3], origin_share, *flows.columns[3:])


def approx_active_drivers(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Estimate distinct licenses per pickup zone and date, with a null date for each zone's total.

    Totals are computed by merging the daily HyperLogLog sketches, so trips are read only once.
    """
    daily_sketches = (
        zones.assign(trips, "pickup_x", "pickup_y")
        .groupBy("zone", to_date("pickup_ts").alias("pickup_date"))
        .agg(
            count("*").alias("n_trips"),
            # Sketches ignore empty strings, so add a prefix to count an empty license too.
            hll_sketch_agg(concat(lit("="), "license"), _SKETCH_BITS).alias("sketch"),
        )
    )
    merged = daily_sketches.groupingSets(
        [["zone", "pickup_date"], ["zone"]], "zone", "pickup_date"
    ).agg(F.sum("n_trips").alias("n_trips"), hll_union_agg("sketch").alias("sketch"))
    # Union the sketch with itself so the estimate depends only on its registers, not input order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.select("zone", "pickup_date", "n_trips", estimate.alias("n_drivers"))
