"""Revenue, operating cost and profit (``gain``) by driver, vehicle, hour, zone and vendor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tripscope.functions.money import COST_PER_MILE, cost, gain
from tripscope.functions.temporal import hour_of_day
from tripscope.operators.cleaning import clean
from tripscope.operators.merging import totals_by_join_key
from tripscope.operators.parsing import with_trip_columns
from tripscope.operators.quantiles import interpolated_quantiles
from tripscope.operators.ranking import TOP_K, rank_top_k, ordered_report
from tripscope.operators.sampling import SAMPLE_FRACTION, SEED, in_sample
from tripscope.operators.zones import NO_ZONE, ZoneMap, filter_intra_zone

# Mean gains within this tolerance are treated as tied.
_GAIN_TIE_TOLERANCE = 1e-9


def with_gain(
    totals: DataFrame,
    amount_col: str,
    distance_col: str,
    cost_per_mile: Column | float = COST_PER_MILE,
) -> DataFrame:
    """Add ``cost`` and ``gain`` to a DataFrame of total or mean revenue and distance."""
    return totals.withColumns(
        {
            "cost": cost(distance_col, cost_per_mile),
            "gain": gain(amount_col, distance_col, cost_per_mile),
        }
    )


def driver_totals(trips: DataFrame) -> DataFrame:
    """Aggregate ``n_trips``, ``sum_amount`` and ``sum_distance`` per license."""
    return trips.groupBy("license").agg(
        count("*").alias("n_trips"),
        F.sum("total_amount").alias("sum_amount"),
        F.sum("trip_distance").alias("sum_distance"),
    )


def driver_profit(trips: DataFrame, cost_per_mile: float = COST_PER_MILE) -> DataFrame:
    """Compute totals, cost and gain per license."""
    return with_gain(driver_totals(trips), "sum_amount", "sum_distance", cost_per_mile)


def top_drivers(profit: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` licenses with the highest gain, breaking ties by license."""
    return rank_top_k(_round_gains(profit), [-col("gain"), col("license")], k)


def bottom_drivers(profit: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` licenses with the lowest gain, breaking ties by license."""
    return rank_top_k(_round_gains(profit), [col("gain"), col("license")], k)


def top_bottom_drivers(profit: DataFrame, k: int = TOP_K) -> DataFrame:
    """Union the top and bottom driver rankings, labeled by ``side``."""
    top = top_drivers(profit, k).selectExpr("'top' AS side", "*")
    return top.union(bottom_drivers(profit, k).selectExpr("'bottom' AS side", "*"))


def _round_gains(profit: DataFrame) -> DataFrame:
    """Round gains to four decimals so that floating-point summation order cannot break ties."""
    return profit.select("license", F.round("gain", 4).alias("gain"))


def profit_by_hour(
    trips: DataFrame,
    group_cols: Sequence[str] = (),
    cost_per_mile: float = COST_PER_MILE,
) -> DataFrame:
    """Compute per-trip averages, grouped and sorted by ``group_cols`` and pickup hour."""
    means = trips.groupBy(*group_cols, _pickup_hour()).agg(
        count("*").alias("n_trips"),
        avg("total_amount").alias("avg_amount"),
        avg("surcharge").alias("avg_surcharge"),
        avg("trip_distance").alias("avg_distance"),
    )
    report = with_gain(means, "avg_amount", "avg_distance", cost_per_mile)
    return ordered_report(report, [*group_cols, "pickup_hour"])


def profit_by_vendor_hour(
    trips: DataFrame, cost_per_mile: float = COST_PER_MILE
) -> DataFrame:
    """Compute per-trip averages by vendor and pickup hour."""
    return profit_by_hour(trips, ["vendor_id"], cost_per_mile)


def profit_by_zone_hour(
    trips: DataFrame, zones: ZoneMap, cost_per_mile: float = COST_PER_MILE
) -> DataFrame:
    """Compute per-trip averages by zone and pickup hour, for intra-zone trips only."""
    intra_zone_trips = filter_intra_zone(zones.assign_ends(trips)).withColumnRenamed(
        "dropoff_zone", "zone"
    )
    return profit_by_hour(intra_zone_trips, ["zone"], cost_per_mile)


def best_zone_by_hour(zone_hour_profit: DataFrame) -> DataFrame:
    """Return the most profitable zone and the runner-up gain per hour, excluding ``NO_ZONE``.

    Expects the output of ``profit_by_zone_hour``.
    """
    hour_window = Window.partitionBy("pickup_hour")
    is_max_gain = F.max("gain").over(hour_window) - col("gain") <= _GAIN_TIE_TOLERANCE
    return (
        zone_hour_profit.filter(col("zone") != NO_ZONE)
        .withColumn(
            "wins",
            col("zone") == F.min(when(is_max_gain, col("zone"))).over(hour_window),
        )
        .withColumn(
            "runner_up_gain", F.max(expr("IF(wins, NULL, gain)")).over(hour_window)
        )
        .filter("wins")
        .select("pickup_hour", "zone", "n_trips", "gain", "runner_up_gain")
    )


def profit_report(
    trips: DataFrame, zones: ZoneMap, cost_per_mile: float = COST_PER_MILE
) -> DataFrame:
    """Compute all four profit tables in one scan and one shuffle, labeled by ``breakdown``.

    ``driver`` rows hold sums; ``hour``, ``vendor_hour`` and ``zone_hour`` rows hold means.
    ``subject`` is the license, vendor or zone.
    """
    enriched = zones.assign_ends(trips).select(
        "*",
        _pickup_hour(),
        expr("IF(pickup_zone = dropoff_zone, dropoff_zone, NULL) AS local_zone"),
    )
    grouping_sets = [
        ["license"],
        ["pickup_hour"],
        ["vendor_id", "pickup_hour"],
        ["local_zone", "pickup_hour"],
    ]
    breakdown_sql = """CASE WHEN grouping(license) = 0 THEN 'driver'
                        WHEN grouping(vendor_id) = 0 THEN 'vendor_hour'
                        WHEN grouping(local_zone) = 0 THEN 'zone_hour'
                        ELSE 'hour' END AS breakdown"""
    measures = {
        "amount": "total_amount",
        "surcharge": "surcharge",
        "distance": "trip_distance",
    }
    grouped = enriched.groupingSets(
        grouping_sets, "license", "vendor_id", "local_zone", "pickup_hour"
    ).agg(
        expr(breakdown_sql),
        count("*").alias("n_trips"),
        *[
            expr(f"sum({column}) / IF(grouping(license) = 0, 1, count(*)) AS {name}")
            for name, column in measures.items()
        ],
    )
    report = grouped.filter(
        "breakdown != 'zone_hour' OR local_zone IS NOT NULL"
    ).select(
        "breakdown",
        coalesce("license", "vendor_id", "local_zone").alias("subject"),
        "pickup_hour",
        "n_trips",
        *measures,
    )
    return with_gain(report, "amount", "distance", cost_per_mile)


def profit_spread(report: DataFrame) -> DataFrame:
    """Compute the range and interquartile range of gain for each series in a ``profit_report``.

    All drivers form one series. The city, each zone and each vendor have their own hourly series.
    """
    series = report.selectExpr(
        "breakdown", "IF(breakdown = 'driver', NULL, subject) AS subject", "gain"
    )
    quartiles = interpolated_quantiles(
        series, "gain", ["breakdown", "subject"], q0=0.0, q1=0.25, q3=0.75, q4=1.0
    )
    return quartiles.selectExpr(
        "breakdown",
        "subject",
        "n_values",
        "q0 AS min_gain",
        "q4 AS max_gain",
        "q4 - q0 AS gain_range",
        "q3 - q1 AS gain_iqr",
    )


def sampled_profit_estimate(
    trips: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    cost_per_mile: float = COST_PER_MILE,
) -> DataFrame:
    """Estimate the mean gain per pickup hour and its standard error from a sample of trips."""
    sampled_gain = when(
        in_sample("trip_id", fraction, seed), gain(cost_per_mile=cost_per_mile)
    )
    return (
        trips.select(_pickup_hour(), sampled_gain.alias("gain"))
        .groupBy("pickup_hour")
        .agg(
            count("*").alias("n_trips"),
            count("gain").alias("n_sampled"),
            avg("gain").alias("gain_estimate"),
            try_divide(stddev_samp("gain"), sqrt(count("gain"))).alias("std_error"),
        )
    )


def vehicle_cost_profit(
    trips: DataFrame,
    fares: DataFrame,
    costs: DataFrame,
    default_cost: float = COST_PER_MILE,
) -> DataFrame:
    """Compute profit per vehicle from cleaned trips and matching fares, using per-vehicle costs.

    Vehicles with multiple rows in ``costs`` use the highest cost per mile. Vehicles without a
    cost fall back to ``default_cost``.
    """
    totals = (
        totals_by_join_key(clean(with_trip_columns(trips)), fares)
        .filter("trip_rows > 0 AND fare_rows > 0")
        .groupBy("medallion")
        .agg(
            expr("sum(trip_rows * fare_rows) AS n_trips"),
            expr("sum(trip_rows * amount) AS sum_amount"),
            expr("sum(fare_rows * distance) AS sum_distance"),
        )
    )
    max_costs = costs.groupBy("medallion").agg(F.max("cost_per_mile").alias("listed"))
    totals_with_cost = totals.join(max_costs, "medallion", "left").select(
        "medallion",
        "n_trips",
        coalesce("listed", lit(default_cost)).alias("cost_per_mile"),
        "sum_amount",
        "sum_distance",
    )
    return with_gain(
        totals_with_cost, "sum_amount", "sum_distance", col("cost_per_mile")
    )


def _pickup_hour() -> Column:
    return hour_of_day("pickup_ts").alias("pickup_hour")
