"""Detect potential conflicts: unusually short gaps or trips that suggest a refused passenger."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from tripscope.functions.sql import register_views
from tripscope.functions.temporal import seconds_between
from tripscope.operators.idle import OFF_DUTY_SECONDS
from tripscope.operators.quantiles import discrete_quantile
from tripscope.operators.ranking import TOP_K, rank_top_k
from tripscope.operators.timeline import filter_gaps
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.lineage import checkpoint

SHORT_QUANTILE = 0.05


class Conflicts(NamedTuple):
    """Gaps strictly below the threshold, with the threshold (if any) and the conflict count."""

    gaps: DataFrame
    threshold_seconds: int | None
    total: int


def short_gap_threshold(gaps: DataFrame, quantile: float = SHORT_QUANTILE) -> DataFrame:
    """Return one row with the exact wait time quantile and the counts below and equal to it."""
    stats = discrete_quantile(
        filter_gaps(gaps, below=OFF_DUTY_SECONDS), "gap_seconds", quantile
    )
    return stats.withColumnsRenamed(
        {"n_values": "n_gaps", "value": "threshold_seconds"}
    )


def find_conflicts(gaps: DataFrame, quantile: float = SHORT_QUANTILE) -> Conflicts:
    """Find the wait times below a single city-wide threshold.

    Wait times are checkpointed so that trips are paired only once. Select only the required
    columns before calling this function.
    """
    wait_times = checkpoint(filter_gaps(gaps, below=OFF_DUTY_SECONDS))
    stats = short_gap_threshold(wait_times, quantile).first()
    short_gaps = filter_gaps(wait_times, below=stats.threshold_seconds or 0)
    return Conflicts(short_gaps, stats.threshold_seconds, stats.n_below)


def conflicts_by_license(conflicts: Conflicts) -> DataFrame:
    """Count conflicts per license, omitting licenses with none."""
    return conflicts.gaps.groupBy("license").agg(count("*").alias("conflicts"))


def conflicts_by_zone(conflicts: Conflicts, zones: ZoneMap) -> DataFrame:
    """Count conflicts by the zone of the preceding drop-off."""
    return (
        zones.assign_dropoff(conflicts.gaps)
        .groupBy("zone")
        .agg(count("*").alias("conflicts"))
    )


def top_conflicts(by_license: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` licenses with the most conflicts, breaking ties by license."""
    return rank_top_k(by_license, [-col("conflicts"), col("license")], k)


def conflict_total(by_license: DataFrame) -> DataFrame:
    """Register the per-license counts as the view ``counts`` and compute their totals in SQL."""
    register_views(counts=by_license)
    return by_license.sparkSession.sql(
        "SELECT count(*) AS n_licenses, coalesce(sum(conflicts), 0) AS conflicts FROM counts"
    )


def conflict_report(
    gaps: DataFrame, zones: ZoneMap, quantile: float = SHORT_QUANTILE
) -> DataFrame:
    """Report conflict counts per license, per zone and overall, with their share of the total."""
    location_cols = (
        ["dropoff_zone"]
        if "dropoff_zone" in gaps.columns
        else ["dropoff_x", "dropoff_y"]
    )
    conflicts = find_conflicts(
        gaps.select("license", *location_cols, "gap_seconds"), quantile
    )
    by_license = conflicts_by_license(conflicts).selectExpr(
        "'license'", "license", "conflicts"
    )
    by_zone = conflicts_by_zone(conflicts, zones).selectExpr(
        "'zone'", "zone", "conflicts"
    )
    total = gaps.sparkSession.range(0, 1, 1, 1).selectExpr(
        "'total'", "NULL", f"{conflicts.total}L"
    )
    return (
        by_license.union(by_zone)
        .union(total)
        .toDF("breakdown", "subject", "conflicts")
        .withColumn("conflict_share", try_divide("conflicts", lit(conflicts.total)))
        .withColumn("threshold_seconds", lit(conflicts.threshold_seconds).cast("long"))
    )


def short_trip_conflicts(
    trips: DataFrame, zones: ZoneMap, quantile: float = SHORT_QUANTILE
) -> DataFrame:
    """Count unusually short trips, another indicator of refusals, per license and pickup zone.

    ``trips`` must already be cleaned so that durations fall within a small range.
    """
    trips_with_duration = trips.withColumn(
        "seconds", seconds_between("pickup_ts", "dropoff_ts")
    ).filter("seconds > 0")
    threshold = lit(
        discrete_quantile(trips_with_duration, "seconds", quantile).first().value
    ).cast("long")
    return (
        zones.assign(trips_with_duration, "pickup_x", "pickup_y")
        .groupBy("license", "zone")
        .agg(
            count_if(col("seconds") < threshold).alias("n_short"),
            count("*").alias("n_trips"),
        )
        .filter("n_short > 0")
        .withColumn("threshold_seconds", threshold)
    )
