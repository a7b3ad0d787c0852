"""Build all reports from the merged CSV and the zone map, writing each to its own directory."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.money import COST_PER_MILE
from tripscope.jobs.maps import read_zone_map
from tripscope.jobs.preparation import ingest_trips
from tripscope.models.features import tip_features
from tripscope.models.regression import compare_models
from tripscope.operators import (
    cleaning,
    conflicts,
    idle,
    profit,
    timeline,
    tips,
    traffic,
)
from tripscope.operators.ranking import ordered_report
from tripscope.operators.sampling import SEED
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.lineage import checkpoint
from tripscope.scaling.tasks import run_concurrently
from tripscope.sources.stored import StoredTable

# The column summed as each report's control total, for quick reconciliation between runs.
CONTROL_TOTAL_COLUMNS = {
    "duration_histogram": "n_trips",
    "trips_by_zone": "n_clean",
    "idle_time_report": "mean_seconds",
    "conflict_report": "conflicts",
    "mean_tip_baseline": "rmse",
    "tip_histogram": "n_trips",
    "tip_map_report": "tip_bucket",
    "tip_prediction_report": "n_trips",
    "top_bottom_drivers": "gain",
    "profit_report": "gain",
}

Reports = dict[str, StoredTable]


def run_trip_analysis(
    spark: SparkSession,
    merged_path: str,
    zones_path: str,
    output: str,
    cost_per_mile: float = COST_PER_MILE,
    seed: int = SEED,
) -> DataFrame:
    """Write all reports and return the row count and control total of each stored report.

    ``zones_path`` points to one GeoJSON FeatureCollection. The CSV is parsed once into
    ``<output>/trips``, with malformed rows quarantined, and zones are assigned once per trip.
    """
    table, zones = run_concurrently(
        spark,
        [
            partial(ingest_trips, spark, merged_path, f"{output}/trips"),
            partial(read_zone_map, spark, zones_path),
        ],
    )
    parsed_trips = table.read()
    zoned_trips = checkpoint(zones.assign_ends(cleaning.filter_duration(parsed_trips)))
    trips = cleaning.filter_has_coordinates(zoned_trips)
    overview_reports = {
        "tip_prediction_report": lambda: compare_models(
            tip_features(trips, zones), seed=seed
        ),
        "duration_histogram": lambda: cleaning.duration_histogram(parsed_trips),
        "trips_by_zone": lambda: traffic.trips_by_zone(zoned_trips, zones),
        "mean_tip_baseline": lambda: tips.mean_baseline(trips),
        "tip_histogram": lambda: tips.histogram(trips),
        "tip_map_report": lambda: tips.tip_map(trips),
    }
    report_groups = run_concurrently(
        spark,
        [
            partial(_write_reports, spark, overview_reports, output),
            partial(publish_gap_reports, trips, zones, output),
            partial(publish_profit_reports, trips, zones, output, cost_per_mile),
        ],
    )
    return compute_control_totals(
        {name: table for reports in report_groups for name, table in reports.items()}
    )


def publish_gap_reports(trips: DataFrame, zones: ZoneMap, output: str) -> Reports:
    """Write ``idle_time_report`` and ``conflict_report``, computing clean trips' gaps only once."""
    positive_gaps = timeline.filter_gaps(timeline.idle_gaps(trips))
    gaps = checkpoint(positive_gaps.select("license", "dropoff_zone", "gap_seconds"))
    reports = {
        "idle_time_report": lambda: idle.idle_time_by_zone(gaps, zones),
        "conflict_report": lambda: conflicts.conflict_report(gaps, zones),
    }
    return _write_reports(trips.sparkSession, reports, output)


def publish_profit_reports(
    trips: DataFrame, zones: ZoneMap, output: str, cost_per_mile: float = COST_PER_MILE
) -> Reports:
    """Write ``profit_report``, with each breakdown sorted by key, and ``top_bottom_drivers``."""
    report = checkpoint(profit.profit_report(trips, zones, cost_per_mile))
    drivers = report.filter("breakdown = 'driver'").withColumnRenamed(
        "subject", "license"
    )
    reports = {
        "profit_report": lambda: ordered_report(
            report, ["breakdown", "subject", "pickup_hour"]
        ),
        "top_bottom_drivers": lambda: profit.top_bottom_drivers(drivers),
    }
    return _write_reports(trips.sparkSession, reports, output)


def compute_control_totals(reports: Reports) -> DataFrame:
    """Return one row per stored report with ``report``, ``n_rows`` and ``control_total``."""
    totals = [
        table.read().selectExpr(
            f"'{name}' AS report",
            "count(*) AS n_rows",
            f"coalesce(sum(double({CONTROL_TOTAL_COLUMNS[name]})), 0) AS control_total",
        )
        for name, table in reports.items()
    ]
    return reduce(DataFrame.union, totals)


def _write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output: str
) -> Reports:
    tables = {name: StoredTable(spark, f"{output}/{name}") for name in reports}

    def write_report(name: str) -> None:
        tables[name].replace(reports[name]())

    run_concurrently(spark, [partial(write_report, name) for name in reports])
    return tables
