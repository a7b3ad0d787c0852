"""Build the hourly fleet utilization report from the trip and fare files."""

from pyspark.sql import DataFrame

from tripscope.functions.money import COST_PER_MILE
from tripscope.jobs.preparation import ingest_trips, prepare_lines
from tripscope.operators.cleaning import clean
from tripscope.operators.utilization import fleet_utilization
from tripscope.sources.stored import StoredTable


def report_utilization(
    trip_lines: DataFrame,
    fare_lines: DataFrame,
    output: str,
    cost_per_mile: float = COST_PER_MILE,
) -> StoredTable:
    """Write the report to ``<output>/utilization``, overwriting any existing report.

    All joined trip and fare rows are staged as CSV in ``<output>/merged`` and then loaded into
    ``<output>/trips``. Invalid lines and rows are quarantined at both steps.
    """
    spark = trip_lines.sparkSession
    merged = prepare_lines(trip_lines, fare_lines, output, fraction=1).merged
    trips = ingest_trips(spark, merged.root, f"{output}/trips").read()
    report = StoredTable(spark, f"{output}/utilization")
    report.replace(fleet_utilization(clean(trips), cost_per_mile))
    return report
