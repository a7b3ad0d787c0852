"""Merge the trip and fare files into one CSV and ingest it into the typed trip table."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators.merging import merge_trips_fares
from tripscope.operators.parsing import screen_trips
from tripscope.operators.profiling import distinct_values
from tripscope.operators.sampling import SAMPLE_FRACTION, SEED, sample_exactly
from tripscope.scaling.tasks import run_concurrently
from tripscope.schemas import FARE_FILE_SCHEMA, TRIP_FILE_SCHEMA, Columns
from tripscope.sources.csv import (
    read_lines,
    read_raw_csv,
    parse_and_validate_lines,
    write_csv,
)
from tripscope.sources.quarantine import ValidatedTable, write_validated
from tripscope.sources.stored import StoredTable

log = logging.getLogger(__name__)


class PreparationResult(NamedTuple):
    """Tables written by the preparation job."""

    merged: StoredTable
    vendors: StoredTable
    trip_lines: ValidatedTable
    fare_lines: ValidatedTable


def load_lines(lines: DataFrame, columns: Columns, output: str) -> ValidatedTable:
    """Parse CSV lines and write them as typed rows, quarantining invalid lines."""
    return write_validated(parse_and_validate_lines(lines, columns), output)


def load_trips_and_fares(
    trip_lines: DataFrame, fare_lines: DataFrame, output: str
) -> list[ValidatedTable]:
    """Load trip and fare lines into ``<output>/trip_lines`` and ``<output>/fare_lines``."""
    return run_concurrently(
        trip_lines.sparkSession,
        [
            partial(load_lines, trip_lines, TRIP_FILE_SCHEMA, f"{output}/trip_lines"),
            partial(load_lines, fare_lines, FARE_FILE_SCHEMA, f"{output}/fare_lines"),
        ],
    )


def prepare_lines(
    trip_lines: DataFrame,
    fare_lines: DataFrame,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> PreparationResult:
    """Join trips with fares and write a sample of exactly ``fraction`` to ``<output>/merged``.

    The distinct vendors in the sample are written to ``<output>/vendors``.
    """
    trips, fares = load_trips_and_fares(trip_lines, fare_lines, output)
    joined = merge_trips_fares(trips.read(), fares.read())
    sample = joined if fraction == 1 else sample_exactly(joined, fraction, seed)
    merged = write_csv(sample, f"{output}/merged")
    vendors = StoredTable(joined.sparkSession, f"{output}/vendors")
    vendors.replace(distinct_values(merged.read(), "vendor_id"))
    log.info("the merged CSV is in %s", merged.folders()[0])
    return PreparationResult(merged, vendors, trips, fares)


def prepare_files(
    spark: SparkSession,
    trip_path: str,
    fare_path: str,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> PreparationResult:
    """Run ``prepare_lines`` on CSV files with headers; each path is a file, directory or glob."""
    return prepare_lines(
        read_lines(spark, trip_path),
        read_lines(spark, fare_path),
        output,
        fraction,
        seed,
    )


def ingest_trips(
    spark: SparkSession, merged_path: str, output: str, strict: bool = False
) -> ValidatedTable:
    """Load a merged CSV into the typed trip table, quarantining malformed rows.

    In ``strict`` mode a malformed row fails the job and leaves the table unchanged.
    """
    return write_validated(
        screen_trips(read_raw_csv(spark, merged_path), strict), output
    )
