"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.money import COST_PER_MILE
from tripscope.jobs import analysis, deliveries, fleet, maps, preparation, scoring
from tripscope.jobs.maps import read_zone_map
from tripscope.models.metrics import regression_metrics
from tripscope.operators.cleaning import clean
from tripscope.operators.parsing import parse_trips
from tripscope.operators.sampling import SAMPLE_FRACTION, SEED
from tripscope.plans import (
    geojson,
    loading,
    models,
    profit,
    spatial,
    timelines,
    tips,
    zones,
)
from tripscope.session import build_session
from tripscope.sources.csv import read_lines, read_raw_csv
from tripscope.sources.geojson_reader import read_documents, read_features
from tripscope.sources.stored import Change, StoredTable
from tripscope.streaming import loading as live_loading
from tripscope.streaming import timelines as live_timelines
from tripscope.streaming import totals
from tripscope.streaming.runner import read_parquet_stream
from tripscope.streaming.scoring import tip_scoring

Query = Callable[[SparkSession, str], DataFrame]

_MAX_DISPLAY_ROWS = 50

# Each streaming job with its inputs: tables that arrive, the zone map, a saved model.
_STREAMS = {
    "ingest": (live_loading.ingest_trips, "merged_rows", "zones"),
    "merge": (live_loading.merge_trips_fares, "raw_trips", "raw_fares"),
    "zone-hours": (totals.zone_hour_counts, "trips", "zones"),
    "profit": (totals.driver_profit, "trips"),
    "conflicts": (live_timelines.conflicts, "trips", "zones"),
    "shifts": (live_timelines.driver_shifts, "trips"),
    "scores": (tip_scoring, "merged_rows", "zones", "model"),
}


def get_queries_by_name() -> dict[str, Query]:
    """Every ready-made query, by the name of its function."""
    return {
        name: function
        for module in (
            loading,
            zones,
            timelines,
            tips,
            profit,
            geojson,
            spatial,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge trip and fare CSV files and write a sample as one CSV table."""
    prepared = preparation.prepare_files(
        spark, args.trips, args.fares, args.output, args.fraction, args.seed
    )
    return prepared.vendors.read()


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a merged CSV into the typed trip table, quarantining bad rows."""
    table = preparation.ingest_trips(spark, args.merged, args.output, args.strict)
    return table.quarantine().groupBy("cause").count()


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every report on a merged CSV and a GeoJSON zone map."""
    return analysis.run_trip_analysis(
        spark, args.merged, args.zones, args.output, args.cost_per_mile, args.seed
    )


def utilization(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each vendor's hourly load from trip and fare CSV files."""
    lines = read_lines(spark, args.trips), read_lines(spark, args.fares)
    report = fleet.report_utilization(*lines, args.output, args.cost_per_mile)
    return report.read().orderBy("hour_start", "vendor_id")


def overlay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the trip density of a merged CSV as GeoJSON tiles cut to a zone map."""
    features = read_features(spark, args.zones, per_line=None)
    tiles = maps.export_overlay(read_raw_csv(spark, args.merged), features, args.output)
    return tiles.orderBy("density", ascending=False)


def relate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find how the GeoJSON features under one path lie to the bare geometries under another."""
    features = read_documents(spark, args.features, "features", per_line=None)
    geometries = read_documents(spark, args.geometries, "geometries", per_line=None)
    pairs = maps.relate_documents(features, geometries, args.output)
    return pairs.read().groupBy("relation").count()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a tip model on a merged CSV and save it to a new folder."""
    trips = clean(parse_trips(read_raw_csv(spark, args.merged)))
    zone_map = read_zone_map(spark, args.zones, per_line=None)
    scoring.train_and_save(trips, zone_map, scoring.MODELS[args.kind], args.model)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the tips of a merged CSV with a saved model."""
    trips = clean(parse_trips(read_raw_csv(spark, args.merged)))
    zone_map = read_zone_map(spark, args.zones, per_line=None)
    return regression_metrics(
        scoring.score_trips(trips, zone_map, args.model, args.output).read()
    )


def deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a named delivery of trip and fare CSV files to a stored trip table, once."""
    table = StoredTable(spark, f"{args.output}/trips")
    staging = f"{args.output}/deliveries"
    if not table.has_applied(Change(args.name)):
        lines = read_lines(spark, args.trips), read_lines(spark, args.fares)
        trips, fares = preparation.load_trips_and_fares(
            *lines, f"{staging}/{args.name}"
        )
        deliveries.load_delivery(table, trips.read(), fares.read(), args.name)
    return deliveries.daily_summary(table, args.name).orderBy(
        "pickup_date", ascending=False
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table up to date with the Parquet files that arrive in <inbox>/<table name>."""

    def arriving(table: str) -> DataFrame:
        return read_parquet_stream(spark, f"{args.inbox}/{table}", table)

    def option(name: str) -> str:
        return getattr(args, name) or sys.exit(f"the {args.job} stream needs --{name}")

    inputs = {
        "zones": lambda: read_zone_map(spark, option("zones"), per_line=None),
        "model": lambda: option("model"),
    }
    job, *needs = _STREAMS[args.job]
    arguments = [inputs[need]() if need in inputs else arriving(need) for need in needs]
    return job(*arguments, args.output, args.interval).finish()


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = get_queries_by_name()[args.name](spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print the first rows of a report that a job has stored."""
    return StoredTable(spark, args.table).read()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each sets ``run`` to its function."""
    parser = argparse.ArgumentParser(
        prog="tripscope", description="Analytics of taxi trips."
    )
    commands = parser.add_subparsers(required=True)

    def command(job: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(run=job)
        for name in positionals:
            added.add_argument(name)
        return added

    preparing = command(prepare, "trips", "fares", "output")
    preparing.add_argument("--fraction", type=float, default=SAMPLE_FRACTION)
    preparing.add_argument("--seed", type=int, default=SEED)
    ingesting = command(ingest, "merged", "output")
    ingesting.add_argument(
        "--strict", action="store_true", help="fail on the first bad row"
    )
    analysing = command(analyse, "merged", "zones", "output")
    analysing.add_argument("--cost-per-mile", type=float, default=COST_PER_MILE)
    analysing.add_argument("--seed", type=int, default=SEED)
    reporting = command(utilization, "trips", "fares", "output")
    reporting.add_argument("--cost-per-mile", type=float, default=COST_PER_MILE)
    command(overlay, "merged", "zones", "output")
    command(relate, "features", "geometries", "output")
    training = command(train, "merged", "zones", "model")
    training.add_argument("--kind", choices=scoring.MODELS, default="forest")
    command(score, "merged", "zones", "model", "output")
    command(deliver, "name", "trips", "fares", "output")
    streaming = command(stream, "inbox", "output")
    streaming.add_argument("--job", choices=_STREAMS, required=True)
    streaming.add_argument(
        "--zones", help="the GeoJSON zone map, for jobs that need one"
    )
    streaming.add_argument("--model", help="the saved model, for scores")
    streaming.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    querying = command(query)
    querying.add_argument(
        "name",
        choices=sorted(get_queries_by_name()),
        metavar="name",
        help="%(choices)s",
    )
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    command(show, "table")
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and print the beginning of what it has to tell."""
    summary = args.run(spark, args)
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tripscope").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
