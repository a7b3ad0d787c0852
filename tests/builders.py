"""Builders for small test DataFrames. All licenses, locations and amounts are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tripscope.scaling.limits import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tripscope.schemas import TABLE_SCHEMAS
from tripscope.sources.tables import create_small_dataframe

SMALL_LIMITS = {BROADCAST_BYTES_KEY: "0", GROUP_ROWS_KEY: "16"}

EPOCH = datetime(1970, 1, 1)
# A Monday.
MIDNIGHT = datetime(2013, 1, 7)

# WEST and EAST are inside the matching ``zone_features`` zones; WATER is outside all zones.
WEST = (-74.05, 40.65)
EAST = (-73.85, 40.65)
WATER = (-73.65, 40.95)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    schema = TABLE_SCHEMAS[table_name]
    return create_small_dataframe(
        spark, [[row.get(column) for column in schema] for row in rows], schema
    )


def time_at(seconds: int) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_trip(
    start: int = 0, end: int = 600, pickup=WEST, dropoff=WEST, **overrides
) -> dict:
    """Build a trip with valid defaults; ``start`` and ``end`` are seconds after ``MIDNIGHT``."""
    return {
        "license": "A",
        "pickup_ts": time_at(start),
        "dropoff_ts": time_at(end),
        "pickup_x": float(pickup[0]),
        "pickup_y": float(pickup[1]),
        "dropoff_x": float(dropoff[0]),
        "dropoff_y": float(dropoff[1]),
        "vendor_id": "V",
        "trip_time_secs": end - start,
        "trip_distance": 1.0,
        "passenger_count": 1,
        "payment_type": "CARD",
        "surcharge": 0.0,
        "tip_amount": 1.0,
        "total_amount": 10.0,
        **overrides,
    }


def trips(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a trips DataFrame; ``trip_id`` defaults to the 1-based row number."""
    return table(
        spark,
        "trips",
        [{"trip_id": trip_id, **row} for trip_id, row in enumerate(rows, 1)],
    )


def random_trips(count: int, seed: int = 0, span: int = 200_000) -> list[dict]:
    """Generate valid trips with skewed and null licenses, ties, overlaps and many duplicates."""
    rng = Random(seed)
    rows = []
    for trip_id in range(count):
        start = rng.randrange(0, span, 20)
        row = make_trip(
            start,
            start + rng.choice([-3599, -20, 0, 40, 300, 900, 14399]),
            dropoff=rng.choice([WEST, EAST, WATER]),
            license=rng.choice(["HOT", "HOT", "HOT", None, "a", "A", "A ", ""]),
            total_amount=rng.randrange(-4, 80) / 4,
        )
        rows.append(
            {
                **(make_trip(500, 530, license="HOT") if trip_id % 5 == 0 else row),
                "trip_id": trip_id,
            }
        )
    rng.shuffle(rows)
    return rows


def make_merged_row(**cells) -> dict:
    """Build a merged row of raw strings, with ``cells`` overriding the valid defaults."""
    return {
        "medallion": "M",
        "hack_license": "A",
        "vendor_id": "V",
        "rate_code": "1",
        "pickup_datetime": "2013-01-07 00:00:00",
        "dropoff_datetime": "2013-01-07 00:10:00",
        "passenger_count": "2",
        "trip_time_in_secs": "600",
        "trip_distance": "1.5",
        "pickup_longitude": str(WEST[0]),
        "pickup_latitude": str(WEST[1]),
        "dropoff_longitude": str(EAST[0]),
        "dropoff_latitude": str(EAST[1]),
        "payment_type": "CARD",
        "surcharge": "0.5",
        "tip_amount": "2.0",
        "total_amount": "12.0",
        **cells,
    }


def merged_rows(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of merged rows; ``row_id`` defaults to the 1-based row number."""
    return table(
        spark,
        "merged_rows",
        [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)],
    )


def ring(x1: float, y1: float, x2: float, y2: float) -> list:
    """Return the coordinates of a closed rectangular ring."""
    return [[x1, y1], [x2, y1], [x2, y2], [x1, y2], [x1, y1]]


def geometry(geometry_type: str, coordinates: list) -> dict:
    """Build a GeoJSON geometry."""
    return {"type": geometry_type, "coordinates": coordinates}


def polygon(*rings: list) -> dict:
    """Build a GeoJSON Polygon."""
    return geometry("Polygon", list(rings))


def shapes(spark: SparkSession, geometries: Iterable[dict | None]) -> DataFrame:
    """Create a DataFrame of map features with sequential ids starting at 0."""
    rows = [
        {
            "shape_id": shape_id,
            "sheet_id": 1,
            "layer": "lot",
            "geometry_json": shape and json.dumps(shape),
        }
        for shape_id, shape in enumerate(geometries)
    ]
    return table(spark, "shapes", rows)


def features(spark: SparkSession, *zones: tuple[int, str, dict]) -> DataFrame:
    """Create a DataFrame of zone features from ``(code, name, geometry)`` tuples."""
    rows = [
        {
            "feature_idx": feature_idx,
            "properties_json": json.dumps({"boroughCode": code, "borough": name}),
            "geometry_json": json.dumps(shape),
        }
        for feature_idx, (code, name, shape) in enumerate(zones)
    ]
    return table(spark, "boroughs", rows)


def zone_features(spark: SparkSession) -> DataFrame:
    """West, with an island in a lake; East, which it borders; and Cape, which overlaps East."""
    cape = [[-73.9, 40.7], [-73.6, 40.7], [-73.9, 41.0], [-73.9, 40.7]]
    return features(
        spark,
        (3, "Cape", polygon(cape)),
        (
            1,
            "West",
            polygon(ring(-74.2, 40.6, -74.0, 40.8), ring(-74.18, 40.72, -74.12, 40.78)),
        ),
        (2, "East", polygon(ring(-74.0, 40.6, -73.8, 40.8)[::-1])),
        (4, "Île", geometry("MultiPolygon", [[ring(-74.16, 40.74, -74.14, 40.76)]])),
    )
