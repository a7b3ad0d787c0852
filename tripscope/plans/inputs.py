"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators.cleaning import clean
from tripscope.operators.parsing import parse_trips
from tripscope.operators.spatial.shapes import ShapeSet
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.tasks import spread
from tripscope.sources.tables import read_table


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the trip table."""
    return clean(read_table(spark, data_dir, "trips"))


def load_geojson_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Load a GeoJSON table, repartitioned by ID across all cores because parsing is expensive."""
    df = read_table(spark, data_dir, table_name)
    return spread(df, df.columns[0])


def load_clean_merged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw merged rows, parse them into trips and clean the result."""
    return clean(parse_trips(read_table(spark, data_dir, "merged_rows")))


def load_trip_and_fare_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the trip and fare files as typed DataFrames."""
    return read_table(spark, data_dir, "raw_trips"), read_table(
        spark, data_dir, "raw_fares"
    )


def load_boroughs(spark: SparkSession, data_dir: str) -> ZoneMap:
    """Load the borough polygons as a ``ZoneMap``."""
    return ZoneMap(read_table(spark, data_dir, "boroughs"))


def shapes(spark: SparkSession, data_dir: str) -> ShapeSet:
    """Load all map features as a ``ShapeSet`` for spatial joins."""
    return ShapeSet(load_geojson_table(spark, data_dir, "shapes"))
