"""Load monthly deliveries incrementally. Loads are idempotent, keyed by delivery name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    to_date,
)

from tripscope.functions.money import COST_PER_MILE, gain
from tripscope.operators.merging import merge_trips_fares
from tripscope.operators.parsing import with_trip_columns
from tripscope.schemas import TRIPS_SCHEMA
from tripscope.sources.stored import Change, StoredTable


def append_trips(table: StoredTable, trips: DataFrame, delivery: str) -> None:
    """Append typed trips unchanged, adding a ``delivery`` column."""
    table.append(
        trips.select(*TRIPS_SCHEMA, lit(delivery).alias("delivery")), Change(delivery)
    )


def load_delivery(
    table: StoredTable, trips: DataFrame, fares: DataFrame, delivery: str
) -> None:
    """Join trips with fares and append every matched row, uncleaned, with a new ``trip_id``."""
    if table.has_applied(Change(delivery)):
        return
    max_id = table.read().agg(F.max("trip_id")).first()[0] if table.exists() else None
    # IDs are generated per output partition, so a retried task cannot collide with another task.
    trip_id = monotonically_increasing_id() + (max_id or 0) + 1
    merged = with_trip_columns(merge_trips_fares(trips, fares))
    append_trips(table, merged.withColumn("trip_id", trip_id), delivery)


def daily_summary(table: StoredTable, delivery: str) -> DataFrame:
    """Aggregate stored trips by pickup date; ``n_added`` counts the trips from ``delivery``."""
    return (
        table.read()
        .groupBy(to_date("pickup_ts").alias("pickup_date"))
        .agg(
            count("*").alias("n_trips"),
            count_if(col("delivery") == delivery).alias("n_added"),
            count_distinct("license").alias("n_licenses"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("total_amount").alias("sum_amount"),
        )
    )


def upsert_driver_profit(
    table: StoredTable,
    trips: DataFrame,
    delivery: str,
    cost_per_mile: float = COST_PER_MILE,
) -> None:
    """Upsert running totals per license from clean trips, without rereading earlier trips.

    ``outcome`` records the effect of the latest delivery on each license: ``inserted``,
    ``updated`` or ``unchanged``.
    """
    if table.has_applied(Change(delivery)):
        return
    sum_columns = ("n_trips", "sum_amount", "sum_distance")
    df = trips.selectExpr("license", "1L", "total_amount", "trip_distance", "true")
    if table.exists():
        df = df.union(table.read().selectExpr("license", *sum_columns, "false"))
    outcome = """CASE WHEN bool_and(is_new) THEN 'inserted'
                      WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome"""
    merged = (
        df.toDF("license", *sum_columns, "is_new")
        .groupBy("license")
        .agg(*[F.sum(name).alias(name) for name in sum_columns], expr(outcome))
        .select(
            "license",
            *sum_columns,
            gain("sum_amount", "sum_distance", cost_per_mile).alias("gain"),
            "outcome",
        )
    )
    table.replace(merged, Change(delivery))
