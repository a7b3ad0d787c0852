"""Feature engineering for the tip models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tripscope.functions.cells import parse_cell
from tripscope.functions.money import fare_excluding_tip
from tripscope.functions.temporal import hour_of_day, weekday_name
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.lineage import checkpoint_with_count

LABEL = "tip_amount"

# Predictor columns, in feature vector order. String columns are treated as categorical.
PREDICTORS = (
    "vendor_id",
    "trip_time_secs",
    "trip_distance",
    "passenger_count",
    "payment_type",
    "pickup_hour",
    "pickup_weekday",
    "dropoff_zone",
    "pickup_zone",
    "fare_amount",
)


def tip_features(
    trips: DataFrame, zones: ZoneMap, keep: Sequence[str] = ()
) -> DataFrame:
    """Select each trip's id, label, predictors and ``keep`` columns. Supports streaming input."""
    return zones.assign_ends(trips).select(
        "trip_id",
        LABEL,
        "vendor_id",
        "payment_type",
        hour_of_day("pickup_ts").alias("pickup_hour"),
        weekday_name("pickup_ts").alias("pickup_weekday"),
        "pickup_zone",
        "dropoff_zone",
        "trip_time_secs",
        "trip_distance",
        "passenger_count",
        fare_excluding_tip().alias("fare_amount"),
        *keep,
    )


def with_rate_group(df: DataFrame, min_percent: int = 1) -> DataFrame:
    """Replace the string column ``rate_code`` with the categorical column ``rate_group``.

    Each code that appears in at least ``min_percent`` percent of the rows gets its own group, so
    at most 100 codes qualify. Rare, missing and unparseable codes have too few examples to learn
    from and are grouped as ``other``.
    """
    if min_percent < 1:
        raise ValueError(f"min_percent must be at least 1, not {min_percent}")
    parsed, n_rows = checkpoint_with_count(
        df.withColumn("rate_code", parse_cell("rate_code", "INT"))
    )
    counts = parsed.filter("rate_code IS NOT NULL").groupBy("rate_code").count()
    frequent_codes = [
        row.rate_code
        for row in counts.filter(f"count * 100 >= {n_rows * min_percent}").collect()
    ]
    code = col("rate_code")
    group = when(code.isin(frequent_codes), code.cast("string")).otherwise("other")
    return parsed.withColumn("rate_group", group).drop("rate_code")
