"""Tip distributions and a mean baseline for tip prediction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from tripscope.functions.columns import double
from tripscope.models.metrics import error_metrics
from tripscope.operators.density import CITY, Box, filter_bbox

# Tips of up to MAX_BINNED_TIP dollars fall into BINS equal-width bins. The tip map adds an
# overflow bucket for larger tips up to MAX_TIP.
BINS = 15
MAX_BINNED_TIP = 20.0
MAX_TIP = 1000.0


def mean_tip(trips: DataFrame) -> DataFrame:
    """Return a single row with ``mean_tip``, including zero tips in the mean."""
    return trips.agg(avg("tip_amount").alias("mean_tip"))


def mean_baseline(trips: DataFrame) -> DataFrame:
    """Return a single row with the mean tip and its in-sample error metrics as a predictor."""
    predictions = trips.select(
        "tip_amount", mean_tip(trips).scalar().alias("prediction")
    )
    return predictions.agg(
        count("*").alias("n_trips"),
        F.max("prediction").alias("mean_tip"),
        *error_metrics(),
    )


def bin_edges(df: DataFrame, column: str, bins: int, max_value: float) -> list[float]:
    """Return ``bins + 1`` evenly spaced edges over the values up to ``max_value``.

    The list is empty if there are no such values.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    low, high = (
        df.filter(col(column) <= max_value).agg(F.min(column), F.max(column)).first()
    )
    if low is None:
        return []
    return [low + (i * (high - low)) / bins for i in range(bins)] + [high]


def histogram(
    df: DataFrame,
    column: str = "tip_amount",
    bins: int = BINS,
    max_value: float = MAX_BINNED_TIP,
) -> DataFrame:
    """Count rows per bin, including empty bins.

    The last bin includes its upper edge. If all values are equal, there is a single bin.
    """
    edges = bin_edges(df, column, bins, max_value)
    if edges and edges[0] == edges[-1]:
        edges = edges[:2]
    binned = df.filter(col(column) <= max_value).selectExpr(
        f"{_bucket_index_sql(column, edges[:-1])} AS bin_no", "1 AS weight"
    )
    all_bins = df.sparkSession.range(0, len(edges[:-1]), 1, 1).selectExpr(
        "int(id)", "0"
    )
    edges_sql = f"CAST(array({', '.join(map(double, edges))}) AS ARRAY<DOUBLE>)"
    return (
        binned.union(all_bins)
        .groupBy("bin_no")
        .agg(F.sum("weight").alias("n_trips"))
        .selectExpr(
            "bin_no",
            f"{edges_sql}[bin_no] AS lower_edge",
            f"{edges_sql}[bin_no + 1] AS upper_edge",
            "n_trips",
        )
    )


def bucketize_tips(
    trips: DataFrame,
    bins: int = BINS,
    max_value: float = MAX_BINNED_TIP,
    max_tip: float = MAX_TIP,
) -> DataFrame:
    """Add ``tip_bucket``, the index (0 to ``bins``) of the last bin edge at or below the tip.

    The bucket is null for tips above ``max_tip``.
    """
    bucket = expr(
        _bucket_index_sql("tip_amount", bin_edges(trips, "tip_amount", bins, max_value))
    )
    return trips.withColumn("tip_bucket", when(col("tip_amount") <= max_tip, bucket))


def tip_map(trips: DataFrame, bbox: Box = CITY) -> DataFrame:
    """Return drop-offs inside ``bbox`` with their tip buckets, using bin edges from all trips."""
    trips_in_bbox = filter_bbox(bucketize_tips(trips), "dropoff_x", "dropoff_y", bbox)
    return trips_in_bbox.select(
        "trip_id", "dropoff_x", "dropoff_y", "tip_amount", "tip_bucket"
    )


def _bucket_index_sql(column: str, edges: Sequence[float]) -> str:
    """Return SQL for the bucket index of ``column``.

    Values are compared with each edge, since dividing by the bin width can put a value that lies
    exactly on an edge in the wrong bucket.
    """
    if not edges:
        return "int(NULL)"
    return " + ".join(f"int(`{column}` >= {double(edge)})" for edge in edges) + " - 1"
