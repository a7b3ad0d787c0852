"""Regression error metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt


def error_metrics(
    label: str = "tip_amount", prediction: str = "prediction"
) -> list[Column]:
    """Return aggregates for root mean squared (``rmse``) and mean absolute (``mae``) error."""
    error = col(prediction) - col(label)
    return [sqrt(avg(error * error)).alias("rmse"), avg(F.abs(error)).alias("mae")]


def regression_metrics(
    df: DataFrame, label: str = "tip_amount", prediction: str = "prediction"
) -> DataFrame:
    """Compute ``rmse`` and ``mae`` in one pass, returning a single-row DataFrame."""
    return df.agg(*error_metrics(label, prediction))
