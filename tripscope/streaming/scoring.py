"""Streaming tip prediction and model error monitoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from tripscope.models.features import LABEL, tip_features
from tripscope.operators.cleaning import clean
from tripscope.operators.parsing import parse_trips
from tripscope.operators.zones import ZoneMap
from tripscope.streaming.runner import StreamingTable, start_append_stream


def tip_scoring(
    raw: DataFrame,
    zones: ZoneMap,
    model_path: str,
    output: str,
    interval: str | None = None,
) -> StreamingTable:
    """Append a saved model's prediction for each clean trip in a stream of merged rows."""
    features_df = tip_features(clean(parse_trips(raw)), zones, keep=["pickup_ts"])
    predictions = PipelineModel.load(model_path).transform(features_df)
    pickup_date = to_date("pickup_ts").alias("pickup_date")
    return start_append_stream(
        predictions.select("trip_id", pickup_date, LABEL, "prediction", "baseline"),
        output,
        interval,
    )


def daily_errors(predictions: DataFrame) -> DataFrame:
    """Compute the daily mean absolute error of the baseline and model from stored predictions."""
    return predictions.groupBy("pickup_date").agg(
        expr("count(*) AS n_trips"),
        expr(f"avg({LABEL}) AS mean_tip"),
        expr(f"avg(abs({LABEL} - baseline)) AS baseline_mae"),
        expr(f"avg(abs({LABEL} - prediction)) AS model_mae"),
    )
