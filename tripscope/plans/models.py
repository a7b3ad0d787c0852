"""Queries for training, evaluating and applying tip prediction models."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tripscope.jobs import scoring
from tripscope.models import features, regression
from tripscope.models.encoding import fit_encoder
from tripscope.models.metrics import regression_metrics
from tripscope.operators import cleaning, parsing, sampling
from tripscope.plans import inputs
from tripscope.plans import shared_sql as sql
from tripscope.scaling.lineage import checkpoint, new_scratch_path
from tripscope.sources.tables import read_table

log = logging.getLogger(__name__)


def _log_metrics_and_select(
    predictions: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Log RMSE and MAE on the test set and select the output columns."""
    result = predictions.select(
        "trip_id", *extra, "tip_amount", "data_split", "prediction"
    )
    metrics = regression_metrics(result.filter("data_split = 'test'")).first()
    log.info("on the test rows, RMSE is %s and MAE is %s", metrics.rmse, metrics.mae)
    return result


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tip models' feature table: ten predictors and the tip for each clean trip."""
    return features.tip_features(
        inputs.load_clean_trips(spark, data_dir), inputs.load_boroughs(spark, data_dir)
    )


TIP_FEATURES_SQL = f"""
WITH {sql.CLEAN}, {sql.zoned("clean")}
SELECT trip_id, tip_amount, vendor_id, payment_type, strftime(pickup_ts, '%H') AS pickup_hour,
       strftime(pickup_ts, '%a') AS pickup_weekday, pickup_zone, dropoff_zone, trip_time_secs,
       trip_distance, passenger_count, total_amount - tip_amount AS fare_amount
FROM zoned"""


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = sampling.TRAIN_TEST_WEIGHTS,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Assign the clean trips to a reproducible random train/test split."""
    split_trips = sampling.with_split(
        inputs.load_clean_trips(spark, data_dir), weights, seed
    )
    return split_trips.select("trip_id", "tip_amount", "data_split")


def encode_tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trip's predictors as a numeric feature vector for the regression models."""
    features_df = checkpoint(tip_features(spark, data_dir))
    encoded = fit_encoder(features_df).encode(features_df)
    return encoded.select(
        "trip_id", "tip_amount", vector_to_array("features").alias("features")
    )


def _indicators(category: str) -> str:
    counts_sql = f"SELECT {category} AS v, count(*) AS n FROM described WHERE v IS NOT NULL GROUP BY v"
    return f"(SELECT list(v ORDER BY n DESC, v) FROM ({counts_sql})) AS all_{category}"


_CATEGORIES = (
    "vendor_id",
    "payment_type",
    "pickup_hour",
    "pickup_weekday",
    "dropoff_zone",
    "pickup_zone",
)
_FEATURE_EXPRS = [
    (
        f"[(v IS NOT DISTINCT FROM {name})::DOUBLE FOR v IN all_{name}]"
        if name in _CATEGORIES
        else f"[{name}::DOUBLE]"
    )
    for name in features.PREDICTORS
]
ENCODE_TIP_FEATURES_SQL = f"""
WITH described AS ({TIP_FEATURES_SQL})
SELECT trip_id, tip_amount, flatten([{", ".join(_FEATURE_EXPRS)}]) AS features
FROM (SELECT *, {", ".join(map(_indicators, _CATEGORIES))} FROM described)"""


def linear_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip for every clean trip with a tuned elastic-net regression."""
    return _log_metrics_and_select(
        regression.predict_tips(tip_features(spark, data_dir), regression.LINEAR_GRID)
    )


def forest_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip for every clean trip with a tuned random forest."""
    return _log_metrics_and_select(
        regression.predict_tips(tip_features(spark, data_dir), regression.FOREST_GRID)
    )


def tune_tip_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search both models, reporting each candidate's hold-out error and flagging the best."""
    return regression.grid_search(tip_features(spark, data_dir))


def linear_tip_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the sparsest linear tip model, fitted on all clean trips."""
    return regression.linear_coefficients(tip_features(spark, data_dir))


def tip_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean baseline, linear and random forest errors, starting from the raw merged rows."""
    trips = inputs.load_clean_merged_trips(spark, data_dir)
    zones = inputs.load_boroughs(spark, data_dir)
    return regression.compare_models(features.tip_features(trips, zones))


def rate_code_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips for the merged rows using a linear model with rate code as an extra feature.

    Rare rate codes are grouped into a single category.
    """
    parsed_trips = parsing.parse_trips(
        read_table(spark, data_dir, "merged_rows"), keep=["rate_code"]
    )
    features_df = features.tip_features(
        cleaning.clean(parsed_trips),
        inputs.load_boroughs(spark, data_dir),
        ["rate_code"],
    )
    predictions = regression.predict_tips(
        features.with_rate_group(features_df),
        regression.LINEAR_GRID,
        [*features.PREDICTORS, "rate_group"],
    )
    return _log_metrics_and_select(predictions, extra=["rate_group"])


def score_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the trip table, save it and use it to score the merged rows."""
    zones = inputs.load_boroughs(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    training_trips = inputs.load_clean_trips(spark, data_dir)
    scoring.train_and_save(
        training_trips, zones, scoring.MODELS["forest"], f"{output_dir}/model"
    )
    new_trips = inputs.load_clean_merged_trips(spark, data_dir)
    return scoring.score_trips(
        new_trips, zones, f"{output_dir}/model", f"{output_dir}/predictions"
    ).read()
