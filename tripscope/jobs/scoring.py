"""Train a tip model on one period and score another period with the saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tripscope.models.features import LABEL, tip_features
from tripscope.models.regression import Candidate, forest, linear, train
from tripscope.operators.zones import ZoneMap
from tripscope.sources.stored import StoredTable

# Production hyperparameters for each model type.
MODELS = {"forest": forest(depth=5, bins=32), "linear": linear(l1_share=0.5)}


def train_and_save(
    trips: DataFrame, zones: ZoneMap, candidate: Candidate, model_path: str
) -> None:
    """Train on all clean trips and save the model and its feature encoding to a new directory."""
    train(tip_features(trips, zones), candidate).save(model_path)


def score_trips(
    trips: DataFrame, zones: ZoneMap, model_path: str, output: str
) -> StoredTable:
    """Score clean trips with the saved model and write the actual and predicted tips."""
    predictions = PipelineModel.load(model_path).transform(tip_features(trips, zones))
    table = StoredTable(trips.sparkSession, output)
    table.replace(predictions.select("trip_id", LABEL, "prediction"))
    return table
