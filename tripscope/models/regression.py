"""Training, tuning and comparing tip models.

A trained model is a plain ``PipelineModel`` that includes feature encoding, so it can be saved,
loaded and applied to streams. It adds a non-negative ``prediction`` and a ``baseline``, the mean
tip in the training data.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel, Predictor
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, inline, lit, struct

from tripscope.functions.columns import double
from tripscope.models.encoding import Encoder, fit_encoder
from tripscope.models.features import LABEL, PREDICTORS
from tripscope.models.forests import is_truncation_of, truncated_prediction_sql
from tripscope.models.metrics import error_metrics
from tripscope.operators.sampling import SEED, uniform, with_split
from tripscope.scaling.lineage import checkpoint, checkpoint_with_metrics
from tripscope.scaling.tasks import run_concurrently, repartition_bounded
from tripscope.sources.tables import create_small_dataframe

# Hyperparameter search space: elastic-net penalty and L1 ratios; forest size, depths and bins.
REG_PARAM = 0.1
L1_RATIOS = (0.0, 0.5, 1.0)
N_TREES = 20
DEPTHS = (1, 2, 5)
BIN_COUNTS = (16, 32, 64)

# Fraction of the training rows used to fit candidates; the rest form the validation set.
TRAIN_RATIO = 0.75

# Minimum fraction of rows per leaf. Without it, an outlier such as a $1,000 tip gets its own leaf
# and is predicted for every similar trip.
MIN_LEAF_FRACTION = 0.02

# Number of candidates fitted concurrently. Each forest caches a bagged copy of the rows as it fits.
PARALLEL_FITS = 4

# Target partition size of the bagged copy; each partition is cached and read as one block. A bagged
# row holds one integer per feature and one per tree, plus object overhead.
TASK_BYTES = 128 * 1024 * 1024
_INTEGER_BYTES = 4
_OBJECT_BYTES = 128

_IS_TRAIN = "data_split = 'train'"


class Candidate(NamedTuple):
    """A model type with one hyperparameter configuration."""

    kind: str
    name: str
    estimator: partial[Predictor]


def linear(l1_share: float, penalty: float = REG_PARAM) -> Candidate:
    """Create an elastic-net regression candidate with an intercept."""
    estimator = partial(LinearRegression, regParam=penalty, elasticNetParam=l1_share)
    return Candidate("linear", f"l1={l1_share:g}", estimator)


def forest(
    depth: int, bins: int, seed: int = SEED, min_leaf_share: float = MIN_LEAF_FRACTION
) -> Candidate:
    """Create a random forest candidate."""
    estimator = partial(
        RandomForestRegressor,
        numTrees=N_TREES,
        maxDepth=depth,
        maxBins=bins,
        minWeightFractionPerNode=min_leaf_share,
        seed=seed,
    )
    return Candidate("forest", f"depth={depth},bins={bins}", estimator)


LINEAR_GRID = tuple(linear(l1_ratio) for l1_ratio in L1_RATIOS)
FOREST_GRID = tuple(forest(depth, bins) for depth in DEPTHS for bins in BIN_COUNTS)


class Score(NamedTuple):
    """A candidate's validation error, and whether it is the best of its model type."""

    candidate: Candidate
    validation_mae: float
    chosen: bool


class Trainer:
    """Fits any number of candidates on data that is encoded only once; see ``training``."""

    def __init__(self, encoder: Encoder, encoded: DataFrame, parallel_fits: int):
        self.encoder = encoder
        self.encoded = encoded
        self._parallel_fits = parallel_fits
        self.mean_tip, self._first_draw, self._last_draw = encoded.agg(
            avg(LABEL), F.min("draw"), F.max("draw")
        ).first()
        if self.mean_tip is None:
            raise ValueError("there are no rows to train on")

    def search(
        self, candidates: Sequence[Candidate], share_trees: bool = False
    ) -> list[Score]:
        """Evaluate the candidates by the mean absolute error of their raw predictions.

        All candidates are scored on the same validation set in one pass. The training and
        validation sets each get at least one row; single-row input raises ``ValueError``. Ties go
        to the earlier candidate.

        With ``share_trees``, a forest that is a truncation of a deeper candidate reuses that
        candidate's trees instead of being fitted separately. Its score is unchanged.
        """
        if self._first_draw == self._last_draw:
            raise ValueError("tuning needs at least two trips, one of them to hold out")
        draw = col("draw")
        is_validation = (draw >= min(TRAIN_RATIO, self._last_draw)) & (
            draw > self._first_draw
        )
        train_df = self.encoded.filter(~is_validation)
        validation_df = self.encoded.filter(is_validation)
        prediction_columns = [f"guess_{index}" for index in range(len(candidates))]
        estimators = [
            candidate.estimator(labelCol=LABEL, predictionCol=column)
            for candidate, column in zip(candidates, prediction_columns)
        ]
        shallow_to_deep = self._deeper_forests(estimators) if share_trees else {}
        estimators_to_fit = [
            estimator for estimator in estimators if estimator not in shallow_to_deep
        ]
        models = self._run(
            [partial(estimator.fit, train_df) for estimator in estimators_to_fit]
        )
        predictions = PipelineModel(models).transform(validation_df)
        if shallow_to_deep:
            predictions = predictions.withColumn("entries", vector_to_array("features"))
        for shallow, deep in shallow_to_deep.items():
            prediction_sql = truncated_prediction_sql(
                models[estimators_to_fit.index(deep)], shallow.getMaxDepth(), "entries"
            )
            predictions = predictions.withColumn(
                shallow.getPredictionCol(), expr(prediction_sql)
            )
        errors = predictions.agg(
            *[expr(f"avg(abs({column} - {LABEL}))") for column in prediction_columns]
        ).first()
        best_by_kind: dict[str, Candidate] = {}
        for _, candidate in sorted(zip(errors, candidates), key=lambda pair: pair[0]):
            best_by_kind.setdefault(candidate.kind, candidate)
        return [
            Score(c, error, best_by_kind[c.kind] == c)
            for c, error in zip(candidates, errors)
        ]

    def fit(self, candidate: Candidate) -> PipelineModel:
        """Train one candidate on all rows."""
        estimator = candidate.estimator(labelCol=LABEL, predictionCol="raw_prediction")
        regressor = estimator.fit(self.encoded)
        postprocessor = SQLTransformer(
            statement=f"""SELECT *, greatest(raw_prediction, 0D) AS prediction,
                                 {double(self.mean_tip)} AS baseline FROM __THIS__"""
        )
        return PipelineModel([*self.encoder.pipeline.stages, regressor, postprocessor])

    def tune(
        self, candidates: Sequence[Candidate], share_trees: bool = False
    ) -> dict[str, PipelineModel]:
        """Select the best candidate of each model type and refit it on all rows."""
        scores = self.search(candidates, share_trees)
        best_candidates = [score.candidate for score in scores if score.chosen]
        models = self._run(
            [partial(self.fit, candidate) for candidate in best_candidates]
        )
        return {
            candidate.kind: model for candidate, model in zip(best_candidates, models)
        }

    def _deeper_forests(
        self, estimators: Sequence[Predictor]
    ) -> dict[Predictor, Predictor]:
        """Map each forest that is a truncation of other forests to the deepest of them."""
        n_features = len(self.encoder.terms)
        shallow_to_deep = {}
        for shallow in estimators:
            if deeper_forests := [
                deep
                for deep in estimators
                if is_truncation_of(shallow, deep, n_features)
            ]:
                shallow_to_deep[shallow] = max(
                    deeper_forests, key=RandomForestRegressor.getMaxDepth
                )
        return shallow_to_deep

    def _run(self, fit_tasks: Sequence[Callable[[], Model]]) -> list[Model]:
        return run_concurrently(
            self.encoded.sparkSession, fit_tasks, self._parallel_fits
        )


@contextmanager
def training(
    rows: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    seed: int = SEED,
    parallel_fits: int = PARALLEL_FITS,
) -> Iterator[Trainer]:
    """Yield a ``Trainer`` whose encoded rows stay cached until the ``with`` block exits.

    Partition size is bounded, so more rows or wider feature vectors increase the partition count.
    """
    encoder = fit_encoder(rows, predictors)
    row_bytes = _OBJECT_BYTES + _INTEGER_BYTES * (len(encoder.terms) + N_TREES)
    rows = repartition_bounded(rows, "trip_id", max(TASK_BYTES // row_bytes, 1))
    draw = uniform("trip_id", seed, "hold-out").alias("draw")
    encoded = encoder.encode(rows).select(LABEL, "features", draw).persist()
    try:
        yield Trainer(encoder, encoded, parallel_fits)
    finally:
        encoded.unpersist()


def train(
    features: DataFrame, candidate: Candidate, predictors: Sequence[str] = PREDICTORS
) -> PipelineModel:
    """Train one model on all rows, without tuning."""
    with training(checkpoint(features), predictors) as trainer:
        return trainer.fit(candidate)


def predict_tips(
    features: DataFrame,
    grid: Sequence[Candidate],
    predictors: Sequence[str] = PREDICTORS,
    seed: int = SEED,
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Split the data, tune one model type on the training set, and predict tips for all rows."""
    split_df = checkpoint(with_split(features, seed=seed))
    with training(
        split_df.filter(_IS_TRAIN), predictors, seed, parallel_fits
    ) as trainer:
        (model,) = trainer.tune(grid).values()
    return model.transform(split_df).select(*split_df.columns, "prediction")


def grid_search(
    features: DataFrame,
    grid: Sequence[Candidate] = LINEAR_GRID + FOREST_GRID,
    seed: int = SEED,
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Return each candidate's validation MAE, flagging the best per type. Excludes test rows."""
    train_df = checkpoint(with_split(features, seed=seed).filter(_IS_TRAIN))
    with training(train_df, seed=seed, parallel_fits=parallel_fits) as trainer:
        scores = trainer.search(grid)
    return create_small_dataframe(
        features.sparkSession,
        [
            (candidate.kind, candidate.name, error, chosen)
            for candidate, error, chosen in scores
        ],
        {
            "model": "STRING",
            "candidate": "STRING",
            "validation_mae": "DOUBLE",
            "chosen": "BOOLEAN",
        },
    )


def compare_models(
    features: DataFrame,
    grid: Sequence[Candidate] = LINEAR_GRID + FOREST_GRID,
    seed: int = SEED,
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Evaluate the training-mean baseline and the tuned model of each type on the same test set.

    The error metrics are null if there are fewer than two training rows or no test rows.
    """
    split_df, counts = checkpoint_with_metrics(
        with_split(features, seed=seed),
        n_trips="count(*)",
        n_train=f"count_if({_IS_TRAIN})",
    )
    kinds = ["baseline", *dict.fromkeys(candidate.kind for candidate in grid)]
    null_predictions = dict.fromkeys(kinds, lit(None).cast("double"))
    scored = split_df.filter(f"NOT {_IS_TRAIN}").withColumns(null_predictions)
    if counts["n_train"] > 1:
        with training(
            split_df.filter(_IS_TRAIN), seed=seed, parallel_fits=parallel_fits
        ) as trainer:
            models = trainer.tune(grid, share_trees=True)
        # Every model also adds the baseline column.
        for kind, model in models.items():
            predictions = model.transform(scored.drop("baseline"))
            scored = predictions.withColumn(kind, col("prediction")).select(
                *scored.columns
            )
    n_trips = lit(counts["n_trips"]).cast("long").alias("n_trips")
    n_test = count("*").alias("n_test")
    metric_structs = [
        struct(lit(kind).alias("model"), n_trips, n_test, *error_metrics(LABEL, kind))
        for kind in kinds
    ]
    return scored.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def linear_coefficients(
    features: DataFrame, candidate: Candidate = LINEAR_GRID[-1]
) -> DataFrame:
    """Return each term's sample standard deviation and coefficient in a linear fit on all rows.

    Defaults to the sparsest candidate, whose zero coefficients identify uninformative features.
    """
    with training(checkpoint(features)) as trainer:
        model = candidate.estimator(labelCol=LABEL).fit(trainer.encoded)
        std_devs = trainer.encoded.select(Summarizer.std(col("features"))).first()[0]
    terms = zip(
        trainer.encoder.terms,
        std_devs.toArray().tolist(),
        model.coefficients.toArray().tolist(),
    )
    return create_small_dataframe(
        features.sparkSession,
        [("intercept", None, model.intercept), *terms],
        {"term": "STRING", "std_dev": "DOUBLE", "coefficient": "DOUBLE"},
    )
