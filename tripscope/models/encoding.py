"""Encoding of predictors as numeric feature vectors for regression."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from tripscope.models.features import PREDICTORS


class Encoder(NamedTuple):
    """A pipeline that adds the ``features`` vector, and the feature names in vector order."""

    pipeline: PipelineModel
    terms: list[str]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        return self.pipeline.transform(df).select(*df.columns, "features")


def fit_encoder(df: DataFrame, predictors: Sequence[str] = PREDICTORS) -> Encoder:
    """Fit a feature encoder, indexing all string predictors in one pass.

    Numeric columns pass through unscaled. Categorical columns are one-hot encoded into features
    named ``column=value``, ordered by descending frequency and then by code point. Null and unseen
    values are encoded as all zeros.
    """
    dtypes = dict(df.dtypes)
    categorical_columns = [name for name in predictors if dtypes[name] == "string"]
    terms = {name: [name] for name in predictors}
    stages = []
    if categorical_columns:
        # Prefix values with their column to name the features and avoid empty names in Spark ML.
        prefix_sql = ", ".join(
            f"'{name}=' || `{name}` AS `{name}_term`" for name in categorical_columns
        )
        prefixer = SQLTransformer(statement=f"SELECT *, {prefix_sql} FROM __THIS__")
        prefixed = prefixer.transform(df)
        indexer = StringIndexer(
            inputCols=[f"{name}_term" for name in categorical_columns],
            outputCols=[f"{name}_index" for name in categorical_columns],
            handleInvalid="keep",
        ).fit(prefixed)
        terms.update(zip(categorical_columns, map(list, indexer.labelsArray)))
        if populated_columns := [name for name in categorical_columns if terms[name]]:
            # The last index represents null and unseen values; dropping it leaves all zeros.
            one_hot = OneHotEncoder(
                inputCols=[f"{name}_index" for name in populated_columns],
                outputCols=[f"{name}_indicators" for name in populated_columns],
                dropLast=True,
            ).fit(indexer.transform(prefixed))
            stages = [prefixer, indexer, one_hot]
    input_columns = [
        f"{name}_indicators" if name in categorical_columns else name
        for name in predictors
        if terms[name]
    ]
    assembler = VectorAssembler(inputCols=input_columns, outputCol="features")
    return Encoder(
        PipelineModel([*stages, assembler]),
        [term for name in predictors for term in terms[name]],
    )
