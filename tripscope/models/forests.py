"""Deriving a shallow random forest by truncating a deeper one.

Spark grows all trees of a forest together, one level at a time, and the random sampling at each
level is independent of the maximum depth. Forests that differ only in depth and are fitted on the
same rows therefore have identical splits down to the shallower depth.
"""

from pyspark.ml import Predictor
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from tripscope.functions.columns import double

# When splitting a node, Spark keeps four sums per bin per feature.
_BIN_BYTES = 32


def is_truncation_of(shallow: Predictor, deep: Predictor, n_features: int) -> bool:
    """Return whether both are random forests and truncating ``deep`` would give ``shallow``."""
    if not all(isinstance(forest, RandomForestRegressor) for forest in (shallow, deep)):
        return False
    # A level that exceeds maxMemoryInMB is trained in batches whose order depends on the depth.
    n_nodes = shallow.getNumTrees() * 2 ** (shallow.getMaxDepth() - 1)
    level_bytes = n_nodes * n_features * shallow.getMaxBins() * _BIN_BYTES
    return (
        shallow.getMaxDepth() < deep.getMaxDepth()
        and _get_comparable_params(shallow) == _get_comparable_params(deep)
        and level_bytes <= shallow.getMaxMemoryInMB() * 2**20
    )


def truncated_prediction_sql(
    model: RandomForestRegressionModel, depth: int, feature_array: str
) -> str:
    """Build SQL that predicts from ``feature_array`` with the forest truncated to ``depth``."""
    tree_exprs = [
        _subtree_to_sql(tree._java_obj.rootNode(), depth, feature_array)
        for tree in model.trees
    ]
    return f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}"


def _get_comparable_params(forest: RandomForestRegressor) -> dict:
    params = {param.name: value for param, value in forest.extractParamMap().items()}
    return params | {"maxDepth": None, "predictionCol": None}


def _subtree_to_sql(node, depth: int, feature_array: str) -> str:
    """Build prediction SQL for a Spark JVM tree node, descending at most ``depth`` levels."""
    if depth == 0 or node.numDescendants() == 0:
        return double(node.prediction())
    split = node.split()
    feature = f"{feature_array}[{split.featureIndex()}]"
    if split.getClass().getSimpleName() == "ContinuousSplit":
        left_condition = f"{feature} <= {double(split.threshold())}"
    else:
        left_condition = (
            f"{feature} IN ({', '.join(map(double, split.leftCategories()))})"
        )
    left = _subtree_to_sql(node.leftChild(), depth - 1, feature_array)
    right = _subtree_to_sql(node.rightChild(), depth - 1, feature_array)
    return f"IF({left_condition}, {left}, {right})"
