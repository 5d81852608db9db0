"""Candidate rain models for model selection."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from mizzle.learning.binned_trees import TreeParams
from mizzle.learning.examples import MAX_CACHED_ROWS, Examples
from mizzle.learning.large_forest import fit_binned_forest
from mizzle.learning.linear import LOGISTIC, SQUARED_HINGE, fit_linear
from mizzle.learning.models import (
    Classifier,
    LinearClassifier,
    RainModel,
    TreeClassifier,
    with_feature_vector,
)
from mizzle.schema import SEED

N_TREES = 100
SHALLOW_DEPTH = 4


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    max_depth: int = SHALLOW_DEPTH
    max_features: float | None = None
    """The fraction of features considered per split. By default, sqrt(n_features) are used."""
    class_weight: str = "none"
    """``balanced`` weights each class inversely to its frequency."""
    min_samples_leaf: int = 1


def fit_logistic(examples: Examples) -> RainModel:
    """Fit a logistic regression model with an L2 penalty on the weights."""
    fit_result = fit_linear(examples, LOGISTIC)
    return _build_model(
        examples, LinearClassifier(fit_result.best, gives_probability=True)
    )


def fit_linear_svc(examples: Examples) -> RainModel:
    """Fit a linear support vector classifier with squared hinge loss."""
    fit_result = fit_linear(examples, SQUARED_HINGE)
    return _build_model(
        examples, LinearClassifier(fit_result.best, gives_probability=False)
    )


def fit_tree(examples: Examples) -> RainModel:
    """Fit a shallow decision tree."""
    estimator = DecisionTreeClassifier(
        labelCol="target_rain", leafCol="leaf_no", maxDepth=SHALLOW_DEPTH, seed=SEED
    )
    tree = estimator.fit(with_feature_vector(examples.training, examples.inputs.names))
    return _build_model(examples, TreeClassifier(tree))


def fit_forest(
    examples: Examples,
    settings: ForestSettings = ForestSettings(),
    max_cached_rows: int = MAX_CACHED_ROWS,
) -> RainModel:
    """Fit a random forest.

    Uses MLlib for up to ``max_cached_rows`` training examples and ``fit_binned_forest`` above that.
    """
    n_features = len(examples.inputs.names)
    subset_size = (
        n_features**0.5
        if settings.max_features is None
        else n_features * settings.max_features
    )
    features_per_node = max(1, int(subset_size))
    is_balanced = settings.class_weight == "balanced"
    n_dry = examples.n_train - examples.n_rain
    n_half = examples.n_train / 2
    if examples.n_train > max_cached_rows:
        class_weights = (
            (n_half / n_dry, n_half / examples.n_rain) if is_balanced else (1.0, 1.0)
        )
        max_depth = settings.max_depth
        min_leaf_size = settings.min_samples_leaf
        params = TreeParams(
            n_features, features_per_node, max_depth, min_leaf_size, class_weights
        )
        return _build_model(examples, fit_binned_forest(examples, params, N_TREES))

    estimator = RandomForestClassifier(
        labelCol="target_rain",
        numTrees=N_TREES,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(features_per_node),
        minInstancesPerNode=settings.min_samples_leaf,
        # Cache node IDs for deep trees to avoid traversing from the root at every level.
        cacheNodeIds=settings.max_depth > SHALLOW_DEPTH,
        seed=SEED,
    )
    train_df = with_feature_vector(examples.training, examples.inputs.names)
    if is_balanced:
        class_size = F.when(F.col("target_rain") == 1, examples.n_rain).otherwise(n_dry)
        train_df = train_df.withColumn("weight", n_half / class_size)
        estimator.setWeightCol("weight")
    return _build_model(examples, TreeClassifier(estimator.fit(train_df)))


def _build_model(examples: Examples, classifier: Classifier) -> RainModel:
    return RainModel(examples.inputs, classifier, examples.horizon_hours)


CANDIDATES: dict[str, Callable[[Examples], RainModel]] = {
    "decision_tree": fit_tree,
    "linear_svc": fit_linear_svc,
    "logistic_regression": fit_logistic,
    "random_forest": fit_forest,
}
