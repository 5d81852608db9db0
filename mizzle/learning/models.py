"""Prediction, evaluation and persistence for fitted rain models."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, Self, get_args

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.forecasts import logistic, predicted_class
from mizzle.functions.scores import DEFAULT_METRIC
from mizzle.functions.times import calendar_fields, add_hours
from mizzle.learning.binned_trees import Binned, Tree, bin_features
from mizzle.learning.inputs import ModelInputs, Predictors
from mizzle.operators import metrics
from mizzle.operators.splits import filter_splits
from mizzle.schema import HORIZON_HOURS, SPLITS, TRAIN_AND_VAL
from mizzle.sources.folders import Folder
from mizzle.sources.stores import VersionedTable

_DESCRIPTION_FILE = "model.json"
_TREE_MODELS = {
    model_cls.__name__: model_cls
    for model_cls in (DecisionTreeClassificationModel, RandomForestClassificationModel)
}


def with_feature_vector(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble the input columns into the ``features`` vector that MLlib expects."""
    return df.withColumn("features", array_to_vector(F.array(*input_cols)))


def linear_margin(coefficients: Column, input_cols: Sequence[str]) -> Column:
    """Compute the decision value from an array of the intercept and one weight per input column."""
    terms = [
        coefficients[index] * F.col(name) for index, name in enumerate(input_cols, 1)
    ]
    return sum(terms, coefficients[0])


class _PlainNumbers:
    """Serialization for classifiers whose fields hold only plain numeric values."""

    def save(self, _folder: Folder) -> dict[str, Any]:
        """Return the classifier's fields as a dict."""
        return asdict(self)

    @classmethod
    def load(cls, _folder: Folder, fields: dict[str, Any]) -> Self:
        """Rebuild the classifier from its saved fields."""
        return cls(**fields)


@dataclass(frozen=True)
class LinearClassifier(_PlainNumbers):
    """A linear classifier whose coefficients are an intercept followed by one weight per input."""

    coefficients: Sequence[float]
    gives_probability: bool

    def predict(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add ``margin``, ``predicted`` and, if the margin is a log-odds value, ``probability``."""
        margin = linear_margin(F.lit(list(self.coefficients)), input_cols)
        output_cols = {"margin": margin, "predicted": (margin > 0).cast("int")}
        if self.gives_probability:
            output_cols["probability"] = logistic(margin)
        return df.withColumns(output_cols)


@dataclass(frozen=True)
class KernelClassifier(_PlainNumbers):
    """A classifier based on a weighted sum of Gaussian (RBF) kernels centred on landmarks."""

    landmarks: Sequence[Sequence[float]]
    weights: Sequence[float]
    intercept: float
    gamma: float

    def predict(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add ``margin`` and ``predicted``."""
        weighted_landmarks = list(zip(self.landmarks, self.weights))
        intercept, gamma = self.intercept, self.gamma

        # Avoid matrix products so that a row's result does not depend on its position in the batch.
        @F.pandas_udf("double")
        def margin_udf(features: pd.DataFrame) -> pd.Series:
            columns = features.to_numpy().T
            margins = np.full(len(features), intercept)
            for landmark, weight in weighted_landmarks:
                squared_distance = sum(
                    (col - coord) ** 2 for col, coord in zip(columns, landmark)
                )
                margins += weight * np.exp(-gamma * squared_distance)
            return pd.Series(margins)

        scored_df = df.withColumn("margin", margin_udf(F.struct(*input_cols)))
        return scored_df.withColumn("predicted", (F.col("margin") > 0).cast("int"))


@dataclass(frozen=True)
class TreeClassifier:
    """An MLlib decision tree or random forest."""

    trees: DecisionTreeClassificationModel | RandomForestClassificationModel

    def predict(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add ``probability`` and ``predicted``, and ``leaf_no`` for a single tree."""
        disabled_outputs = {
            self.trees.rawPredictionCol: "",
            self.trees.predictionCol: "",
        }
        scored_df = self.trees.transform(
            with_feature_vector(df, input_cols), disabled_outputs
        )
        scored_df = scored_df.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
        predictions_df = scored_df.withColumn(
            "predicted", predicted_class(F.col("probability"))
        )
        return predictions_df.drop("features")

    def importances(self) -> list[float]:
        """Return feature importances as the normalised impurity decrease, averaged over trees."""
        return self.trees.featureImportances.toArray().tolist()

    def save(self, folder: Folder) -> dict[str, Any]:
        """Save the MLlib model to ``folder`` and return the metadata needed to load it."""
        self.trees.save((folder / "trees").path)
        return {"trees": type(self.trees).__name__}

    @classmethod
    def load(cls, folder: Folder, fields: dict[str, Any]) -> Self:
        """Load a classifier written by ``save``."""
        return cls(_TREE_MODELS[fields["trees"]].load((folder / "trees").path))


@dataclass(frozen=True, eq=False)
class BinnedForest:
    """A random forest over features binned by ``thresholds``."""

    thresholds: list[list[float]]
    trees: Sequence[Tree]

    def predict(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add ``probability`` and ``predicted``."""
        thresholds = self.thresholds
        broadcast_trees = self._shared_trees

        @F.pandas_udf("double")
        def probability_udf(features: pd.DataFrame) -> pd.Series:
            binned = Binned.of(bin_features(list(features.to_numpy().T), thresholds))
            votes = np.zeros(len(features))
            for tree in map(Tree._make, broadcast_trees.value):
                votes += tree.rain.take(tree.leaves(binned), mode="wrap")
            return pd.Series(votes / len(broadcast_trees.value))

        scored_df = df.withColumn("probability", probability_udf(F.struct(*input_cols)))
        return scored_df.withColumn("predicted", predicted_class(F.col("probability")))

    def importances(self) -> list[float]:
        """Return feature importances as the normalised impurity decrease, averaged over trees."""
        gains = [
            np.bincount(tree.input, tree.gain, len(self.thresholds))
            for tree in self.trees
        ]
        normalised = [
            tree_gains / tree_gains.sum() for tree_gains in gains if tree_gains.any()
        ]
        return np.mean(normalised or [np.zeros(len(self.thresholds))], axis=0).tolist()

    def save(self, folder: Folder) -> dict[str, Any]:
        """Write one Parquet row per tree and return the metadata needed to load the forest."""
        batches = [
            pa.record_batch(
                [[tree_id], *[[column] for column in tree]], ["tree_no", *Tree._fields]
            )
            for tree_id, tree in enumerate(self.trees)
        ]
        trees_df = folder.spark.createDataFrame(pa.Table.from_batches(batches))
        trees_df.write.parquet((folder / "trees").path)
        return {"thresholds": self.thresholds}

    @classmethod
    def load(cls, folder: Folder, fields: dict[str, Any]) -> Self:
        """Load a classifier written by ``save``."""
        table = folder.spark.read.parquet((folder / "trees").path).toArrow()
        trees = [
            Tree(*[table[name][row_idx].values.to_numpy() for name in Tree._fields])
            for row_idx in table["tree_no"].to_numpy().argsort()
        ]
        return cls(fields["thresholds"], trees)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        # Broadcast plain tuples so executors can deserialize them without this package installed.
        return SparkContext.getOrCreate().broadcast(
            [tuple(tree) for tree in self.trees]
        )


Classifier = LinearClassifier | KernelClassifier | TreeClassifier | BinnedForest
_CLASSIFIERS = {model_cls.__name__: model_cls for model_cls in get_args(Classifier)}


@dataclass(frozen=True)
class RainModel:
    """A classifier with its input preprocessing, forecast horizon and selection metric."""

    inputs: ModelInputs
    classifier: Classifier
    horizon_hours: int = HORIZON_HOURS
    metric: str = DEFAULT_METRIC
    """The validation metric that the training flow used for model selection."""

    @property
    def predictors(self) -> Predictors:
        """The columns that the model was fitted on."""
        return Predictors(
            tuple(self.inputs.scaling.means), tuple(self.inputs.one_hot.categories)
        )

    def forecast(self, imputed_df: DataFrame) -> DataFrame:
        """Add ``forecast_for``, ``probability`` and ``predicted`` to imputed hours or readings.

        ``probability`` and ``predicted`` are null where any numerical predictor is null.
        ``probability`` is also null if the classifier does not output probabilities.
        """
        input_cols = self.inputs.names
        encoded_df = self.inputs.apply(imputed_df.withColumns(calendar_fields("ts")))
        scored_df = self.classifier.predict(
            encoded_df.fillna(0.0, input_cols), input_cols
        )
        is_complete = ~F.exists(F.array(*self.predictors.numerical), F.isnull)
        probability = (
            F.col("probability") if "probability" in scored_df.columns else F.lit(None)
        )
        return scored_df.select(
            *imputed_df.columns,
            add_hours("ts", self.horizon_hours).alias("forecast_for"),
            F.when(is_complete, probability.cast("double")).alias("probability"),
            F.when(is_complete, F.col("predicted")).alias("predicted"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the classifier's output columns to a DataFrame of unscaled predictors."""
        input_cols = self.inputs.names
        return self.classifier.predict(self.inputs.apply(df), input_cols).drop(
            *input_cols
        )

    def scores(self, df: DataFrame) -> dict[str, dict[str, Any]]:
        """Return the confusion matrix counts and the four metrics for each non-empty split."""
        return evaluate_models([self], df)[0]

    def save(self, folder: Folder) -> None:
        """Save the fitted preprocessing and the classifier to a new folder."""
        metadata = {
            "predictors": asdict(self.predictors),
            "horizon_hours": self.horizon_hours,
            "metric": self.metric,
            "inputs": asdict(self.inputs),
            "kind": type(self.classifier).__name__,
            "classifier": self.classifier.save(folder),
        }
        folder.write_json(_DESCRIPTION_FILE, metadata)

    def publish(self, folder: Folder) -> Folder:
        """Save the model as the next version in ``folder`` and return its location."""
        versions = VersionedTable(folder)
        with versions.replacing() as staging_folder:
            self.save(staging_folder)
        return versions.location()

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved model from ``folder``."""
        metadata = folder.read_json(_DESCRIPTION_FILE)
        classifier = _CLASSIFIERS[metadata["kind"]].load(folder, metadata["classifier"])
        inputs = ModelInputs.from_dict(metadata["inputs"])
        horizon_hours = metadata.get("horizon_hours", HORIZON_HOURS)
        return cls(
            inputs, classifier, horizon_hours, metadata.get("metric", DEFAULT_METRIC)
        )


def evaluate_models(
    models: Sequence[RainModel], examples_df: DataFrame
) -> list[dict[str, dict[str, Any]]]:
    """Compute every model's per-split metrics in a single pass over the examples."""
    df = filter_splits(examples_df, *SPLITS, TRAIN_AND_VAL)
    prediction_cols = [f"_predicted_{model_idx}" for model_idx in range(len(models))]
    for model, prediction_col in zip(models, prediction_cols):
        df = model.predict(df).select(
            *df.columns, F.col("predicted").alias(prediction_col)
        )
    exploded = F.posexplode(F.array(*prediction_cols)).alias("model_no", "predicted")
    predictions_df = df.select(
        "split_name", F.col("target_rain").alias("actual"), exploded
    )
    results = [{} for _ in models]
    for row in metrics.scores(predictions_df, ["model_no", "split_name"]).collect():
        scores = row.asDict()
        results[scores.pop("model_no")][row.split_name] = scores
    return results
