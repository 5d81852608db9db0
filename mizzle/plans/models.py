"""Jobs that each fit one type of model on the stored training set.

An *example* is a row with a target and, after imputation, all six features. Models and scalers are
fitted on the training split only. A job returns no rows unless that split contains both classes.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.forecasts import logistic
from mizzle.learning.candidates import fit_forest, fit_logistic, fit_tree
from mizzle.learning.examples import Examples, filter_complete_examples
from mizzle.learning.kernel import LANDMARKS, fit_kernel_svm
from mizzle.learning.linear import SQUARED_HINGE, TERMS, fit_linear
from mizzle.learning.models import LinearClassifier, RainModel, linear_margin
from mizzle.learning.station_models import fit_per_station
from mizzle.operators.grid import STATION
from mizzle.operators.joins import salted_join
from mizzle.operators.scaling import fit_scaler, scale_per_station
from mizzle.operators.splits import filter_splits
from mizzle.operators.weak_segments import MIN_SEGMENT_FRACTION, find_weakest_segments
from mizzle.plans.features import load_imputed_rows
from mizzle.schema import FEATURES, SCALED_FEATURES
from mizzle.sources.folders import materialize, resolve_output_folder
from mizzle.sources.stores import write_versioned_table
from mizzle.sources.tables import create_literal_df, create_empty_df, read_table

log = logging.getLogger(__name__)

# A feature with less than a fifth of the average importance counts as unused.
UNUSED_FEATURE_THRESHOLD = 1 / (5 * len(FEATURES))

_EXAMPLE_COLUMNS = ("row_id", "split_name", "target_rain")
_EXAMPLE_SCHEMA = "row_id bigint, split_name string, target_rain int"


def load_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Load the examples from the stored training set."""
    return Examples.of_stored_set(read_table(spark, data_dir, "prepared_rows"))


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a regularised logistic regression to convergence on all stations. Writes ``model``."""
    schema = "term string, coefficient double, odds_ratio double, n_examples bigint"
    examples = load_examples(spark, data_dir)
    if not examples.has_both_classes:
        return create_empty_df(spark, schema)
    model = fit_logistic(examples)
    model.publish(resolve_output_folder(spark, output_dir) / "model")
    fit_stats = {"n_examples": examples.n_train}
    coefficient_rows = [
        {"term": term, "coefficient": value, "odds_ratio": math.exp(value), **fit_stats}
        for term, value in zip(TERMS, model.classifier.coefficients)
    ]
    return create_literal_df(spark, coefficient_rows, schema)


def fit_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear SVM to convergence on all stations. Writes ``model``."""
    schema = "term string, coefficient double, objective double, n_examples bigint"
    examples = load_examples(spark, data_dir)
    if not examples.has_both_classes:
        return create_empty_df(spark, schema)
    result = fit_linear(examples, SQUARED_HINGE)
    model = RainModel(
        examples.inputs, LinearClassifier(result.best, gives_probability=False)
    )
    model.publish(resolve_output_folder(spark, output_dir) / "model")
    fit_stats = {"objective": result.objective, "n_examples": examples.n_train}
    coefficient_rows = [
        {"term": term, "coefficient": value, **fit_stats}
        for term, value in zip(TERMS, result.best)
    ]
    return create_literal_df(spark, coefficient_rows, schema)


def fit_station_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one logistic regression per station and score that station's examples.

    Writes ``station_scaling`` and ``station_models``. Stations whose training examples lack a class
    are skipped and listed in ``without_model``.
    """
    output = resolve_output_folder(spark, output_dir)
    imputed = materialize(load_imputed_rows(spark, data_dir).drop("ts"))
    scaler_params = write_versioned_table(
        fit_scaler(filter_splits(imputed, "train"), STATION), output / "station_scaling"
    )
    scaled = scale_per_station(
        filter_complete_examples(imputed), scaler_params, "row_id"
    )
    examples = materialize(scaled.drop(*FEATURES))

    coefficient_columns = [
        F.col("coefficients")[index].alias(term) for index, term in enumerate(TERMS)
    ]
    fitted = fit_per_station(filter_splits(examples, "train")).select(
        "station", *coefficient_columns
    )
    models = write_versioned_table(fitted, output / "station_models")
    skipped_stations = (
        imputed.select("station").distinct().join(models, "station", "left_anti")
    )
    if n_skipped := write_versioned_table(
        skipped_stations, output / "without_model"
    ).count():
        log.warning(
            "%s stations get no model: their training examples lack a class", n_skipped
        )

    station_coefficients = models.select(
        "station", F.array(*TERMS).alias("coefficients")
    )
    margin = linear_margin(F.col("coefficients"), SCALED_FEATURES)
    probability = logistic(margin).alias("probability")
    joined = salted_join(examples, station_coefficients, STATION, "row_id")
    return joined.select("row_id", "station", "split_name", "target_rain", probability)


def predict_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a shallow decision tree and predict rain for every example. Writes ``model``."""
    examples = load_examples(spark, data_dir)
    if not examples.has_both_classes:
        return create_empty_df(
            spark, f"{_EXAMPLE_SCHEMA}, leaf_no int, probability double, predicted int"
        )
    model = fit_tree(examples)
    model.publish(resolve_output_folder(spark, output_dir) / "model")
    leaf_no = F.col("leaf_no").cast("int")
    return model.predict(examples.rows).select(
        *_EXAMPLE_COLUMNS, leaf_no, "probability", "predicted"
    )


def predict_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest and predict rain for every example. Writes ``model``.

    ``reloaded_probability`` comes from the saved scaler and forest, loaded as they are for serving.
    """
    examples = load_examples(spark, data_dir)
    if not examples.has_both_classes:
        prediction_schema = (
            "probability double, predicted int, reloaded_probability double"
        )
        return create_empty_df(spark, f"{_EXAMPLE_SCHEMA}, {prediction_schema}")
    model = fit_forest(examples)
    reloaded = RainModel.load(
        model.publish(resolve_output_folder(spark, output_dir) / "model")
    )
    reloaded_scores = reloaded.predict(examples.rows).withColumnRenamed(
        "probability", "reloaded_probability"
    )
    scored = model.predict(reloaded_scores)
    return scored.select(
        *_EXAMPLE_COLUMNS, "probability", "predicted", "reloaded_probability"
    )


def predict_kernel_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landmarks: int = LANDMARKS,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Train an SVM with a Gaussian (RBF) kernel and predict rain for every example.

    More ``landmarks`` improve the kernel approximation. Landmark features are cached only for small
    training sets; ``max_train_rows`` downsamples to about that many examples. Writes ``model``.
    """
    prepared = read_table(spark, data_dir, "prepared_rows")
    examples = Examples.of_stored_set(prepared, max_train_rows=max_train_rows)
    if not examples.has_both_classes:
        return create_empty_df(
            spark, f"{_EXAMPLE_SCHEMA}, margin double, predicted int"
        )
    model = fit_kernel_svm(examples, n_landmarks=landmarks)
    model.publish(resolve_output_folder(spark, output_dir) / "model")
    return model.predict(examples.rows).select(*_EXAMPLE_COLUMNS, "margin", "predicted")


def check_unused_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity-based importance in the random forest, and flag unused ones."""
    schema = (
        "feature string, n_train bigint, importance double, rank_no int, unused boolean"
    )
    examples = load_examples(spark, data_dir)
    if not examples.has_both_classes:
        return create_empty_df(spark, schema)
    importance = dict(zip(FEATURES, fit_forest(examples).classifier.importances()))
    ranked = [
        {
            "feature": name,
            "n_train": examples.n_train,
            "importance": importance[name],
            "rank_no": rank_no,
            "unused": importance[name] < UNUSED_FEATURE_THRESHOLD,
        }
        for rank_no, name in enumerate(
            sorted(FEATURES, key=lambda n: (-importance[n], n)), 1
        )
    ]
    return create_literal_df(spark, ranked, schema)


def check_weak_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    split: str = "test",
    min_share: float = MIN_SEGMENT_FRACTION,
) -> DataFrame:
    """Search a split for two-feature ranges in which the random forest underperforms.

    Returns the weakest segment for each feature pair. ``is_weak`` is true if the segment's accuracy
    is more than 20% below that of the whole split.
    """
    examples = load_examples(spark, data_dir)
    if not examples.has_both_classes:
        return find_weakest_segments(
            examples.rows.limit(0).withColumn("hit", F.lit(False))
        )
    scored = fit_forest(examples).predict(filter_splits(examples.rows, split))
    is_correct = (F.col("predicted") == F.col("target_rain")).alias("hit")
    return find_weakest_segments(
        materialize(scored.select(*FEATURES, is_correct)), min_share
    )
