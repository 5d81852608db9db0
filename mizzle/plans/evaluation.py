"""Jobs that evaluate and validate training runs from their stored outputs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.scores import SCORE_NAMES, Confusion
from mizzle.operators import metrics, model_checks
from mizzle.operators.filling import impute
from mizzle.operators.grid import (
    GRID_POSITION,
    STATION,
    resample_hourly,
    with_lag_columns,
)
from mizzle.operators.ordered import Ordered
from mizzle.sources.folders import Folder, materialize, resolve_output_folder
from mizzle.sources.stores import VersionedTable
from mizzle.sources.tables import read_table

log = logging.getLogger(__name__)

_RUN_SPLIT_KEYS = ["run_id", "split_name"]
_SCORED_SPLIT_GROUPS = {
    "train": ["train"],
    "val": ["val"],
    "train_val": ["train", "val"],
    "test": ["test"],
}


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for every run and split."""
    return metrics.scores(_read_run_outputs(spark, data_dir), _RUN_SPLIT_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run and split, as counts and with three normalisations."""
    return metrics.compute_confusion_matrix(
        _read_run_outputs(spark, data_dir), _RUN_SPLIT_KEYS
    )


def score_table(
    spark: SparkSession, data_dir: str, *, score_names: Sequence[str] = SCORE_NAMES
) -> DataFrame:
    """Pivot each run's scores into train, validation, train + validation and test columns."""
    confusion_by_group = {
        group: Confusion.columns(f"{group}_") for group in _SCORED_SPLIT_GROUPS
    }
    score_structs = [
        F.struct(
            F.lit(name).alias("score_name"),
            F.col("model_class"),
            *[
                F.when(confusion.total > 0, confusion.reported(name)).alias(
                    f"{group}_score"
                )
                for group, confusion in confusion_by_group.items()
            ],
        )
        for name in score_names
    ]
    has_valid_labels = F.col("actual").isin(0, 1) & F.col("predicted").isin(0, 1)
    counts = metrics.pivot_confusion_counts(
        _read_run_outputs(spark, data_dir).filter(has_valid_labels),
        _SCORED_SPLIT_GROUPS,
    )
    model_classes = read_table(spark, data_dir, "experiment_runs").select(
        "run_id", "model_class"
    )
    return counts.join(model_classes, "run_id", "left").select(
        "run_id", F.inline(F.array(*score_structs))
    )


def persistence_by_horizon(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = (1, 2, 4, 8, 24)
) -> DataFrame:
    """Score the persistence baseline, which predicts no change in weather, at each horizon."""
    if not horizons or min(horizons) < 1:
        raise ValueError("every horizon must be at least one hour")
    observations = read_table(spark, data_dir, "observations")
    labels = resample_hourly(observations, ["weather"]).drop(*GRID_POSITION)
    encoded = impute(Ordered.by_hour(labels, STATION), features=()).select(
        "station", "ts", "is_rain"
    )
    lags = {str(hours): hours for hours in horizons}
    predictions = with_lag_columns(encoded, "is_rain", lags).unpivot(
        ["station", F.col("is_rain").alias("actual")],
        list(lags),
        "horizon_hours",
        "predicted",
    )
    confusion = Confusion.columns()
    counts = metrics.compute_confusion_counts(predictions, ["station", "horizon_hours"])
    return counts.filter(confusion.total > 0).select(
        "station",
        F.col("horizon_hours").cast("int"),
        confusion.total.alias("n_pairs"),
        confusion.exact("accuracy_score").alias("accuracy"),
        confusion.exact("f1_score").alias("f1"),
    )


def check_train_test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag overfitted runs, whose F1 drops by a tenth or more from train to test."""
    return model_checks.train_test_gap(_read_run_outputs(spark, data_dir))


def check_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for every run and split; values above 0.7 pass."""
    return model_checks.compute_roc_auc(_read_run_outputs(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per run and split, to trade off missed rain against false alarms."""
    return model_checks.roc_curve(_read_run_outputs(spark, data_dir))


def check_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed rain frequency across ten bins."""
    return model_checks.calibration(_read_run_outputs(spark, data_dir))


def check_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's prediction drift between train and test; values below 0.15 pass."""
    return model_checks.prediction_drift(_read_run_outputs(spark, data_dir))


def check_simple_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run clearly outperforms the majority-class baseline of its training split."""
    return model_checks.simple_model_gain(_read_run_outputs(spark, data_dir))


def model_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the model checks to every run and return the verdict used to tag its model version.

    A check that cannot run counts as a failure. Writes ``validation``; failures only log a warning.
    """
    folder = resolve_output_folder(spark, output_dir) / "validation"
    return write_validation_report(_read_run_outputs(spark, data_dir), folder).drop(
        "checks"
    )


def write_validation_report(run_outputs: DataFrame, folder: Folder) -> DataFrame:
    """Validate runs and write one JSON line per run with its checks, values and thresholds."""
    report = materialize(model_checks.build_validation_report(run_outputs))
    with VersionedTable(folder).replacing() as staging_folder:
        report.write.mode("append").json(staging_folder.path, ignoreNullFields=False)
    if n_failed := report.filter(F.col("verdict") == "FAILED").count():
        log.warning("%s runs fail the model checks", n_failed)
    return report


def _read_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_outputs")
