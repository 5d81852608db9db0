"""Validation checks for trained models, computed from their row-level outputs.

Outputs have ``run_id``, ``split_name``, ``actual``, ``predicted`` and ``probability``. Every check
compares an exact ratio of counts with its threshold, so floating-point error cannot affect outcomes.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizzle.functions.scores import Confusion, outcome
from mizzle.functions.values import to_wide_decimal
from mizzle.operators.columns import union_by_name
from mizzle.operators.metrics import pivot_confusion_counts
from mizzle.operators.ordered import Ordered, sum_before, total
from mizzle.operators.splits import filter_splits

MAX_DRIFT = Fraction("0.15")
MIN_AUC = Fraction("0.7")
MIN_GAIN = Fraction("0.1")
MAX_F1_DROP = Fraction("0.1")
CALIBRATION_BINS = 10

_RUN_SPLIT_KEYS = ["run_id", "split_name"]
_TRAIN_TEST_SPLITS = {"train": ["train"], "test": ["test"]}


def train_test_gap(outputs: DataFrame) -> DataFrame:
    """Compute the relative drop in F1 from train to test for each run."""
    train = Confusion.columns("train_")
    test = Confusion.columns("test_")
    (train_numerator, train_denominator), (test_numerator, test_denominator) = (
        confusion.fraction("f1_score") for confusion in (train, test)
    )
    # Scale both scores to a common denominator, treating a test F1 of 0/0 as 0/1.
    scaled_train_f1 = to_wide_decimal(train_numerator) * to_wide_decimal(
        F.greatest(test_denominator, F.lit(1))
    )
    scaled_drop = scaled_train_f1 - to_wide_decimal(test_numerator) * to_wide_decimal(
        train_denominator
    )
    relative_drop = F.when(test.total > 0, _safe_divide(scaled_drop, scaled_train_f1))
    return pivot_confusion_counts(outputs, _TRAIN_TEST_SPLITS).select(
        "run_id",
        F.when(train.total > 0, train.exact("f1_score")).alias("train_f1"),
        F.when(test.total > 0, test.exact("f1_score")).alias("test_f1"),
        relative_drop.alias("relative_drop"),
        outcome(
            relative_drop,
            _compare_ratio_to_threshold(scaled_drop, scaled_train_f1, MAX_F1_DROP) < 0,
        ).alias("outcome"),
    )


def simple_model_gain(outputs: DataFrame) -> DataFrame:
    """Compute each run's relative reduction in test errors over a majority-class baseline."""
    train = Confusion.columns("train_")
    test = Confusion.columns("test_")
    majority_class = F.when(
        train.total > 0, (train.tp + train.fn > train.fp + train.tn).cast("int")
    )
    baseline_correct = F.when(majority_class == 1, test.tp + test.fn).when(
        majority_class == 0, test.fp + test.tn
    )
    model_correct = test.tp + test.tn
    error_reduction = model_correct - baseline_correct
    baseline_errors = test.total - baseline_correct
    gain = _safe_divide(error_reduction, baseline_errors)
    return pivot_confusion_counts(outputs, _TRAIN_TEST_SPLITS).select(
        "run_id",
        majority_class.alias("baseline_class"),
        test.total.alias("n_test"),
        model_correct.alias("model_hits"),
        baseline_correct.alias("baseline_hits"),
        gain.alias("gain"),
        outcome(
            gain,
            _compare_ratio_to_threshold(error_reduction, baseline_errors, MIN_GAIN) > 0,
        ).alias("outcome"),
    )


def count_labels_by_probability(outputs: DataFrame) -> Ordered:
    """Count ``rain`` and ``dry`` rows per run, split and probability, by ascending probability.

    Rows without a valid probability are grouped under null and excluded from the counts.
    """
    cleaned = outputs.withColumn("probability", _valid_probability())
    actual = F.when(F.col("probability").isNotNull(), F.col("actual"))
    counts = cleaned.groupBy(*_RUN_SPLIT_KEYS, "probability").agg(
        F.count_if(actual == 1).alias("rain"), F.count_if(actual == 0).alias("dry")
    )
    return Ordered.by_range(counts, _RUN_SPLIT_KEYS, ["probability"])


def compute_roc_auc(outputs: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per run and split, using ranks instead of pairwise comparisons."""
    ranked = count_labels_by_probability(outputs).scan(
        {"dry_below": sum_before(F.col("dry"))}
    )
    auc_numerator = F.sum(
        to_wide_decimal(F.col("rain"))
        * to_wide_decimal(2 * F.col("dry_below") + F.col("dry"))
    )
    auc_denominator = to_wide_decimal(F.sum("rain")) * to_wide_decimal(2 * F.sum("dry"))
    auc = _safe_divide(auc_numerator, auc_denominator)
    return ranked.groupBy(*_RUN_SPLIT_KEYS).agg(
        F.sum("rain").alias("n_rain"),
        F.sum("dry").alias("n_dry"),
        auc.alias("auc"),
        outcome(
            auc,
            _compare_ratio_to_threshold(auc_numerator, auc_denominator, MIN_AUC) > 0,
        ).alias("outcome"),
    )


def roc_curve(outputs: DataFrame) -> DataFrame:
    """Compute the ROC curve per run and split, using each distinct probability as a threshold."""
    rain, dry = F.col("rain"), F.col("dry")
    scan_aggs = {
        "rain_below": sum_before(rain),
        "dry_below": sum_before(dry),
        "n_rain": total(rain),
        "n_dry": total(dry),
    }
    points = count_labels_by_probability(outputs).scan(scan_aggs).filter(rain + dry > 0)
    tp = F.col("n_rain") - F.col("rain_below")
    fp = F.col("n_dry") - F.col("dry_below")
    return points.select(
        *_RUN_SPLIT_KEYS,
        F.col("probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "n_rain").alias("true_positive_rate"),
        F.try_divide(fp, "n_dry").alias("false_positive_rate"),
    )


def prediction_drift(outputs: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each run's train and test scores.

    A row's score is its probability if valid, and otherwise its predicted class.
    """
    predicted = F.col("predicted")
    score = F.coalesce(
        _valid_probability(), F.when(predicted.isin(0, 1), predicted.cast("double"))
    )
    is_train_or_test = F.col("split_name").isin("train", "test")
    scored = outputs.withColumn("score", F.when(is_train_or_test, score))
    split = F.when(F.col("score").isNotNull(), F.col("split_name"))
    counts = scored.groupBy("run_id", "score").agg(
        F.count_if(split == "train").alias("train"),
        F.count_if(split == "test").alias("test"),
    )
    ranked = Ordered.by_range(counts, ["run_id"], ["score"]).scan(
        {
            "train_below": sum_before(F.col("train")),
            "test_below": sum_before(F.col("test")),
            "n_train": total(F.col("train")),
            "n_test": total(F.col("test")),
        }
    )
    n_train = to_wide_decimal(F.col("n_train"))
    n_test = to_wide_decimal(F.col("n_test"))
    ks_numerator = F.max(
        F.abs(
            to_wide_decimal(F.col("train_below")) * n_test
            - to_wide_decimal(F.col("test_below")) * n_train
        )
    )
    drift = _safe_divide(ks_numerator, n_train * n_test)
    return ranked.groupBy("run_id", "n_train", "n_test").agg(
        drift.alias("drift"),
        outcome(
            drift,
            _compare_ratio_to_threshold(ks_numerator, n_train * n_test, MAX_DRIFT) < 0,
        ).alias("outcome"),
    )


def calibration(outputs: DataFrame) -> DataFrame:
    """Compute the rain rate per run, split and probability bin, with the split's Brier score."""
    probability = F.col("probability")
    actual = F.col("actual")
    valid_outputs = outputs.filter(actual.isin(0, 1) & probability.between(0, 1))
    bin_no = F.least(
        F.floor(CALIBRATION_BINS * probability), F.lit(CALIBRATION_BINS - 1)
    )
    split_window = Window.partitionBy(*_RUN_SPLIT_KEYS)
    squared_error = F.sum(F.sum((probability - actual) ** 2)).over(split_window)
    return valid_outputs.groupBy(
        *_RUN_SPLIT_KEYS, bin_no.cast("int").alias("bin_no")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg(actual).alias("rain_rate"),
        (squared_error / F.sum(F.count("*")).over(split_window)).alias("brier_score"),
    )


class ValidationCheck(NamedTuple):
    """A check in the validation suite: the function to run, its metric column and its threshold."""

    run: Callable[[DataFrame], DataFrame]
    measure: str
    limit: Fraction


VALIDATION_SUITE = {
    "check_prediction_drift": ValidationCheck(prediction_drift, "drift", MAX_DRIFT),
    "check_roc_auc": ValidationCheck(
        lambda outputs: compute_roc_auc(filter_splits(outputs, "test")), "auc", MIN_AUC
    ),
    "check_simple_model": ValidationCheck(simple_model_gain, "gain", MIN_GAIN),
    "check_train_test_gap": ValidationCheck(
        train_test_gap, "relative_drop", MAX_F1_DROP
    ),
}


def build_validation_report(outputs: DataFrame) -> DataFrame:
    """Report each run's ``checks``, outcome counts and verdict (``PASSED`` only if all passed)."""
    check_results = [
        check.run(outputs).select(
            "run_id",
            F.lit(name).alias("name"),
            F.col(check.measure).alias("measured"),
            "outcome",
        )
        for name, check in VALIDATION_SUITE.items()
    ]

    def get_check_value(name: str, column: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col(column)))

    checks = [
        F.struct(
            F.lit(name).alias("name"),
            get_check_value(name, "measured").alias("measured"),
            F.lit(float(check.limit)).alias("threshold"),
            F.coalesce(get_check_value(name, "outcome"), F.lit("not_run")).alias(
                "outcome"
            ),
        )
        for name, check in VALIDATION_SUITE.items()
    ]
    runs = (
        union_by_name(*check_results)
        .groupBy("run_id")
        .agg(F.array(*checks).alias("checks"))
    )

    def filter_checks(outcome_name: str) -> Column:
        return F.filter("checks", lambda check: check["outcome"] == outcome_name)

    all_passed = F.size(filter_checks("passed")) == len(VALIDATION_SUITE)
    return runs.select(
        "run_id",
        *[
            F.size(filter_checks(name)).alias(f"n_{name}")
            for name in ("passed", "failed", "not_run")
        ],
        F.array_join(filter_checks("failed")["name"], ",").alias("failed_checks"),
        F.when(all_passed, "PASSED").otherwise("FAILED").alias("verdict"),
        "checks",
    )


def _valid_probability() -> Column:
    return F.when(F.col("probability").between(0, 1), F.col("probability"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _compare_ratio_to_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Return a value with the sign of ``numerator / denominator - threshold``, if denominator > 0."""
    return numerator * threshold.denominator - denominator * threshold.numerator
