"""Jobs for model training and model selection."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.labels import encode_label_state
from mizzle.functions.run_entries import (
    decimal_param,
    run_metric,
    run_param,
    run_tag,
    integer_param,
)
from mizzle.functions.scores import CONFUSION_CELLS, DEFAULT_METRIC, SCORE_NAMES
from mizzle.learning.candidates import CANDIDATES
from mizzle.learning.examples import Examples, fill_stored_predictors
from mizzle.learning.inputs import Predictors
from mizzle.learning.models import RainModel, evaluate_models
from mizzle.learning.registry import REGISTERED_NAME, ModelRegistry
from mizzle.learning.tracking import RunLog, Trial, generate_flow_name
from mizzle.learning.tuning import TRIALS, build_forest_trials
from mizzle.operators.splits import (
    SplitConfig,
    filter_splits,
    label_observations,
    merge_train_and_val,
)
from mizzle.operators.versions import PRODUCTION, STAGING
from mizzle.schema import FEATURES, SPLITS, TRAIN_AND_VAL
from mizzle.session import parallel_map
from mizzle.sources.folders import Folder, materialize, resolve_output_folder
from mizzle.sources.tables import create_literal_df, create_empty_df, read_table

PREDICTOR_SETS = {
    "features": Predictors(),
    "with_month": Predictors(categorical=["ts_month"]),
    "with_weather": Predictors(categorical=["is_rain"]),
    "with_weather_and_month": Predictors(categorical=["is_rain", "ts_month"]),
}

_SCORES_SCHEMA = ", ".join(f"{name} double" for name in SCORE_NAMES)
_RUN_SCORES_SCHEMA = (
    "train_f1_score double, val_f1_score double, test_f1_score double, test_accuracy double,"
    " is_best boolean"
)


def train_and_compare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Predictors = Predictors(),
    rule: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Train four types of rain classifier from raw observations and compare them on each split.

    Each model is saved with its scaling in ``models/<name>`` and must score the same once reloaded.
    """
    labelled = _load_labelled_series(spark, data_dir, rule)
    examples = Examples.of_series(labelled, "train", predictors, rule.horizon_hours)
    results = _compare_candidates(
        examples, resolve_output_folder(spark, output_dir) / "models"
    )
    counts_schema = ", ".join(
        f"{name} bigint" for name in ("n_examples", "n_rain", *CONFUSION_CELLS)
    )
    schema = f"model_name string, split_name string, {counts_schema}, {_SCORES_SCHEMA}"
    return create_literal_df(spark, results, schema)


def two_stage_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Predictors = Predictors(),
    rule: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Train and validate the four classifiers, then refit on train plus validation and test them.

    The first stage is for model selection, and the second adds more recent training data.
    Writes the models to ``stage_1/<name>`` and ``stage_2/<name>``.
    """
    output = resolve_output_folder(spark, output_dir)
    labelled = materialize(_load_labelled_series(spark, data_dir, rule))
    stages = {
        1: (filter_splits(labelled, "train", "val"), "train"),
        2: (merge_train_and_val(labelled), TRAIN_AND_VAL),
    }

    def run_stage(stage_no: int) -> list[dict[str, Any]]:
        examples = Examples.of_series(*stages[stage_no], predictors, rule.horizon_hours)
        results = _compare_candidates(examples, output / f"stage_{stage_no}")
        return [{"stage_no": stage_no, **result} for result in results]

    results = [
        result
        for stage_results in parallel_map(spark, run_stage, stages)
        for result in stage_results
    ]
    counts_schema = ", ".join(
        f"{name} bigint" for name in ("n_examples", "n_rain", "tp", "fp")
    )
    schema = f"model_name string, stage_no int, split_name string, {counts_schema}, f1_score double"
    return create_literal_df(spark, results, schema)


def tracked_training_to_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Predictors = Predictors(),
    rule: SplitConfig = SplitConfig(),
    metric: str = DEFAULT_METRIC,
) -> DataFrame:
    """Train the four classifiers as tracked runs and promote the best by ``metric`` to production.

    Logs to ``runs`` and appends to the copy of the registry in ``registry``. The best model is then
    reloaded by name and stage, as it would be for serving, and evaluated again.
    """
    labelled = _load_labelled_series(spark, data_dir, rule)
    examples = Examples.of_series(labelled, "train", predictors, rule.horizon_hours)
    if not examples.has_both_classes:
        deployment_schema = "model_version int, stage string, reloaded_f1_score double"
        return create_empty_df(
            spark, f"run_name string, {_RUN_SCORES_SCHEMA}, {deployment_schema}"
        )

    output = resolve_output_folder(spark, output_dir)
    run_log = RunLog(output / "runs")
    flow_name = generate_flow_name("compare_models")
    trials = [Trial(CANDIDATES[name], name) for name in sorted(CANDIDATES)]
    run_log.run_trials(flow_name, trials, examples, metric)
    best_run_id = run_log.best_run(flow_name, metric)

    registry = ModelRegistry(
        output / "registry", read_table(spark, data_dir, "registry_events")
    )
    version = registry.register(REGISTERED_NAME, best_run_id)
    registry.transition(REGISTERED_NAME, version, STAGING)
    registry.transition(REGISTERED_NAME, version, PRODUCTION)
    deployed_model = run_log.load_registered(registry, REGISTERED_NAME, PRODUCTION)
    reloaded_f1 = (
        deployed_model.scores(filter_splits(examples.rows, "test"))
        .get("test", {})
        .get("f1_score")
    )

    is_best = F.col("run_id") == best_run_id
    return run_log.runs(flow_name).select(
        F.concat(F.lit("run_"), run_tag("model")).alias("run_name"),
        *_run_scores(best_run_id),
        F.when(is_best, version).alias("model_version"),
        F.when(is_best, PRODUCTION).alias("stage"),
        F.when(is_best, reloaded_f1).cast("double").alias("reloaded_f1_score"),
    )


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_trials: int = TRIALS,
    metric: str = DEFAULT_METRIC,
    predictors: Predictors = Predictors(),
    max_train_rows: int | None = None,
) -> DataFrame:
    """Tune forest hyperparameters on the stored training set, selecting by validation ``metric``.

    Each trial is logged to ``runs`` with its parameters, metrics, scaling and model. A deep forest's
    size grows with the training set; set ``max_train_rows`` to fit on roughly that many rows.
    """
    prepared = read_table(spark, data_dir, "prepared_rows")
    examples = Examples.of_stored_set(prepared, predictors, max_train_rows)
    if not examples.has_both_classes:
        params_schema = "max_depth int, max_features double, class_weight string, min_samples_leaf int"
        return create_empty_df(
            spark,
            f"trial_no int, {params_schema}, n_train bigint, {_RUN_SCORES_SCHEMA}",
        )

    run_log = RunLog(resolve_output_folder(spark, output_dir) / "runs")
    flow_name = generate_flow_name("tune_forest")
    run_log.run_trials(flow_name, build_forest_trials(n_trials), examples, metric)
    return run_log.runs(flow_name).select(
        integer_param("trial_no").alias("trial_no"),
        integer_param("max_depth").alias("max_depth"),
        decimal_param("max_features").alias("max_features"),
        run_param("class_weight").alias("class_weight"),
        integer_param("min_samples_leaf").alias("min_samples_leaf"),
        F.lit(examples.n_train).cast("bigint").alias("n_train"),
        *_run_scores(run_log.best_run(flow_name, metric)),
    )


def compare_predictor_sets(
    spark: SparkSession, data_dir: str, *, model_name: str = "logistic_regression"
) -> DataFrame:
    """Compare a model's scores when current weather, month or both are added as predictors."""
    if model_name not in CANDIDATES:
        raise ValueError(
            f"unknown model {model_name!r}; choose from {', '.join(CANDIDATES)}"
        )
    prepared = read_table(spark, data_dir, "prepared_rows")
    imputed = fill_stored_predictors(prepared, PREDICTOR_SETS["with_weather_and_month"])

    def evaluate(set_name: str) -> list[dict[str, Any]]:
        examples = Examples(imputed, ["row_id"], "train", PREDICTOR_SETS[set_name])
        if not examples.has_both_classes:
            return []
        scores = CANDIDATES[model_name](examples).scores(examples.rows)
        metadata = {"predictor_set": set_name, "n_inputs": len(examples.inputs.names)}
        return [{**metadata, **split_scores} for split_scores in scores.values()]

    results = [
        result
        for set_results in parallel_map(spark, evaluate, PREDICTOR_SETS)
        for result in set_results
    ]
    schema = f"predictor_set string, n_inputs int, split_name string, {_SCORES_SCHEMA}"
    return create_literal_df(spark, results, schema)


def _load_labelled_series(
    spark: SparkSession, data_dir: str, rule: SplitConfig
) -> DataFrame:
    columns = [*FEATURES, encode_label_state(F.col("weather")).alias("is_rain")]
    return label_observations(
        read_table(spark, data_dir, "observations"), columns, rule
    )


def _compare_candidates(examples: Examples, folder: Folder) -> list[dict[str, Any]]:
    """Fit, save and reload each candidate model, and return its scores per split."""
    if not examples.has_both_classes:
        return []

    def fit_and_reload(name: str) -> tuple[RainModel, RainModel]:
        model = CANDIDATES[name](examples)
        return model, RainModel.load(model.publish(folder / name))

    fitted, reloaded = zip(*parallel_map(folder.spark, fit_and_reload, CANDIDATES))
    all_scores = evaluate_models([*fitted, *reloaded], examples.rows)
    results = []
    for name, fitted_scores, reloaded_scores in zip(
        CANDIDATES, all_scores, all_scores[len(fitted) :]
    ):
        if reloaded_scores != fitted_scores:
            raise RuntimeError(
                f"the saved model {name} does not score as the fitted one"
            )
        results += [
            {
                "model_name": name,
                "n_examples": sum(split_scores[cell] for cell in CONFUSION_CELLS),
                "n_rain": split_scores["tp"] + split_scores["fn"],
                **split_scores,
            }
            for split_scores in fitted_scores.values()
        ]
    return results


def _run_scores(best_run_id: int) -> list[Column]:
    return [
        *[
            run_metric(f"{split}_f1_score").alias(f"{split}_f1_score")
            for split in SPLITS
        ],
        run_metric("test_accuracy_score").alias("test_accuracy"),
        (F.col("run_id") == best_run_id).alias("is_best"),
    ]
