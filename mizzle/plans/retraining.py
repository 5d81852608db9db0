"""Scheduled retraining flow, from ingesting new files to deploying a production model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.scores import DEFAULT_METRIC, validate_score_name
from mizzle.learning.examples import Examples
from mizzle.learning.inputs import Predictors
from mizzle.learning.registry import REGISTERED_NAME, ModelRegistry
from mizzle.learning.tracking import RunLog
from mizzle.learning.tuning import TRIALS, build_forest_trials
from mizzle.operators.bucket_rules import is_dataset_in
from mizzle.operators.grid import repartition_by_block, resample_records_hourly
from mizzle.operators.splits import SplitConfig, label_and_split
from mizzle.operators.versions import PRODUCTION, STAGING
from mizzle.plans.buckets import compact, get_stations_to_promote
from mizzle.plans.data_checks import write_integrity_report
from mizzle.plans.evaluation import write_validation_report
from mizzle.sources.buckets import BucketStore
from mizzle.sources.deliveries import BucketSource
from mizzle.sources.folders import Folder, materialize, resolve_output_folder
from mizzle.sources.tables import create_empty_df

log = logging.getLogger(__name__)

VALIDATION_STATUS_TAG = "Model Tests"

_RESULT_SCHEMA = (
    "station string, ts timestamp, split_name string, target_rain int, probability double,"
    " predicted int, model_version int, model_tests string"
)


def retrain_and_deploy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: BucketSource = BucketSource(),
    n_trials: int = TRIALS,
    metric: str = DEFAULT_METRIC,
    predictors: Predictors = Predictors(),
    rule: SplitConfig = SplitConfig(),
    max_train_rows: int | None = None,
    require_passed: bool = False,
) -> DataFrame:
    """Ingest, validate and compact new files, then tune a forest and deploy it to production.

    Returns the new model's predictions for all examples, or no rows if there is no new data. A model
    that fails validation is tagged as failed but still deployed, unless ``require_passed`` is set.
    Selects the trial with the best validation ``metric``; see ``tune_forest`` for ``max_train_rows``.

    Maintains ``buckets``, ``runs`` and ``registry``, and writes the ``integrity`` and ``undated``
    reports. Training is keyed on the preceding compaction, so an interrupted flow resumes on the
    next execution without registering a duplicate version.
    """
    validate_score_name(metric)
    output = resolve_output_folder(spark, output_dir)
    bucket_store = BucketStore(output / "buckets")
    bucket_store.receive(source, data_dir)
    stations_to_promote = get_stations_to_promote(bucket_store, output)
    if not stations_to_promote.isEmpty():
        write_integrity_report(
            repartition_by_block(_read_hourly_series(bucket_store, "prod")), output
        )
        compact(bucket_store, stations_to_promote)

    compaction_revision = bucket_store.last_compaction()
    flow_name = f"retrain_{compaction_revision}"
    markers_folder = output / "finished_flows"
    if compaction_revision is None or (markers_folder / flow_name).exists():
        log.info("there are no new files to learn from")
        return create_empty_df(spark, _RESULT_SCHEMA)

    labelled = materialize(
        label_and_split(_read_hourly_series(bucket_store, "dev"), rule)
    )
    examples = Examples.of_series(
        labelled, "train", predictors, rule.horizon_hours, max_train_rows
    )
    if examples.has_both_classes:
        result = _tune_and_deploy(
            examples, output, flow_name, n_trials, metric, require_passed
        )
    else:
        log.warning("no model is trained: the training examples lack a class")
        result = create_empty_df(spark, _RESULT_SCHEMA)
    with markers_folder.publishing(flow_name) as completion_marker:
        completion_marker.write_json(
            "flow.json", {"revision": compaction_revision, "n_train": examples.n_train}
        )
    return result


def _read_hourly_series(bucket_store: BucketStore, bucket: str) -> DataFrame:
    return resample_records_hourly(
        bucket_store.records(bucket_store.catalog().filter(is_dataset_in(bucket)))
    )


def _tune_and_deploy(
    examples: Examples,
    output: Folder,
    flow_name: str,
    n_trials: int,
    metric: str,
    require_passed: bool,
) -> DataFrame:
    run_log = RunLog(output / "runs")
    registry = ModelRegistry(output / "registry")
    run_log.run_trials(flow_name, build_forest_trials(n_trials), examples, metric)
    best_run_id = run_log.best_run(flow_name, metric)
    version = registry.register(REGISTERED_NAME, best_run_id)
    stage = registry.stage_of(REGISTERED_NAME, version)
    # A restart must not demote a version that is already in production.
    if stage != PRODUCTION:
        registry.transition(REGISTERED_NAME, version, stage := STAGING)

    predictions = run_log.load(best_run_id).predict(examples.rows)
    predictions = predictions.withColumns(
        {"run_id": F.lit(best_run_id), "actual": F.col("target_rain")}
    )
    predictions = predictions.select(
        "run_id", "split_name", "actual", "predicted", "probability"
    )
    report = write_validation_report(
        materialize(predictions), run_log.artifacts(best_run_id) / "validation"
    )
    validation_status = report.first().verdict
    registry.tag(REGISTERED_NAME, version, {VALIDATION_STATUS_TAG: validation_status})
    if stage != PRODUCTION and (validation_status == "PASSED" or not require_passed):
        registry.transition(REGISTERED_NAME, version, stage := PRODUCTION)
    log.info(
        "version %s of %s has %s and is in %s",
        version,
        REGISTERED_NAME,
        validation_status,
        stage,
    )

    deployed_model = run_log.load_registered(registry, REGISTERED_NAME, stage)
    return deployed_model.predict(examples.rows).select(
        "station",
        "ts",
        "split_name",
        "target_rain",
        "probability",
        "predicted",
        F.lit(version).alias("model_version"),
        F.lit(validation_status).alias("model_tests"),
    )
