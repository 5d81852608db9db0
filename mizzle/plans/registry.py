"""Jobs for the training run log and the model registry."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mizzle.functions.forecasts import predicted_class, rain_probability
from mizzle.functions.run_entries import FLOW_TAG, SELECTION_METRIC
from mizzle.functions.times import add_hours
from mizzle.learning.production import ModelStore
from mizzle.learning.registry import REGISTERED_NAME, ModelRegistry
from mizzle.operators import runs, versions
from mizzle.operators.columns import union_by_name
from mizzle.operators.filling import forward_fill, impute
from mizzle.operators.grid import (
    GRID_POSITION,
    STATION,
    resample_records_hourly,
    resample_hourly,
    with_lead_column,
    spans,
)
from mizzle.operators.ordered import Ordered, hour_block
from mizzle.operators.readings import filter_valid_timestamps
from mizzle.operators.requests import APPLIED, EFFECT_COLUMNS
from mizzle.schema import FEATURES, HORIZON_HOURS
from mizzle.session import parallel_map
from mizzle.sources.deliveries import BucketSource
from mizzle.sources.folders import materialize, resolve_output_folder
from mizzle.sources.station_files import cast_record_fields
from mizzle.sources.stores import AppendOnlyTable, write_versioned_table
from mizzle.sources.tables import create_empty_df, read_table

log = logging.getLogger(__name__)

REGISTERED_SCORES = (
    "station string, ts timestamp, model_version int, stage string, forecast_for timestamp,"
    " probability double, predicted int, actual int"
)


def top_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = SELECTION_METRIC,
    ascending: bool = False,
    n_runs: int = 5,
    tag: str | None = None,
) -> DataFrame:
    """Return the top ``n_runs`` runs of each experiment, ranked by ``metric``.

    ``tag`` is an optional tag filter in the form ``key=value``.
    """
    if tag and "=" not in tag:
        raise ValueError("write the tag filter as key=value")
    tags = dict([tag.split("=", 1)]) if tag else None
    return runs.get_best_runs(
        _read_runs(spark, data_dir), n_runs, metric, ascending, tags
    )


def best_run_per_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run of each training flow execution, using only validation F1."""
    best_runs = runs.get_best_run_per_flow(_read_runs(spark, data_dir))
    metric_columns = [SELECTION_METRIC, "test_f1_score"]
    return best_runs.select(
        "experiment", FLOW_TAG, "n_candidates", "run_id", "station", *metric_columns
    )


def run_log_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the run log into typed name, parameter and metric columns.

    Appends runs that are not yet in ``run_table`` and returns the whole table.
    """
    table = AppendOnlyTable(resolve_output_folder(spark, output_dir) / "run_table")
    table.append_new(runs.flatten_runs(_read_runs(spark, data_dir)), "run_id")
    return table.read()


def register_best_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each flow's best run as the next version of its station's model.

    Appends to the copy of the registry in ``registry`` and returns the new versions.
    """
    folder = resolve_output_folder(spark, output_dir) / "registry"
    registry = ModelRegistry(folder, start_from=_read_events(spark, data_dir))
    best_runs = runs.get_best_run_per_flow(_read_runs(spark, data_dir))
    runs_to_register = best_runs.select(
        F.col("station").alias("model_name"), "run_id", "started_at"
    )
    stage = F.lit(versions.NO_STAGE).alias("stage")
    return registry.register_runs(runs_to_register).select(
        *versions.VERSION_KEYS, "run_id", stage
    )


def version_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the registry event log to get the current stage of each model version."""
    return versions.get_current_stages(_read_events(spark, data_dir))


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version per model and stage, and whether it can be loaded."""
    latest = versions.get_latest_version_per_stage(_read_events(spark, data_dir))
    saved_models = read_table(spark, data_dir, "saved_models").withColumn(
        "loadable", F.lit(True)
    )
    return (
        latest.join(saved_models, "run_id", "left")
        .select(
            "model_name", "stage", "n_versions", "model_version", "run_id", "loadable"
        )
        .fillna({"loadable": False})
    )


def version_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tags and description of each model version."""
    return versions.get_version_annotations(_read_events(spark, data_dir))


def batch_score_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str = versions.PRODUCTION,
    version: int | None = None,
) -> DataFrame:
    """Score each station's full hourly history with its current production model.

    Pass ``stage`` or ``version`` to select other models. Stations without a matching saved
    model are skipped. Writes ``predictions``.
    """
    selected_versions = versions.resolve_versions(
        _read_events(spark, data_dir), stage, version
    )
    models = versions.with_saved_model(
        selected_versions, read_table(spark, data_dir, "saved_models")
    )
    observations = read_table(spark, data_dir, "observations")
    all_spans = spans(filter_valid_timestamps(observations))
    spans_with_model = materialize(
        all_spans.join(models, F.col("station") == F.col("model_name"))
    )

    hourly = resample_hourly(observations, FEATURES, within=spans_with_model).drop(
        *GRID_POSITION
    )
    blocks = Ordered(hourly.withColumn("block", hour_block()), STATION, ["ts"], "block")
    filled = forward_fill(blocks, FEATURES)
    # Replicate the model for each block to avoid reshuffling the forward-filled rows in the join.
    last_ts = add_hours("first_ts", F.col("n_hours") - 1)
    all_blocks = F.sequence(hour_block("first_ts"), hour_block(last_ts))
    block_models = spans_with_model.withColumn("block", F.explode(all_blocks))
    probability = rain_probability(F.col("model"))
    predictions = filled.join(block_models, ["station", "block"]).select(
        "station",
        "ts",
        add_hours("ts", HORIZON_HOURS).alias("forecast_for"),
        "model_version",
        probability.alias("probability"),
        predicted_class(probability).alias("predicted"),
    )
    return write_versioned_table(
        predictions, resolve_output_folder(spark, output_dir) / "predictions"
    )


def batch_score_registered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: BucketSource = BucketSource(),
    models_dir: str | None = None,
    model_name: str = REGISTERED_NAME,
    stages: Sequence[str] = (),
    model_versions: Sequence[int] = (),
) -> DataFrame:
    """Score the new ``prod`` files with trained models from a training flow's registry.

    ``stages`` and ``model_versions`` select the models; the default is the production model. Each
    uses its own scaling, predictors and horizon, and ``actual`` is the label observed at that horizon.
    An unknown version or an empty stage is an error. Without ``models_dir``, the job uses its own
    registry, initialised with a forest trained on the stored training set. Writes ``predictions``.
    """
    output = resolve_output_folder(spark, output_dir)
    model_store = ModelStore.for_job(models_dir, output, data_dir)
    if models_dir is None and not model_store.registry.n_changes():
        return create_empty_df(spark, REGISTERED_SCORES)
    if not stages and not model_versions:
        stages = [versions.PRODUCTION]
    run_id_by_version = dict(
        model_store.registry.find(model_name, version=version)
        for version in model_versions
    )
    run_id_by_version |= dict(
        model_store.registry.find(model_name, stage) for stage in stages
    )

    hourly = resample_records_hourly(
        cast_record_fields(source.open(spark, data_dir, "prod").records())
    )
    imputed = materialize(impute(Ordered.by_hour(hourly.drop(*GRID_POSITION), STATION)))

    def score_with_version(version: int) -> DataFrame:
        model = model_store.runs.load(run_id_by_version[version])
        metadata = {
            "model_version": version,
            "stage": model_store.registry.stage_of(model_name, version),
        }
        forecasts = model.forecast(
            with_lead_column(imputed, "is_rain", "actual", model.horizon_hours)
        )
        return forecasts.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )

    predictions = union_by_name(
        *parallel_map(spark, score_with_version, run_id_by_version)
    )
    return write_versioned_table(
        predictions.select(StructType.fromDDL(REGISTERED_SCORES).names),
        output / "predictions",
    )


def apply_registry_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply requests to register, promote, roll back, tag and describe model versions.

    Requests are read from ``registry_events`` and applied to ``registry``; pass a training flow's
    output folder to update its models. Each ``event_id`` is processed only once.
    Returns the effect of each request and writes rejected requests to ``refused``.
    """
    output = resolve_output_folder(spark, output_dir)
    outcomes = ModelRegistry(output / "registry").apply_requests(
        _read_events(spark, data_dir)
    )
    rejected = write_versioned_table(
        outcomes.filter(F.col("outcome") != APPLIED).drop(*EFFECT_COLUMNS),
        output / "refused",
    )
    for reason, n_requests in rejected.groupBy("outcome").count().collect():
        log.warning("%s requests were refused as %s", n_requests, reason)
    return outcomes.select(
        "event_id", *versions.VERSION_KEYS, "outcome", *EFFECT_COLUMNS
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_events")
