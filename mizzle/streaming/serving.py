"""Streaming jobs that serve the production model deployed by the training flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.forecasts import predicted_label
from mizzle.learning.production import ModelStore, ProductionModel
from mizzle.operators.messages import accepted, get_rejected_messages
from mizzle.session import run_concurrently
from mizzle.sources.chunks import DailyChunks
from mizzle.sources.stores import AppendOnlyTable
from mizzle.sources.tables import read_table
from mizzle.streaming.daily_table import DailyTable
from mizzle.streaming.forecaster import Forecaster
from mizzle.streaming.monitoring import (
    DailyScores,
    GroundTruthMatcher,
    build_rain_alerts,
)
from mizzle.streaming.source import MessageStream, TriggerConfig

_PREDICTION_COLUMNS = (
    "message_id",
    "station",
    "ts",
    "model_version",
    "probability",
    "prediction",
)


def stream_forecast_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
    models_dir: str | None = None,
    by_arrival: bool = True,
    alerts_on: bool = True,
) -> DataFrame:
    """Run the end-to-end online service: production model predictions, alerts and daily scores.

    Each message is parsed once. Rejected messages go to ``quarantine``. Readings are written to
    ``chunks`` for retraining, and by day to ``filled`` and ``predictions``. If ``alerts_on`` is set,
    rain alerts are queued in ``outbox``; this job does not send them. Observed weather updates
    ``matches`` and ``daily_scores``. Returns each prediction with its alert count and its ground
    truth, where available.

    ``models_dir`` is the output folder of a training flow, whose deployments and rollbacks take
    effect without a restart. Each message is scored with the version that was active when it was
    received, or with the latest if ``by_arrival`` is false. Without ``models_dir``, the job
    bootstraps its own registry with a random forest fitted on the stored training set.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    output = stream.output
    model = ProductionModel(
        ModelStore.for_job(models_dir, output, data_dir), by_arrival
    )
    forecaster = Forecaster(spark, data_dir, output)
    matcher = GroundTruthMatcher(output)
    chunks = DailyChunks(output)
    scores = DailyScores(output / "daily_scores")
    filled = DailyTable(output / "filled")
    predictions = DailyTable(output / "predictions")
    quarantine, outbox, matches = (
        AppendOnlyTable(output / name) for name in ("quarantine", "outbox", "matches")
    )

    def evaluate_forecasts(
        readings_df: DataFrame, forecasts_df: DataFrame, batch_no: int
    ) -> None:
        matches.append(matcher.match(readings_df, forecasts_df, batch_no), batch_no)
        scores.add(matches.read_parts(batch_no), batch_no)

    def forecast_batch(readings_df: DataFrame, batch_no: int) -> None:
        features_df = forecaster.fill(readings_df, batch_no)
        predictions_df = _predict_with_labels(model, features_df).select(
            *_PREDICTION_COLUMNS, "forecast_for", "predicted"
        )
        predictions.append(predictions_df, batch_no)
        # Downstream outputs use the stored predictions, so a replay after a deployment stays consistent.
        forecasts_df = predictions.read_batch(batch_no)
        subscribers_df = read_table(spark, data_dir, "subscribers").filter(
            F.lit(alerts_on)
        )
        run_concurrently(
            spark,
            lambda: outbox.append(
                build_rain_alerts(forecasts_df, subscribers_df), batch_no
            ),
            lambda: evaluate_forecasts(readings_df, forecasts_df, batch_no),
            lambda: filled.append(features_df, batch_no),
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        run_concurrently(
            spark,
            lambda: forecast_batch(accepted(batch_df), batch_no),
            lambda: chunks.append(accepted(batch_df), batch_no),
            lambda: quarantine.append(get_rejected_messages(batch_df), batch_no),
        )

    stream.run(process_batch, transform=lambda df: df)
    alert_counts_df = (
        outbox.read().groupBy("message_id").agg(F.count("*").alias("n_alerts"))
    )
    predictions_df = (
        predictions.read()
        .select(*_PREDICTION_COLUMNS)
        .join(alert_counts_df, "message_id", "left")
    )
    ground_truth_df = matches.read().select("message_id", "actual")
    return predictions_df.fillna({"n_alerts": 0}).join(
        ground_truth_df, "message_id", "left"
    )


def stream_production_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
    models_dir: str | None = None,
) -> DataFrame:
    """Score incoming readings with the production model deployed by the training flows.

    ``models_dir`` is the output folder of a training flow. A new version takes effect on the next
    batch; if it fails to load, the current one stays in use. Without ``models_dir``, the job
    bootstraps its own registry with a random forest fitted on the stored training set. Appends
    to ``predictions`` by day.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    store = ModelStore.for_job(models_dir, stream.output, data_dir)
    model = ProductionModel(store, by_arrival=False)
    forecaster = Forecaster(spark, data_dir, stream.output)
    table = DailyTable(stream.output / "predictions")

    def score_batch(readings_df: DataFrame, batch_no: int) -> None:
        predictions_df = _predict_with_labels(
            model, forecaster.fill(readings_df, batch_no)
        )
        table.append(predictions_df.select(*_PREDICTION_COLUMNS), batch_no)

    stream.run(score_batch)
    return table.read()


def _predict_with_labels(model: ProductionModel, features_df: DataFrame) -> DataFrame:
    return model.predict(features_df).withColumn(
        "prediction", predicted_label(F.col("predicted"))
    )
