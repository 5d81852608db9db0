"""Streaming jobs that predict rain, alert subscribers and monitor prediction quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.operators.messages import accepted, get_rejected_messages
from mizzle.schema import FEATURES
from mizzle.session import run_concurrently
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

_MESSAGE_COLUMNS = ("message_id", "station", "ts")
_FORECAST_COLUMNS = ("probability", "prediction")


def stream_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run online scoring: impute each incoming reading and predict rain four hours ahead.

    Each station's state is initialized from its last archived reading. Appends to the
    day-partitioned ``readings``, ``filled`` and ``predictions`` tables; rejected messages go to
    ``quarantine``.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    forecaster = Forecaster(spark, data_dir, stream.output)
    readings_table, filled_table, predictions_table = (
        DailyTable(stream.output / name)
        for name in ("readings", "filled", "predictions")
    )
    quarantine_table = AppendOnlyTable(stream.output / "quarantine")

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        features = forecaster.fill(accepted(batch), batch_no)
        forecasts = forecaster.predict(features).select(
            *_MESSAGE_COLUMNS, *FEATURES, *_FORECAST_COLUMNS
        )
        run_concurrently(
            spark,
            lambda: predictions_table.append(forecasts, batch_no),
            lambda: filled_table.append(features, batch_no),
            lambda: readings_table.append(accepted(batch), batch_no),
            lambda: quarantine_table.append(get_rejected_messages(batch), batch_no),
        )

    stream.run(process_batch, transform=lambda validated: validated)
    return predictions_table.read()


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score readings, picking up newly promoted model versions without a restart.

    Each message is scored by the model deployed at its arrival time. Appends to ``predictions``.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    forecaster = Forecaster(spark, data_dir, stream.output)
    table = AppendOnlyTable(stream.output / "predictions")

    def process_batch(readings: DataFrame, batch_no: int) -> None:
        forecasts = forecaster.predict_as_deployed(forecaster.fill(readings, batch_no))
        table.append(
            forecasts.select(
                *_MESSAGE_COLUMNS, "model_version", "run_id", *_FORECAST_COLUMNS
            ),
            batch_no,
        )

    stream.run(process_batch)
    return table.read()


def stream_rain_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
    alerts_on: bool = True,
) -> DataFrame:
    """Append an alert to ``outbox`` for each rain prediction and each subscriber of its station.

    This job does not send the alerts. When ``alerts_on`` is false, messages are consumed without
    generating alerts, so re-enabling it does not emit stale ones.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    forecaster = Forecaster(spark, data_dir, stream.output)
    outbox = AppendOnlyTable(stream.output / "outbox")

    def process_batch(readings: DataFrame, batch_no: int) -> None:
        forecasts = forecaster.predict(forecaster.fill(readings, batch_no))
        subscribers = read_table(spark, data_dir, "subscribers").filter(
            F.lit(alerts_on)
        )
        outbox.append(build_rain_alerts(forecasts, subscribers), batch_no)

    stream.run(process_batch)
    return outbox.read()


def stream_label_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each prediction with the weather reported four hours later. Appends to ``matches``."""
    stream = MessageStream(spark, data_dir, output_dir, pace)
    forecaster = Forecaster(spark, data_dir, stream.output)
    matcher = GroundTruthMatcher(stream.output)
    table = AppendOnlyTable(stream.output / "matches")

    def process_batch(readings: DataFrame, batch_no: int) -> None:
        forecasts = forecaster.predict(forecaster.fill(readings, batch_no))
        table.append(matcher.match(readings, forecasts, batch_no), batch_no)

    stream.run(process_batch)
    return table.read()


def stream_daily_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the live model's accuracy and F1 per station and day in ``daily_scores``."""
    stream = MessageStream(spark, data_dir, output_dir, pace)
    forecaster = Forecaster(spark, data_dir, stream.output)
    matcher = GroundTruthMatcher(stream.output)
    table = DailyScores(stream.output / "daily_scores")

    def process_batch(readings: DataFrame, batch_no: int) -> None:
        forecasts = forecaster.predict(forecaster.fill(readings, batch_no))
        table.add(matcher.match(readings, forecasts, batch_no), batch_no)

    stream.run(process_batch)
    return table.read()
