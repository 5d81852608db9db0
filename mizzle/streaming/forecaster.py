"""Imputation and model scoring for micro-batches of readings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.forecasts import (
    COEFFICIENTS,
    predicted_class,
    predicted_label,
    rain_probability,
)
from mizzle.functions.times import add_hours
from mizzle.functions.values import sensor_sentinel_to_null
from mizzle.operators import versions
from mizzle.operators.columns import union_by_name
from mizzle.operators.grid import STATION
from mizzle.operators.joins import as_of_join, salted_join
from mizzle.operators.messages import ARRIVAL_ORDER
from mizzle.operators.ordered import previous
from mizzle.operators.readings import (
    to_series_columns,
    keep_last,
    filter_valid_timestamps,
    prune_stale_rows,
)
from mizzle.schema import HORIZON_HOURS, SERIES_VALUE_COLUMNS
from mizzle.sources.folders import Folder, materialize
from mizzle.sources.tables import read_table
from mizzle.streaming.memory import StationStateStore

_SLOT = ["station", "ts"]


class Forecaster:
    """Imputes each reading from the previous arrival and scores it with its station's model."""

    def __init__(self, spark: SparkSession, data_dir: str, output: Folder) -> None:
        self._spark, self._data_dir = spark, data_dir
        folds = {"before": previous(F.struct("ts", *SERIES_VALUE_COLUMNS))}
        self._memory = StationStateStore(
            output / "memory", folds, initial=self._last_archived
        )
        self._derived: dict[tuple[str, ...], tuple[list, DataFrame]] = {}

    def fill(self, readings: DataFrame, batch_no: int) -> DataFrame:
        """Fill missing values from the raw (not imputed) values of the station's previous reading.

        A reading with the same timestamp as the previous one is a correction and is not filled.
        """
        raw = to_series_columns(readings).select(
            *ARRIVAL_ORDER, *_SLOT, *SERIES_VALUE_COLUMNS
        )
        fallback = F.when(F.col("before.ts") != F.col("ts"), F.col("before"))
        filled_columns = {
            name: F.coalesce(
                sensor_sentinel_to_null(name, F.col(name)),
                sensor_sentinel_to_null(name, fallback[name]),
            )
            for name in SERIES_VALUE_COLUMNS
        }
        return materialize(
            self._memory.scan(raw, batch_no).withColumns(filled_columns).drop("before")
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` using each station's initial model."""
        models = self._current(self._first_models, "saved_models")
        return _apply_model(
            salted_join(features, models, STATION, "message_id", "left")
        )

    def predict_as_deployed(self, features: DataFrame) -> DataFrame:
        """Score each message with the model deployed at its arrival, adding the version and run ID.

        The registry is reloaded when its files change. Versions without a saved model are ignored,
        so the previously deployed model stays active.
        """
        deployments = self._current(
            self._model_changes, "registry_events", "saved_models"
        )
        return _apply_model(
            as_of_join(
                features,
                deployments,
                STATION,
                ARRIVAL_ORDER,
                versions.EVENT_ORDER,
                "model",
            )
        )

    def _current(self, compute: Callable[[], DataFrame], *tables: str) -> DataFrame:
        """Return the cached result of ``compute``, refreshing it when the tables' files change."""
        folders = [
            Folder(self._spark, f"{self._data_dir}/{name}.parquet") for name in tables
        ]
        fingerprint = [folder.modified_at() for folder in folders]
        fingerprint += [sorted(self._table(name).inputFiles()) for name in tables]
        if tables not in self._derived or self._derived[tables][0] != fingerprint:
            self._derived[tables] = fingerprint, materialize(compute())
        return self._derived[tables][1]

    def _model_changes(self) -> DataFrame:
        events = self._table("registry_events")
        loadable_versions = versions.get_registered_versions(events).join(
            self._table("saved_models").drop("station"), "run_id"
        )
        deployments = versions.get_promotions(events, loadable_versions).select(
            F.col("model_name").alias("station"),
            *versions.EVENT_ORDER,
            _model_struct(F.col("model_version")).alias("model"),
        )
        return union_by_name(deployments, self._first_models())

    def _first_models(self) -> DataFrame:
        first_model = F.min_by(_model_struct(F.lit(None).cast("int")), "run_id").alias(
            "model"
        )
        return self._table("saved_models").groupBy("station").agg(first_model)

    def _last_archived(self) -> DataFrame:
        archive = to_series_columns(
            filter_valid_timestamps(prune_stale_rows(self._table("observations")))
        )
        latest = keep_last(
            archive, STATION, F.struct("ts", "s_no"), ["ts", *SERIES_VALUE_COLUMNS]
        )
        return latest.select(
            "station", F.struct("ts", *SERIES_VALUE_COLUMNS).alias("before")
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)


def _model_struct(version: Column) -> Column:
    return F.struct(version.alias("model_version"), "run_id", *COEFFICIENTS)


def _apply_model(rows: DataFrame) -> DataFrame:
    model = F.col("model")
    model_ids = {name: model[name] for name in ("model_version", "run_id")}
    scored = rows.withColumns(
        {**model_ids, "probability": rain_probability(model)}
    ).drop("model")
    predicted = predicted_class(F.col("probability"))
    prediction_columns = {
        "predicted": predicted,
        "prediction": predicted_label(predicted),
    }
    return scored.withColumns(
        {**prediction_columns, "forecast_for": add_hours("ts", HORIZON_HOURS)}
    )
