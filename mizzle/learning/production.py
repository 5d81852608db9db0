"""Model deployment and serving of the production version."""

import logging
import math
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.functions.labels import rain_code
from mizzle.learning.candidates import CANDIDATES
from mizzle.learning.examples import Examples
from mizzle.learning.models import RainModel
from mizzle.learning.registry import REGISTERED_NAME, Deployment, ModelRegistry
from mizzle.learning.tracking import RunLog, Trial
from mizzle.operators.columns import union_by_name
from mizzle.operators.versions import PRODUCTION
from mizzle.sources.folders import Folder
from mizzle.sources.tables import create_empty_df, read_table

log = logging.getLogger(__name__)

_FORECAST_SCHEMA = (
    "model_version int, forecast_for timestamp, probability double, predicted int"
)


class ModelStore:
    """The model ``registry`` and tracked ``runs`` in a training flow's output folder."""

    def __init__(self, folder: Folder) -> None:
        self.registry = ModelRegistry(folder / "registry")
        self.runs = RunLog(folder / "runs")

    @classmethod
    def for_job(
        cls, models_dir: str | None, output: Folder, data_dir: str
    ) -> "ModelStore":
        """Open the store in ``models_dir`` if given, otherwise the job's store in ``output``.

        If the job's store has no deployments, train and deploy a shallow random forest, provided
        the training data contains both classes.
        """
        if models_dir is not None:
            models_folder = Folder(output.spark, models_dir)
            if not models_folder.exists():
                raise FileNotFoundError(f"there is no folder of models at {models_dir}")
            return cls(models_folder)
        store = cls(output)
        if not (
            store.registry.n_changes() and store.registry.deployments(REGISTERED_NAME)
        ):
            examples = Examples.of_stored_set(
                read_table(output.spark, data_dir, "prepared_rows")
            )
            if examples.has_both_classes:
                store.deploy(store.train("starting_model", "random_forest", examples))
        return store

    def train(self, flow: str, model_type: str, examples: Examples) -> int:
        """Fit one of the ``CANDIDATES`` as the only run of a flow and return the run ID."""
        self.runs.run_trials(
            flow, [Trial(CANDIDATES[model_type], model_type)], examples
        )
        return self.runs.best_run(flow)

    def deploy(self, run_id: int, deployed_at: datetime | None = None) -> int:
        """Register a run's model, promote it to production and return its version."""
        version = self.registry.register(REGISTERED_NAME, run_id, deployed_at)
        self.registry.transition(REGISTERED_NAME, version, PRODUCTION, deployed_at)
        return version


class ProductionModel:
    """Serves predictions from a store's production model, tracking deployments and rollbacks.

    With ``by_arrival``, each message is scored by the version that was active when it was received;
    messages that predate all deployments use the first. Otherwise all messages use the latest. If a
    version fails to load, the previous deployment is used and loading is retried on the next batch.
    """

    def __init__(self, store: ModelStore, by_arrival: bool) -> None:
        self._store, self._by_arrival = store, by_arrival
        self._seen_changes: int | None = None
        self._deployments: list[Deployment] = []
        self._loaded: dict[int, RainModel] = {}

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``model_version`` and the ``RainModel.forecast`` columns to imputed rows.

        The added columns are null where no model is available.
        """
        self._refresh()
        received_at = F.unix_micros("received_at")
        min_received_at = math.inf
        max_received_at = math.inf
        if self._by_arrival and not df.isEmpty():
            min_received_at, max_received_at = df.agg(
                F.min(received_at), F.max(received_at)
            ).first()

        unscored_df = df.withColumn("is_rain", rain_code(F.col("weather")))
        scored_dfs = []
        models = {}
        for index, (deployed_at, version, run_id) in reversed(
            list(enumerate(self._deployments))
        ):
            if (index and deployed_at > max_received_at) or not (
                model := self._load(version, run_id)
            ):
                continue
            models[version], covers_remaining = (
                model,
                not index or deployed_at <= min_received_at,
            )
            is_active = F.lit(covers_remaining) | (received_at >= deployed_at)
            version_df = unscored_df.filter(is_active).withColumn(
                "model_version", F.lit(version)
            )
            scored_dfs = [*scored_dfs, model.forecast(version_df)]
            unscored_df = unscored_df.filter(~is_active)
            if covers_remaining:
                break
        self._loaded = models
        return union_by_name(
            *scored_dfs, unscored_df, create_empty_df(df.sparkSession, _FORECAST_SCHEMA)
        )

    def _refresh(self) -> None:
        n_changes = self._store.registry.n_changes()
        if n_changes != self._seen_changes:
            self._deployments = self._store.registry.deployments(REGISTERED_NAME)
            self._seen_changes = n_changes

    def _load(self, version: int, run_id: int) -> RainModel | None:
        try:
            return self._loaded.get(version) or self._store.runs.load(run_id)
        except (KeyError, ValueError, Py4JJavaError, PySparkException) as error:
            log.warning(
                "version %s cannot be loaded and is passed over: %s", version, error
            )
            return None
