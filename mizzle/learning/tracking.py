"""Experiment tracking: a log of training runs and their model artifacts."""

import hashlib
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.functions.run_entries import FLOW_TAG, run_metric
from mizzle.functions.scores import DEFAULT_METRIC, SCORE_NAMES, validate_score_name
from mizzle.learning.examples import Examples
from mizzle.learning.models import RainModel, evaluate_models
from mizzle.learning.registry import ModelRegistry
from mizzle.operators.versions import PRODUCTION
from mizzle.session import parallel_map
from mizzle.sources.folders import Folder
from mizzle.sources.stores import AppendOnlyTable
from mizzle.sources.tables import TABLE_SCHEMAS, create_literal_df

ALL_STATIONS = "all stations"
EXAMPLE_ROWS = 3


@dataclass(frozen=True)
class Trial:
    """A model configuration to train as a single run."""

    fit: Callable[[Examples], RainModel]
    model_name: str
    params: Mapping[str, Any] = field(default_factory=dict)


def generate_flow_name(prefix: str) -> str:
    """Generate a unique name for a flow execution."""
    return f"{prefix}_{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:8]}"


class RunLog:
    """A ``log`` table with the schema of the input runs table, plus an artifact folder per run."""

    def __init__(self, folder: Folder) -> None:
        self._spark = folder.spark
        self._log = AppendOnlyTable(folder / "log")
        self._artifacts = folder / "artifacts"

    def run_trials(
        self,
        flow: str,
        trials: Sequence[Trial],
        examples: Examples,
        metric: str = DEFAULT_METRIC,
    ) -> None:
        """Fit and save the trials, evaluate them in one pass, and log them as runs of a flow.

        Run IDs are derived from the flow name and increase in trial order, so restarting a flow
        under the same name fits only the unsaved runs and never logs duplicates.
        """
        validate_score_name(metric)
        if self._log.parts() and self.runs(flow).count() >= len(trials):
            return
        inputs = examples.sample(EXAMPLE_ROWS).select(*examples.predictors.columns)
        signature = {
            "schema": inputs.schema.jsonValue(),
            "examples": [row.asDict() for row in inputs.collect()],
        }
        first_id = int(hashlib.sha256(flow.encode()).hexdigest()[:13], 16)
        trials_by_id = dict(enumerate(trials, first_id))

        def load_or_fit(run_id: int) -> RainModel:
            if self.artifacts(run_id).exists():
                return self.load(run_id)
            with self._artifacts.publishing(str(run_id)) as staging:
                staging.write_json(
                    "run.json", _build_run_record(run_id, trials_by_id[run_id], flow)
                )
                staging.write_json("input.json", signature)
                model = replace(trials_by_id[run_id].fit(examples), metric=metric)
                model.save(staging)
            return model

        models = parallel_map(self._spark, load_or_fit, trials_by_id)
        records = [
            {
                **self.artifacts(run_id).read_json("run.json"),
                "run_metrics": _build_metric_entries(scores),
            }
            for run_id, scores in zip(
                trials_by_id, evaluate_models(models, examples.rows)
            )
        ]
        runs = create_literal_df(self._spark, records, TABLE_SCHEMAS["experiment_runs"])
        self._log.append_new(runs.coalesce(1), "run_id")

    def runs(self, flow: str) -> DataFrame:
        """Return the logged runs of a flow."""
        return self._log.read().filter(F.col("experiment") == flow)

    def best_run(self, flow: str, metric: str = DEFAULT_METRIC) -> int:
        """Return the flow's run ID with the best validation score. Ties go to the earlier trial."""
        ranked = self.runs(flow).orderBy(
            run_metric(f"val_{metric}").desc_nulls_last(), "run_id"
        )
        return ranked.select("run_id").first().run_id

    def artifacts(self, run_id: int) -> Folder:
        """Return the folder containing a run's model and reports."""
        return self._artifacts / str(run_id)

    def load(self, run_id: int) -> RainModel:
        """Load a run's model."""
        return RainModel.load(self.artifacts(run_id))

    def load_registered(
        self,
        registry: ModelRegistry,
        name: str,
        stage: str = PRODUCTION,
        version: int | None = None,
    ) -> RainModel:
        """Load a registered model by ``version`` if given, otherwise the latest in ``stage``."""
        _, run_id = registry.find(name, stage, version)
        return self.load(run_id)


def _build_run_record(run_id: int, trial: Trial, flow: str) -> dict[str, Any]:
    return {
        "run_id": run_id,
        "experiment": flow,
        "station": ALL_STATIONS,
        "started_at": time.time_ns() // 1000,
        "run_status": "FINISHED",
        "model_class": trial.model_name.title().replace("_", ""),
        "run_tags": _build_entries("tag", {FLOW_TAG: flow, "model": trial.model_name}),
        "run_params": _build_entries(
            "param", {key: str(value) for key, value in trial.params.items()}
        ),
    }


def _build_metric_entries(
    scores_by_split: Mapping[str, Mapping[str, Any]],
) -> list[dict[str, Any]]:
    metrics = {
        f"{split}_{name}": scores[name]
        for split, scores in sorted(scores_by_split.items())
        for name in SCORE_NAMES
    }
    return _build_entries("metric", metrics)


def _build_entries(kind: str, values: Mapping[str, Any]) -> list[dict[str, Any]]:
    return [
        {f"{kind}_key": key, f"{kind}_value": value} for key, value in values.items()
    ]
