"""Model registry backed by an append-only event log."""

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.operators import versions
from mizzle.operators.columns import union_by_name
from mizzle.operators.ordered import with_global_row_number
from mizzle.operators.requests import APPLIED, evaluate_requests
from mizzle.sources.folders import Folder, materialize
from mizzle.sources.stores import AppendOnlyTable
from mizzle.sources.tables import TABLE_SCHEMAS, create_literal_df, create_empty_df

# Registered name of the all-stations model, regardless of its model type.
REGISTERED_NAME = "random_forest"

_EVENTS_SCHEMA = TABLE_SCHEMAS["registry_events"]
_OUTCOMES = "outcomes"


class Deployment(NamedTuple):
    """A model version promoted to production at ``since``, in epoch microseconds."""

    since: int
    version: int
    run_id: int


class ModelRegistry:
    """Registry of model names, versions, stages and tags.

    Each call appends its events atomically. A run is registered only once and all other requests
    are idempotent, so an interrupted job can safely replay its calls. Requests for a nonexistent
    version raise ``LookupError``. Events are timestamped with the current time, or ``at`` if
    given, but never earlier than the latest event in the log.
    """

    def __init__(self, folder: Folder, start_from: DataFrame | None = None) -> None:
        """Open the registry in a folder. A new one starts empty or as a copy of ``start_from``."""
        self._spark = folder.spark
        self._log = AppendOnlyTable(folder)
        self._log.append(
            (
                create_empty_df(self._spark, _EVENTS_SCHEMA)
                if start_from is None
                else start_from
            ),
            0,
        )

    def events(self) -> DataFrame:
        """Return the full event log."""
        return self._log.read()

    def n_changes(self) -> int:
        """Return the number of appends to the log. Cheap enough to poll."""
        return self._log.parts()[-1]

    def register_runs(self, runs: DataFrame) -> DataFrame:
        """Register runs (``model_name``, ``run_id``, ``started_at``) as model versions.

        Returns the new events. Runs that are already registered are skipped.
        """
        new_versions = versions.assign_next_versions(self.events(), runs)
        numbered = with_global_row_number(
            new_versions, versions.VERSION_KEYS, "event_id"
        )
        self._append(numbered.withColumn("event_kind", F.lit("register")))
        return self._log.read(start=self.n_changes())

    def register(self, name: str, run_id: int, at: datetime | None = None) -> int:
        """Return the model version for a run, registering the next version if it has none."""
        registered = versions.get_registered_versions(self._events_of(name))
        version_col = F.col("model_version")
        existing_version, max_version = registered.agg(
            F.min(F.when(F.col("run_id") == run_id, version_col)), F.max(version_col)
        ).first()
        if existing_version is not None:
            return existing_version
        version = (max_version or 0) + 1
        self._request(name, version, "register", [{"run_id": run_id}], at)
        return version

    def transition(
        self, name: str, version: int, stage: str, at: datetime | None = None
    ) -> None:
        """Move a version to a stage. Promotion archives the current production version."""
        versions.require_stage(stage)
        self._request(name, version, "transition", [{"stage": stage}], at)

    def tag(self, name: str, version: int, tags: Mapping[str, str]) -> None:
        """Set tags on a version."""
        payloads = [{"tag_key": key, "note": value} for key, value in tags.items()]
        self._request(name, version, "tag", payloads)

    def describe(self, name: str, version: int, description: str) -> None:
        """Set the description of a version."""
        self._request(name, version, "describe", [{"note": description}])

    def stage_of(self, name: str, version: int) -> str:
        """Return the current stage of a version."""
        stages = versions.get_current_stages(self._events_of(name))
        row = stages.filter(F.col("model_version") == version).first()
        if row is None:
            raise LookupError(f"model {name!r} has no version {version}")
        return row.stage

    def find(
        self, name: str, stage: str = versions.PRODUCTION, version: int | None = None
    ) -> tuple[int, int]:
        """Return ``(version, run_id)`` for the given version, or for the latest in ``stage``."""
        row = versions.resolve_versions(self._events_of(name), stage, version).first()
        if row is None:
            requested = f"in stage {stage}" if version is None else version
            raise LookupError(f"model {name!r} has no version {requested}")
        return row.model_version, row.run_id

    def deployments(self, name: str) -> list[Deployment]:
        """Return a model's promotions to production in chronological order."""
        events = self._events_of(name)
        promotions = versions.get_promotions(
            events, versions.get_registered_versions(events)
        )
        history = promotions.select(
            F.unix_micros("happened_at"), "event_id", "model_version", "run_id"
        )
        return [
            Deployment(ts, version, run_id)
            for ts, _, version, run_id in sorted(history.collect())
        ]

    def apply_requests(self, requests: DataFrame) -> DataFrame:
        """Apply requests with an unprocessed ``event_id`` and return all outcomes to date.

        Outcomes are committed atomically with the events, so no request is applied twice.
        """
        processed = self._log.read_attached(_OUTCOMES)
        if processed is not None:
            requests = requests.join(
                processed.select("event_id"), "event_id", "left_anti"
            )
            if requests.isEmpty():
                return processed
        outcomes = materialize(evaluate_requests(self.events(), requests))
        applied = outcomes.filter(F.col("outcome") == APPLIED).select(*requests.columns)
        numbered = with_global_row_number(applied, versions.EVENT_ORDER, "turn")
        events = numbered.drop("event_id").withColumnRenamed("turn", "event_id")
        self._append(events, attached={_OUTCOMES: outcomes})
        return self._log.read_attached(_OUTCOMES)

    def _events_of(self, name: str) -> DataFrame:
        return self.events().filter(F.col("model_name") == name)

    def _request(
        self,
        name: str,
        version: int,
        kind: str,
        payloads: list[dict],
        at: datetime | None = None,
    ) -> None:
        is_registration = (F.col("event_kind") == "register") & (
            F.col("model_version") == version
        )
        if (
            kind != "register"
            and self._events_of(name).filter(is_registration).isEmpty()
        ):
            raise LookupError(f"model {name!r} has no version {version}")
        base_event = {"model_name": name, "model_version": version, "event_kind": kind}
        events = [
            {"event_id": n, **base_event, **payload}
            for n, payload in enumerate(payloads, 1)
        ]
        self._append(create_literal_df(self._spark, events, _EVENTS_SCHEMA), at)

    def _append(
        self,
        events: DataFrame,
        at: datetime | None = None,
        attached: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append events numbered from 1, offsetting their IDs to follow the existing events."""
        existing = self.events()
        last_id, last_time = existing.agg(
            F.max("event_id"), F.unix_micros(F.max("happened_at"))
        ).first()
        # Guard against clock skew: new events must not sort before existing ones.
        event_time = F.greatest(
            F.lit(at or datetime.now(UTC)), F.timestamp_micros(F.lit(last_time or 0))
        )
        metadata_cols = {
            "event_id": F.col("event_id") + (last_id or 0),
            "happened_at": event_time,
        }
        new_events = union_by_name(existing.limit(0), events.withColumns(metadata_cols))
        self._log.append(new_events, attached=attached)
