"""Derive model registry state from its append-only event log.

Events are ordered by ``happened_at``, then ``event_id``. A version exists once the log has a
``register`` event for it; events for unregistered versions are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.forecasts import COEFFICIENTS
from mizzle.operators.columns import union_by_name
from mizzle.operators.joins import salted_join
from mizzle.operators.ordered import Ordered, following, sum_before
from mizzle.operators.readings import keep_last

NO_STAGE = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (NO_STAGE, STAGING, PRODUCTION, ARCHIVED)

VERSION_KEYS = ["model_name", "model_version"]
EVENT_ORDER = ("happened_at", "event_id")


def require_stage(stage: str) -> None:
    """Raise ``ValueError`` if ``stage`` is not one of ``STAGES``."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose from {', '.join(STAGES)}")


def get_registered_versions(events: DataFrame) -> DataFrame:
    """Return each version with the ``run_id`` and ``registered_at`` of its first registration."""
    details = F.struct("run_id", F.col("happened_at").alias("registered_at"))
    first = F.min_by(details, F.struct(*EVENT_ORDER)).alias("first")
    return (
        events.filter(_is_event_kind("register"))
        .groupBy(*VERSION_KEYS)
        .agg(first)
        .select(*VERSION_KEYS, "first.*")
    )


def get_promotions(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the given versions' transitions to production, joined with the version columns."""
    promotions = events.filter(
        _is_event_kind("transition") & (F.col("stage") == PRODUCTION)
    )
    promotions = promotions.select(*VERSION_KEYS, *EVENT_ORDER)
    return salted_join(promotions, versions, VERSION_KEYS, "event_id")


def get_current_stages(events: DataFrame) -> DataFrame:
    """Return each version's ``run_id``, current ``stage`` and ``stage_since`` timestamp.

    The latest transition determines the stage, except that a production version is archived as soon
    as another version of the same model is promoted.
    """
    versions = get_registered_versions(events)
    transitions = events.filter(
        _is_event_kind("transition") & F.col("stage").isNotNull()
    )
    latest_transitions = keep_last(
        transitions, VERSION_KEYS, F.struct(*EVENT_ORDER), ["stage", *EVENT_ORDER]
    )
    promotions = get_promotions(events, versions.select(*VERSION_KEYS))
    production_periods = Ordered.by_range(promotions, ["model_name"], EVENT_ORDER).scan(
        {"displaced_at": following(F.col("happened_at"))}
    )
    stage = F.when(F.col("displaced_at").isNotNull(), ARCHIVED).otherwise(
        F.col("stage")
    )
    return (
        versions.join(latest_transitions, VERSION_KEYS, "left")
        .join(
            production_periods.drop("happened_at"), [*VERSION_KEYS, "event_id"], "left"
        )
        .select(
            *VERSION_KEYS,
            "run_id",
            F.coalesce(stage, F.lit(NO_STAGE)).alias("stage"),
            F.coalesce("displaced_at", "happened_at", "registered_at").alias(
                "stage_since"
            ),
        )
    )


def get_latest_version_per_stage(events: DataFrame) -> DataFrame:
    """Return the highest version, its ``run_id`` and the count ``n_versions`` per model and stage."""
    return keep_last(
        get_current_stages(events),
        ["model_name", "stage"],
        "model_version",
        ["model_version", "run_id"],
        n_versions=F.count("*"),
    )


def resolve_versions(events: DataFrame, stage: str, version: int | None) -> DataFrame:
    """Select one version per model: ``version`` if given, otherwise the latest in ``stage``."""
    require_stage(stage)
    if version is None:
        resolved = get_latest_version_per_stage(events).filter(F.col("stage") == stage)
    else:
        resolved = get_registered_versions(events).filter(
            F.col("model_version") == version
        )
    return resolved.select(*VERSION_KEYS, "run_id")


def with_saved_model(versions: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Add the saved coefficients as a ``model`` struct, dropping versions with no saved model."""
    models = saved_models.select("run_id", F.struct(*COEFFICIENTS).alias("model"))
    return versions.join(models, "run_id")


def get_version_annotations(events: DataFrame) -> DataFrame:
    """Return each version's current tags and description: one row per tag, or one if untagged."""
    sort_key = F.struct(*EVENT_ORDER)
    descriptions = events.groupBy(*VERSION_KEYS).agg(
        F.bool_or(_is_event_kind("register")).alias("is_registered"),
        F.max_by("note", F.when(_is_event_kind("describe"), sort_key)).alias(
            "description"
        ),
    )
    tag_events = events.filter(_is_event_kind("tag") & F.col("tag_key").isNotNull())
    tags = keep_last(tag_events, [*VERSION_KEYS, "tag_key"], sort_key, ["note"])
    joined = descriptions.filter("is_registered").join(tags, VERSION_KEYS, "left")
    return joined.select(
        *VERSION_KEYS, "tag_key", F.col("note").alias("tag_value"), "description"
    )


def assign_next_versions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign version numbers to runs that are not registered yet.

    ``runs`` must have ``model_name``, ``run_id`` and ``started_at``. Numbering continues from each
    model's highest registered version, in order of run start time.
    """
    registrations = events.filter(_is_event_kind("register"))
    unregistered_runs = runs.join(
        registrations.select("run_id").distinct(), "run_id", "left_anti"
    )
    # The highest version has a null start time, so it sorts first and seeds the running sum.
    # Each run then adds one.
    max_versions = registrations.groupBy("model_name").agg(
        F.max("model_version").alias("step")
    )
    increments = union_by_name(
        unregistered_runs.withColumn("step", F.lit(1)), max_versions
    )
    running_totals = Ordered.by_range(
        increments, ["model_name"], ["started_at", "run_id"]
    ).scan({"last_version": sum_before(F.col("step"))})
    next_version = (F.col("last_version") + 1).cast("int").alias("model_version")
    return running_totals.filter(F.col("run_id").isNotNull()).select(
        "model_name", next_version, "run_id"
    )


def _is_event_kind(event_kind: str) -> Column:
    return F.col("event_kind") == event_kind
