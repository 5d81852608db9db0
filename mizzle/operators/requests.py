"""Validate model registry requests and compute the state changes they cause."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.operators.joins import salted_join
from mizzle.operators.ordered import Ordered, previous
from mizzle.operators.versions import (
    ARCHIVED,
    EVENT_ORDER,
    NO_STAGE,
    PRODUCTION,
    STAGES,
    VERSION_KEYS,
)

APPLIED = "applied"
EFFECT_COLUMNS = (
    "stage_before",
    "stage_after",
    "archived_version",
    "production_version",
    "replaced_note",
)

_REPLAY_ORDER = ("is_request", *EVENT_ORDER)


def evaluate_requests(event_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Replay requests in event order after the log, adding ``outcome`` and ``EFFECT_COLUMNS``.

    The outcome is ``invalid`` if the kind or stage is unknown or a tag has no key, ``duplicate`` if
    the request registers an existing version, and ``unknown_version`` if it references one that is
    not registered yet. All others are ``applied``. The state before each request is computed with
    block-wise running aggregates, so no model's history has to be processed by a single task.
    """
    events = event_log.withColumn("is_request", F.lit(False))
    events = events.unionByName(requests.withColumn("is_request", F.lit(True)))
    evaluated = _with_notes(
        _with_stages(_with_production_version(_with_outcome(events)))
    )
    return evaluated.filter("is_request").select(
        *requests.columns, "outcome", *EFFECT_COLUMNS
    )


def _with_outcome(events: DataFrame) -> DataFrame:
    kind = F.col("event_kind")
    sort_key = F.struct(*_REPLAY_ORDER)
    first_registrations = (
        events.filter(kind == "register")
        .groupBy(*VERSION_KEYS)
        .agg(F.min(sort_key).alias("first"))
    )
    exists = (~F.col("first.is_request") | (F.col("first") < sort_key)).eqNullSafe(True)
    is_valid = (
        kind.isin("register", "describe")
        | ((kind == "transition") & F.col("stage").isin(*STAGES))
        | ((kind == "tag") & F.col("tag_key").isNotNull())
    )
    outcome = (
        F.when(~is_valid.eqNullSafe(True), "invalid")
        .when((kind == "register") & exists, "duplicate")
        .when((kind != "register") & ~exists, "unknown_version")
        .otherwise(APPLIED)
    )
    joined = salted_join(events, first_registrations, VERSION_KEYS, "event_id", "left")
    return joined.withColumns({"exists": exists, "outcome": outcome}).drop("first")


def _with_production_version(events: DataFrame) -> DataFrame:
    """Track the production version: the last one promoted, unless it has since changed stage."""
    version = F.col("model_version")
    is_transition = _is_applied("transition")
    is_promotion = is_transition & (F.col("stage") == PRODUCTION)
    events = _with_previous(
        events, ["model_name"], "promoted", F.when(is_promotion, version)
    )
    affects_prod = is_promotion | (is_transition & (version == F.col("promoted")))
    prod_update = F.when(
        affects_prod, F.struct(F.when(is_promotion, version).alias("version"))
    )
    prev_prod_version = F.col("holder.version")
    return _with_previous(events, ["model_name"], "holder", prod_update).withColumns(
        {
            "archived_version": F.when(
                is_promotion & (prev_prod_version != version), prev_prod_version
            ),
            "production_version": F.coalesce(prod_update, F.col("holder"))["version"],
        }
    )


def _with_stages(events: DataFrame) -> DataFrame:
    target_stage = F.when(_is_applied("transition"), F.col("stage"))
    last_stage = F.coalesce("last_move", F.lit(NO_STAGE))
    is_superseded = (last_stage == PRODUCTION) & ~F.col("holder.version").eqNullSafe(
        F.col("model_version")
    )
    stage_before = F.when(
        F.col("exists"), F.when(is_superseded, ARCHIVED).otherwise(last_stage)
    )
    stage_after = F.coalesce(
        target_stage, stage_before, F.when(_is_applied("register"), NO_STAGE)
    )
    with_last_stage = _with_previous(events, VERSION_KEYS, "last_move", target_stage)
    return with_last_stage.withColumns(
        {"stage_before": stage_before, "stage_after": stage_after}
    )


def _with_notes(events: DataFrame) -> DataFrame:
    sets_note = _is_applied("tag") | _is_applied("describe")
    field = F.when(_is_applied("tag"), F.concat(F.lit("tag "), "tag_key")).otherwise(
        "description"
    )
    with_field = events.withColumn("field", field)
    notes = _with_previous(
        with_field, [*VERSION_KEYS, "field"], "old", F.when(sets_note, F.struct("note"))
    )
    return notes.withColumn("replaced_note", F.when(sets_note, F.col("old.note")))


def _with_previous(
    events: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    return Ordered.by_range(events, keys, _REPLAY_ORDER).scan(
        {output_col: previous(value)}
    )


def _is_applied(kind: str) -> Column:
    return (F.col("outcome") == APPLIED) & (F.col("event_kind") == kind)
