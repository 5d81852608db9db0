"""Rain alerts and ground-truth evaluation for streaming forecasts.

A forecast has ``message_id``, ``station``, ``ts``, ``forecast_for`` and ``predicted``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.functions.labels import rain_code
from mizzle.functions.scores import CONFUSION_CELLS, Confusion
from mizzle.functions.times import HOUR, seconds_between, utc_date
from mizzle.operators.grid import STATION
from mizzle.operators.hot_keys import ROWS_PER_SALT
from mizzle.operators.joins import salted_join
from mizzle.operators.messages import ARRIVAL_ORDER
from mizzle.operators.metrics import compute_confusion_counts
from mizzle.session import run_concurrently
from mizzle.sources.folders import Folder, materialize
from mizzle.sources.stores import COMPACTION_INTERVAL, MergedTable

# Template for subscriber alerts; the placeholder is the lead time in hours.
ALERT_TEXT = "Dear docker, it will rain in %d hours."

_MATCH_KEYS = ["station", "forecast_for"]
_FORECAST_COLUMNS = [*_MATCH_KEYS, "message_id", "ts", "predicted"]
_DAILY_SCORE_KEYS = ["station", "score_date"]


def build_rain_alerts(forecasts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Build an alert for each rain forecast and each station subscriber with a phone number."""
    lead_hours = F.floor(seconds_between("ts", "forecast_for") / HOUR)
    # Format the text once per forecast rather than once per subscriber.
    text = F.format_string(ALERT_TEXT, lead_hours).alias("alert_text")
    rain_forecasts = materialize(
        forecasts.filter(F.col("predicted") == 1).select(
            *_MATCH_KEYS, "message_id", text
        )
    )
    recipients = subscribers.withColumn("phone", F.trim("phone")).filter(
        F.col("phone") != ""
    )
    # Size the salt buckets by output rows (alerts) rather than input rows (forecasts).
    max_fanout = (
        recipients.groupBy("station").count().agg(F.max("count")).first()[0] or 1
    )
    rows_per_salt = max(ROWS_PER_SALT // max_fanout, 1)
    return salted_join(
        rain_forecasts, recipients, STATION, "message_id", rows_per_lane=rows_per_salt
    ).select(
        "message_id",
        "subscriber_id",
        "station",
        "phone",
        F.col("forecast_for").alias("rain_at"),
        "alert_text",
    )


class GroundTruthMatcher:
    """Joins forecasts to their ground-truth weather labels, regardless of which arrives first.

    ``truths`` stores the first label received for each station and timestamp. ``waiting`` buffers
    forecasts until their label arrives. Each batch reads only the day partitions it affects.
    """

    def __init__(self, output: Folder, fold_every: int = COMPACTION_INTERVAL) -> None:
        day = utc_date("forecast_for")
        self._truths = MergedTable(output / "truths", lambda df: df, day, fold_every)
        self._waiting = MergedTable(
            output / "waiting", _sum_forecast_deltas, day, fold_every
        )

    def match(
        self, readings: DataFrame, forecasts: DataFrame, batch_no: int
    ) -> DataFrame:
        """Return the forecast-label pairs completed by this batch. No other batch emits them."""
        new_forecasts = materialize(
            forecasts.select(*_FORECAST_COLUMNS).dropna(subset="predicted")
        )
        labelled = _extract_labels(readings)
        batch_labels = _get_earliest_labels(labelled)
        days = self._truths.days_of(
            new_forecasts.select(*_MATCH_KEYS).unionByName(
                labelled.select(*_MATCH_KEYS)
            )
        )
        existing_labels = self._truths.read_earlier(batch_no, days, like=batch_labels)
        new_labels = materialize(
            batch_labels.join(existing_labels, _MATCH_KEYS, "left_anti")
        )

        labels = existing_labels.unionByName(new_labels)
        pending = self._waiting.read_earlier(batch_no, days, like=new_forecasts).select(
            *_FORECAST_COLUMNS
        )
        candidates = new_forecasts.withColumn("is_new", F.lit(True)).unionByName(
            pending.withColumn("is_new", F.lit(False))
        )
        joined = materialize(
            salted_join(candidates, labels, _MATCH_KEYS, "message_id", "left")
        )
        # Buffer new forecasts without a label (+1) and evict pending ones that now have one (-1).
        pending_changes = joined.filter(F.col("is_new") == F.col("truth").isNull())
        deltas = pending_changes.withColumn(
            "n", F.when(F.col("is_new"), 1).otherwise(-1)
        )
        run_concurrently(
            readings.sparkSession,
            lambda: self._truths.merge(new_labels, batch_no),
            lambda: self._waiting.merge(deltas, batch_no),
        )

        hit = (F.col("predicted") == F.col("truth.actual")).alias("hit")
        outcome_columns = ["truth.truth_message_id", "predicted", "truth.actual", hit]
        return joined.dropna(subset="truth").select(
            "message_id", "station", "ts", *outcome_columns
        )


class DailyScores:
    """Tracks the accuracy and F1 of matched forecasts per station and day."""

    def __init__(self, folder: Folder) -> None:
        self._table = MergedTable(folder, _aggregate_daily_scores, F.col("score_date"))

    def add(self, matches: DataFrame, batch_no: int) -> None:
        """Merge a batch's confusion counts into the daily scores idempotently."""
        with_date = matches.withColumn("score_date", utc_date("ts"))
        self._table.merge(
            compute_confusion_counts(with_date, _DAILY_SCORE_KEYS), batch_no
        )

    def read(self) -> DataFrame:
        """Read the current scores."""
        return self._table.read()


def _extract_labels(readings: DataFrame) -> DataFrame:
    label_columns = {
        "forecast_for": F.col("ts"),
        "actual": rain_code(F.col("weather_conditions")),
    }
    return readings.withColumns(label_columns).dropna(subset="actual")


def _get_earliest_labels(labelled: DataFrame) -> DataFrame:
    label = F.struct(F.col("message_id").alias("truth_message_id"), "actual")
    return labelled.groupBy(*_MATCH_KEYS).agg(
        F.min_by(label, F.struct(*ARRIVAL_ORDER)).alias("truth")
    )


def _sum_forecast_deltas(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*_FORECAST_COLUMNS)
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
    )


def _aggregate_daily_scores(counts: DataFrame) -> DataFrame:
    confusion = Confusion.columns()
    scores = {
        "accuracy": confusion.exact("accuracy_score"),
        "f1": confusion.exact("f1_score"),
    }
    totals = counts.groupBy(*_DAILY_SCORE_KEYS).agg(
        *[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
    )
    return totals.withColumns(scores)
