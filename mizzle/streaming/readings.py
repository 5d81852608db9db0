"""Streaming jobs that ingest, validate and store readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.times import HOUR, seconds_between, utc_date
from mizzle.functions.values import sensor_sentinel_to_null
from mizzle.operators.columns import union_by_name
from mizzle.operators.grid import explode_spans_to_hours
from mizzle.operators.messages import (
    ARRIVAL_ORDER,
    READING_COLUMNS,
    accepted,
    get_rejected_messages,
)
from mizzle.operators.ordered import max_before, previous
from mizzle.operators.readings import to_series_columns, keep_last
from mizzle.schema import FEATURES, READING_VALUE_COLUMNS, SERIES_VALUE_COLUMNS
from mizzle.sources.chunks import DailyChunks
from mizzle.sources.stores import AppendOnlyTable, MergedTable
from mizzle.streaming.daily_table import DailyTable
from mizzle.streaming.memory import StationStateStore
from mizzle.streaming.source import MessageStream, TriggerConfig

_READING_KEYS = ("station", "ts")
_VALUE_COLUMNS = ("message_id", "s_no", *READING_VALUE_COLUMNS)


def stream_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate incoming messages and quarantine the invalid ones.

    Appends accepted messages to ``readings``, and rejected ones with their payload to ``quarantine``.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    readings = AppendOnlyTable(stream.output / "readings")
    quarantine = AppendOnlyTable(stream.output / "quarantine")

    def route_messages(batch_df: DataFrame, batch_no: int) -> None:
        readings.append(accepted(batch_df), batch_no)
        quarantine.append(get_rejected_messages(batch_df), batch_no)

    stream.run(route_messages, transform=lambda df: df)
    accepted_df = readings.read().withColumn("outcome", F.lit("accepted"))
    return union_by_name(accepted_df, quarantine.read()).select(
        "message_id", "outcome", *READING_COLUMNS
    )


def stream_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate readings by station and timestamp, emitting only the first arrival.

    Duplicates must be detected however late they arrive, so there is no watermark and the state
    keeps one entry per reading. Appends to ``first_arrivals``.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    table = AppendOnlyTable(stream.output / "first_arrivals")

    # dropDuplicates would keep an arbitrary duplicate within a batch; this keeps the first arrival.
    # In a stream, current_timestamp() is the batch time, so it identifies readings new to this batch.
    def deduplicate(validated_df: DataFrame) -> DataFrame:
        timestamped_df = accepted(validated_df).withColumn(
            "batch_time", F.current_timestamp()
        )
        aggregated_df = timestamped_df.groupBy(*_READING_KEYS).agg(
            F.min_by(
                F.struct(*_VALUE_COLUMNS), F.struct("batch_time", *ARRIVAL_ORDER)
            ).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        return aggregated_df.filter("is_new").select(*_READING_KEYS, "first.*")

    stream.run(table.append, deduplicate, output_mode="update")
    return table.read()


def stream_upsert_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert readings into ``current_readings``, keeping the latest arrival per station and timestamp."""
    stream = MessageStream(spark, data_dir, output_dir, pace)

    def get_latest_arrivals(df: DataFrame) -> DataFrame:
        sort_key = F.struct(*ARRIVAL_ORDER)
        value_columns = ["received_at", *_VALUE_COLUMNS]
        return keep_last(
            df, _READING_KEYS, sort_key, value_columns, n_messages=F.sum("n_messages")
        )

    table = MergedTable(stream.output / "current_readings", get_latest_arrivals)

    def upsert_batch(readings_df: DataFrame, batch_no: int) -> None:
        table.merge(readings_df.withColumn("n_messages", F.lit(1)), batch_no)

    stream.run(upsert_batch)
    return table.read().drop("received_at")


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append readings that arrive after a newer one from the same station to ``late_readings``."""
    stream = MessageStream(spark, data_dir, output_dir, pace)
    state_store = StationStateStore(
        stream.output / "memory", {"newest_ts": max_before(F.col("ts"))}
    )
    table = AppendOnlyTable(stream.output / "late_readings")

    def append_late_readings(readings_df: DataFrame, batch_no: int) -> None:
        with_state_df = state_store.scan(
            readings_df.select(*ARRIVAL_ORDER, *_READING_KEYS), batch_no
        )
        late_df = with_state_df.filter(F.col("ts") < F.col("newest_ts")).select(
            "message_id",
            *_READING_KEYS,
            "newest_ts",
            seconds_between("ts", "newest_ts").alias("late_seconds"),
            (utc_date("ts") < utc_date("newest_ts")).alias("day_closed"),
        )
        table.append(late_df, batch_no)

    stream.run(append_late_readings)
    return table.read()


def stream_gap_fill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally append each station's series to ``series``, with a null row per missing hour.

    A reading is buffered until a newer one determines the length of the gap after it. Late readings
    are dropped, since the rows for their time range have already been emitted.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    # The maximum of this struct is the latest reading, with ties broken by earliest arrival.
    sortable_reading = F.struct(
        "ts",
        F.bitwise_not(F.unix_micros("received_at")).alias("earliness"),
        F.bitwise_not("message_id").alias("precedence"),
        *SERIES_VALUE_COLUMNS,
    )
    state_store = StationStateStore(
        stream.output / "memory", {"held": max_before(sortable_reading)}
    )
    table = DailyTable(stream.output / "series")

    def fill_gaps(readings_df: DataFrame, batch_no: int) -> None:
        spans_df = state_store.scan(to_series_columns(readings_df), batch_no).select(
            "station",
            *[f"held.{name}" for name in SERIES_VALUE_COLUMNS],
            F.col("held.ts").alias("first_ts"),
            F.ceil(seconds_between("held.ts", "ts") / HOUR).alias("n_hours"),
        )
        is_gap = F.col("hour_no") > 0
        values = [
            F.when(~is_gap, F.col(name)).alias(name) for name in SERIES_VALUE_COLUMNS
        ]
        table.append(
            explode_spans_to_hours(spans_df).select(
                *_READING_KEYS, *values, is_gap.alias("is_gap")
            ),
            batch_no,
        )

    stream.run(fill_gaps)
    return table.read()


def stream_carry_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Forward-fill incoming readings with unbounded lookback, as in training.

    ``n_from_older`` counts the features that a one-reading lookback would have left null. Appends
    to ``filled``.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    current = {name: sensor_sentinel_to_null(name, F.col(name)) for name in FEATURES}
    null_flags = F.struct(
        *[value.isNull().alias(name) for name, value in current.items()]
    )
    state_aggs = {f"known_{name}": previous(value) for name, value in current.items()}
    state_store = StationStateStore(
        stream.output / "memory", {**state_aggs, "last_lacked": previous(null_flags)}
    )
    table = AppendOnlyTable(stream.output / "filled")

    last_known = {name: F.col(f"known_{name}") for name in FEATURES}
    is_filled = {
        name: current[name].isNull() & last_known[name].isNotNull() for name in FEATURES
    }
    is_filled_from_older = [
        is_filled[name] & F.col("last_lacked")[name] for name in FEATURES
    ]

    def forward_fill(readings_df: DataFrame, batch_no: int) -> None:
        filled_df = state_store.scan(to_series_columns(readings_df), batch_no).select(
            "message_id",
            *_READING_KEYS,
            *[
                F.coalesce(current[name], last_known[name]).alias(name)
                for name in FEATURES
            ],
            sum(flag.cast("int") for flag in is_filled.values()).alias("n_carried"),
            sum(flag.cast("int") for flag in is_filled_from_older).alias(
                "n_from_older"
            ),
        )
        table.append(filled_df, batch_no)

    stream.run(forward_fill)
    return table.read()


def stream_daily_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write incoming readings to one raw CSV dataset per station and day, for retraining.

    Writes ``chunks`` and ``instants``. The retraining flow takes this folder as its ``chunks_dir``.
    """
    stream = MessageStream(spark, data_dir, output_dir, pace)
    chunks = DailyChunks(stream.output)
    stream.run(chunks.append)
    return chunks.summary().drop("last_batch")
