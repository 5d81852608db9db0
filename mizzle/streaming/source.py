"""Streaming source of validated messages, shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mizzle.operators.messages import accepted, validate_messages
from mizzle.session import session_settings
from mizzle.sources.folders import materialize, resolve_output_folder
from mizzle.sources.tables import TABLE_SCHEMAS, create_empty_df

_MESSAGE_SCHEMA = TABLE_SCHEMAS["station_messages"]
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Some state never expires, so use RocksDB to keep it on executor disk instead of the JVM heap.
_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, a stream processes all available messages and then stops.

    With an ``interval`` such as "1 minute", it keeps running and polls for new files at that rate.
    ``files_per_batch`` limits the number of files per micro-batch, which are read oldest first.
    """

    interval: str | None = None
    files_per_batch: int | None = None


class MessageStream:
    """A file stream over the messages in the input folder, with progress tracked in ``checkpoint``.

    Files must land in message arrival order. Order does not matter among the files that are
    pending when a batch starts, or within those files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ) -> None:
        self.output = resolve_output_folder(spark, output_dir)
        self._spark = spark
        # A glob matches either a single file or a folder; a plain path must be a folder.
        self._path = f"{data_dir}/{{station_messages.parquet}}"
        self._pace = pace

    def run(
        self,
        handler: Callable[[DataFrame, int], None],
        transform: Callable[[DataFrame], DataFrame] = accepted,
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch of the transformed stream and its 1-based number.

        A restart can replay the last batch with the same number, so handlers key their writes on it.
        If no message has ever arrived, ``handler`` gets an empty batch 0 so that its tables exist.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materializing evaluates the batch exactly once, even if a replay has nothing to write.
            handler(materialize(batch_df), batch_id + 1)

        checkpoint = self.output / "checkpoint"
        interval = self._pace.interval
        with session_settings(self._spark, _SETTINGS):
            query = (
                transform(validate_messages(self._source()))
                .writeStream.foreachBatch(process_batch)
                .outputMode(output_mode)
                .trigger(
                    **(
                        {"processingTime": interval}
                        if interval
                        else {"availableNow": True}
                    )
                )
                .start(checkpointLocation=checkpoint.path)
            )
        query.awaitTermination()
        if not (checkpoint / "offsets").numbers(""):
            handler(
                transform(
                    validate_messages(create_empty_df(self._spark, _MESSAGE_SCHEMA))
                ),
                0,
            )

    def _source(self) -> DataFrame:
        # By default, Spark ignores new files dated more than a week before the latest one.
        reader = self._spark.readStream.schema(_MESSAGE_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # Repartition because a batch is often a single file, and parsing costs far more than the shuffle.
        return reader.parquet(self._path).repartition("message_id")
