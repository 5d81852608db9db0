"""A streaming sink partitioned by day."""

from pyspark.sql import DataFrame

from mizzle.functions.times import utc_date
from mizzle.sources.folders import Folder
from mizzle.sources.stores import AppendOnlyTable


class DailyTable:
    """A table partitioned by batch and UTC date of ``ts``, as ``part=<batch>/day=<date>``."""

    def __init__(self, folder: Folder) -> None:
        self._table = AppendOnlyTable(folder, ["day"])

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append a batch idempotently. Small day partitions get one file and large ones several."""
        with_day = df.withColumn("day", utc_date("ts").cast("string"))
        self._table.append(with_day.hint("rebalance", "day"), batch_no)

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self._table.read().drop("day")

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._table.read_parts(batch_no).drop("day")
