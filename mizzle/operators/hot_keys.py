"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS_COL = "_lanes"
ROWS_PER_SALT = 2**16

# Caps the broadcast at a few megabytes. An excluded key is no larger than any included key, so it
# accounts for at most 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

_KEY_HASH_COL = "_key_hash"


class HotKeys:
    """The most frequent keys of a table, counted in one pass over its key columns."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_lane: int = ROWS_PER_SALT
    ) -> None:
        self._hash = F.xxhash64(
            *[F.col(key).cast(rows.schema[key].dataType) for key in keys]
        )
        n_salts = F.ceil(F.count("*") / rows_per_lane).alias(NUM_SALTS_COL)
        hot_keys = (
            rows.groupBy(self._hash.alias(_KEY_HASH_COL))
            .agg(n_salts)
            .filter(F.col(NUM_SALTS_COL) > 1)
        )
        self._largest = F.broadcast(
            hot_keys.orderBy(F.desc(NUM_SALTS_COL), _KEY_HASH_COL).limit(MAX_HOT_KEYS)
        )

    def with_lanes(self, df: DataFrame) -> DataFrame:
        """Add ``NUM_SALTS_COL``, the salt count per key (usually 1), to any table with these keys."""
        joined = df.withColumn(_KEY_HASH_COL, self._hash).join(
            self._largest, _KEY_HASH_COL, "left"
        )
        return joined.withColumn(
            NUM_SALTS_COL, F.coalesce(NUM_SALTS_COL, F.lit(1))
        ).drop(_KEY_HASH_COL)
