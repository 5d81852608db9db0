"""Filtering of wide rows by key, with a bitmap prefilter to avoid shuffling definite non-matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.operators.columns import make_unique_column_name

# Maximum number of 64-bit rows in the bitmap, regardless of the number of keys.
BITMAP_ROWS = 2**19


class KeySet:
    """The values of a key column, with a size-bounded bitmap acting as a single-hash Bloom filter.

    The bitmap is broadcast and rules out most rows without a shuffle. An exact join resolves the
    rest, so false positives only increase the number of rows shuffled.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._key, self._keys = key, rows.select(key)
        key_hash = F.xxhash64(F.col(key).cast(rows.schema[key].dataType))
        self._row = F.pmod(F.shiftright(key_hash, 6), BITMAP_ROWS)
        bit_index = F.pmod(key_hash, 64).cast("int")
        self._bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        self._bitmap = self._keys.groupBy(self._row).agg(F.bit_or(self._bit))

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        row_col = make_unique_column_name(rows, "bitmap_row")
        bits_col = make_unique_column_name(rows, "bitmap_bits")
        bitmap = F.broadcast(self._bitmap.toDF(row_col, bits_col))
        probed = rows.join(bitmap, self._row == F.col(row_col), "left")
        is_set = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(self._bit) != 0
        return probed.filter(is_set).drop(row_col, bits_col), probed.filter(
            ~is_set
        ).drop(row_col, bits_col)

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self.divide(rows)[0].join(self._keys, self._key, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        candidates, unmatched = self.divide(rows)
        return unmatched.unionByName(
            candidates.join(self._keys, self._key, "left_anti")
        )
