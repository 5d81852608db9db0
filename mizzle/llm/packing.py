"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Each text is tokenized once. Documents are then range-sorted along a Hilbert curve and concatenated
into a token stream, which is split into sequences. The sort and prefix sum use only lightweight
document metadata; token IDs are shuffled once, when they are joined to their positions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.llm.curve_order import curve_key, compute_token_profiles
from mizzle.llm.runtime import (
    Record,
    map_records,
    materialize_scratch_table,
    with_text_columns,
)
from mizzle.llm.texts import Texts, binary_column
from mizzle.llm.tokens import encoder_for, token_id_dtype, read_vocabulary
from mizzle.operators.ordered import Ordered, sum_before
from mizzle.sources.folders import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 3_000_000


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    sequence_length: int = 2048,
    end_id: int = 1,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks at sequence boundaries.

    Each chunk has ``doc_id``, ``copy``, its ``start`` within the document's ``doc_tokens`` tokens,
    its ``length``, its ``offset`` within ``sequence_id``, and ``ids`` as little-endian uint32.
    Every sequence except the last is full. ``dimensions`` sets the Hilbert curve's dimensionality.

    Null or empty text yields only ``end_id``, and long text spans multiple sequences. No rows are
    dropped. Rows with duplicate or null IDs get a zero-based ``copy`` index. Each index is a
    separate pass along the curve, which keeps upsampled copies apart. Ties on the curve are broken
    by ID. Other columns are ignored, and the result is independent of input partitioning.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    storage_dtype = token_id_dtype(vocabulary, end_id)
    tokenized_df = _tokenize_documents(docs, vocabulary, end_id, storage_dtype)
    positioned_df = tokenized_df.select("row_key", "ids").join(
        _positions(tokenized_df, dimensions), "row_key"
    )

    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("doc_tokens")
    sequence_id_bounds = [
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    ]
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
    bytes_per_id = storage_dtype.itemsize
    ids = F.substring(
        "ids",
        (start * bytes_per_id + 1).cast("int"),
        (length * bytes_per_id).cast("int"),
    )
    chunks_df = positioned_df.withColumn(
        "sequence_id", F.explode(F.sequence(*sequence_id_bounds))
    ).select(
        "doc_id",
        "copy",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )
    return chunks_df.withColumn("ids", _widen_token_ids("ids", storage_dtype))


def assemble_sequences(
    chunks_df: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into ``input_ids``, with ``doc_ids`` and ``offsets`` for attention masks.

    Short sequences are right-padded unless ``n_tokens`` is a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")

    def concat_chunks(sequences: Iterator[Record]) -> Iterator[Record]:
        for sequence in sequences:
            offsets, doc_ids, id_buffers = zip(
                *[chunk.values() for chunk in sequence["pieces"]]
            )
            ids = np.frombuffer(b"".join(id_buffers), TOKEN_ID_DTYPE).astype(np.int32)
            padding = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
            yield {
                "sequence_id": sequence["sequence_id"],
                "input_ids": np.pad(ids, (0, padding), constant_values=pad_id),
                "n_tokens": len(ids),
                "doc_ids": doc_ids,
                "offsets": offsets,
            }

    schema = (
        "sequence_id long, input_ids array<int>, n_tokens int,"
        " doc_ids array<long>, offsets array<int>"
    )
    return map_records(
        chunks_df.groupBy("sequence_id").agg(sorted_chunks), concat_chunks, schema
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: str, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    """Compute each row's token IDs and profile, materializing them to keep ``row_key`` stable."""

    def tokenize_batch(texts: pa.Array) -> dict[str, list]:
        ids, offsets = encoder_for(vocabulary).encode(texts)
        end_bytes = np.array(end_id, storage_dtype).tobytes()
        return {
            "ids": [
                token_ids.tobytes() + end_bytes
                for token_ids in np.split(ids.astype(storage_dtype), offsets[1:-1])
            ],
            "doc_tokens": np.diff(offsets) + 1,
            "profile": [
                profile.tobytes() for profile in compute_token_profiles(ids, offsets)
            ],
        }

    input_df = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    schema = "ids binary, doc_tokens long, profile binary"
    tokenized_df = with_text_columns(
        input_df, tokenize_batch, schema, _SLICE_BYTES
    ).drop("text")
    return materialize_scratch_table(
        tokenized_df.withColumn("row_key", F.monotonically_increasing_id())
    )


def _positions(tokenized_df: DataFrame, dimensions: int) -> DataFrame:
    """Compute each row's ``copy`` index and starting ``position`` in the token stream."""
    keyed_df = materialize(
        tokenized_df.withColumns(
            {
                "curve_key": curve_key(tokenized_df, dimensions),
                "id_hash": F.xxhash64("doc_id"),
            }
        ).drop("ids", "profile")
    )
    ordered_by_id = Ordered.by_range(keyed_df, ["id_hash"], ["text_hash", "row_key"])
    numbered_df = ordered_by_id.scan({"copy": sum_before(F.lit(1))})
    ordered_by_curve = Ordered.by_range(
        numbered_df, [], ["copy", "curve_key", "doc_id"]
    )
    positioned_df = ordered_by_curve.scan({"position": sum_before(F.col("doc_tokens"))})
    return positioned_df.select("row_key", "doc_id", "copy", "doc_tokens", "position")


def _widen_token_ids(column_name: str, storage_dtype: np.dtype) -> Column:
    @F.arrow_udf("binary")
    def widen(packed_ids: pa.Array) -> pa.Array:
        stored_ids = Texts.of(packed_ids)
        data = np.frombuffer(stored_ids.data, storage_dtype).astype(TOKEN_ID_DTYPE)
        return binary_column(
            data, stored_ids.offsets * TOKEN_ID_DTYPE.itemsize // storage_dtype.itemsize
        )

    return F.col(column_name) if storage_dtype == TOKEN_ID_DTYPE else widen(column_name)
