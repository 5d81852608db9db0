"""Helpers for running Python UDFs on executors and materializing intermediate tables."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mizzle.llm.texts import SLICE_BYTES, iter_slices
from mizzle.sources.folders import workspace

Record = dict[str, Any]

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23
RECORDS_PER_BATCH = 256

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def configure_python_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's Python UDFs. This function is idempotent.

    Spark sends Python workers Arrow batches of up to 64 MB, and both sides hold several copies.
    To limit memory use, lower the batch size for the rest of the session unless explicitly set.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed.

    Skipped if the package was submitted as a zip file, since executors already have it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    workspace_dir = workspace(spark)
    archive_name = f"library-{uuid.uuid4().hex}.zip"
    workspace_dir.write_bytes(archive_name, zip_buffer.getvalue())
    sc.addPyFile((workspace_dir / archive_name).uri)
    _contexts_with_library.add(sc)


def materialize_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared workspace.

    Unlike a checkpoint, the result supports column pruning.
    """
    path = (workspace(df.sparkSession) / f"table-{uuid.uuid4().hex}").path
    df.write.option("compression", "zstd").option(
        "parquet.block.size", 2**24
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sanitized_text(column_name: str = "text") -> Column:
    """Convert a column to valid UTF-8 for Python UDFs, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def with_text_columns(
    df: DataFrame,
    compute_columns: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute_columns`` derives from slices of ``text``, without a shuffle.

    Existing columns with the same names are replaced. All other columns pass through without being
    serialized to Python.
    """
    configure_python_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute_columns(text_slice), arrow_schema)
            for text_slice in iter_slices(texts, slice_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    result_struct = process_texts(sanitized_text())
    return df.withColumns({name: result_struct[name] for name in spark_schema.names})


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as dicts. Missing output fields become null."""
    configure_python_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
        for batch in batches:
            for offset in range(0, len(batch), RECORDS_PER_BATCH):
                yield from batch.slice(offset, RECORDS_PER_BATCH).to_pylist()

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in batched(transform(iter_records(batches)), RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)
