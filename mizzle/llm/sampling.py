"""Bounded stratified sampling of labelled documents for classifier training."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.llm.runtime import sanitized_text
from mizzle.sources.folders import materialize

MAX_LABELS = 1000


@dataclass(frozen=True)
class SampleBound:
    """Limits on the row count and total text size of a training sample.

    Texts are never truncated. Any text larger than 5% of ``max_bytes`` is excluded.
    """

    max_rows: int = 8_000
    max_bytes: int = 20_000_000


def draw_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleBound,
    extra_cols: Sequence[str] = (),
) -> pa.RecordBatch:
    """Sample documents by id hash, balancing the labels as far as their counts allow.

    ``labels`` has ``doc_id`` and ``label`` columns. Null ids, null labels and labels without a
    matching document are ignored. Duplicate ids resolve to the minimum label and the maximum text.
    The result has ``text``, ``label``, the ``extra_cols``, and a ``weight`` with mean 1 that
    restores the original label distribution. It does not depend on the input partitioning.
    """
    valid_labels_df = materialize(
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    label_counts = dict(
        valid_labels_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")

    # Within each label, the sort key ("place") is uniform between 0 and the label's count.
    map_args = [F.lit(value) for pair in label_counts.items() for value in pair]
    label_count = F.create_map(*map_args)[F.col("label")] if label_counts else F.lit(0)
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53 * label_count
    candidates_df = valid_labels_df.withColumn("place", sort_key).filter(
        F.col("place") <= 2 * bound.max_rows
    )
    selected_df = F.broadcast(candidates_df.orderBy("place").limit(bound.max_rows))

    texts_df = docs.select("doc_id", sanitized_text().alias("text"), *extra_cols).join(
        selected_df, "doc_id"
    )
    deduplicated_df = materialize(
        texts_df.groupBy("doc_id", "label", "place")
        .agg(F.max(F.struct("text", *extra_cols)).alias("row"))
        .select("row.*", "label", "place")
        .filter(F.octet_length("text") <= bound.max_bytes // 20)
    )
    sample_df = deduplicated_df.filter(
        F.col("place") <= _find_sample_cutoff(deduplicated_df, bound.max_bytes)
    ).drop("place")
    return _add_sample_weights(sample_df.toArrow(), label_counts)


def _find_sample_cutoff(df: DataFrame, max_bytes: int) -> float:
    sizes = (
        df.select("place", F.octet_length("text").alias("size"))
        .toArrow()
        .sort_by("place")
    )
    within_budget = np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    return float(sizes["place"].to_numpy()[within_budget].max(initial=-1.0))


def _add_sample_weights(sample: pa.Table, label_counts: dict) -> pa.RecordBatch:
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    labels = sample["label"].to_pylist()
    sample_counts = Counter(labels)
    weights = np.array([label_counts[label] / sample_counts[label] for label in labels])
    columns = {name: sample[name].combine_chunks() for name in sample.column_names}
    return pa.record_batch(
        {**columns, "weight": weights * len(labels) / max(weights.sum(), 1.0)}
    )
