"""Grade document quality using ordinal regression on hashed text features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.llm.arrays import (
    GOLDEN_RATIO_64,
    offsets_to_segment_ids,
    mix_hash64,
    sigmoid,
)
from mizzle.llm.ordinal import SparseRows, fit_cumulative_link
from mizzle.llm.runtime import with_text_columns
from mizzle.llm.sampling import SampleBound, draw_stratified_sample
from mizzle.llm.texts import Texts, WordSpans, rolling_hashes, iter_slices

FEATURE_BITS = 18
# Word features use the lower half of the columns. They are numerous and sparse, so downweight them.
WORD_COLUMNS = 2 ** (FEATURE_BITS - 1)
WORD_SCALE = 0.3

# Word shapes map lowercase letters, uppercase letters and digits to one character class each.
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPE_TABLE = bytes.maketrans(
    _LOWERCASE_BYTES + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with shared weights, ascending ``grades`` and thresholds between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, sample: pa.RecordBatch, penalty: float) -> "QualityModel":
        """Fit the model on a sample with ``text``, ``label`` and ``weight`` columns."""
        grades, grade_indices = np.unique(
            sample["label"].to_numpy(), return_inverse=True
        )
        if len(grades) < 2:
            return cls(np.zeros(2**FEATURE_BITS), grades, np.zeros(0))
        feature_batches = [
            vars(extract_text_features(batch)).values()
            for batch in iter_slices(sample["text"])
        ]
        features = SparseRows(*map(np.concatenate, zip(*feature_batches)))
        sample_weights = sample["weight"].to_numpy()
        l2_penalty = penalty * len(sample)
        weights, thresholds = fit_cumulative_link(
            features, 2**FEATURE_BITS, grade_indices, sample_weights, l2_penalty
        )
        return cls(weights, grades, thresholds)

    def predict(
        self, texts: pa.Array, min_grade: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and probability of scoring at least ``min_grade``."""
        if len(self.grades) < 2:
            return np.full(len(texts), next(iter(self.grades), None)), np.ones(
                len(texts)
            )
        scores = extract_text_features(texts).times(self.weights)
        thresholds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        tail_probs = sigmoid(scores[:, None] - thresholds)
        expected_grades = self.grades[0] + (
            tail_probs[:, 1:-1] * np.diff(self.grades)
        ).sum(axis=1)
        return expected_grades, tail_probs[:, np.searchsorted(self.grades, min_grade)]


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    bound: SampleBound = SampleBound(),
    penalty: float = 1e-4,
) -> QualityModel:
    """Fit a quality model on ``ratings`` with ``doc_id`` and numeric ``grade`` (higher is better).

    ``bound`` limits the sample of rated documents; see ``draw_stratified_sample`` for edge cases.
    NaN grades are treated as missing. ``penalty`` is the L2 weight penalty per sampled document.
    """
    grade = F.nanvl(F.col("grade").cast("double"), F.lit(None))
    labels = ratings.select("doc_id", grade.alias("label"))
    return QualityModel.fit(draw_stratified_sample(docs, labels, bound), penalty)


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of at least ``min_grade``) and ``keep``.

    Each row is graded only on its full ``text``, with null treated as empty, so identical texts get
    identical grades. Existing columns with the same names are replaced. A model trained on fewer
    than two distinct grades keeps every row and predicts its only training grade, or null if none.
    """

    def grade_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        expected_grades, tail_probs = model.predict(texts, min_grade)
        keep_mask = tail_probs >= min_probability
        return {
            "expected_grade": expected_grades,
            "tail_probability": tail_probs,
            "keep": keep_mask,
        }

    schema = "expected_grade double, tail_probability double, keep boolean"
    return with_text_columns(docs, grade_batch, schema)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``keep``, with their original columns."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    graded_df = grade_documents(nested_df, model, min_grade, min_probability)
    return graded_df.filter("keep").select("row.*")


def extract_text_features(strings: pa.Array) -> SparseRows:
    """Extract hashed features for words, word shapes, repeat distances and log-scale text length.

    Word-level feature values are the square root of their relative frequency, which puts texts of
    different lengths on the same scale.
    """
    texts = Texts.of(strings)
    words = texts.words()
    text_indices = offsets_to_segment_ids(words.offsets)
    n_words = np.diff(words.offsets)
    hashes = texts.lower().hashes(words.starts, words.ends)
    # Salt with the text index so that repeats are not detected across texts.
    salted_hashes = mix_hash64(hashes + text_indices.astype(np.uint64))
    feature_groups = [
        hashes,
        _word_shapes(texts, words),
        _repeat_gaps(salted_hashes),
        _repeat_gaps(rolling_hashes(salted_hashes, 3)),
    ]
    keys = [
        _keys(text_indices, features, group_id)
        for group_id, features in enumerate(feature_groups)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    values = np.sqrt(counts / n_words[keys >> FEATURE_BITS])

    length_keys = _keys(
        np.arange(len(texts)), _bit_length(n_words), len(feature_groups)
    )
    insert_indices = np.searchsorted(keys, length_keys)
    keys = np.insert(keys, insert_indices, length_keys)
    values = np.insert(values, insert_indices, 1.0)
    columns = keys & (2**FEATURE_BITS - 1)
    values[columns < WORD_COLUMNS] *= WORD_SCALE
    return SparseRows(np.bincount(keys >> FEATURE_BITS), columns, values)


def _keys(text_indices: np.ndarray, features: np.ndarray, group_id: int) -> np.ndarray:
    """Pack each feature's text index and hashed column into one integer. Group 0 holds words."""
    columns = (features * np.uint64(8) + np.uint64(group_id)) * GOLDEN_RATIO_64 >> (
        65 - FEATURE_BITS
    )
    return (
        text_indices << FEATURE_BITS
        | columns.view(np.int64)
        | (WORD_COLUMNS if group_id else 0)
    )


def _bit_length(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1].astype(np.uint64)


def _word_shapes(texts: Texts, words: WordSpans) -> np.ndarray:
    """Encode each word's log2 length and the character classes of its first and last two bytes."""
    char_classes = np.frombuffer(texts.data.translate(_SHAPE_TABLE), np.uint8)
    shapes = _bit_length(words.ends - words.starts)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | char_classes[positions]
    return shapes


def _repeat_gaps(hashes: np.ndarray) -> np.ndarray:
    """Return the log2-bucketed distance to each hash's previous occurrence, or 0 if none."""
    position_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes << position_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = (sorted_keys & (2**position_bits - 1)).view(np.int64)
    repeat_indices = np.flatnonzero(np.diff(sorted_keys >> position_bits) == 0)
    gaps = np.zeros(len(hashes), np.uint64)
    gaps[positions[repeat_indices + 1]] = _bit_length(
        positions[repeat_indices + 1] - positions[repeat_indices]
    )
    return gaps
