"""Language identification by selecting the byte-level PPM model that compresses a text best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.llm.arrays import dictionary
from mizzle.llm.ppm import WINDOW_BYTES, ContextTree, iter_ngrams
from mizzle.llm.runtime import with_text_columns
from mizzle.llm.sampling import SampleBound, draw_stratified_sample
from mizzle.llm.texts import Texts

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(cls, texts: pa.Array, languages: pa.Array, order: int) -> "LanguageModel":
        """Fit a context tree for each language with at least one non-empty text."""
        labels = languages.filter(pc.greater(pc.binary_length(texts), 0)).drop_null()
        names = sorted(pc.unique(labels).to_pylist())
        texts_by_language = {
            name: texts.filter(pc.equal(languages, name)) for name in names
        }
        return cls(
            {name: ContextTree.fit(texts_by_language[name], order) for name in names},
            order,
        )

    def code_lengths(self, strings: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text under each language.

        Each distinct n-gram in a window is looked up only once per language.
        """
        texts = Texts.of(strings)
        lengths = np.zeros((len(texts), len(self.trees)))
        for window_start, window in iter_ngrams(texts, self.order):
            ngrams, inverse = dictionary(window)
            sort_order = np.argsort(ngrams)
            bits = np.empty(len(ngrams))
            offsets = np.clip(texts.offsets - window_start, 0, len(window))
            window_rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits[sort_order] = tree.bits(ngrams[sort_order])
                lengths[window_rows, column] += np.add.reduceat(
                    bits[inverse], offsets[window_rows]
                )
        return lengths

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict each text's language and return the columns added by ``identify_languages``."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), None)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.trees and len(rows):
            lengths = self.code_lengths(texts)[rows]
            min_lengths = lengths.min(axis=1)
            predictions[rows] = np.array(list(self.trees), object)[
                lengths.argmin(axis=1)
            ]
            scores[rows] = 1.0 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
            bits_per_byte[rows] = (
                min_lengths / pc.binary_length(texts).take(rows).to_numpy()
            )
        return {
            "lang_pred": predictions,
            "score": scores,
            "bits_per_byte": bits_per_byte,
        }


def fit_language_model(
    docs: DataFrame, bound: SampleBound = SampleBound(), order: int = 3
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a sample limited by ``bound``.

    ``order`` is the maximum context length in bytes. Documents without a language are ignored; see
    ``draw_stratified_sample`` for other edge cases.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = draw_stratified_sample(docs, labels, bound)
    return LanguageModel.fit(sample["text"], sample["label"], order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability among known languages) and ``bits_per_byte``.

    High ``bits_per_byte`` means that even the best language is a poor fit. Each row is classified
    using only its full ``text``, with ties broken by language name. Texts that are null or contain
    no letters get ``und`` with score 0, as do all texts if the model is empty. Existing columns
    with the same names are overwritten.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_text_columns(docs, model.predict, schema, WINDOW_BYTES)
