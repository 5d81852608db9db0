"""Toxicity scoring with a convolutional network and per-language calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.llm.arrays import sigmoid
from mizzle.llm.language import LanguageModel
from mizzle.llm.runtime import with_text_columns
from mizzle.llm.sampling import SampleBound, draw_stratified_sample
from mizzle.llm.text_cnn import TextCnn, TrainingConfig
from mizzle.llm.texts import iter_slices

CALIBRATION_STRIDE = 4
LANGUAGE_ORDER = 1


@dataclass(frozen=True)
class Calibration:
    """Platt scaling with an intercept per language, which gives each language its own threshold."""

    slope: float
    intercept: float
    shifts: dict[str, float]

    @classmethod
    def fit(
        cls,
        logits: np.ndarray,
        languages: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> "Calibration":
        """Fit by Newton's method. An L2 penalty shrinks rare languages to the shared intercept."""
        unique_langs = sorted(set(languages))
        design = np.column_stack(
            [logits, np.ones(len(logits)), languages[:, None] == unique_langs]
        )
        prior = np.append(1.0, np.zeros(len(unique_langs) + 1))
        coefs = np.zeros(len(prior))
        for _ in range(50):
            probabilities = sigmoid(design @ coefs)
            gradient = design.T @ (weights * (probabilities - labels)) + coefs - prior
            hessian = (
                design.T * (weights * probabilities * (1.0 - probabilities)) @ design
            )
            step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
            coefs -= step / max(np.abs(step).max(), 1.0)
        return cls(coefs[0], coefs[1], dict(zip(unique_langs, coefs[2:])))

    def chances(self, logits: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Return calibrated toxicity probabilities for the given logits and languages."""
        shifts = np.array([self.shifts.get(lang, 0.0) for lang in languages])
        return sigmoid(self.slope * logits + self.intercept + shifts)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a text CNN, a language detector and their calibration."""

    network: TextCnn | None
    languages: LanguageModel
    calibration: Calibration

    @classmethod
    def fit(cls, sample: pa.RecordBatch, training: TrainingConfig) -> "ToxicityModel":
        """Train on the ``text``, ``lang``, ``label`` and ``weight`` columns of a sample.

        A preliminary network is trained with a quarter of each class held out, and the calibration
        is fitted on its holdout logits. The final network is then trained on all texts.
        """
        # Duplicate texts would count as independent evidence and leak into the calibration set.
        codes = sample["text"].dictionary_encode().indices.to_numpy()
        sample = sample.take(np.unique(codes, return_index=True)[1])
        texts = sample["text"]
        labels = sample["label"].to_numpy()
        weights = sample["weight"].to_numpy()
        language_model = LanguageModel.fit(texts, sample["lang"], LANGUAGE_ORDER)
        if np.bincount(labels, minlength=2).min() < 2:
            log_odds = np.log((weights @ labels + 0.1) / (weights @ (1 - labels) + 0.9))
            return cls(None, language_model, Calibration(0.0, log_odds, {}))

        is_holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            is_holdout[np.flatnonzero(labels == label)[::CALIBRATION_STRIDE]] = True
        initial_cnn = TextCnn.fit(
            texts.filter(~is_holdout), labels[~is_holdout], training
        )
        predictions = [
            _predict_logits_and_languages(initial_cnn, language_model, batch)
            for batch in iter_slices(texts.filter(is_holdout))
        ]
        logits, detected_langs = map(np.concatenate, zip(*predictions))
        calibration = Calibration.fit(
            logits, detected_langs, labels[is_holdout], weights[is_holdout]
        )
        return cls(TextCnn.fit(texts, labels, training), language_model, calibration)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probability and detected language of each text."""
        logits, detected_langs = _predict_logits_and_languages(
            self.network, self.languages, texts
        )
        return self.calibration.chances(logits, detected_langs), detected_langs


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleBound = SampleBound(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on a sample of labelled documents, limited by ``bound``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) columns. The nullable ``lang`` column of
    ``docs`` is used only to train the language detector. See ``draw_stratified_sample`` for the
    handling of null, duplicate and unmatched rows. If either class has fewer than two texts, every
    score is the smoothed fraction of toxic labels, which is 0.1 if there are no labels at all.
    """
    binary_labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    texts_df = docs.select("doc_id", "text", F.col("lang").cast("string"))
    return ToxicityModel.fit(
        draw_stratified_sample(texts_df, binary_labels_df, bound, ["lang"]), training
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and the detected ``lang_pred``.

    Scores depend only on the full ``text``, with null treated as empty, so identical texts get
    identical scores. Existing columns with the same names are replaced.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        scores, detected_langs = model.predict(texts)
        predicted = (scores >= threshold).astype(np.int32)
        return {"score": scores, "predicted": predicted, "lang_pred": detected_langs}

    return with_text_columns(
        docs, score_batch, "score double, predicted int, lang_pred string", 2**21
    )


def _predict_logits_and_languages(
    network: TextCnn | None, language_model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    logits = network.logits(texts) if network else np.zeros(len(texts))
    return logits, language_model.predict(texts)["lang_pred"]
