"""Tests for the quality, language and toxicity classifiers. All junk text and insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mizzle.llm import ppm
from mizzle.llm.arrays import sigmoid
from mizzle.llm.language import LanguageModel, fit_language_model, identify_languages
from mizzle.llm.ordinal import SparseRows, fit_cumulative_link
from mizzle.llm.quality import drop_low_quality, fit_quality_model, grade_documents
from mizzle.llm.sampling import SampleBound, draw_stratified_sample
from mizzle.llm.text_cnn import TextCnn, TrainingConfig, WordRuns
from mizzle.llm.toxicity import Calibration, fit_toxicity_model, score_toxicity
from tests.llm.corpus import DOCS_SCHEMA, SYLLABLES, generate_text, table, words

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
INSULTS = {"north": "grobnitz", "south": "zurramón", "east": "Quarkölm"}


def test_stratified_sample_is_bounded_balanced_and_weighted(spark):
    rows = [(n, f"{n:0100}", int(n % 10 == 0)) for n in range(2000)]
    rows += [(5000, "x" * 9000, 1), (None, "a", 1), (7, None, None), rows[3], rows[3]]
    docs_df = table(spark, rows, f"{DOCS_SCHEMA}, label int")
    sample = draw_stratified_sample(
        docs_df, docs_df, SampleBound(max_rows=200, max_bytes=15_000)
    )
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    assert len(set(sample["text"].to_pylist())) == len(sample) == 150
    assert 0.35 < labels.mean() < 0.65
    assert np.average(labels, weights=weights) == pytest.approx(201 / 2001)
    assert (
        draw_stratified_sample(
            docs_df.repartition(3), docs_df, SampleBound(150, 10**5)
        ).num_rows
        <= 150
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.0, -2.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.full(len(levels), 3), np.tile(range(3), len(levels)), features.ravel()
    )
    fitted = fit_cumulative_link(rows, 3, levels, np.ones(len(levels)), 0.01)
    assert np.allclose(np.concatenate(fitted), weights + thresholds, atol=0.1)


def test_grades_unseen_and_edge_case_documents(spark):
    rng = random.Random(1)

    def generate_document(grade, count=60):
        noise_rate = {0: 0.9, 1: 0.5, 3: 0.2, 4: 0.0}[grade]
        return " ".join(
            word + "$$$" * (rng.random() < noise_rate) for word in words(rng, count)
        )

    labelled_rows = [
        (n, generate_document(grade), grade)
        for n, grade in enumerate([0, 1, 3, 4] * 60)
    ]
    labelled_rows += [
        (None, "a", 0),
        (900, "b", None),
        (901, "c", math.nan),
        (902, None, 0),
        labelled_rows[0],
    ]
    train_df = table(spark, labelled_rows, f"{DOCS_SCHEMA}, grade double")
    model = fit_quality_model(train_df, train_df)
    assert (
        model.grades.tolist() == [0, 1, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )

    grades = [0, 1, 3, 4] * 25
    texts = [
        *map(generate_document, grades),
        None,
        "",
        generate_document(4, 100) + generate_document(0, 150_000),
    ]
    docs_df = table(
        spark, [(None, text, "mine") for text in texts], f"{DOCS_SCHEMA}, keep string"
    )
    *regular_rows, null_row, empty_row, long_row = graded_rows = grade_documents(
        docs_df, model, min_grade=2
    ).collect()
    assert (
        np.abs(np.subtract([row.expected_grade for row in regular_rows], grades)).mean()
        < 0.3
    )
    assert (
        np.mean([row.keep == (grade > 2) for row, grade in zip(regular_rows, grades)])
        > 0.93
    )
    assert null_row[2:] == empty_row[2:] and not long_row.keep
    filtered_rows = drop_low_quality(docs_df, model, min_grade=2).collect()
    assert list(map(tuple, filtered_rows)) == [
        (None, row.text, "mine") for row in graded_rows if row.keep
    ]


def reference_code_length(train_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""

    def extract_ngrams(doc):
        symbols = [256] * order + list(doc.encode())
        return [tuple(symbols[i - order : i + 1]) for i in range(order, len(symbols))]

    train_ngrams = [ngram for doc in train_texts for ngram in extract_ngrams(doc)]
    bits = 0.0
    for ngram in extract_ngrams(text):
        excluded = set()
        for start in range(order + 1):
            counts = Counter(
                candidate[-1]
                for candidate in train_ngrams
                if candidate[start:-1] == ngram[start:-1]
            )
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits += (
                math.log2(total / (counts[ngram[-1]] or len(counts))) if counts else 0.0
            )
            if counts[ngram[-1]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_across_texts_and_windows(order, monkeypatch):
    monkeypatch.setattr(ppm, "WINDOW_BYTES", 7)
    train_texts = ["abracadabra", "", "añb", "a"]
    texts = ["cadabra abra", "", "a", "zñ\0", "abrab"]
    model = LanguageModel.fit(pa.array(train_texts), pa.array(["x"] * 4), order)
    expected = [reference_code_length(train_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)
    tree = model.trees["x"]
    for context in [*tree.levels[-1].contexts, 0]:
        assert np.exp2(
            -tree.bits(context << 9 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_identifies_languages_of_unseen_and_edge_case_documents(spark):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 20
    rows = [(n, generate_text(rng, 40, lang), lang) for n, lang in enumerate(languages)]
    rows += [(90, "zzz", None), (91, None, "mute"), (None, "qqq", "lost"), rows[0]]
    model = fit_language_model(table(spark, rows, LABELLED_DOCS_SCHEMA))
    assert list(model.trees) == sorted(SYLLABLES)

    mostly_east = (
        generate_text(rng, 2000, "north") + generate_text(rng, 1000, "east") * 500
    )
    texts = [
        *(generate_text(rng, 8, lang) for lang in languages),
        mostly_east,
        None,
        "",
        "12 … !",
    ]
    docs_df = table(
        spark,
        [(1, text, "wrong", "x") for text in texts],
        f"{LABELLED_DOCS_SCHEMA}, score string",
    )
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        *languages,
        "east",
        "und",
        "und",
        "und",
    ]
    assert (
        all(0.5 < row.score <= 1 for row in predictions[:-3])
        and predictions[-1].score == 0
    )


def test_cnn_gradients_match_finite_differences():
    texts = pa.array(["a b c d", "b b a", "d c", "c a d b"])
    labels = np.array([1, 0, 0, 1])
    network = TextCnn.fit(
        texts, labels, TrainingConfig(dimensions=3, filters_per_width=2, steps=2)
    )
    network.filter_bias += 1.0
    runs = WordRuns.of(texts, 3)
    windows = network.strongest_windows(runs.runs, network.rows_of(runs.pieces))
    vector_grads, *dense_grads = network.gradients(windows, labels)
    embedding_grads = np.zeros(network.embeddings.shape)
    np.add.at(embedding_grads, windows, vector_grads[..., None, :])

    def compute_loss():
        return np.logaddexp(0, network.forward(windows)[2] * (1 - 2 * labels)).mean()

    param_names = ["embeddings", "filters", "filter_bias", "output", "output_bias"]
    for name in param_names:
        setattr(network, name, getattr(network, name).astype(float))
    for name, gradient in zip(param_names, [embedding_grads, *dense_grads]):
        perturbation = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        setattr(network, name, getattr(network, name) + perturbation)
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_calibration_fits_per_language_thresholds():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 3, 8000)
    languages = np.array(["calm", "loud"] * 4000, object)
    labels = rng.random(8000) < sigmoid(logits - 3 * (languages == "loud"))
    calibration = Calibration.fit(logits, languages, labels, np.ones(8000))
    assert calibration.chances(np.array([0.0, 3.0]), languages[:2]) == pytest.approx(
        0.5, abs=0.04
    )


def test_scores_toxicity_of_unseen_and_edge_case_documents(spark):
    rng = random.Random(3)

    def generate_document(lang, toxic, count=50):
        tokens = words(rng, count, lang)
        tokens.insert(
            rng.randrange(count), f"“{INSULTS[lang].upper()}!”" if toxic else ""
        )
        return " ".join(tokens)

    cases = [(lang, toxic) for lang in SYLLABLES for toxic in (0, 0, 1)]
    rows = [(n, generate_document(*case), *case) for n, case in enumerate(cases * 30)]
    rows += [
        (None, "a", "east", 1),
        (900, None, None, 0),
        (901, "b", "east", None),
        rows[0],
    ]
    train_df = table(spark, rows, f"{LABELLED_DOCS_SCHEMA}, toxic int")
    model = fit_toxicity_model(train_df, train_df, training=TrainingConfig(steps=100))

    long_text = generate_text(rng, 60_000)
    texts = [
        *(generate_document(*case) for case in cases * 5),
        long_text,
        f"{long_text} grobnitz",
        None,
        "",
    ]
    docs_df = table(
        spark,
        [(None, text, "x") for text in [*texts, texts[2]]],
        f"{DOCS_SCHEMA}, score string",
    )
    predictions = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in predictions] == [
        toxic for _, toxic in cases * 5
    ] + [0, 1, 0, 0, 1]
    assert predictions[2].score == predictions[-1].score and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_models_fitted_on_empty_tables_return_defaults(spark):
    empty_df = table(spark, [], f"{LABELLED_DOCS_SCHEMA}, toxic int, grade int")
    docs_df = table(spark, [(1, "some text")], DOCS_SCHEMA)
    cases = [
        (grade_documents, fit_quality_model(empty_df, empty_df), (None, 1.0, True)),
        (identify_languages, fit_language_model(empty_df), ("und", 0.0, None)),
        (
            score_toxicity,
            fit_toxicity_model(empty_df, empty_df),
            (pytest.approx(0.1), 0, "und"),
        ),
    ]
    for predict, model, expected in cases:
        assert predict(docs_df, model).first()[2:] == expected
        assert predict(empty_df, model).collect() == []
