"""Models converge, beat the baseline on held-out data, and are fitted on training rows only."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mizzle.learning.inputs import Predictors
from mizzle.learning.linear import TERMS
from mizzle.learning.models import RainModel
from mizzle.learning.newton import minimise
from mizzle.learning.station_models import fit_per_station
from mizzle.plans import features, models
from mizzle.plans.features_sql import ENGINEER_FEATURES, IMPUTED_ROWS, ONE_HOT_CALENDAR
from mizzle.schema import FEATURES, SCALED_FEATURES
from mizzle.session import session_settings
from tests.comparison import assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.tables import START, column, records, run_sql, stored, write_tables


def load_examples(data_dir: str) -> pd.DataFrame:
    pdf = (
        run_sql(ENGINEER_FEATURES, data_dir)
        .to_pandas()
        .dropna(subset=list(SCALED_FEATURES))
    )
    return pdf[pdf["target_rain"].isin([0, 1])]


def build_design_matrix(
    examples: pd.DataFrame, columns=SCALED_FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    inputs = np.column_stack([np.ones(len(examples)), examples[list(columns)]])
    return inputs, 2 * examples["target_rain"].to_numpy() - 1


def logistic_gradient(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.r_[0, weights[1:]] - inputs.T @ (
        labels / (1 + np.exp(labels * (inputs @ weights)))
    )


def assert_beats_baseline(predictions: pd.DataFrame) -> None:
    test_pdf = predictions.query("split_name == 'test'")
    baseline_accuracy = test_pdf["target_rain"].value_counts(normalize=True).max()
    assert (
        test_pdf["predicted"] == test_pdf["target_rain"]
    ).mean() > baseline_accuracy + 0.05


def test_newton_backtracks_when_full_step_overshoots():
    def objective_and_derivatives(weights):
        loss = np.hypot(1, weights[0] - 3)
        return [loss, (weights[0] - 3) / loss, loss**-3]

    assert minimise(objective_and_derivatives, [0.0]).best == pytest.approx([3])


def test_logistic_regression_converges_to_zero_gradient(spark, odd_dir, output):
    fitted = models.fit_logistic_regression(spark, odd_dir, output.path).toPandas()
    inputs, labels = build_design_matrix(
        load_examples(odd_dir).query("split_name == 'train'")
    )
    coefficients = fitted["coefficient"].to_numpy()

    assert list(fitted["term"]) == list(TERMS) and set(fitted["n_examples"]) == {
        len(labels)
    }
    assert np.abs(logistic_gradient(inputs, labels, coefficients)).max() < 1e-4
    assert RainModel.load(output / "model/v1").classifier.coefficients == list(
        coefficients
    )


def test_linear_svm_converges_to_zero_gradient(spark, odd_dir):
    fitted = models.fit_linear_svm(spark, odd_dir).toPandas()
    inputs, labels = build_design_matrix(
        load_examples(odd_dir).query("split_name == 'train'")
    )
    weights = fitted["coefficient"].to_numpy()
    hinge_loss = np.maximum(0, 1 - labels * (inputs @ weights))

    assert np.abs(weights - 2 * inputs.T @ (labels * hinge_loss)).max() < 1e-4
    assert fitted["objective"][0] == pytest.approx(
        weights @ weights / 2 + hinge_loss @ hinge_loss
    )


def test_station_models_converge_on_their_own_training_rows(spark, odd_dir, output):
    predictions = models.fit_station_models(spark, odd_dir, output.path).toPandas()
    probability = predictions.set_index("row_id")["probability"]
    imputed_pdf = run_sql(IMPUTED_ROWS, odd_dir).to_pandas()
    assert column(stored(output / "without_model"), "station") == ["no values"]

    feature_cols, n_checked = list(FEATURES), 0
    for model in records(stored(output / "station_models")):
        pdf = imputed_pdf[imputed_pdf["station"] == model["station"]].copy()
        train_pdf = pdf.query("split_name == 'train'")[feature_cols]
        pdf[feature_cols] = (pdf[feature_cols] - train_pdf.mean()) / train_pdf.std(
            ddof=0
        )
        pdf = pdf[pdf["target_rain"].isin([0, 1])].dropna(subset=feature_cols)
        weights = np.array([model[term] for term in TERMS])
        gradient = logistic_gradient(
            *build_design_matrix(pdf.query("split_name == 'train'"), feature_cols),
            weights,
        )
        assert np.abs(gradient).max() < 1e-4
        expected = 1 / (
            1 + np.exp(-build_design_matrix(pdf, feature_cols)[0] @ weights)
        )
        np.testing.assert_allclose(probability[pdf["row_id"]], expected)
        n_checked += len(pdf)
    assert n_checked == len(predictions) > 0


def test_distributed_station_fit_matches_single_task_fit(spark, odd_dir):
    train_df = spark.createDataFrame(load_examples(odd_dir).drop(columns="ts"))
    single_task_weights, mixed_weights = (
        column(fit_per_station(train_df, limit), "coefficients", "station")
        for limit in (999, 45)
    )
    np.testing.assert_allclose(mixed_weights, single_task_weights, atol=1e-6)


def test_leaf_probability_equals_training_rain_rate(spark, small_dir):
    predictions = models.predict_decision_tree(spark, small_dir).toPandas()
    rain_rates = (
        predictions.query("split_name == 'train'")
        .groupby("leaf_no")["target_rain"]
        .mean()
    )
    assert (
        len(predictions) == len(load_examples(small_dir)) and 1 < len(rain_rates) <= 16
    )
    np.testing.assert_allclose(
        predictions["probability"], rain_rates[predictions["leaf_no"]]
    )
    assert_beats_baseline(predictions)


def test_random_forest_predictions_match_after_reload(spark, small_dir):
    predictions = models.predict_random_forest(spark, small_dir).toPandas()
    np.testing.assert_allclose(
        predictions["probability"], predictions["reloaded_probability"]
    )
    assert_beats_baseline(predictions)


def test_random_forest_depends_only_on_training_rows(spark, odd_dir, tmp_path):
    train_rows = [
        row
        for row in generate_edge_case_tables()["prepared_rows"]
        if row["split_name"] == "train"
    ]
    reversed_dir = write_tables(tmp_path, prepared_rows=train_rows[::-1])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        train_only_df = models.predict_random_forest(spark, reversed_dir)
    expected_df = models.predict_random_forest(spark, odd_dir).where(
        "split_name = 'train'"
    )
    assert_same_rows(train_only_df, expected_df)


def test_kernel_svm_beats_baseline(spark, small_dir):
    assert_beats_baseline(models.predict_kernel_svm(spark, small_dir).toPandas())


def test_kernel_svm_learns_nonlinear_decision_boundary(spark, tmp_path):
    rows = [
        {
            "row_id": n,
            "station": "A",
            "split_name": "train" if n < 400 else "test",
            "ts": START,
            **dict.fromkeys(FEATURES, 1.0),
            "temperature": x,
            "wind_speed": y,
            "target_rain": int(x * x + y * y < 1.4),
        }
        for n, (x, y) in enumerate(
            np.random.default_rng(4).normal(size=(600, 2)).round(1)
        )
    ]
    scored_df = models.predict_kernel_svm(
        spark, write_tables(tmp_path, prepared_rows=rows)
    )
    n_correct = scored_df.where(
        "split_name = 'test' AND predicted = target_rain"
    ).count()
    assert n_correct > 0.9 * 200


def test_importances_sum_to_one_and_favour_informative_features(spark, small_dir):
    ranked = records(models.check_unused_features(spark, small_dir), "rank_no")
    names = [row["feature"] for row in ranked]
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)
    assert max(names.index("pressure"), names.index("humidity")) < names.index(
        "wind_bearing"
    )
    assert all(row["unused"] == (row["importance"] < 1 / 30) for row in ranked)


def test_weak_segments_meet_min_share_and_do_not_exceed_overall_accuracy(
    spark, odd_dir
):
    segments = records(models.check_weak_segments(spark, odd_dir, min_share=0.2))
    assert len(segments) == 15
    assert all(
        s["share"] >= 0.2 and s["accuracy"] <= s["overall_accuracy"] for s in segments
    )


def test_model_inputs_combine_encoded_and_scaled_features(spark, odd_dir):
    inputs_df = features.model_input_table(spark, odd_dir)
    actual_df = inputs_df.select(
        "row_id",
        F.array(inputs_df.colRegex("`cat__is_rain.*`"))
        .cast("array<int>")
        .alias("rain_vector"),
        F.array(inputs_df.colRegex("`cat__ts_month.*`"))
        .cast("array<int>")
        .alias("month_vector"),
        *[F.col(f"num__{name}").alias(f"z_{name}") for name in FEATURES],
    )
    expected_sql = (
        f"FROM ({ONE_HOT_CALENDAR}) JOIN ({ENGINEER_FEATURES}) USING (row_id)"
    )
    assert_same_rows(
        actual_df, run_sql(expected_sql, odd_dir).select(actual_df.columns)
    )


def test_rejects_unknown_predictors():
    with pytest.raises(ValueError, match="categorical"):
        Predictors(categorical=["target_rain"])


def test_fitted_state_and_incomplete_rows_are_stored(spark, odd_dir, output):
    features.engineer_features(spark, odd_dir, output.path)
    features.one_hot_calendar(spark, odd_dir, output.path)
    assert list((output / "scaling/v1").read_json("scaling.json")["means"]) == list(
        FEATURES
    )
    assert "no values" in column(stored(output / "incomplete"), "station")
    categories = (output / "categories/v1").read_json("categories.json")
    assert categories["is_rain"] == {
        "is_rain_0": 0,
        "is_rain_1": 1,
        "is_rain_null": None,
    }


def test_input_example_sampling_is_uniform_and_deterministic(spark, tmp_path):
    rows = [
        {"row_id": n, "station": str(n // 10), "split_name": "train", "ts": START}
        for n in range(10_002)
    ]
    rows.append({**rows[-1], "row_id": -1, "split_name": "test"})
    sample_df, reversed_sample_df = (
        features.sample_input_example(
            spark, write_tables(tmp_path / name, prepared_rows=ordered)
        )
        for name, ordered in [("forwards", rows), ("backwards", rows[::-1])]
    )
    assert_same_rows(sample_df, reversed_sample_df)
    row_ids = np.array(column(sample_df, "row_id"))
    assert len(set(row_ids)) == 3002 and row_ids.min() >= 0
    assert np.abs(np.bincount(row_ids % 10) - 300).max() < 60
