"""Training pipelines avoid redundant passes over the data."""

from unittest.mock import Mock

from mizzle.learning.examples import Examples
from mizzle.learning.inputs import Predictors
from mizzle.operators import grid, metrics
from mizzle.operators.splits import SplitConfig, label_and_split
from mizzle.plans import training
from mizzle.sources.tables import read_table


def test_examples_match_resampled_series_without_grid_join(spark, odd_dir, monkeypatch):
    def collect_examples(labelled_df):
        examples = Examples.of_series(
            labelled_df, predictors=Predictors(categorical=["is_rain"])
        )
        sort_keys = [("station", "ascending"), ("ts", "ascending")]
        return examples.rows.toArrow().sort_by(sort_keys).to_pylist()

    expected = collect_examples(
        label_and_split(
            grid.resample_hourly(read_table(spark, odd_dir, "observations"))
        )
    )
    monkeypatch.delattr(grid, "lay_on_grid")
    assert (
        expected
        and collect_examples(
            training._load_labelled_series(spark, odd_dir, SplitConfig())
        )
        == expected
    )


def test_fitted_and_reloaded_models_are_evaluated_in_single_pass(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(metrics, "scores", Mock(wraps=metrics.scores))
    assert training.train_and_compare(spark, tiny_dir).count() == 12
    (call,) = metrics.scores.call_args_list
    assert call.args[0].select("model_no").distinct().count() == 8
