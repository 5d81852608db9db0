"""Compare operators with brute-force implementations on small generated inputs."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mizzle.operators import ordered
from mizzle.operators.columns import drop_columns, union_by_name
from mizzle.operators.encoding import MAX_CATEGORIES, OneHot
from mizzle.operators.filling import forward_fill, backfill_first_rows, interpolate
from mizzle.operators.hot_keys import NUM_SALTS_COL, HotKeys
from mizzle.operators.joins import as_of_join, salted_join
from mizzle.operators.neighbours import isolation, find_nearest_neighbours
from mizzle.operators.ordered import Ordered
from mizzle.operators.statistics import describe, compute_histogram
from mizzle.operators.weak_segments import find_weakest_segments
from mizzle.schema import FEATURES
from mizzle.sources.tables import create_literal_df
from tests.comparison import assert_same_rows
from tests.tables import column, hour, records

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
nullable_value_lists = st.lists(
    st.none() | st.integers(-3, 9).map(float), min_size=1, max_size=40
)


def make_ordered_series(spark, values, value_col="v") -> Ordered:
    """Build a single time series, spaced so that every third row starts a new block."""
    rows = [
        {"key": 1, "ts": hour(n * 700), value_col: value}
        for n, value in enumerate(values)
    ]
    df = create_literal_df(spark, rows, f"key int, ts timestamp, {value_col} double")
    return Ordered.by_hour(df, ["key"])


def assert_same_values(actual: list, expected: pd.Series) -> None:
    np.testing.assert_allclose(np.array(actual, dtype=float), expected, atol=1e-12)


@few_examples
@given(values=nullable_value_lists, by_range=st.booleans())
def test_scan_aggregates_across_block_boundaries(spark, values, by_range):
    series = make_ordered_series(spark, values)
    value = F.col("v")
    if by_range:
        series = Ordered.by_range(series.rows, ["key"], ["ts"])
    agg_names = [
        "previous",
        "following",
        "earliest",
        "max_before",
        "sum_before",
        "total",
    ]
    actual = records(
        series.scan({name: getattr(ordered, name)(value) for name in agg_names}), "ts"
    )

    assert len(actual) == len(values)
    for n, row in enumerate(actual):
        before, after, non_null = (
            [v for v in part if v is not None]
            for part in (values[:n], values[n + 1 :], values)
        )
        assert row["previous"] == next(reversed(before), None)
        assert row["following"] == next(iter(after), None)
        assert row["earliest"] == next(iter(non_null), None)
        assert row["max_before"] == max(before, default=None)
        assert row["sum_before"] == sum(before)
        assert row["total"] == (sum(non_null) if non_null else None)


@few_examples
@given(values=nullable_value_lists)
def test_forward_fill_imputes_nulls_then_zero_readings(spark, values):
    filled_df = forward_fill(
        make_ordered_series(spark, values, "humidity"), ["humidity"]
    )
    expected = pd.Series(values, dtype=float).ffill().bfill().replace(0, np.nan).ffill()
    assert_same_values(column(filled_df, "humidity", "ts"), expected)


@few_examples
@given(values=nullable_value_lists)
def test_linear_interpolation(spark, values):
    filled_df = interpolate(make_ordered_series(spark, values), ["v"])
    assert_same_values(
        column(filled_df, "v", "ts"), pd.Series(values, dtype=float).interpolate()
    )


def test_nearest_interpolation_prefers_earlier_value_and_does_not_extrapolate(spark):
    series = make_ordered_series(spark, [None, 1.0, None, None, None, 2.0, None])
    assert column(interpolate(series, [], ["v"]), "v", "ts") == [
        None,
        1,
        1,
        1,
        2,
        2,
        None,
    ]


def test_backfill_applies_only_to_first_rows(spark):
    series = make_ordered_series(spark, [1.0, None, None, None, None, 2.0])
    assert column(backfill_first_rows(series, ["v"], 3), "v", "ts") == [
        1,
        2,
        2,
        None,
        None,
        2,
    ]


@few_examples
@given(values=nullable_value_lists)
def test_summary_statistics_match_pandas(spark, values):
    histogram_df = compute_histogram(
        make_ordered_series(spark, values, "value").rows, ["key"]
    )
    (actual,) = records(describe(histogram_df, ["key"]))
    names = [
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    ]
    assert_same_values(
        [actual[name] for name in names], pd.Series(values, dtype=float).describe()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    df = spark.range(200).select("id", F.least("id", F.lit(9)).alias("key"))
    lookup_df = spark.range(14).select(
        F.expr("int(id % 7 + 5) AS key"), F.col("id").alias("found")
    )
    joined_df = salted_join(df, lookup_df, ["key"], "id", how, rows_per_lane=20)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_only_hot_keys_get_multiple_salts(spark):
    df = spark.range(103).select(F.least("id", F.lit(3)).alias("key"))
    salt_counts_df = HotKeys(df, ["key"], rows_per_lane=20).with_lanes(df.distinct())
    assert column(salt_counts_df, NUM_SALTS_COL, "key") == [1, 1, 1, 5]


def test_hot_key_is_forward_filled_across_blocks(spark):
    sparse_value_expr = "if(id % 70000 = 5, id, null) AS v"
    df = spark.range(150_000).selectExpr("least(id, 1) AS key", "id", sparse_value_expr)
    filled_df = forward_fill(Ordered.by_serial(df, ["key"], "id"), ["v"])
    assert column(filled_df.groupBy("v").count(), "count", "v") == [
        70_004,
        70_000,
        9_995,
        1,
    ]


def test_as_of_join_matches_latest_change_at_or_before_row(spark):
    schema = "key int, at int, n int, v string"
    changes = [
        (1, None, 0, "start"),
        (1, 5, 2, "late"),
        (1, 5, 1, "early"),
        (2, 7, 3, "other"),
    ]
    rows = [(1, 4, 0, None), (1, 5, 0, None), (1, 9, 0, None), (2, 6, 0, None)]
    rows = spark.createDataFrame(rows, schema)
    changes = spark.createDataFrame(changes, schema)
    joined_df = as_of_join(
        rows.drop("v"), changes, ["key"], ("at", "n"), ("at", "n"), "v"
    )
    assert column(joined_df, "v", "key", "at") == ["start", "late", "late", None]


def test_neighbours_are_exact_across_cells(spark):
    rng = np.random.default_rng(1)
    station_points = {
        "spread": rng.normal(size=(300, 3)),
        "tied": np.vstack(
            [np.zeros((90, 3)), rng.integers(0, 3, size=(90, 3)), [[50, 0, 0]]]
        ),
        "few": rng.normal(size=(3, 3)),
        "alone": np.zeros((1, 3)),
    }
    rows = [
        {"station": station, "point_id": n, "point": point}
        for station, points in station_points.items()
        for n, point in enumerate(points.tolist())
    ]
    points_df = create_literal_df(
        spark, rows, "station string, point_id long, point array<double>"
    )
    neighbours_df = find_nearest_neighbours(
        points_df, dimensions=3, k=5, cell_points=40
    )

    actual = records(neighbours_df)
    assert len(actual) == len(rows)
    for row in actual:
        points = station_points[row["station"]]
        distances = np.linalg.norm(points - points[row["point_id"]], axis=1)
        neighbour_ids = [neighbour["point_id"] for neighbour in row["neighbours"]]
        assert row["point_id"] not in neighbour_ids and len(set(neighbour_ids)) == len(
            neighbour_ids
        )
        np.testing.assert_allclose(
            distances[neighbour_ids], np.sort(distances)[1:6], atol=1e-9
        )

    scores = records(isolation(neighbours_df))
    top_outlier = max(scores, key=lambda row: row["isolation"] or 0)
    assert (top_outlier["station"], top_outlier["point_id"]) == ("tied", 180)


def test_detects_injected_weak_segment(spark):
    pdf = pd.DataFrame(np.random.default_rng(2).random((4000, 6)), columns=FEATURES)
    pdf["visibility"] = 1.0
    pdf["hit"] = ~((pdf["humidity"] > 0.7) & pdf["pressure"].between(0.2, 0.5))
    segments = records(find_weakest_segments(spark.createDataFrame(pdf)), "accuracy")

    weakest = segments[0]
    assert (weakest["feature_a"], weakest["feature_b"]) == ("humidity", "pressure")
    assert weakest["is_weak"] and weakest["accuracy"] < 0.1
    assert len(segments) == 15
    for segment in segments:
        subset = pdf
        for side in "ab":
            lower = segment[f"lower_{side}"] or -1
            upper = segment[f"upper_{side}"] or 2
            subset = subset[
                subset[segment[f"feature_{side}"]].between(lower, upper, "right")
            ]
        assert len(subset) == segment["n_rows"] >= 200
        assert subset["hit"].mean() == pytest.approx(segment["accuracy"])


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="categories"):
        OneHot.fit(spark.range(MAX_CATEGORIES + 1), ["id"])


def test_drop_columns_rejects_missing_column(spark):
    with pytest.raises(ValueError, match="lacks the columns: other"):
        drop_columns(spark.range(1), ["other"])


def test_union_aligns_columns_by_name(spark):
    union_df = union_by_name(spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 3 c, 4 a"))
    assert records(union_df, "a") == [
        {"a": 1, "b": 2, "c": None},
        {"a": 4, "b": None, "c": 3},
    ]
