"""Data integrity checks for readings, labels and training data."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.functions.labels import rain_code
from mizzle.functions.scores import outcome
from mizzle.functions.text import base_form, has_only_symbols, is_null_token, is_numeric
from mizzle.operators.joins import salted_join
from mizzle.operators.ordered import Ordered, earliest, shuffled_by, total
from mizzle.operators.statistics import (
    compute_correlations,
    compute_feature_histogram,
    compute_tukey_fences,
    compute_histogram,
    aggregate_per_column,
)
from mizzle.schema import DRY_LABELS, FEATURES, RAIN_LABEL, SERIES_VALUE_COLUMNS
from mizzle.sources.folders import materialize

# Maximum metric value at which each integrity check still passes.
INTEGRITY_THRESHOLDS = {
    "single_value": 0.0,
    "duplicates": 0.05,
    "mixed_nulls": 1.0,
    "special_characters": 0.001,
    "string_mismatch": 0.0,
    "feature_correlation": 0.9,
}
# A minority type is treated as noise below this range and as intentional above it.
MIXED_TYPE_RATIO_BOUNDS = (0.01, 0.1)
LEAKAGE_CORRELATION_THRESHOLD = 0.8
FENCE_TOLERANCE = 1e-9


def build_integrity_report(hourly_df: DataFrame) -> DataFrame:
    """Return one row per station and check, with its outcome and the station's overall result."""
    hourly_df = materialize(hourly_df.select("station", *SERIES_VALUE_COLUMNS))
    correlations_df = compute_correlations(
        hourly_df, ["station"], combinations(FEATURES, 2)
    )
    max_correlation = F.max(F.abs("correlation")).alias("feature_correlation")
    metrics_df = (
        _compute_row_metrics(hourly_df)
        .join(_compute_label_metrics(hourly_df), "station")
        .join(correlations_df.groupBy("station").agg(max_correlation), "station")
        .withColumn(
            "single_value", F.col("constant_features") + F.col("constant_label")
        )
    )
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(name).cast("double").alias("measured"),
            F.lit(threshold).alias("threshold"),
            outcome(F.col(name), F.col(name) <= threshold).alias("outcome"),
        )
        for name, threshold in INTEGRITY_THRESHOLDS.items()
    ]
    suite_passed = ~F.array_contains("checks.outcome", "failed")
    checks_df = metrics_df.withColumn("checks", F.array(*checks))
    return checks_df.select(
        "station", F.inline("checks"), suite_passed.alias("suite_passed")
    )


def _compute_row_metrics(hourly_df: DataFrame) -> DataFrame:
    row_counts_df = hourly_df.groupBy("station", *SERIES_VALUE_COLUMNS).agg(
        F.count("*").alias("n")
    )
    constant_flags = [
        F.when(F.min(name) == F.max(name), 1).otherwise(0) for name in FEATURES
    ]
    return row_counts_df.groupBy("station").agg(
        sum(constant_flags).alias("constant_features"),
        ((F.sum("n") - F.count("*")) / F.sum("n")).alias("duplicates"),
    )


def _compute_label_metrics(hourly_df: DataFrame) -> DataFrame:
    label = F.col("weather")
    label_counts_df = hourly_df.groupBy("station", label).agg(F.count("*").alias("n"))
    base_forms_df = label_counts_df.groupBy(
        "station", base_form(label).alias("base_form")
    ).agg(
        F.sum("n").alias("n"),
        F.count(label).alias("n_spellings"),
        F.count_if(label.isNull() | is_null_token(label)).alias("n_null_kinds"),
        F.sum(F.when(has_only_symbols(label), F.col("n")).otherwise(0)).alias(
            "n_symbols"
        ),
    )
    is_mismatch = F.col("base_form").isNotNull() & (F.col("n_spellings") > 1)
    return base_forms_df.groupBy("station").agg(
        (F.sum("n_spellings") == 1).cast("int").alias("constant_label"),
        F.sum("n_null_kinds").alias("mixed_nulls"),
        (F.sum("n_symbols") / F.sum("n")).alias("special_characters"),
        F.count_if(is_mismatch).alias("string_mismatch"),
    )


def find_duplicate_rows(hourly_df: DataFrame) -> DataFrame:
    """Find groups of rows with identical values per station. All-null rows form one group."""
    groups_df = hourly_df.groupBy("station", *SERIES_VALUE_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return groups_df.filter(F.col("n_rows") > 1)


def find_invalid_labels(observations_df: DataFrame) -> DataFrame:
    """Find each station's labels with no rain code, with the reason (``flaw``) and row count."""
    label = F.col("weather_conditions")
    known_forms = [known.replace("_", "") for known in (RAIN_LABEL, *DRY_LABELS)]
    reason = (
        F.when(is_null_token(label), "null_word")
        .when(has_only_symbols(label), "symbols")
        .when(is_numeric(label), "number")
        .when(base_form(label).isin(*known_forms), "misspelt")
        .otherwise("unknown")
    )
    invalid_df = observations_df.filter((label != "") & rain_code(label).isNull())
    return invalid_df.groupBy("station", label).agg(
        reason.alias("flaw"), F.count("*").alias("n_rows")
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find distinct spellings in a string column that normalize to the same base form."""
    station_counts_df = df.groupBy(F.col(column).alias("spelling"), "station").count()
    spellings_df = (
        station_counts_df.groupBy("spelling")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_stations"))
        .withColumns(
            {"base_form": base_form(F.col("spelling")), "rarity": -F.col("n_rows")}
        )
    )
    # Materialize to prevent predicate pushdown, so the filter's regex runs only once per spelling.
    non_null_df = materialize(spellings_df).filter(F.col("base_form").isNotNull())
    stats_df = Ordered.by_range(
        non_null_df, ["base_form"], ["rarity", "spelling"]
    ).scan(
        {
            "n_spellings": total(F.lit(1)),
            "form_rows": total(F.col("n_rows")),
            "usual_spelling": earliest(F.col("spelling")),
        }
    )
    share = (F.col("n_rows") / F.col("form_rows")).alias("share")
    variants_df = stats_df.filter(F.col("n_spellings") > 1)
    return variants_df.select(
        "spelling", "base_form", "n_rows", "n_stations", share, "usual_spelling"
    )


def detect_mixed_types(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count numeric and text values per group and non-empty column, and flag suspicious ratios."""
    counts_df = aggregate_per_column(
        df,
        group_keys,
        columns,
        lambda text: {
            "n_numbers": F.count_if(is_numeric(text)),
            "n_values": F.count(text),
        },
        "field_name",
    )
    n_texts = F.col("n_values") - F.col("n_numbers")
    minority_ratio = F.least("n_numbers", n_texts) / F.col("n_values")
    lower_bound, upper_bound = MIXED_TYPE_RATIO_BOUNDS
    return counts_df.filter(F.col("n_values") > 0).select(
        *group_keys,
        "field_name",
        "n_numbers",
        n_texts.alias("n_texts"),
        minority_ratio.alias("rare_share"),
        ((minority_ratio <= lower_bound) | (minority_ratio >= upper_bound)).alias(
            "passed"
        ),
    )


def find_length_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find string lengths outside each column's Tukey fences, with an example of each."""
    strings_df = df.unpivot([], list(columns), "column_name", "text").filter(
        F.col("text") != ""
    )
    lengths_df = strings_df.select(
        "column_name", F.length("text").cast("double").alias("value")
    )
    fences_df = compute_tukey_fences(
        compute_histogram(lengths_df, ["column_name"]), ["column_name"]
    )
    length = F.length("text")
    # The fences are small enough to broadcast: one row per checked column.
    return (
        strings_df.join(F.broadcast(fences_df), "column_name")
        .filter(~length.between(F.col("lower_fence"), F.col("upper_fence")))
        .groupBy("column_name", length.alias("text_length"))
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") / F.max("n_values")).alias("share"),
            F.max("lower_fence").alias("lower_fence"),
            F.max("upper_fence").alias("upper_fence"),
            F.min("text").alias("example"),
        )
    )


def find_iqr_outliers(series: Ordered) -> DataFrame:
    """Find hourly values outside the Tukey fences for their station and feature."""
    hourly_df = materialize(
        series.rows.select("station", series.block, "ts", *FEATURES)
    )
    partitioned_df = shuffled_by(hourly_df, ["station", series.block], series.n_tasks)
    histogram_df = compute_feature_histogram(replace(series, rows=partitioned_df))
    fences_df = compute_tukey_fences(
        histogram_df, ["station", "feature"], series.n_tasks
    )
    # Pack each station's six fence pairs into one row to join per row rather than per value.
    entries = F.collect_list(
        F.struct("feature", F.struct("lower_fence", "upper_fence"))
    )
    station_fences_df = fences_df.groupBy("station").agg(
        F.map_from_entries(entries).alias("of")
    )
    joined_df = salted_join(hourly_df, station_fences_df, ["station"], "ts")
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("observed"),
            *[
                F.col("of")[name][fence].alias(fence)
                for fence in ("lower_fence", "upper_fence")
            ],
        )
        for name in FEATURES
    ]
    observed = F.col("observed")
    excess = F.greatest(
        F.col("lower_fence") - observed, observed - F.col("upper_fence")
    )
    unpivoted_df = joined_df.select(
        "station", "ts", F.inline(F.array(*feature_structs))
    )
    return unpivoted_df.filter(excess > FENCE_TOLERANCE)


def find_conflicting_labels(prepared_df: DataFrame) -> DataFrame:
    """Find groups of rows per station with identical features but different target labels."""
    target = F.col("target_rain")
    labelled_df = prepared_df.filter(target.isin(0, 1))
    groups_df = labelled_df.groupBy("station", *FEATURES).agg(
        F.min("row_id").alias("first_row_id"),
        F.count_if(target == 1).alias("n_rain"),
        F.count_if(target == 0).alias("n_dry"),
    )
    conflicts_df = materialize(
        groups_df.filter((F.col("n_rain") > 0) & (F.col("n_dry") > 0))
    )
    station_counts_df = labelled_df.groupBy("station").agg(
        F.count("*").alias("station_rows")
    )
    share = ((F.col("n_rain") + F.col("n_dry")) / F.col("station_rows")).alias("share")
    joined_df = salted_join(
        conflicts_df, station_counts_df, ["station"], "first_row_id"
    )
    return joined_df.select(
        "first_row_id", "station", *FEATURES, "n_rain", "n_dry", share
    )


def compute_label_correlation(prepared_df: DataFrame) -> DataFrame:
    """Compute each feature's correlation with the target per split, to detect target leakage."""
    target = F.col("target_rain")
    df = prepared_df.withColumn(
        "target", F.when(target.isin(0, 1), target.cast("double"))
    )
    correlations_df = compute_correlations(
        df, ["split_name"], [(name, "target") for name in FEATURES]
    )
    return correlations_df.select(
        "split_name",
        F.col("column_a").alias("feature"),
        "n_pairs",
        "correlation",
        (F.abs("correlation") < LEAKAGE_CORRELATION_THRESHOLD).alias("passed"),
    )
