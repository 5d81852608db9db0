"""DuckDB SQL equivalents of the data quality checks' results."""

from itertools import combinations

from mizzle.plans.buckets_sql import TEXT_RECORDS
from mizzle.plans.common_sql import (
    FEATURE_LIST,
    PREPARED_ROWS,
    expand_template,
    unpivot,
    pearson,
)
from mizzle.plans.ingestion_sql import INGEST_HOURLY
from mizzle.schema import FEATURES, SERIES_VALUE_COLUMNS, SOURCE_FIELDS

_NORMALIZED_LABEL = (
    r"nullif(regexp_replace(lower(weather), '[^\p{L}\p{Nd}]', '', 'g'), '')"
)
_HAS_NO_ALPHANUMERIC = r"NOT regexp_matches(weather, '[\p{L}\p{Nd}]')"
_IS_NULL_PLACEHOLDER = (
    "lower(trim(weather, ' ')) IN ('null', 'none', 'nan', 'na', 'n/a')"
)
_NUMBER_PATTERN = r"'[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'"
_FENCES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"""
_CORRELATIONS = ", ".join(f"abs({pearson(a, b)})" for a, b in combinations(FEATURES, 2))

DATA_INTEGRITY_REPORT = f"""
WITH hourly AS ({INGEST_HOURLY}),
labelled AS (
    SELECT *, count(DISTINCT weather) OVER (PARTITION BY station, base_form) AS n_spellings
    FROM (SELECT *, {_NORMALIZED_LABEL} AS base_form FROM hourly)),
measures AS (
    SELECT station, {expand_template("(count(DISTINCT @) = 1)::INT", SERIES_VALUE_COLUMNS, " + ")} AS single_value,
           (count(*) - count(DISTINCT ({FEATURE_LIST}, weather))) / count(*) AS duplicates,
           count(DISTINCT weather) FILTER (WHERE {_IS_NULL_PLACEHOLDER})
               + bool_or(weather IS NULL)::INT AS mixed_nulls,
           count(*) FILTER (WHERE {_HAS_NO_ALPHANUMERIC}) / count(*) AS special_characters,
           count(DISTINCT base_form) FILTER (WHERE n_spellings > 1) AS string_mismatch,
           greatest({_CORRELATIONS}) AS feature_correlation
    FROM labelled GROUP BY station),
checks AS (
    SELECT station,
           unnest(['single_value', 'duplicates', 'mixed_nulls', 'special_characters',
                   'string_mismatch', 'feature_correlation']) AS check_name,
           unnest([single_value, duplicates, mixed_nulls, special_characters,
                   string_mismatch, feature_correlation]::DOUBLE[]) AS measured,
           unnest([0, 0.05, 1, 0.001, 0, 0.9]::DOUBLE[]) AS threshold
    FROM measures),
decided AS (
    SELECT *, CASE WHEN measured IS NULL THEN 'not_run' WHEN measured <= threshold THEN 'passed'
                   ELSE 'failed' END AS outcome
    FROM checks)
SELECT *, bool_and(outcome <> 'failed') OVER (PARTITION BY station) AS suite_passed FROM decided"""

CHECK_LABEL_VARIANTS = f"""
WITH spellings AS (
    SELECT weather AS spelling, {_NORMALIZED_LABEL} AS base_form, count(*) AS n_rows,
           count(DISTINCT station) AS n_stations
    FROM (SELECT station, weather_conditions AS weather FROM observations) GROUP BY weather)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY base_form) AS share,
       first_value(spelling) OVER (PARTITION BY base_form ORDER BY n_rows DESC, spelling)
           AS usual_spelling
FROM spellings WHERE base_form IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY base_form) > 1"""

CHECK_UNUSABLE_LABELS = f"""
SELECT station, weather AS weather_conditions,
       CASE WHEN {_IS_NULL_PLACEHOLDER} THEN 'null_word' WHEN {_HAS_NO_ALPHANUMERIC} THEN 'symbols'
            WHEN regexp_full_match(weather, {_NUMBER_PATTERN}) THEN 'number'
            WHEN {_NORMALIZED_LABEL} IN ('rain', 'snow', 'clear', 'norain') THEN 'misspelt'
            ELSE 'unknown' END AS flaw,
       count(*) AS n_rows
FROM (SELECT station, weather_conditions AS weather FROM observations)
WHERE weather NOT IN ('', 'rain', 'snow', 'clear', 'no_rain') GROUP BY station, weather"""

CHECK_DUPLICATE_ROWS = f"""
SELECT station, {FEATURE_LIST}, weather, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({INGEST_HOURLY}) GROUP BY ALL HAVING count(*) > 1"""

CHECK_MIXED_TYPES = f"""
WITH records AS ({TEXT_RECORDS})
SELECT station, field_name,
       count(*) FILTER (WHERE regexp_full_match(value, {_NUMBER_PATTERN})) AS n_numbers,
       count(*) - n_numbers AS n_texts, least(n_numbers, n_texts) / count(*) AS rare_share,
       NOT (rare_share > 0.01 AND rare_share < 0.1) AS passed
FROM ({unpivot("records", "station", SOURCE_FIELDS, "field_name")})
WHERE value IS NOT NULL GROUP BY station, field_name"""

_TEXT_COLUMNS = ["obs_time", "station", "weather_conditions"]

CHECK_STRING_LENGTH = f"""
WITH lengths AS (
    SELECT column_name, t.value AS text, length(t.value) AS value
    FROM ({unpivot("observations", "s_no", _TEXT_COLUMNS, "column_name")}) t WHERE t.value <> ''),
fences AS (SELECT column_name, count(*) AS n_values, {_FENCES} FROM lengths GROUP BY column_name)
SELECT column_name, value::INT AS text_length, count(*) AS n_rows, count(*) / n_values AS share,
       lower_fence, upper_fence, min(text) AS example
FROM lengths JOIN fences USING (column_name) WHERE value < lower_fence OR value > upper_fence
GROUP BY column_name, value, n_values, lower_fence, upper_fence"""

CHECK_OUTLIER_FENCES = f"""
WITH hourly AS ({INGEST_HOURLY}),
cells AS ({unpivot("hourly", "station, ts", FEATURES)}),
fences AS (SELECT station, feature, {_FENCES} FROM cells GROUP BY station, feature)
SELECT station, ts, feature, value AS observed, lower_fence, upper_fence
FROM cells JOIN fences USING (station, feature)
WHERE value < lower_fence - 1e-9 OR value > upper_fence + 1e-9"""

CHECK_CONFLICTING_LABELS = f"""
SELECT min(row_id) AS first_row_id, station, {FEATURE_LIST},
       count(*) FILTER (WHERE target_rain = 1) AS n_rain,
       count(*) FILTER (WHERE target_rain = 0) AS n_dry,
       count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM ({PREPARED_ROWS}) WHERE target_rain IN (0, 1) GROUP BY station, {FEATURE_LIST}
QUALIFY n_rain > 0 AND n_dry > 0"""

CHECK_LABEL_CORRELATION = f"""
WITH prepared AS (
    SELECT *, CASE WHEN target_rain IN (0, 1) THEN target_rain END AS target FROM ({PREPARED_ROWS}))
SELECT split_name, feature, count(value + target) AS n_pairs,
       {pearson("value", "target")} AS correlation, abs(correlation) < 0.8 AS passed
FROM ({unpivot("prepared", "split_name, target", FEATURES)}) GROUP BY split_name, feature"""
