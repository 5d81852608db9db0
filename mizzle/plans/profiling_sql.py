"""DuckDB reference queries for the exact profiling jobs."""

from mizzle.plans.common_sql import TIMESTAMPED_OBSERVATIONS, unpivot, pearson
from mizzle.plans.ingestion_sql import INGEST_HOURLY
from mizzle.schema import FEATURES, MEASUREMENT_COLUMNS

_TYPED_COLUMNS = [
    ("s_no", "bigint", "s_no"),
    *[(name, "string", f"nullif({name}, '')") for name in ("obs_time", "station")],
    *[
        (name, "double", f"CASE WHEN NOT isnan({name}) THEN {name} END")
        for name in MEASUREMENT_COLUMNS
    ],
    ("weather_conditions", "string", "nullif(weather_conditions, '')"),
]

PROFILE_COLUMNS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
       count({value_expr}) AS n_filled, n_rows - n_filled AS n_null,
       count(DISTINCT {value_expr}) + (n_null > 0)::INT AS n_distinct
FROM observations""" for name, data_type, value_expr in _TYPED_COLUMNS)

DESCRIBE_FEATURES = f"""
WITH hourly AS ({INGEST_HOURLY})
SELECT station, feature, count(value) AS n_values, count(*) - count(value) AS n_null,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM ({unpivot("hourly", "station", FEATURES)}) GROUP BY station, feature"""

CORRELATION_MATRIX = f"WITH readings AS ({TIMESTAMPED_OBSERVATIONS})" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count({a} + {b}) AS n_pairs,
       {pearson(a, b)} AS correlation
FROM readings""" for a in MEASUREMENT_COLUMNS for b in MEASUREMENT_COLUMNS
)

LABEL_COUNTS = """
SELECT station,
       (row_number() OVER (PARTITION BY station ORDER BY n_rows DESC, weather NULLS LAST))::INT
           AS rank_no,
       weather, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY station) AS share
FROM (SELECT station, nullif(weather_conditions, '') AS weather, count(*) AS n_rows
      FROM observations GROUP BY ALL)"""

YEARLY_SLICES = f"""
WITH hourly AS ({INGEST_HOURLY}),
years AS (SELECT DISTINCT station, year(ts)::INT AS slice_year FROM hourly),
sliced AS (
    SELECT * FROM hourly JOIN years USING (station)
    WHERE ts BETWEEN make_date(slice_year, 1, 1) AND make_date(slice_year + 1, 1, 1))
SELECT station, slice_year, feature, count(*) AS n_hours, count(value) AS n_values,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM ({unpivot("sliced", "station, slice_year", FEATURES)}) GROUP BY ALL"""
