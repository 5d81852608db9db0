"""DuckDB SQL fragments shared by the job queries. Timestamps are timezone-naive UTC."""

from collections.abc import Iterable

from mizzle.schema import FEATURES, MEASUREMENT_COLUMNS, SERIES_SOURCE_COLUMNS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def to_utc(column: str) -> str:
    """Build SQL that converts a timestamp column to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a station's timestamp string, returning null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({column},
            '\\d{{4}}-\\d\\d-\\d\\d[ T]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(Z|[+-]\\d\\d:[0-5]\\d)?')
        AND substr({column}, 21) <= '18:00' AND left({column}, 4) <> '0000'
        THEN try_cast(left({column}, 19) AS TIMESTAMP) - to_minutes(coalesce(
            (try_cast(substr({column}, 21, 2) AS INT) * 60 + try_cast(substr({column}, 24, 2) AS INT))
            * CASE substr({column}, 20, 1) WHEN '-' THEN -1 ELSE 1 END, 0)) END"""


def rain_code(label: str) -> str:
    """Build SQL that encodes a weather label as 1 for rain, 0 for no rain and null if unknown."""
    return f"""CASE WHEN {label} = 'rain' THEN 1
        WHEN {label} IN ('snow', 'clear', 'no_rain') THEN 0 END"""


def unpivot(
    table: str,
    id_columns: str,
    value_columns: Iterable[str],
    variable_column: str = "feature",
) -> str:
    """Build SQL that unpivots ``value_columns`` to long format, with their values in ``value``."""
    return expand_template(
        f"SELECT {id_columns}, '@' AS {variable_column}, @ AS value FROM {table}",
        value_columns,
        " UNION ALL ",
    )


def pearson(a: str, b: str) -> str:
    """Build SQL for the Pearson correlation of non-null pairs; null if either side is constant."""
    pair_filter = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    has_variance = expand_template(
        f"min(@) {pair_filter} < max(@) {pair_filter}", [a, b], " AND "
    )
    return f"CASE WHEN {has_variance} THEN corr({a}, {b}) END"


def filled(
    query: str, partition_keys: str, order_by: str, columns: Iterable[str]
) -> str:
    """Build SQL that forward-fills nulls and backfills any leading nulls."""
    fill_template = "coalesce(last_value(@ IGNORE NULLS) OVER past, first_value(@ IGNORE NULLS) OVER whole)"
    return f"""
SELECT * REPLACE ({expand_template(fill_template + " AS @", columns)}) FROM ({query})
WINDOW past AS (PARTITION BY {partition_keys} ORDER BY {order_by}),
       whole AS (PARTITION BY {partition_keys} ORDER BY {order_by}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def forward_fill_sensor_zeros(query: str, partition_keys: str, order_by: str) -> str:
    """Build SQL that forward-fills zero humidity and pressure from the last non-zero value."""
    fill_exprs = expand_template(
        "last_value(nullif(@, 0) IGNORE NULLS) OVER past AS @", ["humidity", "pressure"]
    )
    return f"""
SELECT * REPLACE ({fill_exprs}) FROM ({query}) WINDOW past AS (PARTITION BY {partition_keys} ORDER BY {order_by})"""


def align_to_hourly_grid(
    query: str, partition_keys: str, latest_first_order: str
) -> str:
    """Build SQL that joins the latest reading per timestamp onto each series' hourly grid."""
    return f"""
WITH latest AS (
    SELECT * FROM ({query}) WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {partition_keys}, ts ORDER BY {latest_first_order}) = 1),
grid AS (
    SELECT {partition_keys}, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM latest GROUP BY {partition_keys})
SELECT * FROM grid LEFT JOIN latest USING ({partition_keys}, ts)"""


NAN_TO_NULL = "CASE WHEN NOT isnan(@) THEN @ END AS @"
FEATURE_LIST = ", ".join(FEATURES)
READING_LIST = ", ".join([*MEASUREMENT_COLUMNS, "weather_conditions"])
SERIES_COLUMN_ALIASES = ", ".join(
    f"{source} AS {name}" for name, source in SERIES_SOURCE_COLUMNS.items()
)

TIMESTAMPED_OBSERVATIONS = f"""
SELECT s_no, {parse_timestamp_sql("obs_time")} AS ts, station, {expand_template(NAN_TO_NULL, MEASUREMENT_COLUMNS)},
       nullif(weather_conditions, '') AS weather_conditions
FROM observations"""

VALID_TIMESTAMP_OBSERVATIONS = (
    f"SELECT * FROM ({TIMESTAMPED_OBSERVATIONS}) WHERE ts IS NOT NULL"
)

PREPARED_ROWS = f"""
SELECT * REPLACE ({to_utc("ts")} AS ts, {expand_template(NAN_TO_NULL, FEATURES)}) FROM prepared_rows"""
