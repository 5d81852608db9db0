"""DuckDB SQL equivalents of the bucket jobs' results."""

from mizzle.plans.common_sql import (
    VALID_TIMESTAMP_OBSERVATIONS,
    READING_LIST,
    expand_template,
    parse_timestamp_sql,
)
from mizzle.schema import MEASUREMENT_COLUMNS, READING_VALUE_COLUMNS, SOURCE_FIELDS

_LINES = (
    r"list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '')"
)
_IS_CSV = "ends_with(file_name, '.csv')"
_FILE_NAME_DATE = r"nullif(regexp_extract(file_name, '\d{4}-\d\d-\d\d'), '')"
_FIELDS = """list_transform(
    regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1),
    lambda raw: replace(regexp_replace(raw, '"((?:[^"]|"")*)"?', '\\1', 'g'), '""', '"'))"""
_HISTORY_FILE_LITERAL = "'weather_dataset_raw_development.csv'"

TEXT_RECORDS = f"""
WITH lines AS (
    SELECT file_id, station, bucket_name, file_name, unnest(lines) AS line,
           generate_subscripts(lines, 1) - 1 AS row_no
    FROM (SELECT *, {_LINES} AS lines FROM bucket_files
          WHERE bucket_name IN ('dev', 'prod') AND {_IS_CSV})),
split AS (SELECT *, {_FIELDS} AS fields FROM lines),
headers AS (SELECT file_id, fields AS names FROM split WHERE row_no = 0)
SELECT file_id, row_no, station, bucket_name, file_name,
       {expand_template("nullif(fields[list_position(names, '@')], '') AS @", SOURCE_FIELDS)}
FROM split JOIN headers USING (file_id) WHERE row_no > 0"""

_PARSE_NUMBER = (
    "CASE WHEN isfinite(try_cast(r.@ AS DOUBLE)) THEN try_cast(r.@ AS DOUBLE) END AS @"
)

TYPED_RECORDS = f"""
SELECT file_id, row_no, station, bucket_name, file_name,
       CASE WHEN regexp_full_match(r.S_No, '[+-]?\\d+') THEN try_cast(r.S_No AS BIGINT) END AS s_no,
       r.Timestamp AS obs_time, r.Location AS reported_location, {expand_template(_PARSE_NUMBER, MEASUREMENT_COLUMNS)},
       r.Weather_conditions AS weather_conditions
FROM ({TEXT_RECORDS}) r"""

TIMESTAMPED_RECORDS = (
    f"SELECT *, {parse_timestamp_sql('obs_time')} AS ts FROM ({TYPED_RECORDS})"
)

EXTRACT_BUCKET_ROWS = f"SELECT * EXCLUDE (file_name) FROM ({TYPED_RECORDS})"

BUCKET_INVENTORY = f"""
SELECT file_id, station, bucket_name, file_name, string_split(file_name, '.')[-1] AS suffix,
       strlen(file_text) AS size_bytes, {_FILE_NAME_DATE} AS name_date,
       CASE WHEN {_IS_CSV} THEN greatest(len({_LINES}) - 1, 0) END AS data_rows
FROM bucket_files"""

LATEST_DATED_NAME = f"""
SELECT station, count(*) FILTER (WHERE is_new) AS n_files,
       max({_FILE_NAME_DATE}) FILTER (WHERE is_new) AS last_date,
       coalesce(last_date || '_data.csv', '') AS target_name
FROM (SELECT *, bucket_name = 'prod' AND {_IS_CSV} AS is_new FROM bucket_files) GROUP BY station"""

PROMOTED_RECORDS = f"""
WITH records AS ({TIMESTAMPED_RECORDS}),
due AS (
    SELECT station, target_name FROM ({LATEST_DATED_NAME})
    WHERE target_name <> '' AND station IN (SELECT station FROM records WHERE bucket_name = 'prod'))
SELECT *, target_name IS NOT NULL AS is_due FROM records LEFT JOIN due USING (station)
WHERE NOT (bucket_name = 'dev' AND file_name IS NOT DISTINCT FROM target_name)"""

PROMOTE_AND_COMPACT = f"""
SELECT station, CASE WHEN is_due THEN 'dev' ELSE bucket_name END AS bucket_name,
       CASE WHEN is_due THEN {_HISTORY_FILE_LITERAL} ELSE file_name END AS file_name,
       s_no, obs_time, reported_location, {READING_LIST}
FROM ({PROMOTED_RECORDS})"""

RESET_BUCKETS = f"""
WITH candidates AS (
    SELECT *, 0 AS is_copy FROM bucket_files
    WHERE NOT (bucket_name IN ('simul', 'dev', 'prod') AND {_IS_CSV})
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN file_name = 'weather_dataset_raw_production.csv' THEN 'simul'
             WHEN file_name = {_HISTORY_FILE_LITERAL} THEN 'dev'
             WHEN file_name = 'phones.txt' THEN 'user'
             WHEN ends_with(file_name, '.pkl') THEN 'model' END AS bucket_name), 1
    FROM bucket_files WHERE bucket_files.bucket_name = 'initial')
SELECT station, bucket_name, file_name, file_id AS source_file_id, len({_LINES}) AS n_lines
FROM candidates WHERE bucket_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station, bucket_name, file_name ORDER BY is_copy DESC, file_id DESC) = 1"""

UPSERT_FILES_INTO_ARCHIVE = f"""
WITH stored AS (
    SELECT * FROM ({VALID_TIMESTAMP_OBSERVATIONS})
    QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY s_no DESC) = 1),
incoming AS (
    SELECT * FROM ({TIMESTAMPED_RECORDS}) WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, ts ORDER BY bucket_name DESC, file_name DESC, row_no DESC) = 1)
SELECT station, ts,
       {expand_template("CASE WHEN i.row_no IS NULL THEN s.@ ELSE i.@ END AS @", READING_VALUE_COLUMNS)},
       CASE WHEN s.s_no IS NULL THEN 'inserted' WHEN i.row_no IS NULL THEN 'kept'
            WHEN {expand_template("s.@ IS NOT DISTINCT FROM i.@", READING_VALUE_COLUMNS, " AND ")} THEN 'same'
            ELSE 'updated' END AS change_kind
FROM stored s FULL JOIN incoming i USING (station, ts)"""
