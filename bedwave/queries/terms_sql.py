"""Common table expressions and SQL fragments shared by the DuckDB reference queries.

The queries deliberately favor the most direct logic over scalability, so they validate the Spark
jobs independently instead of mirroring their implementation.
"""

from bedwave.domain import PRESSURE_LABEL
from bedwave.schemas import MESSAGES, SUMMARY

PRESSURE_FILTER = f"wave_label = '{PRESSURE_LABEL}'"
ICP_FILTER = "wave_id = '51920' AND channel_id = '2'"
ARTERIAL_FILTER = "wave_id = '40310' AND channel_id = '1'"
SUMMARY_COLUMNS = ", ".join(SUMMARY)
MESSAGE_COLUMNS = ", ".join(MESSAGES)
KNOWN_TYPES = (
    "('int', 'int8', 'int16', 'int32', 'int64', 'float', 'float32', 'float64')"
)

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def is_integer(expr: str, sql_type: str) -> str:
    """Return a SQL predicate checking that ``expr`` is an integer string that fits ``sql_type``."""
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS {sql_type}) IS NOT NULL)"


def token_validity_sql(sample_type: str) -> str:
    """Return SQL that checks each of a message's ``tokens`` against ``sample_type``."""
    return f"""list_transform(tokens, lambda t: CASE {sample_type}
        WHEN 'int8' THEN {is_integer("t", "TINYINT")}
        WHEN 'int16' THEN {is_integer("t", "SMALLINT")}
        WHEN 'int32' THEN {is_integer("t", "INTEGER")}
        WHEN 'int64' THEN {is_integer("t", "BIGINT")}
        WHEN 'int' THEN {is_integer("t", "BIGINT")}
        ELSE regexp_full_match(t, '{_DECIMAL_PATTERN}|[+-]?(?i:nan|inf|infinity)') END)"""


def type_check_sql(source: str, partition_by: str) -> str:
    """Return SQL adding a per-partition ``sample_type`` and validity flags to decoded messages."""
    return f"""
    SELECT *, coalesce(sample_type IN {KNOWN_TYPES}, false) AS is_known,
        coalesce(list_contains({token_validity_sql("sample_type")}, false), false) AS is_bad
    FROM (
        SELECT *, CASE WHEN count(DISTINCT [data_type]) OVER (PARTITION BY {partition_by}) > 1
            THEN 'float' ELSE data_type END AS sample_type
        FROM {source})"""


DECODED_CTES = f"""
tokenized AS (
    SELECT *, epoch_us(measurement_time) - epoch_us(neuron_time) AS span_us,
        list_transform(string_split(sample_data, ','),
            lambda t: regexp_replace(t, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')) AS tokens
    FROM wave_messages),
decoded AS (
    SELECT *, list_transform(tokens, lambda t: try_cast(t AS DOUBLE)) AS samples,
        list_sum(samples) / len(samples) AS message_mean,
        coalesce(list_bool_and(list_transform(tokens, lambda t:
            regexp_full_match(t, '{_DECIMAL_PATTERN}') AND isfinite(try_cast(t AS DOUBLE)))), false)
            AS is_numeric
    FROM tokenized)"""

READINGS_CTES = f"""{DECODED_CTES},
readings AS (
    SELECT * FROM decoded
    WHERE is_numeric AND csn IS NOT NULL AND neuron_time IS NOT NULL AND ({ICP_FILTER} OR {ARTERIAL_FILTER})
    QUALIFY row_number() OVER (
        PARTITION BY wave_id, csn, neuron_time ORDER BY file_path, row_index) = 1),
icp AS (SELECT * FROM readings WHERE {ICP_FILTER}),
arterial AS (SELECT * FROM readings WHERE {ARTERIAL_FILTER})"""

_ATTRIBUTE_SET_AGGS = ",\n        ".join(
    f"list_sort(list(DISTINCT {column}), 'ASC', 'NULLS FIRST') AS {alias}"
    for alias, column in {
        "csn": "csn",
        "device_attribute": "device_attributes",
        "device_id": "wave_id",
        "point_of_care": "point_of_care",
        "facility": "facility",
        "room": "room_bed",
        "bed": "bed",
    }.items()
)

_CHANNEL_LIST_AGGS = ",\n        ".join(
    f"list({column} ORDER BY channel_mean NULLS FIRST, number NULLS FIRST, channel_id) AS {alias}"
    for alias, column in {
        "channel_ids": "number",
        "channel_means": "channel_mean",
        "channel_medians": "channel_median",
        "channel_mins": "channel_min",
        "channel_maxs": "channel_max",
        "channel_rows": "n_messages",
    }.items()
)

_FIRST_ERROR_CODE = f"""CASE WHEN bool_or(NOT is_known) THEN 'unknown_type'
        WHEN bool_or(is_bad) THEN 'bad_sample'
        WHEN bool_or(channel_id IS NOT NULL AND NOT {is_integer("channel_id", "INTEGER")})
        THEN 'bad_channel_id' END"""

SCAN_CTES = f"""{DECODED_CTES},
labelled AS (SELECT * FROM decoded WHERE wave_label IS NOT NULL),
checked AS ({type_check_sql("labelled", "file_path, wave_label")}),
recording_faults AS (
    SELECT file_path, wave_label, {_FIRST_ERROR_CODE} AS fault FROM checked GROUP BY 1, 2),
file_faults AS (SELECT file_path, {_FIRST_ERROR_CODE} AS fault FROM checked GROUP BY 1),
files AS (
    SELECT * FROM (
        SELECT file_path, min(neuron_time) AS start_time, max(measurement_time) AS end_time
        FROM wave_messages GROUP BY 1)
    LEFT JOIN file_faults USING (file_path)),
sound AS (SELECT file_path FROM files WHERE fault IS NULL),
all_channels AS (
    SELECT *, try_cast(channel_id AS INTEGER) AS number,
        (means[(len(means) + 1) // 2] + means[len(means) // 2 + 1]) / 2 AS channel_median,
        means[1] AS channel_min,
        coalesce(list_filter(means, lambda m: NOT isnan(m))[-1], means[1]) AS channel_max,
        coalesce(channel_mean BETWEEN 0 AND 25, false) AS is_valid
    FROM (
        SELECT file_path, wave_label, channel_id, count(*) AS n_messages,
            avg(message_mean) AS channel_mean, sum(span_us) AS channel_us,
            list_sort(list(message_mean) FILTER (message_mean IS NOT NULL)) AS means
        FROM labelled GROUP BY ALL)),
channels AS (SELECT * FROM all_channels SEMI JOIN sound USING (file_path)),
recordings AS (
    SELECT * FROM (
        SELECT file_path, wave_label, {_CHANNEL_LIST_AGGS},
            if(bool_or(is_valid), 'pass', 'mean_crit_unmet') AS verdict,
            coalesce(sum(channel_us) FILTER (is_valid AND channel_id IS NOT NULL), 0)::BIGINT
                AS icp_time_us
        FROM all_channels GROUP BY 1, 2)
    JOIN (SELECT file_path, wave_label, {_ATTRIBUTE_SET_AGGS} FROM labelled GROUP BY 1, 2)
        USING (file_path, wave_label)
    JOIN files USING (file_path)),
summary AS (SELECT {SUMMARY_COLUMNS} FROM recordings WHERE fault IS NULL),
qualifying AS (
    SELECT * FROM labelled SEMI JOIN (SELECT * FROM channels WHERE is_valid AND {PRESSURE_FILTER})
        USING (file_path, wave_label, channel_id))"""

MANIFEST_CTES = r"""
listed AS (
    SELECT wave_label, label_count, local_path AS file_path,
        CASE WHEN len(fields) = 3 AND regexp_full_match(array_to_string(fields, '-'), '[0-9-]+')
            AND try_cast(fields[1] AS INTEGER) BETWEEN 1 AND 9999
        THEN try(make_date(fields[1]::INTEGER, fields[2]::INTEGER, fields[3]::INTEGER))
        END AS file_date
    FROM (
        SELECT *, replace(regexp_replace(file_path, 'W:', '/Volumes'), '\', '/') AS local_path,
            string_split(regexp_replace(file_path, '[.]parquet$', ''), '-')[-3:] AS fields
        FROM wave_manifest WHERE file_path IS NOT NULL)),
selected AS (SELECT DISTINCT file_path FROM listed WHERE file_date > DATE '2025-05-01')"""

ENCOUNTER_KEY = "coalesce(list_aggregate(csn, 'string_agg', ','), '')"
IN_COHORT = "csn IN (SELECT csn FROM cohort_encounters)"

STORED_SUMMARY_CTES = f"""
distinct_summaries AS (SELECT DISTINCT {SUMMARY_COLUMNS} FROM stored_summaries),
keyed AS (SELECT * REPLACE ({ENCOUNTER_KEY} AS csn) FROM distinct_summaries),
latest AS (
    SELECT DISTINCT batch_id, {SUMMARY_COLUMNS} FROM stored_summaries
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY file_path, wave_label))"""
