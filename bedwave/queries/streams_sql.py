"""DuckDB reference queries for the final results of :mod:`bedwave.queries.streams`."""

from bedwave.queries.terms_sql import (
    DECODED_CTES,
    ENCOUNTER_KEY,
    ICP_FILTER,
    IN_COHORT,
    PRESSURE_FILTER,
    READINGS_CTES,
    SCAN_CTES,
    STORED_SUMMARY_CTES,
)

STREAM_INGEST_MESSAGES = "SELECT DISTINCT * EXCLUDE (row_index) FROM wave_messages"

STREAM_SCAN_SUMMARIES = f"""
WITH {SCAN_CTES}
SELECT file_path, wave_label, list_sum(channel_rows)::BIGINT AS n_messages,
    len(channel_rows) AS n_channels, start_time, end_time, verdict, icp_time_us
FROM summary
"""

STREAM_COHORT_TOTALS = f"""
WITH {STORED_SUMMARY_CTES}
SELECT csn, count(*) AS n_rows, count(*) FILTER (verdict = 'pass') AS n_passing,
    sum(icp_time_us)::BIGINT AS total_icp_time_us, max(end_time) AS last_end
FROM (SELECT * REPLACE ({ENCOUNTER_KEY} AS csn) FROM latest)
WHERE {IN_COHORT} GROUP BY 1
"""

STREAM_UNIT_ACTIVITY = f"""
WITH {DECODED_CTES}
SELECT facility, point_of_care,
    time_bucket(INTERVAL 15 MINUTE, neuron_time) - to_minutes(back) AS window_start,
    count(*) AS n_messages, count(*) FILTER (is_numeric) AS n_numeric,
    count(*) FILTER (is_in_range) AS n_in_range,
    coalesce(sum(span_us) FILTER (is_in_range), 0)::BIGINT AS in_range_us
FROM (
    SELECT *, is_numeric AND message_mean BETWEEN 0 AND 25 AS is_in_range,
        unnest([0, 15, 30, 45]) AS back
    FROM decoded WHERE {PRESSURE_FILTER} AND neuron_time IS NOT NULL)
GROUP BY 1, 2, 3
"""

STREAM_MONITORING_SESSIONS = f"""
WITH marked AS (
    SELECT csn, neuron_time, neuron_time - INTERVAL 60 SECOND
        > lag(neuron_time) OVER (PARTITION BY csn ORDER BY neuron_time) AS is_new
    FROM wave_messages WHERE {ICP_FILTER} AND csn IS NOT NULL AND neuron_time IS NOT NULL)
SELECT csn, min(neuron_time) AS session_start, max(neuron_time) AS last_time,
    count(*) AS n_messages
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY csn ORDER BY neuron_time) AS session_no
    FROM marked)
GROUP BY csn, session_no
"""

STREAM_PRESSURE_ALERTS = f"""
WITH {READINGS_CTES},
marked AS (
    SELECT csn, neuron_time, message_mean,
        count(*) FILTER (message_mean > 25) OVER (by_time ROWS 2 PRECEDING) = 3 AS is_third,
        min(neuron_time) FILTER (message_mean <= 20) OVER (
            by_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS cleared_at
    FROM icp WINDOW by_time AS (PARTITION BY csn ORDER BY neuron_time))
SELECT csn, raised_at, cleared_at, count(*) AS n_readings, max(message_mean) AS peak_level
FROM (
    SELECT *, min(neuron_time) FILTER (is_third) OVER (PARTITION BY csn, cleared_at) AS raised_at
    FROM marked WHERE message_mean > 20)
WHERE neuron_time >= raised_at GROUP BY 1, 2, 3
"""

STREAM_PERFUSION_MINUTES = f"""
WITH {READINGS_CTES}
SELECT csn, minute_start, n_icp, n_arterial, icp_level, arterial_level,
    arterial_level - icp_level AS perfusion
FROM (
    SELECT csn, date_trunc('minute', neuron_time) AS minute_start, count(*) AS n_icp,
        avg(message_mean) AS icp_level
    FROM icp GROUP BY 1, 2)
JOIN (
    SELECT csn, date_trunc('minute', neuron_time) AS minute_start, count(*) AS n_arterial,
        avg(message_mean) AS arterial_level
    FROM arterial GROUP BY 1, 2) USING (csn, minute_start)
"""

STREAM_BED_STATUS = f"""
WITH {DECODED_CTES}
SELECT facility, point_of_care, room_bed, neuron_time AS last_time, csn, message_mean AS last_mean,
    message_mean BETWEEN 0 AND 25 AS in_range, count(*) OVER in_bed AS n_messages
FROM decoded
WHERE is_numeric AND {ICP_FILTER} AND neuron_time IS NOT NULL
    AND facility IS NOT NULL AND point_of_care IS NOT NULL AND room_bed IS NOT NULL
WINDOW in_bed AS (PARTITION BY facility, point_of_care, room_bed)
QUALIFY row_number() OVER (in_bed ORDER BY neuron_time DESC, file_path DESC, row_index DESC) = 1
"""
