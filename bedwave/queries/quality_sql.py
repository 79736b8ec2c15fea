"""DuckDB reference queries for :mod:`bedwave.queries.quality`."""

from bedwave.queries.terms_sql import (
    DECODED_CTES,
    KNOWN_TYPES,
    PRESSURE_FILTER,
    SCAN_CTES,
    token_validity_sql,
    is_integer,
)

_CHANNEL_KEY = "file_path, wave_label, channel_id"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

QUARANTINE_MESSAGES = f"""
WITH {DECODED_CTES}
SELECT file_path, row_index,
    list_filter([
        if(wave_label IS NULL, 'no_label', NULL),
        if({is_integer("channel_id", "INTEGER")}, NULL, 'bad_channel_id'),
        if(data_type IN {KNOWN_TYPES}, NULL, 'unknown_type'),
        if(sample_data IS NULL, 'no_samples', NULL),
        if(place IS NOT NULL, 'bad_sample', NULL),
        if(span_us IS NULL, 'no_time', NULL),
        if(span_us < 0, 'negative_span', NULL)], lambda r: r IS NOT NULL) AS reasons,
    (place - 1)::INTEGER AS first_bad_pos, tokens[place] AS first_bad_token
FROM (SELECT *, list_position({token_validity_sql("data_type")}, false) AS place FROM tokenized)
WHERE len(reasons) > 0
"""

SALVAGE_FAULTY_EXPORTS = f"""
WITH faulty AS (WITH {SCAN_CTES} SELECT file_path, fault FROM files WHERE fault IS NOT NULL),
rejected AS ({QUARANTINE_MESSAGES}),
clean AS (SELECT * FROM wave_messages ANTI JOIN rejected USING (file_path, row_index)),
rescanned AS (WITH wave_messages AS (FROM clean), {SCAN_CTES} FROM summary)
SELECT file_path, fault, n_rejected, count(verdict) AS n_recordings,
    count(*) FILTER (verdict = 'pass') AS n_passing,
    coalesce(sum(icp_time_us), 0)::BIGINT AS icp_time_us
FROM faulty
JOIN (SELECT file_path, count(*) AS n_rejected FROM rejected GROUP BY 1) USING (file_path)
LEFT JOIN rescanned USING (file_path)
GROUP BY ALL
"""

ORDER_MESSAGES = """
SELECT file_path, row_index, neuron_time,
    row_number() OVER (PARTITION BY file_path ORDER BY neuron_time NULLS FIRST, row_index)
        AS time_rank,
    row_number() OVER (PARTITION BY file_path ORDER BY row_index) AS arrival_rank,
    arrival_rank - time_rank AS displacement
FROM wave_messages
"""

TIMESTAMP_AUDIT = f"""
SELECT {_CHANNEL_KEY}, count(*) AS n_messages,
    count(*) FILTER (neuron_time IS NULL OR measurement_time IS NULL) AS n_missing,
    count(*) FILTER (measurement_time < neuron_time) AS n_reversed,
    count(neuron_time) FILTER (copy_no > 1) AS n_repeated, count(*) FILTER (lateness > 0) AS n_late,
    coalesce(max(lateness) FILTER (lateness > 0), 0) AS max_lateness_us
FROM (
    SELECT *, row_number() OVER (PARTITION BY {_CHANNEL_KEY}, neuron_time) AS copy_no,
        epoch_us(max(neuron_time) OVER (PARTITION BY {_CHANNEL_KEY} ORDER BY row_index {_PRECEDING_ROWS_FRAME}))
            - epoch_us(neuron_time) AS lateness
    FROM wave_messages WHERE wave_label IS NOT NULL)
GROUP BY ALL
"""

RECORDING_SEGMENTS = f"""
WITH gaps AS (
    SELECT *, epoch_us(neuron_time) - epoch_us(max(measurement_time) OVER (
        PARTITION BY {_CHANNEL_KEY} ORDER BY neuron_time, row_index {_PRECEDING_ROWS_FRAME})) AS gap
    FROM wave_messages WHERE wave_label IS NOT NULL AND measurement_time >= neuron_time),
segments AS (
    SELECT {_CHANNEL_KEY}, segment_no, min(neuron_time) AS start_time,
        max(measurement_time) AS end_time, count(*) AS n_messages
    FROM (
        SELECT *, count(*) FILTER (gap IS NULL OR gap > 10000000) OVER (
            PARTITION BY {_CHANNEL_KEY} ORDER BY neuron_time, row_index) AS segment_no
        FROM gaps)
    GROUP BY ALL)
SELECT *, epoch_us(start_time)
    - epoch_us(lag(end_time) OVER (PARTITION BY {_CHANNEL_KEY} ORDER BY segment_no)) AS gap_before_us
FROM segments
"""

SIGNAL_QUALITY = f"""
WITH {DECODED_CTES},
bursts AS (
    SELECT *, median(message_mean) OVER (PARTITION BY file_path, channel_id) AS middle
    FROM decoded WHERE is_numeric AND {PRESSURE_FILTER}),
points AS (
    SELECT file_path, channel_id, value, row_number() OVER (
        PARTITION BY file_path, channel_id ORDER BY neuron_time NULLS FIRST, row_index, pos) AS n
    FROM (SELECT *, unnest(samples) AS value, unnest(range(len(samples))) AS pos FROM bursts)),
runs AS (
    SELECT file_path, channel_id, count(*) AS length
    FROM (
        SELECT *,
            n - row_number() OVER (PARTITION BY file_path, channel_id, value ORDER BY n) AS run
        FROM points)
    GROUP BY file_path, channel_id, value, run)
SELECT file_path, channel_id, count(*) AS n_messages, avg(message_mean) AS mean_level,
    count(*) FILTER (len(samples) > 1 AND list_min(samples) = list_max(samples)) AS n_flat,
    count(*) FILTER (message_mean - middle > 50) AS n_spiked,
    (SELECT max(length) FROM runs r
     WHERE r.file_path = b.file_path AND r.channel_id IS NOT DISTINCT FROM b.channel_id)
        AS longest_flat_run
FROM bursts b GROUP BY file_path, channel_id
"""
