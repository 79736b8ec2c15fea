"""DuckDB reference queries for :mod:`bedwave.queries.channels`."""

from bedwave.queries.terms_sql import (
    DECODED_CTES,
    MESSAGE_COLUMNS,
    PRESSURE_FILTER,
    SCAN_CTES,
)

RESOLVE_SAMPLE_TYPES = f"""
WITH {SCAN_CTES}
SELECT file_path, wave_label,
    list_sort(list(DISTINCT data_type), 'ASC', 'NULLS FIRST') AS declared_types,
    sample_type, is_known, count(*) AS n_messages,
    if(is_known, count(*) FILTER (is_bad), NULL) AS n_bad_messages
FROM checked GROUP BY file_path, wave_label, sample_type, is_known
"""

DECODE_MESSAGES = f"""
WITH {SCAN_CTES}
SELECT file_path, row_index, wave_label, channel_id, samples, message_mean, span_us
FROM labelled SEMI JOIN sound USING (file_path)
"""

CHANNEL_STATS = f"""
WITH {SCAN_CTES}
SELECT file_path, wave_label, channel_id, n_messages, channel_mean, channel_median, channel_min,
    channel_max, is_valid
FROM channels
"""

QUALIFYING_MESSAGES = f"WITH {SCAN_CTES} SELECT {MESSAGE_COLUMNS} FROM qualifying"

SAMPLE_LEVEL_CHANNEL_STATS = f"""
WITH {DECODED_CTES}
SELECT file_path, wave_label, channel_id, count(*) AS n_messages,
    sum(len(samples))::BIGINT AS n_samples, avg(list_median(samples)) AS mean_of_medians,
    sum(list_sum(samples)) / n_samples AS pooled_mean,
    min(list_min(samples)) AS sample_min, max(list_max(samples)) AS sample_max
FROM decoded WHERE is_numeric AND wave_label IS NOT NULL GROUP BY 1, 2, 3
"""

CLIPPED_CHANNEL_MEANS = f"""
WITH RECURSIVE {DECODED_CTES},
clipped AS (
    SELECT file_path, channel_id, count(*) AS n_messages, avg(message_mean) AS raw_mean,
        0 AS n_rounds, list(message_mean) AS kept
    FROM decoded WHERE is_numeric AND {PRESSURE_FILTER} GROUP BY 1, 2
    UNION ALL
    SELECT file_path, channel_id, n_messages, raw_mean, n_rounds + 1, still_kept
    FROM (
        SELECT *, list_filter(kept, lambda m: abs(m - middle) <= reach) AS still_kept
        FROM (
            SELECT *, list_avg(kept) AS middle, 3 * list_stddev_pop(kept) + 0.000001 AS reach
            FROM clipped))
    WHERE len(still_kept) < len(kept))
SELECT * EXCLUDE (kept), len(kept) AS n_kept, list_avg(kept) AS clipped_mean,
    raw_mean BETWEEN 0 AND 25 AS raw_valid, clipped_mean BETWEEN 0 AND 25 AS clipped_valid
FROM clipped QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY file_path, channel_id)
"""
