"""DuckDB reference queries for the exactly reproducible output of :mod:`bedwave.queries.models`."""

from bedwave.queries.terms_sql import DECODED_CTES, PRESSURE_FILTER, READINGS_CTES

_REVIEWED_CTES = f"""{DECODED_CTES},
levels AS (
    SELECT file_path, channel_id, avg(message_mean) AS mean_level, min(facility) AS facility,
        avg(list_max(samples) - list_min(samples)) AS pulse_size
    FROM decoded WHERE is_numeric AND {PRESSURE_FILTER} GROUP BY 1, 2),
reviewed AS (
    SELECT * FROM levels LEFT JOIN (
        SELECT * FROM channel_reviews WHERE is_icp IS NOT NULL AND {PRESSURE_FILTER}
        QUALIFY row_number() OVER (
            PARTITION BY file_path, channel_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
    USING (file_path, channel_id))"""

FIT_SITE_THRESHOLDS = f"""
WITH {_REVIEWED_CTES}
SELECT facility, count(*) AS n_channels, low_bound, high_bound,
    count(*) FILTER ((mean_level BETWEEN low_bound AND high_bound) = is_icp) AS n_agree,
    count(*) FILTER ((mean_level BETWEEN 0 AND 25) = is_icp) AS n_agree_default
FROM (
    SELECT *, unnest(range(15, 46))::INTEGER AS high_bound
    FROM (
        SELECT *, unnest(range(-10, 11))::INTEGER AS low_bound
        FROM reviewed WHERE facility IS NOT NULL AND is_icp IS NOT NULL))
GROUP BY facility, low_bound, high_bound
QUALIFY row_number() OVER (
    PARTITION BY facility
    ORDER BY n_agree DESC, abs(low_bound) + abs(high_bound - 25), low_bound, high_bound) = 1
"""

CHANNEL_LABELS = f"""
WITH {_REVIEWED_CTES}
SELECT file_path, channel_id,
    CASE WHEN is_icp IS NULL THEN 'unreviewed' WHEN reviewed_at < DATE '2025-07-01' THEN 'train'
        ELSE 'test' END AS data_split,
    is_icp, mean_level BETWEEN 0 AND 25 AS rule_icp
FROM reviewed WHERE channel_id IS NOT NULL
"""

CHANNEL_POINTS = f"""
WITH {_REVIEWED_CTES}
SELECT file_path, channel_id, mean_level, pulse_size FROM levels
"""

FORECAST_BASELINES = f"""
WITH {READINGS_CTES},
minutes AS (
    SELECT csn, date_trunc('minute', neuron_time) AS minute_start, avg(message_mean) AS level
    FROM icp GROUP BY 1, 2)
SELECT csn, minute_start, if(minute_start < DATE '2025-07-01', 'train', 'test') AS data_split,
    level AS actual_level, avg(level) OVER past AS baseline_level
FROM minutes
WINDOW past AS (
    PARTITION BY csn ORDER BY minute_start
    RANGE BETWEEN INTERVAL 3 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY count(*) OVER past = 3
"""
