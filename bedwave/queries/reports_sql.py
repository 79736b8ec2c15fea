"""DuckDB reference queries for :mod:`bedwave.queries.reports`."""

from bedwave.queries.terms_sql import PRESSURE_FILTER, STORED_SUMMARY_CTES

_POINT_OF_CARE_CTES = f"""{STORED_SUMMARY_CTES},
placed AS (
    SELECT * REPLACE (unnest(list_distinct(point_of_care)) AS point_of_care)
    FROM latest WHERE {PRESSURE_FILTER})"""

QUALIFICATION_REPORT = f"""
WITH {STORED_SUMMARY_CTES}
SELECT count(*) AS n_rows, count(*) FILTER (verdict = 'pass') AS n_passing,
    coalesce(list_unique(flatten(list(csn) FILTER (verdict = 'pass'))), 0)::BIGINT AS n_encounters,
    coalesce(list_sort(list_distinct(flatten(list(point_of_care) FILTER (verdict = 'pass')))), [])
        AS points_of_care
FROM distinct_summaries
"""

RECORDING_COVERAGE = f"""
WITH {STORED_SUMMARY_CTES}
SELECT file_path, wave_label, icp_time_us,
    epoch_us(end_time) - epoch_us(start_time) AS file_span_us,
    icp_time_us / nullif(file_span_us, 0) AS coverage
FROM distinct_summaries
"""

QUALIFYING_LOCATIONS = f"""
WITH {_POINT_OF_CARE_CTES}
SELECT *, rank() OVER (ORDER BY icp_time_us DESC) AS yield_rank
FROM (
    SELECT point_of_care, count(*) AS n_recordings, count(*) FILTER (verdict = 'pass') AS n_passing,
        n_passing / n_recordings AS pass_share,
        coalesce(list_unique(flatten(list(csn) FILTER (verdict = 'pass'))), 0)::BIGINT
            AS n_encounters,
        coalesce(sum(icp_time_us) FILTER (verdict = 'pass'), 0)::BIGINT AS icp_time_us
    FROM placed GROUP BY 1)
"""

WEEKLY_ACQUISITION_TREND = f"""
WITH {_POINT_OF_CARE_CTES},
weeks AS (
    SELECT point_of_care, date_trunc('week', start_time)::DATE AS week_start,
        count(*) AS n_recordings, count(*) FILTER (verdict = 'pass') AS n_passing,
        sum(icp_time_us)::BIGINT AS icp_time_us
    FROM placed WHERE start_time IS NOT NULL GROUP BY 1, 2)
SELECT w.*, w.icp_time_us - coalesce(b.icp_time_us, 0) AS change_us,
    (sum(w.icp_time_us) OVER (PARTITION BY w.point_of_care ORDER BY w.week_start))::BIGINT
        AS running_icp_time_us
FROM weeks w
LEFT JOIN weeks b ON b.point_of_care = w.point_of_care AND b.week_start = w.week_start - 7
"""

PASSING_CHANNEL_CENSUS = f"""
WITH {STORED_SUMMARY_CTES},
entries AS (
    SELECT wave_label, channel_ids[i] AS channel_id, channel_means[i] BETWEEN 0 AND 25 AS ok,
        channel_rows[i] AS n, channel_medians[i] AS mid, channel_mins[i] AS low,
        channel_maxs[i] AS high
    FROM (SELECT *, unnest(range(1, len(channel_ids) + 1)) AS i FROM latest))
SELECT wave_label, channel_id, count(*) AS n_channels, count(*) FILTER (ok) AS n_valid,
    (sum(n) FILTER (ok))::BIGINT AS valid_messages,
    median(mid) FILTER (ok AND NOT isnan(mid)) AS median_of_medians,
    min(low) FILTER (ok AND NOT isnan(low)) AS least_min,
    max(high) FILTER (ok AND NOT isnan(high)) AS greatest_max
FROM entries GROUP BY 1, 2
"""

COMPANION_WAVEFORMS = f"""
WITH {STORED_SUMMARY_CTES}
SELECT coalesce(others, []) AS other_labels, count(DISTINCT file_path) AS n_files,
    list_unique(flatten(list(csn)))::BIGINT AS n_encounters, sum(icp_time_us)::BIGINT AS icp_time_us
FROM latest LEFT JOIN (
    SELECT file_path, list_sort(list(DISTINCT wave_label)) AS others
    FROM latest WHERE NOT {PRESSURE_FILTER} GROUP BY 1) USING (file_path)
WHERE {PRESSURE_FILTER} AND verdict = 'pass' GROUP BY 1
"""

REVIEW_STRATA = f"""
WITH {_POINT_OF_CARE_CTES}
SELECT DISTINCT point_of_care, verdict, file_path FROM placed
"""
