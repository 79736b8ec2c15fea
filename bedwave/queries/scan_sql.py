"""DuckDB reference queries for :mod:`bedwave.queries.scan`."""

from bedwave.queries.terms_sql import MANIFEST_CTES, PRESSURE_FILTER, SCAN_CTES

SELECT_SCAN_FILES = f"""
WITH {MANIFEST_CTES}
SELECT DISTINCT file_path, file_date FROM listed
WHERE {PRESSURE_FILTER} AND file_date > DATE '2025-05-01'
"""

SCAN_EXPORTS = f"""
WITH {MANIFEST_CTES}, {SCAN_CTES}
SELECT * FROM summary SEMI JOIN selected USING (file_path)
"""

SCAN_ERROR_CODES = f"""
WITH {MANIFEST_CTES}, {SCAN_CTES}
SELECT selected.file_path, coalesce(fault, 'missing_file') AS error_code
FROM selected LEFT JOIN files ON selected.file_path = files.file_path
WHERE fault IS NOT NULL OR files.file_path IS NULL
"""

SCAN_PRESSURE_EXPORTS = f"""
WITH {MANIFEST_CTES}, {SCAN_CTES},
wanted AS (
    SELECT DISTINCT file_path, wave_label FROM listed
    WHERE {PRESSURE_FILTER} AND file_date > DATE '2025-05-01')
SELECT w.file_path,
    CASE WHEN w.file_path NOT IN (SELECT file_path FROM files) THEN 'missing_file'
        ELSE coalesce(f.fault, verdict, 'missing_label') END AS outcome,
    start_time, end_time, len(channel_ids) AS n_channels, icp_time_us
FROM wanted w
LEFT JOIN recording_faults f ON f.file_path = w.file_path AND f.wave_label = w.wave_label
LEFT JOIN recordings r
    ON r.file_path = w.file_path AND r.wave_label = w.wave_label AND f.fault IS NULL
"""

TRIAL_SCAN = f"""
WITH {MANIFEST_CTES}, {SCAN_CTES}
SELECT *, icp_time_us / nullif(epoch_us(end_time) - epoch_us(start_time), 0) AS coverage
FROM summary SEMI JOIN (SELECT * FROM selected ORDER BY file_path LIMIT 5) USING (file_path)
"""

RETRY_FAILED_FILES = f"""
WITH {SCAN_CTES},
lost AS (
    SELECT file_path, count(DISTINCT batch_id) AS n_failed_runs
    FROM stored_errors ANTI JOIN stored_summaries USING (file_path)
    GROUP BY 1 HAVING bool_or(error_code IN ('missing_file', 'unreadable'))),
recovered AS (
    SELECT file_path, count(verdict) AS n_recordings,
        count(*) FILTER (verdict = 'pass') AS n_passing,
        coalesce(sum(icp_time_us), 0)::BIGINT AS icp_time_us
    FROM sound LEFT JOIN summary USING (file_path) GROUP BY 1)
SELECT file_path, n_failed_runs, coalesce(found, 'missing_file') AS outcome,
    n_recordings, n_passing, icp_time_us
FROM lost
LEFT JOIN (SELECT file_path, coalesce(fault, 'recovered') AS found FROM files) USING (file_path)
LEFT JOIN recovered USING (file_path)
"""

MANIFEST_RECONCILIATION = f"""
WITH {MANIFEST_CTES},
pairs AS (
    SELECT file_path, wave_label, coalesce(n_listed, 0) AS n_listings, listed_count,
        coalesce(n_held, 0) AS actual_count
    FROM (
        SELECT file_path, wave_label, count(*) AS n_listed, max(label_count) AS listed_count
        FROM listed GROUP BY ALL)
    FULL JOIN (SELECT file_path, wave_label, count(*) AS n_held FROM wave_messages GROUP BY ALL)
        USING (file_path, wave_label))
SELECT *, CASE WHEN n_listings = 0 THEN 'unlisted'
    WHEN file_path NOT IN (SELECT file_path FROM wave_messages) THEN 'file_absent'
    WHEN actual_count = 0 THEN 'label_absent'
    WHEN listed_count IS NULL THEN 'count_unknown'
    WHEN listed_count <> actual_count THEN 'count_differs' ELSE 'match' END AS finding
FROM pairs WHERE wave_label IS NOT NULL
"""

SCAN_BACKLOG = f"""
WITH {MANIFEST_CTES},
last_runs AS (
    SELECT file_path, max(batch_id) AS last_batch_id FROM (
        SELECT file_path, batch_id FROM stored_summaries
        UNION ALL SELECT file_path, batch_id FROM stored_errors)
    GROUP BY 1)
SELECT *, CASE
    WHEN EXISTS (
        FROM stored_errors e WHERE e.file_path = f.file_path AND e.batch_id = last_batch_id)
    THEN 'failed'
    WHEN last_batch_id IS NOT NULL THEN 'summarized'
    WHEN file_date IS NULL THEN 'undated'
    WHEN file_date <= DATE '2025-05-01' THEN 'before_cutoff' ELSE 'pending' END AS scan_state
FROM (
    SELECT file_path, file_date, coalesce(bool_or({PRESSURE_FILTER}), false) AS has_pressure
    FROM listed GROUP BY 1, 2) f
LEFT JOIN last_runs USING (file_path)
"""
