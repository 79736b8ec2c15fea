"""DuckDB reference queries for :mod:`bedwave.queries.batches`."""

from bedwave.queries.terms_sql import (
    MANIFEST_CTES,
    STORED_SUMMARY_CTES,
    SUMMARY_COLUMNS,
)

MERGE_ERROR_BATCHES = """
SELECT *,
    (SELECT min(error_detail) FROM stored_errors e
     WHERE (e.file_path, e.error_code, e.batch_id) = (g.file_path, g.error_code, last_batch_id))
        AS last_detail,
    EXISTS (FROM stored_summaries s WHERE s.file_path = g.file_path AND s.batch_id > last_batch_id)
        AS is_cleared
FROM (
    SELECT file_path, error_code, count(*) AS n_rows,
        min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM stored_errors GROUP BY ALL) g
"""

DEDUP_SUMMARIES = f"WITH {STORED_SUMMARY_CTES} SELECT * FROM distinct_summaries"

DUPLICATE_SUMMARIES = f"""
SELECT batch_id, {SUMMARY_COLUMNS}, count(*) OVER (PARTITION BY {SUMMARY_COLUMNS}) AS n_copies
FROM stored_summaries QUALIFY n_copies > 1
"""

UPSERT_SUMMARIES = f"WITH {STORED_SUMMARY_CTES} SELECT * FROM latest"

REPAIR_SUMMARY_PATHS = f"""
WITH {MANIFEST_CTES},
matches AS (
    SELECT s.file_path, min(c.file_path) AS full_path, count(*) AS n
    FROM (SELECT DISTINCT file_path FROM stored_summaries) s
    JOIN (SELECT DISTINCT file_path FROM listed) c
        ON string_split(c.file_path, '/')[-1] = string_split(s.file_path, '/')[-1]
        AND ends_with(c.file_path, s.file_path)
    GROUP BY 1)
SELECT s.* REPLACE (coalesce(full_path, s.file_path) AS file_path),
    s.file_path AS stored_path, coalesce(n, 0) AS n_matches
FROM (SELECT batch_id, {SUMMARY_COLUMNS} FROM stored_summaries) s
LEFT JOIN matches ON s.file_path = matches.file_path
"""

COMPARE_SCAN_MODES = f"""
SELECT {SUMMARY_COLUMNS}, if(p > s, 'parallel', 'sequential') AS side, abs(p - s) AS n_surplus,
    p = 0 OR s = 0 AS is_one_sided
FROM (
    SELECT {SUMMARY_COLUMNS}, count(*) FILTER (scan_mode = 'parallel') AS p,
        count(*) FILTER (scan_mode = 'sequential') AS s
    FROM stored_summaries
    WHERE file_path IN (SELECT file_path FROM stored_summaries WHERE scan_mode = 'parallel')
        AND file_path IN (SELECT file_path FROM stored_summaries WHERE scan_mode = 'sequential')
    GROUP BY ALL)
WHERE p <> s
"""

BATCH_COUNTS = f"""
WITH copies AS (
    SELECT batch_id, count(*) AS n FROM stored_summaries GROUP BY batch_id, {SUMMARY_COLUMNS}
    UNION ALL SELECT NULL, count(*) FROM stored_summaries GROUP BY {SUMMARY_COLUMNS}),
runs AS (
    SELECT batch_id FROM stored_summaries UNION SELECT batch_id FROM stored_errors
    UNION SELECT NULL)
SELECT r.batch_id, coalesce(sum(n), 0)::BIGINT AS n_rows,
    (SELECT count(DISTINCT file_path) FROM stored_errors e
     WHERE r.batch_id IS NULL OR e.batch_id = r.batch_id) AS n_bad_files,
    coalesce(sum(n - 1), 0)::BIGINT AS n_removed, count(*) FILTER (n = 1) AS n_once
FROM runs r LEFT JOIN copies c ON r.batch_id IS NOT DISTINCT FROM c.batch_id
GROUP BY r.batch_id
"""
