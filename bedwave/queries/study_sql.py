"""DuckDB reference queries for :mod:`bedwave.queries.study`."""

from bedwave.queries.terms_sql import (
    ENCOUNTER_KEY,
    IN_COHORT,
    MANIFEST_CTES,
    PRESSURE_FILTER,
    SCAN_CTES,
    STORED_SUMMARY_CTES,
)

REFRESH_STUDY_TABLES = f"""
WITH {MANIFEST_CTES}, {SCAN_CTES}, {STORED_SUMMARY_CTES},
merged AS (
    SELECT * FROM summary SEMI JOIN selected USING (file_path) UNION FROM distinct_summaries)
SELECT csn, count(*) AS n_rows, count(*) FILTER (verdict = 'pass') AS n_passing,
    count(DISTINCT file_path) AS n_files, sum(icp_time_us)::BIGINT AS total_icp_time_us,
    min(start_time) AS first_start, max(end_time) AS last_end
FROM (SELECT * REPLACE ({ENCOUNTER_KEY} AS csn) FROM merged)
WHERE {IN_COHORT} GROUP BY 1
"""

COHORT_EXTRACT = f"WITH {STORED_SUMMARY_CTES} SELECT * FROM keyed WHERE {IN_COHORT}"

COHORT_TOTALS = f"""
WITH {STORED_SUMMARY_CTES}
SELECT csn,
    list(file_path ORDER BY start_time NULLS FIRST, file_path, wave_label, places) AS files,
    sum(icp_time_us)::BIGINT AS total_icp_time_us, count(*) AS n_rows,
    list(places ORDER BY start_time NULLS FIRST, file_path, wave_label, places) AS point_of_care
FROM (
    SELECT *, coalesce(list_aggregate(point_of_care, 'string_agg', ','), '') AS places FROM keyed)
WHERE {IN_COHORT} GROUP BY 1
"""

ENCOUNTER_TIMELINE = f"""
WITH {STORED_SUMMARY_CTES}
SELECT csn, row_number() OVER so_far AS seq_no, start_time, end_time, file_path, wave_label,
    verdict, icp_time_us, (sum(icp_time_us) OVER so_far)::BIGINT AS running_icp_time_us
FROM keyed WHERE {IN_COHORT}
WINDOW so_far AS (
    PARTITION BY csn
    ORDER BY start_time NULLS FIRST, file_path, wave_label, end_time NULLS FIRST, icp_time_us,
        verdict
    ROWS UNBOUNDED PRECEDING)
"""

ENCOUNTER_RECORDING_PICKS = f"""
WITH {STORED_SUMMARY_CTES}
SELECT csn, len(files) AS n_rows, files[1] AS first_file, starts[1] AS first_start_time,
    files[-2] AS second_last_file
FROM (
    SELECT csn, list(file_path ORDER BY start_time NULLS FIRST, file_path) AS files,
        list(start_time ORDER BY start_time NULLS FIRST) AS starts
    FROM keyed WHERE csn <> '' GROUP BY 1)
"""

COHORT_DATA_GAPS = f"""
WITH {STORED_SUMMARY_CTES}
SELECT *, CASE WHEN n_rows = 0 THEN 'not_found' WHEN n_pressure = 0 THEN 'no_pressure'
    WHEN n_passing = 0 THEN 'none_passing' WHEN n_passing_shared = n_passing THEN 'shared_only'
    ELSE 'has_icp' END AS data_status
FROM (
    SELECT c.csn, count(file_path) AS n_rows, count(*) FILTER ({PRESSURE_FILTER}) AS n_pressure,
        count(*) FILTER ({PRESSURE_FILTER} AND verdict = 'pass') AS n_passing,
        count(*) FILTER ({PRESSURE_FILTER} AND verdict = 'pass' AND list_unique(l.csn) > 1)
            AS n_passing_shared
    FROM (SELECT DISTINCT csn FROM cohort_encounters WHERE csn IS NOT NULL) c
    LEFT JOIN (SELECT *, unnest(list_distinct(csn)) AS member FROM latest) l ON member = c.csn
    GROUP BY 1)
"""

LINKED_ENCOUNTERS = """
WITH RECURSIVE
held AS (SELECT DISTINCT file_path, unnest(list_distinct(csn)) AS csn FROM stored_summaries),
links AS (SELECT DISTINCT a.csn, b.csn AS other FROM held a JOIN held b USING (file_path)),
reached(csn, other) AS (
    FROM links UNION SELECT r.csn, l.other FROM reached r JOIN links l ON r.other = l.csn),
grouped AS (SELECT csn, min(other) AS group_csn FROM reached GROUP BY 1)
SELECT csn, group_csn, group_size, group_files
FROM grouped JOIN (
    SELECT group_csn, count(DISTINCT csn) AS group_size, count(DISTINCT file_path) AS group_files
    FROM grouped JOIN held USING (csn) GROUP BY 1) USING (group_csn)
"""
