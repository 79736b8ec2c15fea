"""DuckDB reference queries for :mod:`bedwave.queries.traces`."""

from bedwave.queries.terms_sql import (
    DECODED_CTES,
    ENCOUNTER_KEY,
    ICP_FILTER,
    IN_COHORT,
    PRESSURE_FILTER,
    READINGS_CTES,
    SCAN_CTES,
    type_check_sql,
)

_UNNEST_SAMPLES = "unnest(samples) AS sample_value, unnest(range(len(samples))) AS pos"

_INDEX_IN_FILE = """row_number() OVER (
    PARTITION BY file_path ORDER BY neuron_time NULLS FIRST, row_index, pos) - 1"""

_SAMPLE_CTES = f"""
icp_lead AS (SELECT * FROM decoded WHERE {ICP_FILTER}),
points AS (
    SELECT file_path, row_index, neuron_time, span_us, len(samples) AS n, {_UNNEST_SAMPLES}
    FROM (
        SELECT * FROM ({type_check_sql("icp_lead", "file_path")})
        QUALIFY bool_and(is_known AND NOT is_bad) OVER (PARTITION BY file_path))),
traces AS (SELECT file_path, {_INDEX_IN_FILE} AS sample_index, sample_value FROM points)"""

CHANNEL_TRACES = f"WITH {DECODED_CTES}, {_SAMPLE_CTES} SELECT * FROM traces"

TIMED_SAMPLES = f"""
WITH {DECODED_CTES}, {_SAMPLE_CTES}
SELECT file_path, row_index, pos::INTEGER AS sample_pos,
    neuron_time + to_microseconds(if(n = 1, 0, pos::HUGEINT * span_us // (n - 1))::BIGINT)
        AS sample_time,
    sample_value
FROM points
"""

TRACE_ENVELOPE = f"""
WITH {DECODED_CTES}
SELECT file_path, (i * 500 // n)::INTEGER AS bucket_no, min(i) AS first_index,
    count(*) AS n_samples, min(sample_value) AS min_value, max(sample_value) AS max_value,
    avg(sample_value) AS mean_value
FROM (
    SELECT file_path, sample_value, {_INDEX_IN_FILE} AS i,
        count(*) OVER (PARTITION BY file_path) AS n
    FROM (SELECT *, {_UNNEST_SAMPLES} FROM decoded WHERE is_numeric AND {ICP_FILTER}))
GROUP BY 1, 2
"""

COHORT_TRACE_EXPORT = f"""
WITH {SCAN_CTES}, {_SAMPLE_CTES},
picks AS (
    SELECT csn, file_path FROM (SELECT * REPLACE ({ENCOUNTER_KEY} AS csn) FROM summary)
    WHERE {IN_COHORT}
    QUALIFY count(*) OVER (PARTITION BY csn) - 1 = row_number() OVER (
        PARTITION BY csn ORDER BY start_time NULLS FIRST, file_path, wave_label))
SELECT csn, file_path, sample_index, sample_value FROM picks JOIN traces USING (file_path)
"""

COHORT_ENCOUNTER_TRACES = f"""
WITH {READINGS_CTES}
SELECT csn, row_number() OVER (PARTITION BY csn ORDER BY neuron_time, pos) - 1 AS sample_index,
    file_path, neuron_time, sample_value
FROM (SELECT *, {_UNNEST_SAMPLES} FROM icp WHERE {IN_COHORT})
"""

# All columns of encounter_file_plots except the rendered plot.
FILE_PLOT_FIGURES = f"""
WITH {SCAN_CTES}, {_SAMPLE_CTES},
plotted AS (
    SELECT csn, file_path,
        row_number() OVER (PARTITION BY csn ORDER BY start_time NULLS FIRST, file_path) AS plot_no
    FROM (SELECT DISTINCT {ENCOUNTER_KEY} AS csn, file_path, start_time FROM summary)
    WHERE {IN_COHORT})
SELECT csn, file_path, plot_no, count(sample_index) AS n_samples,
    min(sample_value) FILTER (isfinite(sample_value)) AS min_value,
    max(sample_value) FILTER (isfinite(sample_value)) AS max_value
FROM plotted LEFT JOIN traces USING (file_path) GROUP BY ALL
"""

COHORT_SIGNAL_EXTRACT = f"""
WITH {SCAN_CTES},
used AS (SELECT * FROM labelled SEMI JOIN sound USING (file_path) WHERE {IN_COHORT}),
in_range AS (
    SELECT file_path, channel_id FROM labelled WHERE {PRESSURE_FILTER}
    GROUP BY ALL HAVING avg(message_mean) BETWEEN 0 AND 25),
intervals AS (
    SELECT DISTINCT csn, neuron_time AS first_time, measurement_time AS last_time
    FROM used SEMI JOIN in_range USING (file_path, channel_id) WHERE {PRESSURE_FILTER} AND span_us > 0),
marked AS (
    SELECT *, coalesce(first_time > INTERVAL 10 SECOND + max(last_time) OVER (
        PARTITION BY csn ORDER BY first_time, last_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM intervals),
periods AS (
    SELECT csn, min(first_time) AS period_start, max(last_time) AS period_end
    FROM (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY csn ORDER BY first_time, last_time) AS n
        FROM marked)
    GROUP BY csn, n)
SELECT csn, period_start, period_end, file_path, row_index, wave_label, wave_id, channel_id,
    neuron_time, measurement_time, samples
FROM used JOIN periods USING (csn) WHERE neuron_time BETWEEN period_start AND period_end
"""
