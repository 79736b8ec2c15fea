"""DuckDB reference queries for :mod:`bedwave.queries.acquisition`."""

from bedwave.queries.terms_sql import DECODED_CTES, PRESSURE_FILTER, SCAN_CTES

_BED = "facility, point_of_care, room_bed"

_LOCATED_MESSAGES_CTE = """
placed AS (
    SELECT * FROM wave_messages
    WHERE csn IS NOT NULL AND neuron_time IS NOT NULL
        AND facility IS NOT NULL AND point_of_care IS NOT NULL AND room_bed IS NOT NULL)"""

ICP_TIME_BY_MESSAGE = f"""
WITH {SCAN_CTES}
SELECT file_path, count(*) AS n_messages, count(*) FILTER (by_message) AS n_in_range,
    coalesce(sum(span_us) FILTER (by_channel), 0)::BIGINT AS by_channel_us,
    coalesce(sum(span_us) FILTER (by_message), 0)::BIGINT AS by_message_us,
    coalesce(sum(span_us) FILTER (by_channel AND by_message), 0)::BIGINT AS by_both_us
FROM (SELECT *, message_mean BETWEEN 0 AND 25 AS by_message FROM labelled WHERE {PRESSURE_FILTER})
SEMI JOIN sound USING (file_path)
LEFT JOIN (SELECT file_path, row_index, true AS by_channel FROM qualifying)
    USING (file_path, row_index)
GROUP BY 1
"""

ICP_WALL_CLOCK_TIME = f"""
WITH {SCAN_CTES},
kept AS (SELECT * FROM qualifying WHERE csn IS NOT NULL AND span_us > 0),
steps AS (
    SELECT csn, sum(change) OVER by_time AS n_open,
        epoch_us(lead(moment) OVER by_time) - epoch_us(moment) AS length
    FROM (
        SELECT csn, neuron_time AS moment, 1 AS change FROM kept
        UNION ALL SELECT csn, measurement_time, -1 FROM kept)
    WINDOW by_time AS (PARTITION BY csn ORDER BY moment))
SELECT csn, sum(span_us)::BIGINT AS summed_us, covered_us,
    min(neuron_time) AS first_time, max(measurement_time) AS last_time
FROM kept
JOIN (SELECT csn, sum(length)::BIGINT AS covered_us FROM steps WHERE n_open > 0 GROUP BY 1)
    USING (csn)
GROUP BY csn, covered_us
"""

THRESHOLD_SWEEP = f"""
WITH {SCAN_CTES},
ranges AS (
    SELECT low_bound, unnest([15, 20, 25, 30, 35, 40]) AS high_bound
    FROM (SELECT unnest([-5, 0, 5]) AS low_bound)),
hits AS (
    SELECT * FROM ranges LEFT JOIN (FROM channels WHERE {PRESSURE_FILTER})
        ON channel_mean BETWEEN low_bound AND high_bound),
encounters AS (
    SELECT low_bound, high_bound, count(DISTINCT csn) AS n_encounters
    FROM hits LEFT JOIN (SELECT DISTINCT file_path, wave_label, csn FROM wave_messages)
        USING (file_path, wave_label)
    GROUP BY 1, 2)
SELECT low_bound, high_bound, count(file_path) AS n_channels,
    count(DISTINCT file_path) AS n_recordings, n_encounters,
    coalesce(sum(channel_us) FILTER (channel_id IS NOT NULL), 0)::BIGINT AS icp_time_us
FROM hits JOIN encounters USING (low_bound, high_bound)
GROUP BY low_bound, high_bound, n_encounters
"""

SITE_ACQUISITION_ROLLUP = f"""
WITH {SCAN_CTES}
SELECT (3 - grouping(facility) - grouping(point_of_care) - grouping(room_bed))::INTEGER
        AS place_depth,
    {_BED}, count(*) AS n_messages, count(DISTINCT file_path) AS n_files,
    count(DISTINCT csn) AS n_encounters, coalesce(sum(span_us), 0)::BIGINT AS icp_time_us
FROM qualifying GROUP BY ROLLUP ({_BED}) HAVING count(*) > 0
"""

DEVICE_USAGE = f"""
WITH {DECODED_CTES}
SELECT device_attributes, count(*) AS n_messages, count(*) FILTER ({PRESSURE_FILTER}) AS n_pressure,
    count(*) FILTER (NOT is_numeric) AS n_unusable, count(DISTINCT file_path) AS n_files,
    count(DISTINCT csn) AS n_encounters,
    list_sort(list_distinct(list(DISTINCT point_of_care))) AS points_of_care,
    min(neuron_time) AS first_time, max(neuron_time) AS last_time
FROM decoded GROUP BY 1
"""

DATA_VOLUME = f"""
WITH {DECODED_CTES}
SELECT facility, wave_label, neuron_time::DATE AS message_date, count(*) AS n_messages,
    count(DISTINCT file_path) AS n_files, coalesce(sum(len(tokens)), 0)::BIGINT AS n_points,
    coalesce(sum(strlen(sample_data)), 0)::BIGINT AS n_bytes,
    coalesce(sum(span_us) FILTER (span_us > 0), 0)::BIGINT AS recorded_us,
    coalesce(max(len(tokens)), 0) AS longest_burst
FROM tokenized GROUP BY 1, 2, 3
"""

ENCOUNTER_BED_STAYS = f"""
WITH {_LOCATED_MESSAGES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY csn ORDER BY neuron_time, file_path, row_index) AS n
    FROM placed)
SELECT csn, row_number() OVER (PARTITION BY csn ORDER BY min(n)) AS stay_no, {_BED},
    min(neuron_time) AS first_time, max(neuron_time) AS last_time, count(*) AS n_messages
FROM (SELECT *, n - row_number() OVER (PARTITION BY csn, {_BED} ORDER BY n) AS stay FROM numbered)
GROUP BY csn, {_BED}, stay
"""

BED_CONFLICTS = f"""
WITH {_LOCATED_MESSAGES_CTE},
presences AS (
    SELECT {_BED}, csn, min(neuron_time) AS came, max(neuron_time) AS went
    FROM placed GROUP BY {_BED}, csn, file_path)
SELECT {_BED}, a.csn AS csn_a, b.csn AS csn_b, count(*) AS n_conflicts,
    sum(epoch_us(least(a.went, b.went)) - epoch_us(greatest(a.came, b.came)))::BIGINT AS overlap_us,
    min(greatest(a.came, b.came)) AS first_overlap
FROM presences a JOIN presences b USING ({_BED})
WHERE a.csn < b.csn AND greatest(a.came, b.came) < least(a.went, b.went)
GROUP BY ALL
"""
