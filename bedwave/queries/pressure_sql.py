"""DuckDB reference queries for :mod:`bedwave.queries.pressure`."""

from bedwave.queries.terms_sql import IN_COHORT, READINGS_CTES

ICP_MINUTE_TREND = f"""
WITH {READINGS_CTES}
SELECT *, avg(mean_value) OVER (
    PARTITION BY csn ORDER BY minute_start RANGE INTERVAL 4 MINUTE PRECEDING) AS moving_mean
FROM (
    SELECT csn, date_trunc('minute', neuron_time) AS minute_start,
        count(DISTINCT neuron_time) AS n_readings, count(*) AS n_samples, avg(value) AS mean_value,
        min(value) AS min_value, max(value) AS max_value
    FROM (SELECT csn, neuron_time, unnest(samples) AS value FROM icp) GROUP BY 1, 2)
"""

RESAMPLE_ICP_TRACE = f"""
WITH {READINGS_CTES},
points AS (
    SELECT csn, epoch_us(neuron_time) + (i::HUGEINT * span_us // (n - 1))::BIGINT AS t,
        avg(value) AS v
    FROM (
        SELECT csn, neuron_time, span_us, len(samples) AS n, unnest(samples) AS value,
            unnest(range(len(samples))) AS i
        FROM icp WHERE span_us > 0 AND len(samples) > 1)
    GROUP BY 1, 2),
steps AS (
    SELECT *, lead(t) OVER by_time AS t2, lead(v) OVER by_time AS v2
    FROM points WINDOW by_time AS (PARTITION BY csn ORDER BY t))
SELECT csn, make_timestamp(t) AS grid_time, v AS sample_value FROM points WHERE t % 250000 = 0
UNION ALL
SELECT csn, make_timestamp(g), v + (v2 - v) * (g - t) / (t2 - t)
FROM (
    SELECT *, unnest(range((t // 250000 - 1) * 250000, t2, 250000)) AS g
    FROM steps WHERE t2 - t <= 1000000)
WHERE g > t
"""

HIGH_PRESSURE_EPISODES = f"""
WITH {READINGS_CTES},
marked AS (
    SELECT csn, neuron_time, message_mean, coalesce(lag(message_mean) OVER by_time > 25
        AND neuron_time <= lag(neuron_time) OVER by_time + INTERVAL 10 SECOND, false) AS goes_on
    FROM icp WINDOW by_time AS (PARTITION BY csn ORDER BY neuron_time))
SELECT csn, min(neuron_time) AS start_time, max(neuron_time) AS end_time,
    epoch_us(end_time) - epoch_us(start_time) AS duration_us, count(*) AS n_readings,
    avg(message_mean) AS mean_level, max(message_mean) AS peak_level
FROM (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY csn ORDER BY neuron_time) AS run
    FROM marked)
WHERE message_mean > 25 GROUP BY csn, run HAVING duration_us >= 30000000
"""

DAILY_PRESSURE_BURDEN = f"""
WITH {READINGS_CTES}
SELECT csn, reading_date,
    (1 + (reading_date - min(reading_date) OVER (PARTITION BY csn)))::INTEGER AS day_no,
    sum(if(message_mean < 0, span_us, 0))::BIGINT AS below_us,
    sum(if(message_mean BETWEEN 0 AND 25, span_us, 0))::BIGINT AS in_range_us,
    sum(if(message_mean > 25, span_us, 0))::BIGINT AS above_us,
    sum(message_mean * span_us) / sum(span_us) AS weighted_mean,
    sum(greatest(message_mean - 25, 0) * span_us / 3600e6) AS dose_mmhg_hours
FROM (SELECT *, neuron_time::DATE AS reading_date FROM icp WHERE span_us > 0 AND {IN_COHORT})
GROUP BY 1, 2
"""

PERFUSION_PRESSURE = f"""
WITH {READINGS_CTES}
SELECT i.csn, i.neuron_time, i.message_mean AS icp_mean, a.neuron_time AS arterial_time,
    a.message_mean AS arterial_mean, a.message_mean - i.message_mean AS perfusion
FROM icp i LEFT JOIN arterial a
    ON a.csn = i.csn AND abs(epoch_us(a.neuron_time) - epoch_us(i.neuron_time)) <= 5000000
QUALIFY row_number() OVER (
    PARTITION BY i.csn, i.neuron_time
    ORDER BY abs(epoch_us(a.neuron_time) - epoch_us(i.neuron_time)), a.neuron_time) = 1
"""

PRESSURE_REACTIVITY = f"""
WITH {READINGS_CTES},
slots AS (
    SELECT csn, time_bucket(INTERVAL 10 SECOND, neuron_time) AS slot_start,
        avg(message_mean) FILTER (wave_id = '51920') AS x,
        avg(message_mean) FILTER (wave_id = '40310') AS y
    FROM readings GROUP BY 1, 2 HAVING x IS NOT NULL AND y IS NOT NULL)
SELECT s.csn, s.slot_start, count(*) AS n_slots,
    if(max(r.x) - min(r.x) < 0.01 OR max(r.y) - min(r.y) < 0.01, NULL, corr(r.x, r.y)) AS reactivity
FROM slots s JOIN slots r
    ON r.csn = s.csn AND r.slot_start BETWEEN s.slot_start - INTERVAL 290 SECOND AND s.slot_start
GROUP BY 1, 2 HAVING n_slots >= 12
"""

PULSE_SPECTRUM = f"""
WITH {READINGS_CTES},
lines AS (
    SELECT csn, neuron_time, k * (n - 1) * 1e6 / (n * span_us) AS hz,
        2 / n * sqrt(
            list_sum(list_transform(samples, lambda v, i: v * cos(2 * pi() * k * i / n))) ** 2
            + list_sum(list_transform(samples, lambda v, i: v * sin(2 * pi() * k * i / n))) ** 2)
            AS amplitude
    FROM (
        SELECT csn, neuron_time, span_us, samples, len(samples) AS n,
            unnest(range(1, (len(samples) + 1) // 2)) AS k
        FROM icp WHERE span_us > 0 AND len(samples) >= 16)
    WHERE hz BETWEEN 0.7 AND 3)
SELECT csn, neuron_time, min(hz) AS pulse_hz, max(amplitude) AS pulse_amplitude
FROM (
    SELECT * FROM lines
    QUALIFY amplitude >= max(amplitude) OVER (PARTITION BY csn, neuron_time) - 0.000001)
GROUP BY 1, 2 HAVING pulse_amplitude > 0.001
"""
