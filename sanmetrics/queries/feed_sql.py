"""The feed coverage, completeness and latency queries in DuckDB SQL."""

from sanmetrics.queries.common_sql import (
    CLEAN_SAMPLES,
    HOUR,
    HOUR_LABEL,
    IS_LATE,
    NOW,
    IS_OPTICAL,
    SECOND_LABEL,
    SERIES_KEY,
    SHORT_CODES,
    mean,
    latest_per_key,
    number,
    trim,
)

DEVICE_CATALOG = """
SELECT device_type, serial, min(ts) AS first_ts, max(ts) AS latest_ts,
    max(written_at) AS last_written_at, count(DISTINCT metric) AS n_metrics,
    count(DISTINCT (metric, component)) AS n_series
FROM counter_samples GROUP BY ALL
"""

METRIC_CATALOG = f"""
WITH {SHORT_CODES}
SELECT device_type, metric, coalesce(code, split_part(metric, '.', 1)) AS short_code,
    {IS_OPTICAL} AS peak_is_minimum, coalesce(monitored, false) AS monitored,
    count(DISTINCT serial) AS n_devices, count(DISTINCT (serial, component)) AS n_series
FROM counter_samples LEFT JOIN metric_settings USING (metric) LEFT JOIN codes ON full_name = metric
GROUP BY ALL
"""

DEVICE_METRIC_GRID = """
SELECT device_type, serial, metric, max(ts) AS latest_ts, count(ts) > 0 AS reports
FROM (SELECT DISTINCT device_type, serial FROM counter_samples)
JOIN (SELECT DISTINCT device_type, metric FROM counter_samples) USING (device_type)
LEFT JOIN counter_samples USING (device_type, serial, metric)
GROUP BY ALL
"""

HOUR_TIME_INDEX = f"""
SELECT device_type, serial, strftime(ts, '{HOUR_LABEL}') AS hour_label, count(*) AS n_times,
    string_agg(strftime(ts, '{SECOND_LABEL}'), ',' ORDER BY ts DESC) AS times
FROM (SELECT DISTINCT device_type, serial, ts FROM counter_samples) GROUP BY ALL
"""

SAMPLE_COUNTS = f"""
WITH cells AS (
    SELECT {SERIES_KEY}, {HOUR} AS bucket_start, {number("value_raw")} AS value
    FROM {latest_per_key("counter_samples", "seq")}
)
SELECT device_type, serial, metric, bucket_start, count(component) AS n_cells,
    count(value) AS n_numbers, count(DISTINCT component) AS n_components
FROM (SELECT DISTINCT device_type, serial FROM cells)
JOIN (SELECT DISTINCT device_type, metric FROM cells) USING (device_type)
JOIN (SELECT DISTINCT device_type, bucket_start FROM cells) USING (device_type)
LEFT JOIN cells USING (device_type, serial, metric, bucket_start)
GROUP BY ALL
"""

CELL_QUALITY = f"""
WITH writes AS (
    SELECT *, {number("value_raw")} AS value, {trim("value_raw")} = '' AS blank,
        lag(seq) OVER copies IS NOT NULL AS resent,
        lag(value_raw) OVER copies IS DISTINCT FROM value_raw AS differs
    FROM counter_samples WINDOW copies AS (PARTITION BY {SERIES_KEY}, ts ORDER BY seq)
)
SELECT device_type, serial, metric, ts::DATE AS day, count(*) AS n_writes,
    count(*) FILTER (value_raw IS NULL) AS n_null, count(*) FILTER (blank) AS n_blank,
    count(value) AS n_numbers, count(*) FILTER (value IS NULL AND NOT blank) AS n_other,
    count(*) FILTER (value = -3) AS n_idle, count(*) FILTER (resent) AS n_resent,
    count(*) FILTER (resent AND differs) AS n_revised
FROM writes GROUP BY ALL
"""

COLLECTION_GAPS = f"""
WITH {CLEAN_SAMPLES}, spans AS (
    SELECT {SERIES_KEY}, ts AS gap_start, step_minutes,
        lead(ts) OVER (PARTITION BY {SERIES_KEY} ORDER BY ts) AS gap_end
    FROM clean JOIN metric_settings USING (metric) WHERE step_minutes > 0
)
SELECT {SERIES_KEY}, gap_start, gap_end, floor(steps + 0.5)::BIGINT - 1 AS missed
FROM (SELECT *, epoch(gap_end - gap_start) / 60 / step_minutes AS steps FROM spans)
WHERE steps > 1.5 OR (gap_end IS NULL AND gap_start < {NOW} - INTERVAL 1 HOUR)
"""

REEXPORT_REQUESTS = f"""
WITH minutes AS (
    SELECT serial, step_minutes AS sampling_minutes, (metric, component, gap_start) AS gap,
        unnest(range(date_trunc('minute', gap_start) + INTERVAL 1 MINUTE, gap_end,
            INTERVAL 1 MINUTE)) AS ts
    FROM ({COLLECTION_GAPS}) JOIN metric_settings USING (metric) WHERE device_type = 'array'
), runs AS (
    SELECT *, epoch(ts) / 60 - dense_rank() OVER (PARTITION BY serial, sampling_minutes ORDER BY ts)
        AS run
    FROM minutes
)
SELECT serial, sampling_minutes,
    strftime(min(ts), '%Y%m%d%H%M') || ':' || strftime(max(ts), '%Y%m%d%H%M') AS range_text,
    count(DISTINCT gap) AS n_gaps
FROM runs GROUP BY serial, sampling_minutes, ts::DATE, run
"""

ARRIVAL_LAG = f"""
SELECT device_type, serial, written_at::DATE AS day, count(*) AS n, min(delay) AS min_lag_s,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag_s, max(delay) AS max_lag_s,
    count(*) FILTER ({IS_LATE}) AS n_late,
    CASE WHEN min(delay) < 0 THEN 'ahead' WHEN min(delay) > 1800 THEN 'behind' ELSE 'ok' END
        AS clock
FROM (
    SELECT *, floor(epoch(written_at - ts))::BIGINT AS delay
    FROM {latest_per_key("counter_samples", "-seq")}
)
GROUP BY ALL
"""

LONG_RANGE_CHECK = f"""
WITH {CLEAN_SAMPLES}
SELECT coarse.device_type, coarse.serial, coarse.metric, coarse.component, coarse.ts,
    min(coarse.value)::DOUBLE AS long_value, count(fine.value) AS n_short,
    {mean("fine.value")}::DOUBLE AS short_avg,
    (min(coarse.value) - {mean("fine.value")})::DOUBLE AS difference
FROM (FROM clean WHERE starts_with(metric, 'PHY_Long_')) AS coarse
LEFT JOIN clean AS fine
    ON fine.device_type = coarse.device_type AND fine.serial = coarse.serial
    AND fine.component = coarse.component AND fine.metric = 'PHY_Short_' || coarse.metric[10:]
    AND fine.ts > coarse.ts - INTERVAL 15 MINUTE AND fine.ts <= coarse.ts
GROUP BY ALL
"""
