"""The queries on historical hourly means in DuckDB SQL."""

from sanmetrics.queries.common_sql import (
    HOUR_LABEL,
    IS_OPTICAL,
    SERIES_KEY,
    parse_time_label,
)

HISTORY = f"""history AS (
    SELECT device_type, flag_1 AS serial, flag_2 AS metric, flag_4 AS component,
        {parse_time_label("check_date", HOUR_LABEL)} AS bucket_start, max(cols_value_avg) AS value
    FROM rollup_records WHERE isfinite(cols_value_avg)
    GROUP BY ALL HAVING bucket_start IS NOT NULL
)"""

WEEK_OVER_WEEK = f"""
WITH {HISTORY}, earlier AS (
    SELECT {SERIES_KEY}, bucket_start + INTERVAL 7 DAY AS bucket_start, value AS previous FROM history
)
SELECT {SERIES_KEY}, bucket_start::DATE AS day, count(*) AS n_hours, avg(value) AS avg_value,
    avg(previous) AS previous_avg,
    if(avg(previous) > 0.000001, avg(value) / avg(previous), NULL) AS ratio
FROM history JOIN earlier USING ({SERIES_KEY}, bucket_start) GROUP BY ALL
"""

CAPACITY_TREND = f"""
WITH {HISTORY}, lines AS (
    SELECT {SERIES_KEY}, count(*) AS n_hours,
        if(min(value) = max(value), 0, regr_slope(value, days)) AS slope_per_day,
        if(min(value) = max(value), min(value), regr_intercept(value, days)) AS level_now
    FROM (
        SELECT *, epoch(bucket_start - TIMESTAMP '2024-03-01 12:00:00') / 86400 AS days FROM history
    )
    GROUP BY {SERIES_KEY} HAVING n_hours >= 48
)
SELECT lines.*, CASE
    WHEN if({IS_OPTICAL}, level_now <= alert_limit, level_now >= alert_limit) THEN 0
    WHEN if({IS_OPTICAL}, slope_per_day < 0, slope_per_day > 0)
        THEN (alert_limit - level_now) / slope_per_day
END AS days_to_limit
FROM lines LEFT JOIN metric_settings USING (metric)
"""

SEASONAL_ANOMALIES = f"""
WITH {HISTORY}, hours AS (SELECT *, hour(bucket_start) AS hour_of_day FROM history),
training AS (SELECT * FROM hours WHERE bucket_start < DATE '2024-02-27'), medians AS (
    SELECT {SERIES_KEY}, hour_of_day, list(value ORDER BY value)[(count(*) + 1) // 2] AS expected
    FROM training GROUP BY ALL HAVING count(*) >= 5
), baselines AS (
    SELECT {SERIES_KEY}, hour_of_day, expected,
        list_sort(list(abs(value - expected)))[(count(*) + 1) // 2] AS spread
    FROM training JOIN medians USING ({SERIES_KEY}, hour_of_day) GROUP BY ALL
)
SELECT {SERIES_KEY}, bucket_start, value AS actual, expected, spread,
    (value - expected) / (1.4826 * nullif(spread, 0)) AS score,
    if(spread = 0, value != expected, abs(score) > 3.5) AS anomalous
FROM hours JOIN baselines USING ({SERIES_KEY}, hour_of_day) WHERE bucket_start >= DATE '2024-02-27'
"""
