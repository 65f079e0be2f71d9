"""DuckDB SQL implementations of the raw table queries."""

from sanmetrics.queries.common_sql import (
    DAY_LABEL,
    HOUR_LABEL,
    MINUTE_LABEL,
    RAW_SERIES_KEY,
    TODAY,
    mean,
    number,
    pad,
    parse_time_label,
)

_KEY = f"check_date, {RAW_SERIES_KEY}"
_DAY = f"{parse_time_label('left(check_date, 10)', DAY_LABEL)}::DATE"
_TRIMMED_MAX = "rtrim(rtrim(max(value)::VARCHAR, '0'), '.')"

_READINGS = f"""readings AS (
    SELECT left(label, 13) AS check_date, {RAW_SERIES_KEY}, label, {number("cols_value")} AS value
    FROM (SELECT * RENAME (check_date AS label) FROM raw_rows)
    WHERE {parse_time_label("label", MINUTE_LABEL)} IS NOT NULL
)"""

RAW_DAYS = f"""
SELECT day, strftime(day, '%Y%m%d') AS day_label, strftime(day, 'y%Ym%md%d') AS table_suffix,
    count(*) AS n_rows, count(DISTINCT ctrl_unum) AS n_devices, day < {TODAY} AS closed,
    count(*) OVER () = 1 AS single_day
FROM (SELECT *, {_DAY} AS day FROM raw_rows) WHERE day IS NOT NULL GROUP BY day
"""

RAW_RETENTION = f"SELECT * FROM raw_rows WHERE contains(check_date, ({TODAY})::VARCHAR)"

PURGE_SAFETY_CHECK = f"""
WITH {_READINGS}
SELECT {_KEY}, count(*) AS n_rows, count(value) AS n_numbers
FROM readings ANTI JOIN hour_summaries USING ({_KEY}) WHERE {_DAY} != {TODAY} GROUP BY ALL
"""

SUMMARIZE_HOURS = f"""
WITH {_READINGS}, fresh AS (
    SELECT {_KEY}, {_TRIMMED_MAX} AS peak,
        first(label ORDER BY value DESC, label DESC) FILTER (value IS NOT NULL) AS peak_time,
        {mean()}::VARCHAR AS average
    FROM readings GROUP BY {_KEY}
)
SELECT *, false AS inserted FROM hour_summaries
UNION ALL SELECT *, true FROM fresh ANTI JOIN hour_summaries USING ({_KEY})
"""

UPSERT_HOUR_SUMMARIES = f"""
WITH {_READINGS}, fresh AS (
    SELECT {_KEY}, {pad("round(max(value))::VARCHAR", 10, " ")} AS peak, max(label) AS last_time,
        {pad(f"round({mean()})::VARCHAR", 10, " ")} AS average
    FROM readings GROUP BY {_KEY}
)
SELECT *, 'kept' AS action FROM hour_summaries ANTI JOIN fresh USING ({_KEY})
UNION ALL SELECT *, 'updated' FROM fresh SEMI JOIN hour_summaries USING ({_KEY})
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN hour_summaries USING ({_KEY})
"""

DAILY_BACKFILL = f"""
WITH hours AS (
    SELECT {_DAY} AS day, {RAW_SERIES_KEY}, {number("cols_value_max")} AS value,
        cols_value_max_datetime AS label, {number("cols_value_avg")} AS hour_mean
    FROM hour_summaries WHERE {parse_time_label("check_date", HOUR_LABEL)} IS NOT NULL
), fresh AS (
    SELECT day::VARCHAR AS check_date, {RAW_SERIES_KEY}, {_TRIMMED_MAX} AS peak,
        first(label ORDER BY value DESC, label DESC) FILTER (value IS NOT NULL) AS peak_time,
        {mean("hour_mean")}::VARCHAR AS average
    FROM hours WHERE day < {TODAY} AND day IN (SELECT {_DAY} FROM raw_rows)
    GROUP BY day, {RAW_SERIES_KEY}
)
SELECT *, false AS inserted FROM day_summaries
UNION ALL SELECT *, true FROM fresh ANTI JOIN day_summaries USING ({_KEY})
"""
