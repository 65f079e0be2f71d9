"""DuckDB SQL implementations of the queries on collector samples."""

from sanmetrics.queries.common_sql import (
    NOW,
    SECOND_LABEL,
    SERIES_KEY,
    TODAY,
    latest_per_key,
    number,
)

DEDUPE_LAST_WRITE = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY {SERIES_KEY}, ts) AS n_writes FROM counter_samples
)
SELECT {SERIES_KEY}, ts, seq, value_raw, {number("value_raw")}::DOUBLE AS value, n_writes
FROM {latest_per_key("counted", "seq")}
"""

TIME_RANGE_SELECT = f"""
WITH samples AS (
    SELECT {SERIES_KEY}, ts, value_raw, {number("value_raw")}::DOUBLE AS value
    FROM {latest_per_key("counter_samples", "seq")}
)
SELECT '202402282300:202402290600' AS range_text, * FROM samples
WHERE ts BETWEEN '2024-02-28 23:00:00' AND '2024-02-29 06:00:00'
UNION ALL SELECT '-0300:', * FROM samples WHERE ts > {NOW} - INTERVAL 3 HOUR AND ts <= {NOW}
UNION ALL SELECT '-010000:', * FROM samples WHERE ts > {NOW} - INTERVAL 1 DAY AND ts <= {NOW}
"""

SAMPLES_APPEND = f"""
SELECT device_type, ts::DATE AS day, serial, count(*) AS n_rows, count(value) AS n_numbers,
    sum(value)::DOUBLE AS sum_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, {number("value_raw")} AS value FROM counter_samples) GROUP BY ALL
"""

COMPACT_CLOSED_DAYS = f"""
SELECT * FROM counter_samples
QUALIFY ts >= {TODAY} OR seq = max(seq) OVER (PARTITION BY {SERIES_KEY}, ts)
"""

BULK_TSV_EXPORT = rf"""
SELECT seq, strftime(ts, '%Y%m%d') AS day_label, array_to_string(
    list_transform(
        [strftime(ts, '{SECOND_LABEL}'), serial, metric, component, value_raw],
        lambda field: coalesce(
            replace(replace(replace(replace(field, '\', '\\'),
                chr(9), '\t'), chr(10), '\n'), chr(13), '\r'),
            '\N')),
    chr(9)) AS line
FROM counter_samples
"""
