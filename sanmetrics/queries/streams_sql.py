"""DuckDB SQL for the expected output of each stream after all input is processed."""

from sanmetrics.queries.common_sql import (
    DAY_RECORDS,
    EXPORT_CELLS,
    IS_LATE,
    NOW,
    IS_OPTICAL,
    PORT_KEY,
    ROLLUPS,
    SERIES_KEY,
    SNAPSHOT_CELLS,
    clean,
    mean,
    latest_per_key,
    number,
)

_IN_CLOSED_HOUR = f"ts < date_trunc('hour', {NOW}) AND NOT {IS_LATE}"

STREAM_INGEST_EXPORTS = f"""
WITH {EXPORT_CELLS}
SELECT * EXCLUDE (device_type) FROM cells
WHERE metric IN (SELECT metric FROM metric_settings WHERE monitored)
"""

STREAM_DEDUPE = f"""
SELECT {SERIES_KEY}, ts, seq, value_raw, {number("value_raw")}::DOUBLE AS value, written_at
FROM {latest_per_key("counter_samples", "seq")}
"""

STREAM_PORT_JOIN = f"""
WITH {SNAPSHOT_CELLS}, winners AS (
    SELECT *, {number("value_raw")}::DOUBLE AS value
    FROM {latest_per_key("snapshot_cells", "write_id, entry_no")}
    WHERE metric IN ('Port_IOPS', 'Port_KBPS', 'Port_Response')
)
SELECT {PORT_KEY}, ts, max(value) FILTER (metric = 'Port_IOPS') AS iops,
    max(value) FILTER (metric = 'Port_KBPS') AS kbps,
    max(value) FILTER (metric = 'Port_Response' AND value != -3) AS response,
    count(*)::INT AS n_metrics
FROM winners GROUP BY ALL
"""

STREAM_DAILY_REFRESH = f"WITH {DAY_RECORDS} SELECT * FROM day_records"

STREAM_DEVICE_STATE = f"""
WITH {SNAPSHOT_CELLS}
SELECT device_type, serial, max(ts) AS latest_ts, min(written_at) AS first_written_at,
    max(written_at) AS last_written_at, count(*) AS n_writes,
    string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics,
    max(written_at) < {NOW} - INTERVAL 1 HOUR AS silent
FROM snapshots GROUP BY ALL
"""

STREAM_ROLLUP = f"""
WITH counted AS (FROM counter_samples WHERE {_IN_CLOSED_HOUR}), {clean("counted")}, {ROLLUPS}
SELECT * FROM intraday
"""

ROLLUP_SERVICE = f"""
WITH {SNAPSHOT_CELLS}, counted AS (FROM snapshot_cells WHERE {_IN_CLOSED_HOUR}),
{clean("counted", "write_id, entry_no")}, {ROLLUPS}
SELECT * EXCLUDE (n) FROM rollups
"""

STREAM_SERIES_EXPIRY = f"""
WITH paused AS (
    SELECT *, written_at - lag(written_at) OVER (PARTITION BY {SERIES_KEY} ORDER BY written_at) AS pause
    FROM counter_samples WHERE written_at <= {NOW}
), lives AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 48 HOUR)
        OVER (PARTITION BY {SERIES_KEY} ORDER BY written_at) AS life
    FROM paused
)
SELECT {SERIES_KEY}, min(written_at) AS first_written_at, max(written_at) AS last_written_at,
    max(written_at) + INTERVAL 48 HOUR AS expired_at, count(*) AS n_writes
FROM lives GROUP BY {SERIES_KEY}, life HAVING expired_at < {NOW}
"""

STREAM_THRESHOLD_ALERTS = f"""
WITH counted AS (FROM counter_samples WHERE written_at <= ts + INTERVAL 30 MINUTE),
{clean("counted")}, windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start,
        if({IS_OPTICAL}, alert_limit - value, value - alert_limit) AS excess
    FROM clean JOIN metric_settings USING (metric)
)
SELECT {SERIES_KEY}, window_start, count(*) AS n, {mean()}::DOUBLE AS avg_value,
    arg_max(value, excess)::DOUBLE AS worst_value
FROM windowed GROUP BY {SERIES_KEY}, window_start HAVING n >= 3 AND sum(excess) > 0
"""
