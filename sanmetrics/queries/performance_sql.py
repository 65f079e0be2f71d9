"""DuckDB SQL implementations of the performance reports."""

from sanmetrics.queries.common_sql import (
    CLEAN_SAMPLES,
    HOUR,
    NOT_IDLE,
    IS_OPTICAL,
    PORT_KEY,
    SERIES_KEY,
    IS_TRAFFIC,
    mean,
)

PORT_PERFORMANCE_HOURLY = f"""
WITH {CLEAN_SAMPLES}, points AS (
    SELECT *, iops > 0 AND response >= 0 AS busy
    FROM (SELECT {PORT_KEY}, ts, value AS iops FROM clean WHERE metric = 'Port_IOPS')
    JOIN (SELECT {PORT_KEY}, ts, value AS kbps FROM clean WHERE metric = 'Port_KBPS') USING ({PORT_KEY}, ts)
    JOIN (SELECT {PORT_KEY}, ts, value::DOUBLE AS response FROM clean WHERE metric = 'Port_Response')
        USING ({PORT_KEY}, ts)
)
SELECT {PORT_KEY}, {HOUR} AS bucket_start, count(*) AS n, avg(iops) AS avg_iops, avg(kbps) AS avg_kbps,
    if(sum(iops) > 0, sum(kbps)::DOUBLE / sum(iops), NULL) AS io_size_kb,
    sum(iops * response) FILTER (busy) / sum(iops) FILTER (busy) AS avg_response,
    max(response) FILTER (busy) AS max_response
FROM points GROUP BY ALL
"""

BUSIEST_PORTS = f"""
WITH {CLEAN_SAMPLES}, days AS (
    SELECT ts::DATE AS day, metric, {PORT_KEY}, {mean()}::DOUBLE AS avg_value,
        max(value)::DOUBLE AS peak_value, first(ts ORDER BY value DESC, ts DESC) AS peak_ts
    FROM clean WHERE {IS_TRAFFIC} GROUP BY ALL
)
SELECT day, metric, (row_number() OVER by_load)::INT AS rank, * EXCLUDE (day, metric) FROM days
WINDOW by_load AS (PARTITION BY day, metric ORDER BY avg_value DESC, peak_value DESC, {PORT_KEY})
QUALIFY rank <= 10
"""

DEVICE_PEAK_LOAD = f"""
WITH {CLEAN_SAMPLES}, traffic AS (SELECT *, ts::DATE AS day FROM clean WHERE {IS_TRAFFIC}), moments AS (
    SELECT device_type, serial, metric, day, sum(value) AS total, ts, count(*) AS n_ports,
        first(component ORDER BY value DESC, component) AS top_component
    FROM traffic GROUP BY ALL
), own_peaks AS (
    SELECT device_type, serial, metric, day, sum(peak)::DOUBLE AS sum_of_peaks
    FROM (SELECT {SERIES_KEY}, day, max(value) AS peak FROM traffic GROUP BY ALL) GROUP BY ALL
)
SELECT device_type, serial, metric, day, total::DOUBLE AS peak_total, ts AS peak_ts, n_ports,
    top_component, avg(total) OVER same_day AS avg_total, sum_of_peaks
FROM moments JOIN own_peaks USING (device_type, serial, metric, day)
WINDOW same_day AS (PARTITION BY device_type, serial, metric, day)
QUALIFY row_number() OVER (same_day ORDER BY total DESC, ts DESC) = 1
"""

IDLE_PORTS = f"""
WITH {CLEAN_SAMPLES}
SELECT {SERIES_KEY}, count(*) AS n, count(*) FILTER (value > 0) AS n_active, min(ts) AS first_ts,
    max(ts) AS last_ts, max(ts) FILTER (value > 0) AS last_active_ts
FROM clean WHERE metric IN ('Port_IOPS', 'throughput')
GROUP BY {SERIES_KEY} HAVING n >= 12 AND 20 * n_active <= n
"""

PROCESSOR_IMBALANCE = f"""
WITH {CLEAN_SAMPLES}, boards AS (
    SELECT device_type, serial, {HOUR} AS bucket_start, split_part(component, '.', 1) AS board,
        {mean()} AS used
    FROM clean WHERE metric = 'PHY_Short_MP' GROUP BY ALL
)
SELECT device_type, serial, bucket_start, count(*) AS n_boards,
    first(board ORDER BY used DESC, board) AS busiest_board, max(used)::DOUBLE AS max_load,
    first(board ORDER BY used, board) AS lightest_board, min(used)::DOUBLE AS min_load,
    (max(used) - min(used))::DOUBLE AS spread
FROM boards GROUP BY ALL
"""

CRC_ERROR_INCREASE = f"""
WITH {CLEAN_SAMPLES}, steps AS (
    SELECT *, value - lag(value) OVER (PARTITION BY {PORT_KEY} ORDER BY ts) AS step
    FROM clean WHERE metric = 'CRC'
), hours AS (
    SELECT {PORT_KEY}, {HOUR} AS bucket_start, sum(if(step < 0, value, step))::DOUBLE AS new_errors,
        count(*) FILTER (step < 0) AS n_resets
    FROM steps GROUP BY ALL
), light AS (
    SELECT {PORT_KEY}, {HOUR} AS bucket_start, min(value)::DOUBLE AS min_rx
    FROM clean WHERE metric = 'SFP_RX' GROUP BY ALL
)
SELECT * FROM hours LEFT JOIN light USING ({PORT_KEY}, bucket_start)
WHERE new_errors > 0 OR n_resets > 0
"""

SUSTAINED_PEAK = f"""
WITH {CLEAN_SAMPLES}, windows AS (
    SELECT {SERIES_KEY}, ts::DATE AS day, {mean(over="OVER recent")}::DOUBLE AS sustained_value,
        ts AS window_end, count(*) OVER recent AS n
    FROM clean
    WINDOW recent AS (PARTITION BY {SERIES_KEY} ORDER BY epoch_us(ts) RANGE 899999999 PRECEDING)
)
SELECT * FROM windows WHERE n >= 3
QUALIFY 1 = row_number() OVER (
    PARTITION BY {SERIES_KEY}, day
    ORDER BY if({IS_OPTICAL}, sustained_value, -sustained_value), window_end DESC
)
"""

DAILY_PERCENTILES = f"""
WITH {CLEAN_SAMPLES}, days AS (
    SELECT {SERIES_KEY}, ts::DATE AS day, count(*) AS n, list(value::DOUBLE ORDER BY value) AS ordered
    FROM clean WHERE {NOT_IDLE} GROUP BY ALL
)
SELECT {SERIES_KEY}, day, n,
    ordered[(5 * n + 99) // 100] AS p05, ordered[(50 * n + 99) // 100] AS p50,
    ordered[(95 * n + 99) // 100] AS p95, ordered[(99 * n + 99) // 100] AS p99
FROM days
"""

FLEET_TOTALS = f"""
WITH {CLEAN_SAMPLES}, levels AS (
    SELECT device_type, metric, (serial, component) AS series, value,
        unnest(['device_day', 'device', 'fleet_day', 'fleet']) AS level,
        unnest([serial, serial, '', '']) AS device,
        unnest([ts::DATE::VARCHAR, 'all', ts::DATE::VARCHAR, 'all']) AS period
    FROM clean WHERE {NOT_IDLE}
)
SELECT level, device_type, metric, device AS serial, period, count(DISTINCT series) AS n_series,
    count(*) AS n, min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value,
    avg(value) AS avg_value
FROM levels GROUP BY ALL
"""

ALIGN_TO_GRID = f"""
WITH {CLEAN_SAMPLES}, nearby AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(unnest([0, 5, 10, 15])) AS grid_ts
    FROM clean
)
SELECT {SERIES_KEY}, grid_ts, max(ts) AS sample_ts, arg_max(value, ts)::DOUBLE AS value
FROM nearby WHERE ts > grid_ts - INTERVAL 15 MINUTE AND ts <= grid_ts GROUP BY ALL
"""

SMOOTHED_UTILIZATION = f"""
WITH RECURSIVE {CLEAN_SAMPLES}, numbered AS MATERIALIZED (
    SELECT * REPLACE (value::DOUBLE AS value),
        row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY ts) AS place
    FROM clean WHERE metric IN ('PHY_Short_MP', 'PHY_Short_Write_Pending_Rate')
), averages AS (
    SELECT {SERIES_KEY}, ts, value, value AS smoothed, 2::BIGINT AS place FROM numbered WHERE place = 1
    UNION ALL
    SELECT {SERIES_KEY}, later.ts, later.value,
        later.value + (smoothed - later.value) * pow(0.5, epoch(later.ts - averages.ts) / 600),
        place + 1
    FROM averages JOIN numbered AS later USING ({SERIES_KEY}, place)
)
SELECT * EXCLUDE (place) FROM averages
"""

CORRELATED_PORT_GROUPS = f"""
WITH RECURSIVE {CLEAN_SAMPLES}, curves AS (
    SELECT {PORT_KEY}, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket, {mean()} AS level
    FROM clean WHERE metric = 'Port_IOPS' GROUP BY ALL
), links AS MATERIALIZED (
    SELECT device_type, serial, own.component AS reached, other.component AS partner
    FROM curves AS own JOIN curves AS other USING (device_type, serial, bucket)
    GROUP BY ALL
    HAVING count(*) >= 6 AND min(own.level) < max(own.level)
        AND min(other.level) < max(other.level) AND corr(own.level, other.level) >= 0.95
), reach AS (
    SELECT {PORT_KEY}, component AS reached FROM curves
    UNION SELECT {PORT_KEY}, partner FROM reach JOIN links USING (device_type, serial, reached)
)
SELECT {PORT_KEY}, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
"""

THRESHOLD_EPISODES = f"""
WITH {CLEAN_SAMPLES}, judged AS (
    SELECT {SERIES_KEY}, ts, value, if({IS_OPTICAL}, alert_limit - value, value - alert_limit) AS excess
    FROM clean JOIN metric_settings USING (metric)
), linked AS (
    SELECT *, lag(excess) OVER series > 0 AND ts - lag(ts) OVER series <= INTERVAL 15 MINUTE
        AS continues
    FROM judged WINDOW series AS (PARTITION BY {SERIES_KEY} ORDER BY ts)
), runs AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY {SERIES_KEY} ORDER BY ts) AS run
    FROM linked WHERE excess > 0
)
SELECT {SERIES_KEY}, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
    arg_max(value, excess)::DOUBLE AS worst_value,
    first(ts ORDER BY excess DESC, ts DESC) AS worst_ts
FROM runs GROUP BY {SERIES_KEY}, run HAVING n >= 3
"""

SLOW_PORT_CONTEXT = f"""
WITH {CLEAN_SAMPLES}, slow AS (
    SELECT {PORT_KEY}, ts, value::DOUBLE AS response,
        count(*) OVER (PARTITION BY device_type, serial, ts) AS slow_ports
    FROM clean JOIN metric_settings USING (metric)
    WHERE metric = 'Port_Response' AND value > alert_limit
)
SELECT slow.device_type, slow.serial, slow.component, slow.ts, response,
    max(value::DOUBLE) FILTER (
        metric = 'Port_IOPS' AND clean.component = slow.component AND clean.ts = slow.ts
    ) AS iops,
    max(value::DOUBLE) FILTER (metric = 'PHY_Short_MP') AS max_processor,
    max(value::DOUBLE) FILTER (metric = 'PHY_Short_Write_Pending_Rate') AS max_write_pending,
    slow_ports
FROM slow LEFT JOIN clean
    ON clean.device_type = slow.device_type AND clean.serial = slow.serial
    AND clean.ts > slow.ts - INTERVAL 5 MINUTE AND clean.ts <= slow.ts
GROUP BY ALL
"""
