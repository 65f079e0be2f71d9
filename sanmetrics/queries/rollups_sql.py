"""DuckDB SQL implementations of the rollup queries."""

from sanmetrics.queries.common_sql import (
    CLEAN_SAMPLES,
    DAY_LABEL,
    DAY_RECORDS,
    HOUR,
    HOUR_LABEL,
    IS_LATE,
    INDEXED_TIMES,
    MINUTE_LABEL,
    NOT_IDLE,
    IS_OPTICAL,
    RECORDS,
    ROLLUPS,
    SECOND_LABEL,
    SERIES_KEY,
    SHORT_CODES,
    SNAPSHOT_CELLS,
    clean,
    finite_or_null,
    mean,
    latest_per_key,
    number,
    pad,
    parse_time_label,
    trim,
)

# CTE ``typed``: records with a valid time label, parsed into typed rollups.
_TYPED_ROLLUPS = f"""typed AS (
    SELECT * FROM (
        SELECT CASE length(check_date) WHEN 16 THEN '10min' WHEN 13 THEN 'hour' ELSE 'day' END
                AS grain,
            coalesce({parse_time_label("check_date", MINUTE_LABEL)}, {parse_time_label("check_date", HOUR_LABEL)},
                {parse_time_label("check_date", DAY_LABEL)}) AS bucket_start,
            device_type, flag_1 AS serial, flag_2 AS metric, flag_4 AS component,
            {finite_or_null("cols_value_max")} AS peak_value,
            {parse_time_label("(left(check_date, 10) || ' ' || cols_max_date)", SECOND_LABEL)} AS peak_ts,
            {finite_or_null("cols_value_avg")} AS avg_value
        FROM rollup_records
    )
    WHERE minute(bucket_start) IN (0, 10, 20, 30, 40, 50)
)"""

ROLLUP_HOURLY = f"""
WITH {CLEAN_SAMPLES}, {ROLLUPS}
SELECT {SERIES_KEY}, bucket_start, n, peak_value, peak_ts, avg_value FROM rollups WHERE grain = 'hour'
"""

ROLLUP_HOURLY_HOST_TIME = f"""
WITH timed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, written_at) AS poll,
        floor((epoch(written_at) - epoch(ts)) / 1800 + 0.5)::BIGINT AS steps
    FROM counter_samples
), lags AS (
    SELECT device_type, serial, poll, steps, count(*) AS n FROM timed GROUP BY ALL
), votes AS (
    SELECT *, row_number() OVER (PARTITION BY device_type, serial ORDER BY poll) AS place
    FROM {latest_per_key("lags", "n, -steps", "device_type, serial, poll")}
), tallies AS (
    SELECT own.device_type, own.serial, own.poll, near.steps, count(*) AS polls, sum(near.n) AS n
    FROM votes AS own JOIN votes AS near USING (device_type, serial)
    WHERE abs(own.place - near.place) <= 6 GROUP BY ALL
), offsets AS (
    SELECT device_type, serial, poll, steps AS usual,
        lag(steps) OVER in_order AS earlier, lead(steps) OVER in_order AS later
    FROM {latest_per_key("tallies", "polls, n, -steps", "device_type, serial, poll")}
    WINDOW in_order AS (PARTITION BY device_type, serial ORDER BY poll)
), moved AS (
    SELECT * REPLACE (ts + to_minutes(30 * if(steps IN (earlier, later), steps, usual)) AS ts)
    FROM timed JOIN offsets USING (device_type, serial, poll)
), {clean("moved")}, {ROLLUPS}
SELECT {SERIES_KEY}, bucket_start, n, peak_value, peak_ts, avg_value FROM rollups WHERE grain = 'hour'
"""

REMOTE_ROLLUP_HOST_TIME = ROLLUP_HOURLY_HOST_TIME.replace(
    "counter_samples", "remote_samples"
)

ROLLUP_10MIN = f"""
WITH {CLEAN_SAMPLES}, {ROLLUPS}
SELECT {SERIES_KEY}, bucket_start, n, peak_value, peak_ts, avg_value FROM rollups WHERE grain = '10min'
"""

ROLLUP_DAILY = f"""
WITH {CLEAN_SAMPLES}, {ROLLUPS}
SELECT {SERIES_KEY}, bucket_start::DATE AS day, n AS n_hours, peak_value, peak_ts, avg_value
FROM rollups WHERE grain = 'day'
"""

ROLLUP_ALL_GRAINS = f"WITH {CLEAN_SAMPLES}, {ROLLUPS}, {RECORDS} SELECT * FROM records"

ROLLUP_ALL_GRAINS_CORRECTED = f"""
WITH {CLEAN_SAMPLES}
SELECT grain, time_bucket(to_minutes(minutes), ts) AS bucket_start, {SERIES_KEY}, count(*) AS n,
    sum(value)::DOUBLE AS sum_value,
    round(if({IS_OPTICAL}, min(value), max(value)), 2)::DOUBLE AS peak_value,
    first(ts ORDER BY if({IS_OPTICAL}, -value, value) DESC, ts DESC) AS peak_ts,
    {mean()}::DOUBLE AS avg_value
FROM (
    SELECT *, unnest(['10min', 'hour', 'day']) AS grain, unnest([10, 60, 1440]) AS minutes
    FROM clean WHERE {NOT_IDLE}
)
GROUP BY grain, bucket_start, {SERIES_KEY}
"""

EXTREMES_WITH_TIME = f"""
WITH {CLEAN_SAMPLES}
SELECT {SERIES_KEY}, {HOUR} AS bucket_start,
    max(value)::DOUBLE AS max_value, first(ts ORDER BY value DESC, ts DESC) AS max_ts,
    min(value)::DOUBLE AS min_value, first(ts ORDER BY value, ts DESC) AS min_ts
FROM clean GROUP BY ALL
"""

SERIES_COLLECT = f"""
WITH {CLEAN_SAMPLES}
SELECT {SERIES_KEY}, {HOUR} AS bucket_start, count(*) AS n,
    string_agg(strftime(ts, '%H:%M:%S') || '=' || value::VARCHAR, ';' ORDER BY ts DESC) AS points
FROM clean GROUP BY ALL
"""

ROLLUP_PREVIOUS_HOUR = f"""
WITH {SNAPSHOT_CELLS}, {INDEXED_TIMES}, fetched AS (
    SELECT * FROM snapshot_cells SEMI JOIN listed USING (device_type, serial, ts)
    WHERE {HOUR} = '2024-03-01 11:00:00'
), {clean("fetched", "write_id, entry_no")}, {ROLLUPS}, {RECORDS}
SELECT * FROM records WHERE length(check_date) > 10
"""

REFRESH_DAY_ROLLUP = f"""
WITH {DAY_RECORDS}, refreshed(device_type, ins_date) AS (
    VALUES ('switch', '2024-02-29'), ('switch', '2024-03-01')
)
SELECT * FROM rollup_records WHERE length(check_date) != 10
UNION ALL
SELECT * FROM rollup_records ANTI JOIN refreshed USING (device_type, ins_date)
WHERE length(check_date) = 10
UNION ALL SELECT * FROM day_records SEMI JOIN refreshed USING (device_type, ins_date)
"""

LATE_ROLLUP_REPAIR = f"""
WITH {CLEAN_SAMPLES}, {ROLLUPS}, {RECORDS}, late AS (
    SELECT strftime(ts, '{HOUR_LABEL}') AS check_date, device_type, serial AS flag_1,
        metric AS flag_2, component AS flag_4
    FROM counter_samples WHERE {IS_LATE}
)
SELECT *, false AS repaired
FROM rollup_records ANTI JOIN late USING (check_date, device_type, flag_1, flag_2, flag_4)
WHERE length(check_date) = 13
UNION ALL
SELECT *, true FROM records SEMI JOIN late USING (check_date, device_type, flag_1, flag_2, flag_4)
"""

IMPORT_ROLLUP_RECORDS = f"""
WITH {_TYPED_ROLLUPS}
SELECT *, count(*) OVER same_key AS copies FROM typed
WINDOW same_key AS (PARTITION BY grain, bucket_start, {SERIES_KEY})
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY avg_value DESC NULLS LAST, peak_value DESC NULLS LAST, peak_ts DESC NULLS LAST
)
"""

PUBLISH_ROLLUPS_TO_DATABASE = f"""
SELECT DISTINCT * REPLACE (
    {finite_or_null("cols_value_max")} AS cols_value_max, {finite_or_null("cols_value_avg")} AS cols_value_avg
)
FROM rollup_records
WHERE coalesce({parse_time_label("check_date", HOUR_LABEL)}, {parse_time_label("check_date", DAY_LABEL)}) IS NOT NULL
"""

PEAK_BELOW_MEAN = """
SELECT check_date, device_type, flag_1 AS serial, flag_2 AS metric, flag_4 AS component,
    cols_value_max, cols_value_avg, cols_value_avg - cols_value_max AS shortfall
FROM rollup_records
WHERE length(check_date) = 13 AND NOT contains(flag_2, 'SFP')
    AND isfinite(cols_value_max) AND isfinite(cols_value_avg) AND cols_value_max < cols_value_avg
"""

ROLLUP_CONSISTENCY_AUDIT = f"""
WITH {_TYPED_ROLLUPS}, hours AS (
    SELECT {SERIES_KEY}, date_trunc('hour', bucket_start) AS hour_start,
        CASE
            WHEN NOT bool_or(grain = 'hour') THEN 'hour_missing'
            WHEN bool_or(peak_value IS NULL OR avg_value IS NULL) THEN 'value_missing'
            WHEN count(DISTINCT (grain, bucket_start, peak_value, avg_value))
                > count(DISTINCT (grain, bucket_start)) THEN 'conflict'
            WHEN count(*) > count(DISTINCT (grain, bucket_start)) THEN 'repeated'
            WHEN 0.005 < abs(max(peak_value) FILTER (grain = 'hour') - if({IS_OPTICAL},
                min(peak_value) FILTER (grain = '10min'),
                max(peak_value) FILTER (grain = '10min'))) THEN 'peak_mismatch'
        END AS problem,
        count(*) FILTER (grain = 'hour') AS hour_records,
        count(*) FILTER (grain = '10min') AS ten_minute_records
    FROM typed WHERE grain != 'day' GROUP BY {SERIES_KEY}, hour_start
)
SELECT * RENAME (hour_start AS bucket_start) FROM hours WHERE problem IS NOT NULL
"""

DAY_RECORD_AUDIT = f"""
WITH {DAY_RECORDS}, kept AS (
    SELECT ins_date, device_type, flag_1, flag_2, flag_4, mdb_key, count(*) OVER day AS copies,
        {finite_or_null("cols_value_max")} AS peak, cols_max_date AS peak_time,
        {finite_or_null("cols_value_avg")} AS stored_avg
    FROM rollup_records WHERE length(check_date) = 10
    WINDOW day AS (PARTITION BY ins_date, device_type, flag_1, flag_2, flag_4, mdb_key)
    QUALIFY row_number() OVER (day ORDER BY peak DESC, peak_time DESC, stored_avg DESC) = 1
)
SELECT ins_date, device_type, flag_1 AS serial, flag_2 AS metric, flag_4 AS component, CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN check_date IS NULL THEN 'orphaned'
        WHEN copies > 1 THEN 'repeated'
        WHEN peak IS DISTINCT FROM cols_value_max OR peak_time IS DISTINCT FROM cols_max_date
            OR (stored_avg IS NULL) != (cols_value_avg IS NULL)
            OR abs(stored_avg - cols_value_avg) > 1e-9 * (1 + abs(cols_value_avg)) THEN 'stale'
    END AS problem, stored_avg, cols_value_avg AS fresh_avg
FROM kept FULL JOIN day_records USING (ins_date, device_type, flag_1, flag_2, flag_4, mdb_key)
WHERE problem IS NOT NULL
"""

REMOTE_DAY_RECORD_AUDIT = DAY_RECORD_AUDIT.replace("rollup_records", "remote_records")

MIGRATE_SUMMARIES = f"""
WITH {SHORT_CODES}, valid AS (
    FROM hour_summaries WHERE {parse_time_label("check_date", HOUR_LABEL)} IS NOT NULL
    UNION ALL FROM day_summaries WHERE {parse_time_label("check_date", DAY_LABEL)} IS NOT NULL
), offered AS (
    SELECT left(check_date, 10) AS ins_date, check_date, 'array' AS device_type,
        {pad(trim("ctrl_unum"))} AS flag_1, coalesce(full_name, flag_nm) AS flag_2, '' AS flag_3,
        cols_nm AS flag_4, {number("cols_value_max")}::DOUBLE AS peak,
        {number("cols_value_avg")}::DOUBLE AS mean,
        if(starts_with(cols_value_max_datetime, check_date),
            strftime({parse_time_label("cols_value_max_datetime", MINUTE_LABEL)}, '%H:%M:%S'), NULL)
            AS clock,
        flag_1 || '::' || flag_2 AS mdb_key
    FROM valid LEFT JOIN codes ON code = flag_nm
)
SELECT *, false AS inserted FROM rollup_records
UNION ALL
SELECT *, true
FROM offered ANTI JOIN rollup_records USING (check_date, device_type, flag_1, flag_2, flag_4)
QUALIFY 1 = row_number() OVER (
    PARTITION BY check_date, flag_1, flag_2, flag_4
    ORDER BY mean DESC NULLS LAST, peak DESC NULLS LAST, clock DESC NULLS LAST
)
"""
