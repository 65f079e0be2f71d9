"""DuckDB SQL equivalents of the buffer queries."""

from sanmetrics.queries.common_sql import (
    HOUR,
    INDEXED_TIMES,
    MINUTE_LABEL,
    NOW,
    RAW_SERIES_KEY,
    SECOND_LABEL,
    SERIES_KEY,
    SHORT_CODES,
    SNAPSHOT_CELLS,
    mean,
    latest_per_key,
    number,
    pad,
    parse_time_label,
    trim,
)

# Series buffer CTEs: ``timed_entries``, and ``buffered``, which keeps the last entry per field.
_SERIES_ENTRIES = f"""timed_entries AS (
    SELECT * FROM (
        SELECT hash_key, entry_no, entry.field AS field, entry.value_raw AS value_raw,
            {parse_time_label("entry.field", SECOND_LABEL)} AS ts, len(pieces) >= 3 AS is_series,
            pieces[1] AS ctrl_unum, pieces[2] AS flag_nm,
            array_to_string(pieces[3:], '.') AS cols_nm
        FROM (
            SELECT hash_key, string_split(hash_key, '.') AS pieces, unnest(entries) AS entry,
                generate_subscripts(entries, 1) AS entry_no
            FROM series_hashes
        )
    )
    WHERE ts IS NOT NULL
), buffered AS {latest_per_key("timed_entries", "entry_no", "hash_key, field")}"""

_RAW_SAMPLES = f"""raw_samples AS (
    SELECT * FROM (SELECT *, {parse_time_label("check_date", MINUTE_LABEL)} AS ts FROM raw_rows)
    WHERE ts IS NOT NULL
)"""

SNAPSHOT_DECODE = f"""
WITH {SNAPSHOT_CELLS}
SELECT {SERIES_KEY}, ts, unit, value_raw, {number("value_raw")}::DOUBLE AS value
FROM {latest_per_key("snapshot_cells", "write_id, entry_no")}
"""

INDEX_LOOKUP = f"""
WITH {INDEXED_TIMES}
SELECT * FROM ({SNAPSHOT_DECODE}) SEMI JOIN listed USING (device_type, serial, ts)
"""

SNAPSHOT_ENCODE = f"""
SELECT device_type, serial, metric, ts,
    strftime(ts, '{SECOND_LABEL}') || '::' || serial || '::' || metric AS hash_key,
    count(*) AS n_fields,
    string_agg(component || coalesce('=' || value_raw, ''), ';' ORDER BY component) AS fields_text
FROM {latest_per_key("counter_samples", "seq")} GROUP BY ALL
"""

TIME_INDEX_AUDIT = f"""
WITH {SNAPSHOT_CELLS}, {INDEXED_TIMES}, listings AS (
    SELECT device_type, serial, ts, count(*) AS pushes,
        bool_or(hour_label != left(label, 13)) AS misfiled
    FROM listed GROUP BY ALL
), writes AS (SELECT DISTINCT device_type, serial, ts, true AS written FROM snapshots)
SELECT device_type, serial, {HOUR} AS bucket_start, count(pushes) AS n_listed,
    count(written) AS n_stored, coalesce(sum(pushes), 0)::BIGINT AS n_pushes,
    count(*) FILTER (pushes IS NULL) AS n_unlisted, count(*) FILTER (written IS NULL) AS n_dangling,
    count(*) FILTER (misfiled) AS n_misfiled
FROM listings FULL JOIN writes USING (device_type, serial, ts) GROUP BY ALL
"""

SERIES_DECODE = f"""
WITH {_SERIES_ENTRIES}, {SHORT_CODES}, named AS (
    SELECT 'array' AS device_type, {pad(trim("ctrl_unum"))} AS serial,
        coalesce(full_name, flag_nm) AS metric, cols_nm AS component, ts, value_raw,
        written_at, entry_no, hash_key
    FROM timed_entries JOIN series_hashes USING (hash_key) LEFT JOIN codes ON code = flag_nm
    WHERE is_series
)
SELECT {SERIES_KEY}, ts, value_raw, {number("value_raw")}::DOUBLE AS value
FROM {latest_per_key("named", "written_at, entry_no, hash_key")}
"""

SERIES_ENCODE = f"""
SELECT {SERIES_KEY}, serial || '.' || metric || '.' || component AS hash_key, count(*) AS n_fields,
    min(ts) AS first_ts, max(ts) AS last_ts,
    string_agg(strftime(ts, '{SECOND_LABEL}') || coalesce('=' || value_raw, ''), ';' ORDER BY ts)
        AS fields_text
FROM {latest_per_key("counter_samples", "seq")}
WHERE ts > {NOW} - INTERVAL 48 HOUR AND ts <= {NOW} GROUP BY ALL
"""

SERIES_EXPIRY = f"""
WITH writes AS (
    SELECT *, max(written_at) OVER (PARTITION BY {SERIES_KEY}) + INTERVAL 48 HOUR AS expires_at,
        lead(written_at, 1, {NOW}) OVER (PARTITION BY {SERIES_KEY} ORDER BY written_at) AS next_write
    FROM counter_samples WHERE written_at <= {NOW}
), surviving AS (
    SELECT * FROM writes
    QUALIFY written_at > coalesce(
        max(written_at) FILTER (next_write > written_at + INTERVAL 48 HOUR)
            OVER (PARTITION BY {SERIES_KEY}),
        '-infinity')
)
SELECT {SERIES_KEY}, ts, value_raw, expires_at FROM {latest_per_key("surviving", "seq")}
"""

SERIES_BUFFER_HOURLY_STATS = f"""
WITH {_SERIES_ENTRIES}
SELECT hash_key, left(field, 13) AS hour_label, count(*) AS n, max(value)::DOUBLE AS max_value,
    {mean()}::DOUBLE AS avg_value
FROM (SELECT *, {number("value_raw")} AS value FROM buffered) WHERE value IS NOT NULL GROUP BY ALL
"""

FLUSH_SERIES_BUFFER = f"""
WITH {_SERIES_ENTRIES}
SELECT strftime(ts, '%Y%m%d') AS day_label, field AS check_date, {RAW_SERIES_KEY},
    value_raw AS cols_value
FROM buffered WHERE is_series
"""

RECONCILE_BUFFER_WITH_RAW = f"""
WITH {_SERIES_ENTRIES}, {_RAW_SAMPLES}, moments AS (
    SELECT {RAW_SERIES_KEY}, ts, CASE
        WHEN count(check_date) = 0 THEN 'buffer'
        WHEN count(field) = 0 THEN 'raw'
        WHEN bool_and(value_raw IS NOT DISTINCT FROM cols_value) THEN 'equal'
        ELSE 'different'
    END AS outcome
    FROM (FROM buffered WHERE is_series) FULL JOIN raw_samples USING ({RAW_SERIES_KEY}, ts)
    GROUP BY ALL
)
SELECT {RAW_SERIES_KEY}, ts::DATE AS day,
    count(*) FILTER (outcome = 'buffer') AS n_buffer_only,
    count(*) FILTER (outcome = 'raw') AS n_raw_only,
    count(*) FILTER (outcome = 'equal') AS n_equal,
    count(*) FILTER (outcome = 'different') AS n_different
FROM moments GROUP BY ALL
"""

MIGRATE_GENERATIONS = f"""
WITH {SNAPSHOT_CELLS}, {_SERIES_ENTRIES}, {_RAW_SAMPLES}, {SHORT_CODES}, coded AS (
    SELECT {RAW_SERIES_KEY}, ts, value_raw, 'series' AS source FROM timed_entries WHERE is_series
    UNION ALL SELECT {RAW_SERIES_KEY}, ts, cols_value, 'raw' FROM raw_samples
), readings AS (
    SELECT {SERIES_KEY}, ts, value_raw, 'snapshot' AS source, write_id FROM snapshot_cells
    UNION ALL
    SELECT 'array', ctrl_unum, coalesce(full_name, flag_nm), cols_nm, ts, value_raw, source, 0
    FROM coded LEFT JOIN codes ON code = flag_nm
), numbers AS (
    SELECT * REPLACE ({pad(trim("serial"))} AS serial), {number("value_raw")} AS reading,
        list_position(['snapshot', 'series', 'raw'], source) AS preference
    FROM readings
)
SELECT {SERIES_KEY}, ts,
    first(reading ORDER BY preference, write_id DESC, reading DESC)::DOUBLE AS value,
    first(source ORDER BY preference) AS source, count(DISTINCT preference)::INT AS n_sources
FROM numbers WHERE reading IS NOT NULL GROUP BY {SERIES_KEY}, ts
"""
