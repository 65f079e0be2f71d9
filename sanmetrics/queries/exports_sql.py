"""The export queries in DuckDB SQL."""

from sanmetrics.queries.common_sql import (
    EXPORT_CELLS,
    ROLLUPS,
    SERIES_KEY,
    SHORT_CODES,
    after,
    clean,
    parse_export_time,
    latest_per_key,
    number,
    pad,
    trim,
)

EXPORT_SCAN = f"""
WITH {EXPORT_CELLS}, {SHORT_CODES}, counts AS (
    SELECT file_id, count(*) FILTER (is_header) AS headers,
        count(*) FILTER (line_no > header_no) AS others
    FROM table_lines GROUP BY file_id
)
SELECT file_id, counter_group, metric, coalesce(code, split_part(metric, '.', 1)) AS short_code,
    coalesce(monitored, false) AS monitored, coalesce(strlen(file_text), 0) AS n_bytes,
    coalesce(headers, 0) AS header_lines, coalesce(others, 0) AS data_lines
FROM csv_files
LEFT JOIN counts USING (file_id)
LEFT JOIN metric_settings USING (metric)
LEFT JOIN codes ON full_name = metric
"""

EXPORT_HEADER = rf"""
WITH {EXPORT_CELLS}, fields AS (
    SELECT file_id, short_serial AS serial, {pad("short_serial")} AS serial_padded,
        nullif({trim(r"regexp_extract(identity, '\(([^)]*)\)', 1)")}, '') AS model,
        {parse_export_time(after("From :"))} AS from_ts, {parse_export_time(after("To   :"))} AS to_ts,
        nullif(try_cast(regexp_extract({after("sampling rate :")}, '^[0-9]{{1,6}}$') AS INT), 0)
            AS sampling_minutes
    FROM files
)
SELECT *, floor(date_diff('minute', from_ts, to_ts) / sampling_minutes)::BIGINT AS expected_rows
FROM fields
"""

EXPORT_LINES = f"""
WITH {EXPORT_CELLS}
SELECT file_id, line_no, is_header, header_no, len(pieces)::INT AS n_pieces, line_text
FROM table_lines
"""

EXPORT_UNPIVOT = f"WITH {EXPORT_CELLS} SELECT * EXCLUDE (device_type) FROM cells"

EXPORT_REJECTS = f"""
WITH {EXPORT_CELLS}, judged_files AS (
    SELECT file_id, 0 AS line_no, CASE
        WHEN coalesce({trim("file_text")}, '') = '' THEN 'empty'
        WHEN serial IS NULL THEN 'no_serial'
        WHEN file_id NOT IN (SELECT file_id FROM table_lines WHERE is_header) THEN 'no_header'
        WHEN file_id NOT IN (SELECT file_id FROM table_lines WHERE line_no > header_no)
            THEN 'no_data'
    END AS reason, NULL::VARCHAR AS line_text
    FROM csv_files
), judged_lines AS (
    SELECT file_id, line_no, CASE
        WHEN is_header THEN
            if(list_unique(pieces[3:]) < len(pieces) - 2, 'repeated_component', NULL)
        WHEN header IS NULL THEN 'before_header'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN len(pieces) < len(header) THEN 'short_line'
        WHEN len(pieces) > len(header) THEN 'long_line'
        WHEN len(list_filter(pieces[3:], lambda piece: {number("piece")} IS NULL)) > 0
            THEN 'not_a_number'
    END AS reason, line_text
    FROM table_lines WHERE file_id IN (SELECT file_id FROM judged_files WHERE reason IS NULL)
)
SELECT * FROM (FROM judged_files UNION ALL FROM judged_lines) WHERE reason IS NOT NULL
"""

EXPORT_GROUP_SELECT = f"""
WITH {EXPORT_CELLS}, requests(request, counter_group, rate) AS (VALUES
    ('ports_short', 'Port_dat', '1'),
    ('hardware_long', 'PhyProc_dat', '15'), ('hardware_long', 'PhyESW_dat', '15')
), requested AS (
    SELECT * FROM cells
    JOIN (SELECT file_id, counter_group, {after("sampling rate :")} AS rate FROM csv_files)
        USING (file_id)
    JOIN requests USING (counter_group, rate)
)
SELECT request, serial, metric, component, ts, counter_group, value
FROM {latest_per_key("requested", "file_id, line_no, position", f"request, {SERIES_KEY}, ts")}
"""

HEADER_DRIFT = f"""
WITH {EXPORT_CELLS}, named AS (
    SELECT file_id, flatten(list(pieces[3:])) AS names
    FROM table_lines WHERE is_header AND serial IS NOT NULL GROUP BY file_id
), pairs AS (
    SELECT file_id, folders[1] AS collector, serial, metric, names,
        lag(names) OVER source AS earlier, lag(file_id) OVER source AS previous_file_id
    FROM named JOIN csv_files USING (file_id)
    WINDOW source AS (PARTITION BY folders[1], serial, metric ORDER BY file_id)
)
SELECT file_id, component, if(list_contains(names, component), 'added', 'removed') AS change,
    collector, serial, metric, previous_file_id
FROM (SELECT *, unnest(list_distinct(list_concat(names, earlier))) AS component FROM pairs)
WHERE list_contains(names, component) != list_contains(earlier, component)
"""

EXPORTS_TO_ROLLUPS = f"""
WITH {EXPORT_CELLS}, {clean("cells", "file_id, line_no, position")}, {ROLLUPS}
SELECT * EXCLUDE (n) FROM rollups
"""
