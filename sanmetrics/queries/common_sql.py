"""DuckDB expressions and common table expressions (CTEs) shared by the SQL queries."""

SERIES_KEY = "device_type, serial, metric, component"
PORT_KEY = "device_type, serial, component"
RAW_SERIES_KEY = "ctrl_unum, flag_nm, cols_nm"
NOW = "TIMESTAMP '2024-03-01 12:05:00'"
TODAY = "DATE '2024-03-01'"

IS_OPTICAL = "contains(metric, 'SFP')"
NOT_IDLE = "NOT (metric = 'Port_Response' AND value = -3)"
IS_TRAFFIC = "metric IN ('Port_IOPS', 'Port_KBPS', 'throughput')"
HOUR = "date_trunc('hour', ts)"
IS_LATE = f"written_at > {HOUR} + INTERVAL 65 MINUTE"

SECOND_LABEL = "%Y-%m-%d %H:%M:%S"
MINUTE_LABEL = "%Y-%m-%d %H:%M"
HOUR_LABEL = "%Y-%m-%d %H"
DAY_LABEL = "%Y-%m-%d"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing ASCII whitespace from ``text``."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def pad(text: str, width: int = 20, fill: str = "0") -> str:
    """Return SQL that left-pads ``text`` to at least ``width`` characters."""
    return f"repeat('{fill}', {width} - length({text})) || {text}"


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a decimal, yielding null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_numeric = f"regexp_full_match({trim(text)}, '{pattern}')"
    return f"(CASE WHEN {is_numeric} THEN try_cast({trim(text)} AS DECIMAL(18, 4)) END)"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces a NaN or infinite ``value`` with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def parse_time_label(label: str, fmt: str) -> str:
    """Return SQL that parses ``label`` as a timestamp, yielding null unless it round-trips."""
    parsed = f"try_strptime({label}, '{fmt}')"
    return f"(CASE WHEN strftime({parsed}, '{fmt}') = {label} THEN {parsed} END)"


def mean(value: str = "value", over: str = "") -> str:
    """Return SQL for the mean, rounded to 2 decimal places.

    Uses integer arithmetic because DuckDB computes averages as doubles.
    """
    total = f"(sum({value}) {over} * 10000)::HUGEINT"
    n = f"count({value}) {over}"
    hundredths = (
        f"sign({total}) * ((2 * abs({total}) + 100 * {n}) // nullif(200 * {n}, 0))"
    )
    return f"(({hundredths})::DECIMAL(20, 0) * 0.01)"


def latest_per_key(relation: str, order: str, key: str = f"{SERIES_KEY}, ts") -> str:
    """Return a subquery that keeps the latest row per ``key``, as ranked by ``order``."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY ({order}) DESC)"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"


def clean(relation: str = "counter_samples", order: str = "seq") -> str:
    """Return the ``clean`` CTE: the latest write per series and timestamp, if it is numeric."""
    return f"""clean AS (
    SELECT * FROM (SELECT {SERIES_KEY}, ts, {number("value_raw")} AS value FROM {latest_per_key(relation, order)})
    WHERE value IS NOT NULL
)"""


CLEAN_SAMPLES = clean()

SHORT_CODES = """codes(full_name, code) AS (VALUES
    ('PHY_Short_MP', 'MP'), ('PHY_Short_Write_Pending_Rate', 'WP'),
    ('Port_IOPS', 'PI'), ('Port_KBPS', 'PK'), ('Port_Response', 'PR')
)"""

# Aggregate ``clean`` into ``rollups`` at all three grains. At the day grain, ``n`` counts hours.
ROLLUPS = f"""intraday AS (
    SELECT grain, time_bucket(step, ts) AS bucket_start, {SERIES_KEY}, count(*) AS n,
        round(if({IS_OPTICAL}, min(value), max(value)), 2)::DOUBLE AS peak_value,
        first(ts ORDER BY if({IS_OPTICAL} AND grain = 'hour', -value, value) DESC, ts DESC) AS peak_ts,
        {mean()}::DOUBLE AS avg_value
    FROM (
        SELECT *, '10min' AS grain, INTERVAL 10 MINUTE AS step FROM clean
        UNION ALL SELECT *, 'hour', INTERVAL 1 HOUR FROM clean
    )
    GROUP BY grain, bucket_start, {SERIES_KEY}
), rollups AS (
    SELECT * FROM intraday
    UNION ALL
    SELECT 'day', bucket_start::DATE::TIMESTAMP, {SERIES_KEY}, count(*), max(peak_value),
        max(peak_ts), avg(avg_value)
    FROM intraday WHERE grain = 'hour' GROUP BY ALL
)"""

# Map ``rollups`` to the ``records`` schema.
RECORDS = f"""records AS (
    SELECT strftime(bucket_start, '{DAY_LABEL}') AS ins_date,
        left(strftime(bucket_start, '{MINUTE_LABEL}'),
            CASE grain WHEN '10min' THEN 16 WHEN 'hour' THEN 13 ELSE 10 END) AS check_date,
        device_type, serial AS flag_1, metric AS flag_2, '' AS flag_3, component AS flag_4,
        peak_value AS cols_value_max, avg_value AS cols_value_avg,
        strftime(peak_ts, '%H:%M:%S') AS cols_max_date, serial || '::' || metric AS mdb_key
    FROM rollups
)"""

DAY_RECORDS = f"""day_records AS (
    SELECT ins_date, ins_date AS check_date, device_type, flag_1, flag_2, '' AS flag_3, flag_4,
        max({finite_or_null("cols_value_max")}) AS cols_value_max,
        avg({finite_or_null("cols_value_avg")}) AS cols_value_avg,
        max(cols_max_date) AS cols_max_date, mdb_key
    FROM rollup_records AS stored WHERE length(stored.check_date) = 13
    GROUP BY ins_date, device_type, flag_1, flag_2, flag_4, mdb_key
)"""

# Keep ``snapshots`` with a valid key and unnest their entries into ``snapshot_cells``.
SNAPSHOT_CELLS = f"""snapshots AS (
    SELECT * FROM (
        SELECT *, pieces[2] AS serial, pieces[3] AS metric, pieces[4] AS unit,
            {parse_time_label("pieces[1]", SECOND_LABEL)} AS ts
        FROM (SELECT *, string_split(hash_key, '::') AS pieces FROM snapshot_hashes)
    )
    WHERE len(pieces) IN (3, 4) AND NOT list_contains(pieces, '') AND ts IS NOT NULL
), snapshot_cells AS (
    SELECT *, entry.field AS component, entry.value_raw AS value_raw
    FROM (
        SELECT write_id, written_at, device_type, serial, metric, unit, ts,
            unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM snapshots
    )
    WHERE entry.field IS NOT NULL
)"""

INDEXED_TIMES = f"""listed AS (
    SELECT * FROM (
        SELECT *, {parse_time_label("label", SECOND_LABEL)} AS ts
        FROM (SELECT device_type, serial, hour_label, unnest(times) AS label FROM time_index)
    )
    WHERE ts IS NOT NULL
)"""


def parse_export_time(text: str) -> str:
    """Return SQL that parses an export tool timestamp, yielding null if it is invalid."""
    pattern = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}"
    parsed = f"try_strptime({text}, '%Y/%m/%d %H:%M')"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END)"


def first_line_containing(marker: str) -> str:
    """Return SQL that selects the first of a file's ``lines`` containing ``marker``."""
    return f"list_filter(lines, lambda line: contains(line, '{marker}'))[1]"


def after(marker: str) -> str:
    """Return SQL that extracts the trimmed text after ``marker`` on the first matching line."""
    line = first_line_containing(marker)
    return trim(f"substr({line}, strpos({line}, '{marker}') + {len(marker)})")


# Parse exports in stages: all ``files``, then ``csv_files``, ``table_lines`` and ``cells``.
EXPORT_CELLS = rf"""files AS (
    SELECT *, nullif({trim("split_part(identity, '(', 1)")}, '') AS short_serial
    FROM (
        SELECT *, string_split({first_line_containing("Serial number :")}, ':')[-1] AS identity
        FROM (
            SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines,
                string_split(file_path, '/') AS folders
            FROM export_files
        )
    )
), csv_files AS (
    SELECT *, left(folders[-1], -4) AS metric, folders[-2] AS counter_group,
        {pad("short_serial")} AS serial
    FROM files WHERE ends_with(file_path, '.csv')
), marked_lines AS (
    SELECT *, max(if(is_header, line_no, NULL)) OVER (PARTITION BY file_id ORDER BY line_no)
        AS header_no
    FROM (
        SELECT *, contains(replace(line_text, '"', ''), 'No.') AS is_header,
            list_transform(string_split(replace(line_text, '"', ''), ','),
                lambda piece: {trim("piece")}) AS pieces
        FROM (
            SELECT file_id, serial, metric, unnest(lines) AS line_text,
                generate_subscripts(lines, 1)::INT AS line_no
            FROM csv_files
        )
        WHERE contains(line_text, ',') AND contains(line_text, '"')
    )
), table_lines AS (
    SELECT line.*, head.pieces AS header, {parse_export_time("line.pieces[2]")} AS ts
    FROM marked_lines AS line
    LEFT JOIN marked_lines AS head ON head.file_id = line.file_id AND head.line_no = line.header_no
), cells AS (
    SELECT file_id, line_no, place::INT AS position, 'array' AS device_type, serial, metric,
        header[place] AS component, ts, pieces[place] AS value_raw,
        {number("pieces[place]")}::DOUBLE AS value
    FROM (SELECT *, unnest(range(3, len(header) + 1)) AS place FROM table_lines)
    WHERE NOT is_header AND ts IS NOT NULL AND serial IS NOT NULL
)"""
