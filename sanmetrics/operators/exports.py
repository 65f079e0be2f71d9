"""Parse the wide CSV files produced by a storage array's export tool.

Each file has a preamble with the serial, a header listing its components, and one line per
sample timestamp. The schema varies between files, so component names are stored as values.
Parsing requires no Python UDFs or shuffles.

The input must have ``file_path`` and ``file_text``; other columns are passed through.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    nullif,
    nullifzero,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    timestamp_diff,
    transform,
    try_element_at,
    when,
    zip_with,
)

from sanmetrics.functions.metrics import short_code
from sanmetrics.functions.numbers import parse_reading, to_number
from sanmetrics.functions.text import (
    base_name,
    pad_serial,
    parent_name,
    trim,
    trim_to_null,
)
from sanmetrics.functions.times import parse_export_time, with_parsed_time
from sanmetrics.model import ARRAY, DEVICE_KEY
from sanmetrics.operators.rejects import to_rejects
from sanmetrics.operators.settings import monitored_metrics, with_monitored
from sanmetrics.operators.skew import ROWS_PER_KEY, split_skewed_keys
from sanmetrics.operators.timeline import with_previous
from sanmetrics.session import checkpoint

EXTENSION = ".csv"

# Markers that identify preamble lines and header lines.
SERIAL_MARKER = "Serial number :"
FROM_MARKER = "From :"
TO_MARKER = "To   :"
RATE_MARKER = "sampling rate :"
HEADER_MARKER = "No."

# Each line starts with a row number and a timestamp. Components start at this 1-based position.
FIRST_COMPONENT_POSITION = 3

WRITE_ORDER = ("file_id", "member_no", "line_no", "position")


@dataclass(frozen=True)
class ExportRequest:
    """The counter groups to export in the short (1 minute) or long (15 minutes) range."""

    name: str
    counter_groups: tuple[str, ...]
    sampling_minutes: int


def csv_files(files: DataFrame, metrics: Iterable[str] | None = None) -> DataFrame:
    """Filter to files named ``<metric>.csv``, optionally restricted to ``metrics``."""
    if metrics is None:
        return files.where(col("file_path").endswith(EXTENSION))
    return files.where(
        base_name("file_path").isin([name + EXTENSION for name in metrics])
    )


def filter_monitored_files(files: DataFrame, settings: DataFrame | None) -> DataFrame:
    """Filter CSV files by the allow-list in ``settings``. Keep all CSV files if it is None."""
    if settings is None:
        return csv_files(files)
    allowed = monitored_metrics(settings)
    return csv_files(files).join(
        allowed, _metric_from_path() == allowed["metric"], "left_semi"
    )


def match_export_requests(
    files: DataFrame, requests: Sequence[ExportRequest]
) -> DataFrame:
    """Return one row per CSV file and ``request`` matching its counter group and sampling rate."""
    group = parent_name("file_path")
    rate = trim(_text_after_marker(RATE_MARKER))
    matches = (
        when(
            group.isin(*req.counter_groups) & (rate == str(req.sampling_minutes)),
            req.name,
        )
        for req in requests
    )
    exploded = csv_files(files).withColumn("request", explode(array(*matches)))
    return exploded.where(col("request").isNotNull())


def build_file_inventory(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the identifiers, allow-list status, size and line counts of each CSV file."""
    text = coalesce("file_text", lit(""))
    header_flags = transform(
        F.filter(_split_lines(text), _is_table_line), _has_header_marker
    )
    inventory = csv_files(files).select(
        "file_id",
        parent_name("file_path").alias("counter_group"),
        _metric_from_path().alias("metric"),
        short_code(base_name("file_path"), EXTENSION).alias("short_code"),
        octet_length(text).cast("bigint").alias("n_bytes"),
        header_flags.alias("is_header"),
    )
    n_headers = size(array_remove("is_header", False)).cast("bigint")
    n_from_first_header = size("is_header") - array_position("is_header", True) + 1
    return with_monitored(inventory, settings).select(
        "file_id",
        "counter_group",
        "metric",
        "short_code",
        "monitored",
        "n_bytes",
        n_headers.alias("header_lines"),
        when(n_headers > 0, n_from_first_header - n_headers)
        .otherwise(0)
        .alias("data_lines"),
    )


def parse_preambles(files: DataFrame) -> DataFrame:
    """Parse each file's serial, model, time window and sampling rate; invalid fields are null."""
    digits = regexp_extract(
        trim(_text_after_marker(RATE_MARKER)), r"\A([0-9]{1,6})\z", 1
    )
    preambles = files.select(
        "file_id",
        _serial().alias("serial"),
        pad_serial(_serial()).alias("serial_padded"),
        trim_to_null(regexp_extract(_serial_and_model(), r"\(([^)]*)\)", 1)).alias(
            "model"
        ),
        parse_export_time(trim(_text_after_marker(FROM_MARKER))).alias("from_ts"),
        parse_export_time(trim(_text_after_marker(TO_MARKER))).alias("to_ts"),
        nullifzero(nullif(digits, lit("")).cast("int")).alias("sampling_minutes"),
    )
    minutes = timestamp_diff("MINUTE", "from_ts", "to_ts")
    return preambles.withColumn(
        "expected_rows", floor(minutes / col("sampling_minutes"))
    )


def table_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per line that contains a comma and a quote.

    Adds ``line_no``, ``line_text``, ``is_header`` and ``pieces`` (the untrimmed fields), plus the
    ``header_no`` and trimmed ``header`` of the nearest header at or above the line (null if none).
    """
    passthrough_cols = files.drop("file_text").columns
    lines = files.select(
        *passthrough_cols, _split_lines(col("file_text")).alias("lines")
    )
    header_nos = transform(
        "lines", lambda line, index: when(_is_header(line), index + 1)
    )
    with_headers = lines.withColumn("header_nos", array_compact(header_nos))

    def build_section(start: Column, end: Column) -> Column:
        first_line_no = coalesce(start, lit(1))
        return struct(
            start.alias("header_no"),
            transform(_split_fields(try_element_at("lines", start)), trim).alias(
                "header"
            ),
            F.slice("lines", first_line_no, end - first_line_no).alias("body"),
        )

    # A section runs from one header to the next. The first holds the lines before any header.
    starts = concat(array(lit(None).cast("int")), "header_nos")
    ends = concat("header_nos", array(size("lines") + 1))
    sections = with_headers.select(
        *passthrough_cols, inline(zip_with(starts, ends, build_section))
    )
    exploded = sections.select(
        *passthrough_cols,
        "header_no",
        "header",
        posexplode("body").alias("offset", "line_text"),
    )
    line_no = coalesce("header_no", lit(1)) + col("offset")
    return exploded.where(_is_table_line(col("line_text"))).select(
        *passthrough_cols,
        line_no.alias("line_no"),
        "line_text",
        line_no.eqNullSafe(col("header_no")).alias("is_header"),
        _split_fields(col("line_text")).alias("pieces"),
        "header_no",
        "header",
    )


def data_lines(files: DataFrame) -> DataFrame:
    """Return the lines that produce :func:`cells`, with ``header`` as a string and ``n_cells``.

    A line stores its device, metric and timestamp once, so it is much smaller than its cells.
    """
    lines = _parse_data_lines(files).select(
        *("file_id", "member_no", "line_no", *DEVICE_KEY, "metric", "ts", "line_text"),
        array_join("header", ",").alias("header"),
        size(_component_fields("header")).alias("n_cells"),
    )
    return lines.where(col("n_cells") > 0)


def cells(files: DataFrame) -> DataFrame:
    """Unpivot data lines to one row per component, skipping those with no serial or valid time.

    ``value_raw`` is null where a line is too short, and fields beyond the header are ignored.
    ``short_serial`` and ``short_code`` are the identifiers used in the raw table.
    Jobs that need neither can pass the output of :func:`data_lines` as ``files``.
    """
    if "file_text" in files.columns:
        lines = _parse_data_lines(files)
    else:
        split_cols = {
            "header": split("header", ","),
            "pieces": _split_fields(col("line_text")),
        }
        lines = files.withColumns(split_cols).drop("n_cells")
    passthrough_cols = lines.drop("line_text", "header", "pieces").columns
    pairs = arrays_zip(
        _component_fields("header").alias("name"),
        _component_fields("pieces").alias("text"),
    )
    exploded = lines.select(
        *passthrough_cols, posexplode(pairs).alias("offset", "cell")
    )
    return exploded.select(
        *passthrough_cols,
        (col("offset") + FIRST_COMPONENT_POSITION).alias("position"),
        col("cell.name").alias("component"),
        trim("cell.text").alias("value_raw"),
    ).select("*", parse_reading())


def write_order() -> Column:
    """Return the write-order sort key for cells: file or archive, member, line and position."""
    return struct(*WRITE_ORDER)


def find_parse_errors(files: DataFrame) -> DataFrame:
    """Return malformed files and lines, each with the first matching ``reason``.

    File-level errors have ``line_no`` 0 and a null ``line_text``.
    """
    passthrough_cols = files.drop("file_text").columns
    text = col("file_text")
    header_flags = transform(
        F.filter(_split_lines(text), _is_table_line), _has_header_marker
    )
    line_types = array_join(
        transform(header_flags, lambda x: when(x, "H").otherwise("d")), ""
    )
    file_error = (
        when(trim_to_null(text).isNull(), "empty")
        .when(_serial().isNull(), "no_serial")
        .when(line_types.contains("Hd"), None)
        .when(line_types.contains("H"), "no_data")
        .otherwise("no_header")
    )
    invalid_files = files.where(file_error.isNotNull()).select(
        *passthrough_cols, lit(0).alias("line_no"), file_error.alias("reason")
    )
    lines = table_lines(files.where(file_error.isNull())).withColumn(
        "reason", _line_reject_reason()
    )
    invalid_lines = lines.where(col("reason").isNotNull())
    return invalid_files.unionByName(
        invalid_lines.select(*passthrough_cols, "line_no", "reason", "line_text"),
        allowMissingColumns=True,
    )


def file_rejects(files: DataFrame) -> DataFrame:
    """Return the errors from :func:`find_parse_errors` as quarantine rows."""
    return to_rejects(
        find_parse_errors(files),
        source="export",
        reason="reason",
        origin="file_path",
        origin_id="file_id",
        line_no="line_no",
        content="line_text",
        received_at="landed_at",
    )


def detect_component_changes(
    files: DataFrame, rows_per_key: int = ROWS_PER_KEY
) -> DataFrame:
    """Find components added or removed since the previous file per collector, device and metric."""
    keys = ("collector", "serial", "metric")
    headers = F.filter(_split_lines(col("file_text")), _is_header)
    names = transform(
        headers, lambda header: _fields_after_timestamp(_split_fields(header))
    )
    valid_files = csv_files(files).where(_serial().isNotNull() & (size(headers) > 0))
    file_components = checkpoint(
        valid_files.select(
            "file_id",
            substring_index("file_path", "/", 1).alias("collector"),
            pad_serial(_serial()).alias("serial"),
            _metric_from_path().alias("metric"),
            transform(flatten(names), trim).alias("components"),
        )
    )
    with_blocks = split_skewed_keys(file_components, keys, "file_id", rows_per_key)
    file_pairs = with_previous(with_blocks, keys, "file_id", "components")
    change_map = create_map(
        lit("added"),
        array_except("components", "previous.components"),
        lit("removed"),
        array_except("previous.components", "components"),
    )
    changes = file_pairs.select(
        "file_id",
        *keys,
        col("previous.file_id").alias("previous_file_id"),
        explode(change_map).alias("change", "components"),
    )
    component = explode("components").alias("component")
    return changes.select("file_id", component, "change", *keys, "previous_file_id")


def _parse_data_lines(files: DataFrame) -> DataFrame:
    enriched = files.where(_serial().isNotNull()).withColumns(
        {
            "device_type": lit(ARRAY),
            "serial": pad_serial(_serial()),
            "metric": _metric_from_path(),
            "short_serial": _serial(),
            "short_code": short_code(base_name("file_path"), EXTENSION),
        }
    )
    if "member_no" not in files.columns:
        enriched = enriched.withColumn("member_no", lit(1))
    output_cols = [*enriched.drop("file_text").columns, "line_no", "ts"]
    lines = table_lines(enriched).where(col("line_no") > col("header_no"))
    return with_parsed_time(lines, _parse_line_timestamp()).select(
        *output_cols, "line_text", "header", "pieces"
    )


def _line_reject_reason() -> Column:
    names = _component_fields("header")
    n_fields = size("pieces")
    n_header_fields = size("header")
    has_duplicates = size(array_distinct(names)) < size(names)
    has_non_numeric = exists(
        _component_fields("pieces"), lambda field: to_number(field).isNull()
    )
    return (
        when(col("is_header"), when(has_duplicates, "repeated_component"))
        .when(col("header_no").isNull(), "before_header")
        .when(_parse_line_timestamp().isNull(), "bad_time")
        .when(n_fields < n_header_fields, "short_line")
        .when(n_fields > n_header_fields, "long_line")
        .when(has_non_numeric, "not_a_number")
    )


def _metric_from_path() -> Column:
    return regexp_replace(base_name("file_path"), r"\.[^.]*\z", "")


def _text_after_marker(marker: str) -> Column:
    """Return the rest of the line after the first ``marker``, or an empty string if not found."""
    return regexp_extract("file_text", rf"{re.escape(marker)}([^\n]*)", 1)


def _serial_and_model() -> Column:
    return substring_index(_text_after_marker(SERIAL_MARKER), ":", -1)


def _serial() -> Column:
    return trim_to_null(substring_index(_serial_and_model(), "(", 1))


def _split_lines(text: Column) -> Column:
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def _is_table_line(line: Column) -> Column:
    return line.contains(",") & line.contains('"')


def _has_header_marker(line: Column) -> Column:
    return _strip_quotes(line).contains(HEADER_MARKER)


def _is_header(line: Column) -> Column:
    return _is_table_line(line) & _has_header_marker(line)


def _strip_quotes(line: Column) -> Column:
    return replace(line, lit('"'))


def _split_fields(line: Column) -> Column:
    return split(_strip_quotes(line), ",")


def _parse_line_timestamp() -> Column:
    return parse_export_time(trim(get("pieces", 1)))


def _fields_after_timestamp(fields: Column) -> Column:
    return F.slice(fields, FIRST_COMPONENT_POSITION, size(fields))


def _component_fields(fields_col: str) -> Column:
    """Slice ``fields_col`` to the positions of the components in the row's header."""
    return F.slice(
        fields_col,
        FIRST_COMPONENT_POSITION,
        size("header") - (FIRST_COMPONENT_POSITION - 1),
    )
