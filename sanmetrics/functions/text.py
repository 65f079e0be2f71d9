"""Column functions for trimming, padding and splitting strings."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat_ws,
    create_map,
    greatest,
    length,
    lit,
    lpad,
    map_entries,
    nullif,
    sort_array,
    split,
    substring_index,
    transform,
    try_element_at,
)

from sanmetrics.model import SERIAL_WIDTH

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def trim(text: Column | str) -> Column:
    """Strip ASCII whitespace from both ends. Spark's built-in ``trim`` only strips spaces."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim a string, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def pad_left(text: Column, width: int, fill: str) -> Column:
    """Left-pad to at least ``width`` characters. Unlike ``lpad``, this never truncates."""
    return lpad(text, greatest(length(text), lit(width)), lit(fill))


def pad_serial(serial: Column | str) -> Column:
    """Trim and zero-pad a serial number to the format used by samples and rollups."""
    return pad_left(trim(serial), SERIAL_WIDTH, "0")


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def parent_name(path: Column | str) -> Column:
    """Return the parent directory name, or null if the path has none."""
    return try_element_at(split(path, "/"), lit(-2))


def look_up(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small constant ``mapping``, returning null if it is missing."""
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col, text)


def fields_text(
    fields: Column | str, format_key: Callable[[Column], Column] = lambda key: key
) -> Column:
    """Format a map as ``key=value;...``, sorted by key. For null values, emit only the key."""
    entries = sort_array(map_entries(fields))
    formatted = transform(
        entries, lambda x: concat_ws("=", format_key(x["key"]), x["value"])
    )
    return array_join(formatted, ";")
