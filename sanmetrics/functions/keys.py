"""Build and parse keys for the snapshot and series key-value buffers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat_ws,
    get,
    size,
    split,
    substring_index,
    when,
)

from sanmetrics.functions.times import SECOND_FORMAT
from sanmetrics.model import RAW_SERIES_KEY


def snapshot_key() -> Column:
    """Build the ``time::serial::metric`` key."""
    return concat_ws("::", SECOND_FORMAT.format("ts"), "serial", "metric")


def metric_key() -> Column:
    """Build the ``serial::metric`` key."""
    return concat_ws("::", "serial", "metric")


def series_key(metric: Column | str) -> Column:
    """Build the ``serial.metric.component`` key, where ``metric`` may be a short code."""
    return concat_ws(".", "serial", metric, "component")


def snapshot_key_time(key: Column | str) -> Column:
    """Parse the timestamp from ``time::serial::metric[::unit]``, or return null if malformed."""
    parts = split(key, "::")
    is_valid = size(parts).between(3, 4) & ~array_contains(parts, "")
    return when(is_valid, SECOND_FORMAT.parse(substring_index(key, "::", 1)))


def parse_snapshot_key(key: Column | str) -> dict[str, Column]:
    """Extract the serial, metric and unit columns from a snapshot key."""
    parts = split(key, "::")
    return {"serial": get(parts, 1), "metric": get(parts, 2), "unit": get(parts, 3)}


def parse_series_key(key: Column | str) -> dict[str, Column]:
    """Split a series key into the raw table's key columns. Extra dots stay in the component."""
    parts = split(key, r"\.", len(RAW_SERIES_KEY))
    return {name: get(parts, index) for index, name in enumerate(RAW_SERIES_KEY)}


def is_series_key(key: Column) -> Column:
    """Check for the two dots that distinguish a series key from other applications' keys."""
    return key.rlike(r"\A[^.]*+\.[^.]*+\.")
