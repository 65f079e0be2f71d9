"""Properties derived from a metric's name: short code, severity direction and idle sentinel."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, substring_index, when

from sanmetrics.functions.text import look_up
from sanmetrics.model import IDLE_SENTINEL, RESPONSE, SHORT_CODES

# Substring that identifies optical power metrics, for which lower readings are worse.
OPTICAL_METRIC_MARKER = "SFP"


def short_code(name: Column | str, suffix: str = "") -> Column:
    """Return the short code for a metric name, or for a file named metric plus ``suffix``."""
    codes = {metric + suffix: code for metric, code in SHORT_CODES.items()}
    return coalesce(look_up(name, codes), substring_index(name, ".", 1))


def metric_of_code(code: Column | str) -> Column:
    """Return the metric name for a short code. Unknown codes are returned unchanged."""
    return coalesce(
        look_up(code, {abbrev: name for name, abbrev in SHORT_CODES.items()}), code
    )


def peak_is_minimum() -> Column:
    """Check whether lower values are worse for the row's ``metric``."""
    return col("metric").contains(OPTICAL_METRIC_MARKER)


def severity(value: Column) -> Column:
    """Adjust the sign of ``value`` so that higher is worse. Applying it twice restores it."""
    return when(peak_is_minimum(), -value).otherwise(value)


def is_idle() -> Column:
    """Check whether the row's ``value`` is the idle-port sentinel rather than a response time."""
    return (col("metric") == RESPONSE) & (col("value") == IDLE_SENTINEL)


def max_with_timestamp(value: Column, *extra_cols: Column | str) -> Column:
    """Aggregate to a struct of the maximum ``value`` and its ``ts``, taking the latest on ties."""
    return F.max(struct(value.alias("value"), "ts", *extra_cols))
