"""Bucket, format and parse timestamps.

Bucketing and shifting use arithmetic on epoch microseconds. This is exact in UTC and several
times cheaper per row than Spark's timezone-aware date functions.
"""

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    date_from_unix_date,
    explode,
    expr,
    lit,
    pmod,
    substring,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from sanmetrics.model import DAY, HOUR, HOUR_GRACE

MICROSECOND = timedelta(microseconds=1)

_EXPORT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"
)


@dataclass(frozen=True)
class TimeFormat:
    """A fixed-width timestamp format."""

    pattern: str

    @property
    def width(self) -> int:
        """The length of a formatted timestamp, in characters."""
        return len(self.pattern)

    def format(self, time: Column | str) -> Column:
        """Format a timestamp or date as a string."""
        return date_format(time, self.pattern)

    def parse(self, text: Column) -> Column:
        """Parse a timestamp; null unless it is valid and matches this format exactly."""
        regex = re.sub("[a-zA-Z]", "[0-9]", self.pattern)
        return when(text.rlike(rf"\A(?!0000){regex}\z"), text.try_cast("timestamp"))

    def cut(self, text: Column | str) -> Column:
        """Truncate a higher-precision timestamp string to this format."""
        return substring(text, 1, self.width)


SECOND_FORMAT = TimeFormat("yyyy-MM-dd HH:mm:ss")
MINUTE_FORMAT = TimeFormat("yyyy-MM-dd HH:mm")
HOUR_FORMAT = TimeFormat("yyyy-MM-dd HH")
DAY_FORMAT = TimeFormat("yyyy-MM-dd")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are UTC, regardless of the system timezone."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``time``."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round ``time`` down to the start of its bucket of length ``step``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(step))))


def day_of(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    midnight = unix_micros(floor_time(time, DAY))
    return date_from_unix_date((midnight / to_micros(DAY)).cast("int"))


def hour_start() -> Column:
    """Return ``ts`` truncated to the hour, aliased as ``bucket_start``."""
    return floor_time("ts", HOUR).alias("bucket_start")


def sample_day() -> Column:
    """Return the date of ``ts``, aliased as ``day``."""
    return day_of("ts").alias("day")


def hour_cutoff(time: Column | str) -> Column:
    """Return the late-data cutoff for ``time``: the end of its hour plus the grace period."""
    return shift_time(floor_time(time, HOUR), HOUR + HOUR_GRACE)


def is_late() -> Column:
    """Return whether a row was written after the cutoff for the hour containing its ``ts``."""
    return col("written_at") > hour_cutoff("ts")


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the date at the start of a string, returning null if it is invalid."""
    return DAY_FORMAT.parse(DAY_FORMAT.cut(text)).cast("date")


def parse_export_time(text: Column) -> Column:
    """Parse the export tool's ``yyyy/M/d H:m`` format, with or without zero padding."""
    return when(
        text.rlike(_EXPORT_TIME_PATTERN),
        translate(text, "/", "-").try_cast("timestamp"),
    )


def with_parsed_time(df: DataFrame, parsed_time: Column, name: str = "ts") -> DataFrame:
    """Add ``parsed_time`` as the column ``name`` and drop rows where it is null.

    The explode blocks predicate pushdown, which would make Spark parse again for the filter.
    """
    return df.withColumn(name, explode(array(parsed_time))).where(col(name).isNotNull())


def format_time_of_day(time: Column | str) -> Column:
    """Format the time of day, such as ``17:21:00``."""
    return date_format(time, "HH:mm:ss")


def format_compact_date(time: Column | str) -> Column:
    """Format a date without separators, such as ``20240229``."""
    return date_format(time, "yyyyMMdd")


def table_suffix(time: Column | str) -> Column:
    """Format a date as the suffix of a daily database table, such as ``y2024m02d29``."""
    return date_format(time, "'y'yyyy'm'MM'd'dd")
