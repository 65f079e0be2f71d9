"""Time ranges, including parsing and formatting of the export tool's range format."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, date_format, explode, when

from sanmetrics.functions.times import MICROSECOND, instant
from sanmetrics.model import HOUR

_ABSOLUTE = re.compile(r"([0-9]{12}):([0-9]{12})")
_RELATIVE = re.compile(r"-([0-9]{2})?([0-9]{2})([0-5][0-9]):")


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime

    @classmethod
    def look_back(cls, as_of: datetime, duration: timedelta) -> "TimeRange":
        """Return the range from ``as_of - duration`` (exclusive) to ``as_of`` (inclusive)."""
        return cls(as_of - duration + MICROSECOND, as_of)

    @classmethod
    def previous_hour(cls, as_of: datetime) -> "TimeRange":
        """Return the last complete clock hour before ``as_of``."""
        current_hour = as_of.replace(minute=0, second=0, microsecond=0)
        return cls(current_hour - HOUR, current_hour - MICROSECOND)

    @classmethod
    def from_text(cls, text: str, as_of: datetime) -> "TimeRange":
        """Parse ``yyyyMMddHHmm:yyyyMMddHHmm``, or a lookback ``-hhmm:`` or ``-ddhhmm:``."""
        if match := _RELATIVE.fullmatch(text):
            days, hours, minutes = map(int, match.groups(default="0"))
            return cls.look_back(
                as_of, timedelta(days=days, hours=hours, minutes=minutes)
            )
        if match := _ABSOLUTE.fullmatch(text):
            first, last = (
                datetime.fromisoformat(f"{ts[:8]}T{ts[8:]}") for ts in match.groups()
            )
            if first <= last:
                return cls(first, last)
        raise ValueError(f"not a time range: {text!r}")

    def holds(self, time_col: str = "ts") -> Column:
        """Return a predicate that is true when ``time_col`` is within the range."""
        return col(time_col).between(instant(self.first), instant(self.last))


def range_text(first: Column, last: Column) -> Column:
    """Format an absolute range for :meth:`TimeRange.from_text` and the export tool."""
    return concat_ws(
        ":", *(date_format(bound, "yyyyMMddHHmm") for bound in (first, last))
    )


def match_time_ranges(
    df: DataFrame, range_texts: Iterable[str], as_of: datetime
) -> DataFrame:
    """Return each row once per range containing its ``ts``, with that range in ``range_text``."""
    predicates = {
        text: TimeRange.from_text(text, as_of).holds() for text in range_texts
    }
    if not predicates:
        raise ValueError("no time range given")
    matches = array(*(when(predicate, text) for text, predicate in predicates.items()))
    # Filter before exploding so the predicates can be pushed down to the scan.
    exploded = df.where(reduce(or_, predicates.values())).withColumn(
        "range_text", explode(matches)
    )
    return exploded.where(col("range_text").isNotNull())
