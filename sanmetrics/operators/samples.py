"""Deduplicate writes into samples: one value per series and timestamp, using last-write-wins.

Both variants use aggregations rather than window functions, so duplicates are combined map-side
before the shuffle and a frequently resent sample does not cause skew.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from sanmetrics.functions.metrics import is_idle
from sanmetrics.functions.numbers import parse_reading
from sanmetrics.functions.times import to_micros
from sanmetrics.model import MINUTE, POLL_INTERVAL, SAMPLE_KEY, SERIES_KEY


def last_writes(
    writes: DataFrame, order: Column | str = "seq", keys: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """Return the latest row per key by ``order``, with the key's write count as ``n_writes``."""
    payload_cols = [name for name in writes.columns if name not in keys]
    latest_row = max_by(struct(*payload_cols), order).alias("last")
    deduplicated = writes.groupBy(*keys).agg(latest_row, count("*").alias("n_writes"))
    return deduplicated.select(*keys, "last.*", "n_writes").select(
        *writes.columns, "n_writes"
    )


def get_latest_values(
    writes: DataFrame,
    value: Column,
    order: Column | str = "seq",
    keys: Sequence[Column | str] = SERIES_KEY,
) -> DataFrame:
    """Return the latest ``value`` by ``order`` per key and ``ts``, dropping null results.

    The series key is much wider than a value, so the five minutes of a poll are packed into one
    row for the shuffle or streaming state, then exploded again.
    """
    order_col = col(order) if isinstance(order, str) else order
    minute = pmod(unix_micros("ts"), lit(to_micros(POLL_INTERVAL))) / to_micros(MINUTE)
    with_minute = writes.withColumns({"value": value, "minute": minute.cast("int")})
    latest_values = [
        max_by("value", when(col("minute") == slot, order_col))
        for slot in range(POLL_INTERVAL // MINUTE)
    ]
    offset = col("minute") * to_micros(MINUTE)
    by_poll = with_minute.groupBy((unix_micros("ts") - offset).alias("poll"), *keys)
    packed = by_poll.agg(array(*latest_values).alias("winners"))
    key_cols = packed.drop("poll", "winners").columns
    exploded = packed.select(
        *key_cols, "poll", posexplode("winners").alias("minute", "value")
    )
    non_null = exploded.where(col("value").isNotNull())
    return non_null.select(
        *key_cols, timestamp_micros(col("poll") + offset).alias("ts"), "value"
    )


def clean_samples(
    writes: DataFrame, metrics: Iterable[str] | None = None, order: Column | str = "seq"
) -> DataFrame:
    """Return deduplicated samples with a decimal ``value``, optionally filtered to ``metrics``.

    A sample whose latest write is non-numeric is dropped, with no fallback to an earlier write.
    Apply time filters to ``writes``: a filter on the result is not pushed down to the scan.
    """
    if metrics is not None:
        writes = writes.where(col("metric").isin(*metrics))
    # Joins would infer this filter on only some branches of a plan, preventing shuffle reuse.
    valid_writes = writes.where(
        " AND ".join(f"{name} IS NOT NULL" for name in SAMPLE_KEY)
    )
    return get_latest_values(valid_writes, parse_reading(), order)


def drop_idle_samples(samples: DataFrame) -> DataFrame:
    """Filter out the sentinel value that idle ports report as their response time."""
    return samples.where(~is_idle())
