"""Order-dependent transformations that never put a key's full history into one task.

Each works within blocks (days by default) and passes only the state needed between them.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    unix_micros,
    when,
)

from sanmetrics.functions.times import (
    day_of,
    floor_time,
    instant,
    to_micros,
    shift_time,
)
from sanmetrics.model import DAY, SERIES_KEY, SERIES_TTL
from sanmetrics.operators.skew import salted_join


def with_previous(
    df: DataFrame, keys: Sequence[str], order: str, *value_cols: str
) -> DataFrame:
    """Add a ``previous`` struct of ``order`` and ``value_cols`` from the key's prior row, or null.

    ``order`` must be unique within a key. The ``block`` column must be either non-decreasing in
    ``order`` or null for the whole key.
    """
    row = struct(order, *value_cols)
    blocks = df.where(col("block").isNotNull()).groupBy(*keys, "block")
    last_rows = blocks.agg(
        F.max(order).alias(order), *(max_by(c, order).alias(c) for c in value_cols)
    )
    across_blocks = Window.partitionBy(*keys).orderBy("block")
    boundaries = last_rows.select(
        *keys, "block", lag(row).over(across_blocks).alias("previous")
    )
    within_block = Window.partitionBy(*keys, "block").orderBy(order)
    previous = coalesce(lag(row).over(within_block), "previous")
    joined = df.join(boundaries, [*keys, "block"], "left")
    return joined.withColumn("previous", previous).drop("block")


def with_previous_sample(samples: DataFrame) -> DataFrame:
    """Add ``previous``: ``ts`` and ``value`` of the series' prior sample, regardless of its age."""
    return with_previous(
        samples.withColumn("block", day_of("ts")), SERIES_KEY, "ts", "value"
    )


def with_lookback_overlap(df: DataFrame, lookback: timedelta) -> DataFrame:
    """Assign each row to its ``day``, and copy each day's last ``lookback`` into the next day.

    The copies are flagged ``lead_in``. They let a window partitioned by day look past midnight.
    """
    if lookback > DAY:
        raise ValueError(f"a lead-in is at most one day, not {lookback}")
    day = day_of("ts")
    shifted_day = day_of(shift_time("ts", lookback))
    days = when(shifted_day > day, array(day, shifted_day)).otherwise(array(day))
    exploded = df.select("*", posexplode(days).alias("lead_in", "day"))
    return exploded.withColumn("lead_in", col("lead_in") > 0)


def trailing_sum(value: Column, keys: Sequence[str], lookback: timedelta) -> Column:
    """Return the rolling sum per key over ``ts - lookback < time <= ts``, or 0 if there is none.

    Apply it to the output of :func:`with_lookback_overlap`. It is the difference of two running
    sums, so its cost does not grow with the window size.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy(unix_micros("ts"))

    def running_sum(frame_end: int) -> Column:
        frame = day_window.rangeBetween(Window.unboundedPreceding, frame_end)
        return coalesce(F.sum(value).over(frame), lit(0))

    return running_sum(Window.currentRow) - running_sum(-to_micros(lookback))


def with_trailing_maxima(
    df: DataFrame, keys: Sequence[str], value_cols: Iterable[str], lookback: timedelta
) -> DataFrame:
    """Replace ``value_cols`` with their rolling maxima per key over ``ts - lookback < time <= ts``.

    With blocks of length ``lookback``, each window is a prefix of one block plus a suffix of the
    previous one. Rows are copied one block forward, so two running maxima cover the window.
    """
    timestamps = array("ts", shift_time("ts", lookback))
    exploded = df.select("*", posexplode(timestamps).alias("echo", "time"))
    exploded = exploded.withColumn("block", floor_time("time", lookback))
    block_window = Window.partitionBy(*keys, "block")
    micros = unix_micros("time")
    is_copy = col("echo") > 0
    prefix_window = block_window.orderBy(micros)
    suffix_window = block_window.orderBy(micros.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    maxima = {
        name: greatest(
            F.max(when(~is_copy, col(name))).over(prefix_window),
            F.max(when(is_copy, col(name))).over(suffix_window),
        )
        for name in value_cols
    }
    return exploded.withColumns(maxima).where(~is_copy).drop("echo", "time", "block")


def drop_expired_writes(
    writes: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    ttl: timedelta = SERIES_TTL,
    part: str | None = None,
) -> DataFrame:
    """Return the writes made up to ``as_of`` that have not expired, with the key's ``expires_at``.

    Every write resets the key's TTL. A gap longer than ``ttl`` expires all earlier writes.

    With too many keys to broadcast, each key's writes are partitioned by day, or by the column
    ``part``. Grouping within a key and ``part`` then needs no further shuffle. If ``part`` is one
    of ``keys``, only skewed keys are split across tasks.
    """
    writes = writes.where(col("written_at") <= instant(as_of))
    join_keys = list(dict.fromkeys([*keys, part or "block"]))
    # A block is at most one TTL long, so no gap within it exceeds the TTL and it expires as a unit.
    bucketed = writes.withColumn("block", floor_time("written_at", min(ttl, DAY)))
    spans = bucketed.groupBy(*dict.fromkeys([*join_keys, "block"])).agg(
        count("*").alias("n_rows"),
        F.min("written_at").alias("first_write"),
        F.max("written_at").alias("last_write"),
    )
    newest_first = Window.partitionBy(*keys).orderBy(desc("last_write"))
    newer_frame = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    next_write = coalesce(F.min("first_write").over(newer_frame), instant(as_of))
    expiry = shift_time("last_write", ttl)
    flagged = spans.withColumn("lapsed", next_write > expiry).withColumns(
        {
            "lost": F.max("lapsed").over(newest_first),
            "expires_at": F.max(expiry).over(newest_first),
        }
    )
    cutoffs = flagged.groupBy(*join_keys, "expires_at").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min(when(~col("lost"), col("first_write"))).alias("held_since"),
    )
    joined = salted_join(
        bucketed, cutoffs.where(col("held_since").isNotNull()), join_keys
    )
    return joined.where(col("written_at") >= col("held_since")).drop(
        "block", "held_since"
    )


def write_spans(
    writes: DataFrame, keys: Sequence[str], ttl: timedelta = SERIES_TTL
) -> DataFrame:
    """Return the first and last write time and the write count per key and block.

    Blocks are one ``ttl`` long, so a key cannot expire between the writes of a block.
    """
    blocks = writes.groupBy(*keys, floor_time("written_at", ttl).alias("block"))
    return blocks.agg(
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        count("*").alias("n_writes"),
    ).drop("block")


def sessionize_spans(
    spans: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    ttl: timedelta = SERIES_TTL,
) -> DataFrame:
    """Merge each key's ``spans`` into sessions where they overlap or are at most ``ttl`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_written_at")
    previous_end = F.max("last_written_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "reborn", col("first_written_at") > shift_time(previous_end, ttl)
    )
    sessions = flagged.withColumn("life", count_if("reborn").over(window)).groupBy(
        *keys, "life"
    )
    return sessions.agg(
        F.min("first_written_at").alias("first_written_at"),
        F.max("last_written_at").alias("last_written_at"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ).drop("life")
