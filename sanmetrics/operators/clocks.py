"""Estimate each device's clock offset from the host over time.

A write's lag is ``written_at - ts``, rounded to the nearest time zone step. Late, resent and
outlier writes have different lags that rarely repeat, so the most frequent lag is used.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    floor,
    lag,
    lead,
    lit,
    size,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from sanmetrics.functions.times import floor_time, to_micros
from sanmetrics.model import DEVICE_KEY, POLL_INTERVAL
from sanmetrics.operators.skew import salted_join

ZONE_STEP = timedelta(minutes=30)
# Number of preceding and following polls of a device used to estimate each poll's offset.
NEIGHBOUR_POLLS = 6


def align_to_host_clock(
    writes: DataFrame, zone_step: timedelta = ZONE_STEP
) -> DataFrame:
    """Shift ``ts`` to the host clock, correcting for device time zones and clock resets.

    Each write uses the offset of the poll in which it was written. Around a reset, it uses the
    previous or next poll's offset instead if that matches its own lag.
    """
    with_lag = writes.withColumns(_poll_and_lag(zone_step))
    joined = salted_join(
        with_lag, estimate_clock_offsets(writes, zone_step), [*DEVICE_KEY, "poll"]
    )
    adjacent_offset = when(col("lag").isin(col("before"), col("after")), col("lag"))
    aligned_ts = timestamp_micros(
        unix_micros("ts") + coalesce(adjacent_offset, "offset")
    )
    return joined.withColumn("ts", aligned_ts).select(*writes.columns)


def estimate_clock_offsets(
    writes: DataFrame, zone_step: timedelta = ZONE_STEP
) -> DataFrame:
    """Estimate the clock ``offset`` in microseconds per device and ``poll``.

    ``before`` and ``after`` hold the offsets of the previous and next polls.

    Each poll votes for its most frequent lag, and its offset is the mode of the votes in a
    centered window. A backlog written at once therefore gets one vote, and a reset affects only
    later polls. Ties go to the lag with more writes, then to the smaller lag.
    """
    lag_counts = (
        writes.withColumns(_poll_and_lag(zone_step))
        .groupBy(*DEVICE_KEY, "poll", "lag")
        .count()
    )
    vote = F.max(struct("count", (-col("lag")).alias("lead"))).alias("vote")
    polls = lag_counts.groupBy(*DEVICE_KEY, "poll").agg(
        vote, F.sum("count").alias("n_rows")
    )
    window = Window.partitionBy(*DEVICE_KEY).orderBy("poll")
    votes = collect_list("vote").over(
        window.rowsBetween(-NEIGHBOUR_POLLS, NEIGHBOUR_POLLS)
    )

    def score_candidate(candidate: Column) -> Column:
        matching = F.filter("votes", lambda other: other["lead"] == candidate["lead"])
        n_writes = aggregate(
            matching["count"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return struct(size(matching), n_writes, candidate["lead"].alias("lead"))

    offset = -array_max(transform("votes", score_candidate))["lead"]
    with_offset = polls.withColumn("votes", votes).withColumn("offset", offset)
    return with_offset.drop("vote", "votes").withColumns(
        {"before": lag("offset").over(window), "after": lead("offset").over(window)}
    )


def _poll_and_lag(zone_step: timedelta) -> dict[str, Column]:
    steps = floor(
        (unix_micros("written_at") - unix_micros("ts")) / to_micros(zone_step) + 0.5
    )
    return {
        "poll": floor_time("written_at", POLL_INTERVAL),
        "lag": steps * to_micros(zone_step),
    }
