"""Alert limit breaches: episode detection, load context and root cause ranking."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    hour,
    lag,
    lit,
    median,
    row_number,
    sequence,
    struct,
    when,
)

from sanmetrics.functions.metrics import max_with_timestamp, severity
from sanmetrics.functions.numbers import rounded_mean
from sanmetrics.functions.text import look_up
from sanmetrics.functions.times import day_of, floor_time, interval, shift_time
from sanmetrics.model import (
    DEVICE_KEY,
    IOPS,
    POLL_INTERVAL,
    PORT_KEY,
    PROCESSOR,
    RESPONSE,
    SERIES_KEY,
    UTILIZATION_METRICS,
    WRITE_PENDING,
)
from sanmetrics.operators.settings import alert_limits
from sanmetrics.operators.timeline import with_lookback_overlap, with_trailing_maxima

ROOT_CAUSE_TYPES = {PROCESSOR: "processor", WRITE_PENDING: "cache", IOPS: "port"}


def breaches_limit(value: Column, limit: Column) -> Column:
    """Return whether ``value`` is strictly worse than ``limit`` for the row's metric."""
    return severity(value - limit) > 0


def find_breach_episodes(
    samples: DataFrame,
    settings: DataFrame,
    max_gap: timedelta = timedelta(minutes=15),
    min_samples: int = 3,
) -> DataFrame:
    """Group consecutive alert limit breaches into episodes, each with its worst value.

    Episodes are detected within daily partitions. Only segments near midnight are then merged
    across days.
    """
    is_breach = breaches_limit(col("value"), col("alert_limit"))
    flagged = samples.join(alert_limits(settings), "metric").withColumn(
        "breach", is_breach
    )
    day_window = Window.partitionBy(*SERIES_KEY, "day").orderBy("ts")
    within_max_gap = col("ts") <= shift_time(lag("ts").over(day_window), max_gap)
    is_continuation = coalesce(
        lag("breach").over(day_window) & within_max_gap, lit(False)
    )
    with_boundaries = with_lookback_overlap(flagged, max_gap).withColumn(
        "opens", when(~is_continuation, col("ts"))
    )
    breaches = with_boundaries.where(col("breach") & ~col("lead_in"))

    # A segment with a null start_ts continues an episode from the previous day.
    with_start = breaches.withColumn("start_ts", F.max("opens").over(day_window))
    segments = with_start.groupBy(*SERIES_KEY, "day", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        count("*").alias("n"),
        max_with_timestamp(severity(col("value"))).alias("worst"),
    )
    ends_within_day = day_of(shift_time("end_ts", max_gap)) == col("day")
    single_day_key = when(ends_within_day, col("start_ts"))
    merge_window = Window.partitionBy(*SERIES_KEY, single_day_key).orderBy("end_ts")
    forward_filled = segments.withColumn(
        "start_ts", F.max("start_ts").over(merge_window)
    )
    episodes = forward_filled.groupBy(*SERIES_KEY, "start_ts").agg(
        F.max("end_ts").alias("end_ts"),
        F.sum("n").alias("n"),
        severity(F.max("worst")["value"]).alias("worst_value"),
        F.max("worst")["ts"].alias("worst_ts"),
    )
    return episodes.where(col("n") >= min_samples)


def find_slow_responses(
    samples: DataFrame, settings: DataFrame, lookback: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return slow responses with port IOPS and the array's peak utilization over ``lookback``."""
    metric, value = col("metric"), col("value")
    responses = samples.where(metric == RESPONSE).join(alert_limits(settings), "metric")
    slow_responses = responses.where(value > col("alert_limit")).select(
        *PORT_KEY, "ts", "metric", "value"
    )
    port_iops = samples.where(metric == IOPS).select(
        *PORT_KEY, "ts", value.alias("iops")
    )

    utilization_cols = {"max_processor": PROCESSOR, "max_write_pending": WRITE_PENDING}
    events = samples.where(metric.isin(*UTILIZATION_METRICS)).unionByName(
        slow_responses
    )
    timeline = events.groupBy(*DEVICE_KEY, "ts").agg(
        *(
            F.max(when(metric == metric_name, value)).alias(name)
            for name, metric_name in utilization_cols.items()
        ),
        count_if(metric == RESPONSE).alias("slow_ports"),
    )
    context = with_trailing_maxima(
        timeline, DEVICE_KEY, utilization_cols, lookback
    ).where("slow_ports > 0")
    joined = slow_responses.join(port_iops, [*PORT_KEY, "ts"], "left").join(
        context, [*DEVICE_KEY, "ts"]
    )
    return joined.select(
        *PORT_KEY,
        "ts",
        value.alias("response"),
        "iops",
        *utilization_cols,
        "slow_ports",
    )


def compute_pressure_scores(
    samples: DataFrame, baselines: DataFrame, settings: DataFrame
) -> DataFrame:
    """Score each processor, cache and port by its load above baseline per five-minute ``slot``.

    ``baselines`` provides ``expected`` per series and ``hour_of_day``; missing values fall back to
    the series' median for that day. ``score`` is the increase divided by the alert limit for a
    processor or cache, or by the array's total IOPS in that slot for a port.
    """
    resource_samples = samples.where(col("metric").isin(*ROOT_CAUSE_TYPES))
    slot_means = resource_samples.groupBy(
        *SERIES_KEY, floor_time("ts", POLL_INTERVAL).alias("slot")
    ).agg(rounded_mean("value").alias("level"))
    totals = slot_means.groupBy(*DEVICE_KEY, "metric", "slot").agg(
        F.sum("level").alias("total")
    )
    daily_median = median("level").over(Window.partitionBy(*SERIES_KEY, day_of("slot")))
    enriched = (
        slot_means.withColumns(
            {"own_median": daily_median, "hour_of_day": hour("slot")}
        )
        .join(baselines, [*SERIES_KEY, "hour_of_day"], "left")
        .join(totals, [*DEVICE_KEY, "metric", "slot"])
        .join(alert_limits(settings), "metric", "left")
    )
    level = col("level").cast("double")
    baseline = coalesce("expected", "own_median")
    limit = coalesce("alert_limit", lit(100))
    denominator = when(col("metric") == IOPS, col("total").cast("double")).otherwise(
        limit
    )
    return enriched.select(
        *SERIES_KEY,
        "slot",
        level.alias("level"),
        baseline.alias("usual_level"),
        ((level - baseline) / greatest(denominator, lit(1))).alias("score"),
    )


def rank_root_causes(episodes: DataFrame, scores: DataFrame, top: int = 5) -> DataFrame:
    """Rank candidate root causes by peak score, from one slot before each episode to its end.

    Each of an episode's ``top`` candidates also ranks near the top in one of its slots, so joining
    only the top candidates per slot still gives an exact ranking. The slow port itself is
    excluded. An episode with no candidate above baseline keeps one row with a null rank.
    """
    score_order = (desc("score"), "suspect_metric", "suspect")
    renamed = scores.withColumnsRenamed(
        {"metric": "suspect_metric", "component": "suspect"}
    )
    slot_rank = row_number().over(
        Window.partitionBy(*DEVICE_KEY, "slot").orderBy(*score_order)
    )
    above_baseline = renamed.where(col("score") > 0).withColumn("place", slot_rank)
    top_per_slot = above_baseline.where(col("place") <= top + 1)

    episode_key = [*PORT_KEY, "start_ts"]
    first_slot = shift_time(floor_time("start_ts", POLL_INTERVAL), -POLL_INTERVAL)
    slots = explode(sequence(first_slot, "end_ts", interval(POLL_INTERVAL))).alias(
        "slot"
    )
    candidates = episodes.select(*episode_key, slots).join(
        top_per_slot, [*DEVICE_KEY, "slot"]
    )
    is_same_port = (col("suspect_metric") == IOPS) & (
        col("suspect") == col("component")
    )
    by_candidate = candidates.where(~is_same_port).groupBy(
        *episode_key, "suspect_metric", "suspect"
    )
    peak = F.max(
        struct("score", col("slot").alias("suspect_ts"), "level", "usual_level")
    )
    scored = by_candidate.agg(peak.alias("best")).select("*", "best.*").drop("best")
    rank = row_number().over(Window.partitionBy(*episode_key).orderBy(*score_order))
    ranked = scored.withColumn("rank", rank).where(col("rank") <= top)
    return episodes.join(ranked, episode_key, "left").select(
        *episode_key,
        "end_ts",
        col("worst_value").alias("worst_response"),
        "rank",
        look_up("suspect_metric", ROOT_CAUSE_TYPES).alias("suspect_kind"),
        *("suspect", "suspect_ts", "level", "usual_level", "score"),
    )
