"""Multi-week trend analysis over the history of hourly means."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    pandas_udf,
    pmod,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    unix_micros,
    when,
)

from sanmetrics.functions.metrics import severity
from sanmetrics.functions.times import day_of, instant, to_micros, shift_time
from sanmetrics.model import DAY, SERIES_KEY
from sanmetrics.operators.settings import alert_limits
from sanmetrics.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WEEK = timedelta(days=7)

# A level shift needs at least this many days per side, and higher > floor + ratio * lower.
SHIFT_MIN_DAYS = 3
SHIFT_FLOOR = 1.0
SHIFT_RATIO = 1.5


def compare_week_over_week(history: DataFrame) -> DataFrame:
    """Compare each series' daily mean with a week earlier, using only hours both days have."""
    hour_of_week_window = Window.partitionBy(*SERIES_KEY).orderBy(
        pmod(unix_micros("bucket_start"), lit(to_micros(WEEK))), "bucket_start"
    )
    previous_row = lag(struct("bucket_start", "value")).over(hour_of_week_window)
    matched = history.withColumn("before", previous_row).where(
        shift_time("before.bucket_start", WEEK) == col("bucket_start")
    )
    daily = matched.groupBy(*SERIES_KEY, day_of("bucket_start").alias("day")).agg(
        count("*").alias("n_hours"),
        avg("value").alias("avg_value"),
        avg("before.value").alias("previous_avg"),
    )
    previous_avg = col("previous_avg")
    return daily.withColumn(
        "ratio", when(previous_avg > 1e-6, col("avg_value") / previous_avg)
    )


def fit_trend_lines(
    history: DataFrame, settings: DataFrame, as_of: datetime, min_hours: int = 48
) -> DataFrame:
    """Fit a least-squares line per series and estimate days from ``as_of`` to its alert limit."""
    day_offset = (
        unix_micros("bucket_start") - unix_micros(instant(as_of))
    ) / to_micros(DAY)
    is_constant = F.min("value") == F.max("value")
    trends = history.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_hours"),
        when(is_constant, 0.0)
        .otherwise(regr_slope("value", day_offset))
        .alias("slope_per_day"),
        when(is_constant, F.min("value"))
        .otherwise(regr_intercept("value", day_offset))
        .alias("level_now"),
    )
    headroom = col("alert_limit") - col("level_now")
    slope = col("slope_per_day")
    days_to_limit = when(severity(headroom) <= 0, 0.0).when(
        severity(slope) > 0, headroom / slope
    )
    eligible = trends.where(col("n_hours") >= min_hours)
    return eligible.join(alert_limits(settings), "metric", "left").select(
        *trends.columns, days_to_limit.alias("days_to_limit")
    )


def detect_level_shifts(history: DataFrame, min_hours: int = 20) -> DataFrame:
    """Split each series at sustained shifts in its daily mean, using binary segmentation.

    Days with fewer than ``min_hours`` hours are skipped. Each series is collected into an array
    with one element per day.
    """

    @pandas_udf("array<int>")
    def segment_starts_udf(series: pd.Series) -> pd.Series:
        return series.map(_find_segment_starts)

    daily = history.groupBy(*SERIES_KEY, day_of("bucket_start").alias("day")).agg(
        count("*").alias("n_hours"), avg("value").alias("level")
    )
    eligible_days = daily.where(col("n_hours") >= min_hours).groupBy(*SERIES_KEY)
    series = eligible_days.agg(
        sort_array(collect_list(struct("day", "level"))).alias("days")
    )
    segmented = series.select(*SERIES_KEY, "days.day", "days.level")
    segmented = segmented.withColumn("segment", segment_starts_udf("level"))
    labeled = segmented.select(
        *SERIES_KEY, inline(arrays_zip("day", "level", "segment"))
    )
    segments = labeled.groupBy(*SERIES_KEY, "segment").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("n_days"),
        avg("level").alias("avg_value"),
    )
    return segments.drop("segment")


def _find_segment_starts(levels: np.ndarray) -> np.ndarray:
    """Return the start index of each day's segment."""
    starts = np.zeros(len(levels), dtype=np.int32)
    pending = [(0, len(levels))]
    while pending:
        start, end = pending.pop()
        if n_left := _find_change_point(levels[start:end]):
            starts[start + n_left : end] = start + n_left
            pending += [(start, start + n_left), (start + n_left, end)]
    return starts


def _find_change_point(levels: np.ndarray) -> int | None:
    """Return the index of the best split, or None if it does not qualify as a level shift."""
    n_left = np.arange(SHIFT_MIN_DAYS, len(levels) - SHIFT_MIN_DAYS + 1)
    if not len(n_left):
        return None
    n_right = len(levels) - n_left
    left_means = np.cumsum(levels)[n_left - 1] / n_left
    right_means = np.cumsum(levels[::-1])[n_right - 1] / n_right
    # Minimizing the residual variance is equivalent to maximizing the explained variance.
    explained = n_left * n_right * (left_means - right_means) ** 2
    best = np.argmax(np.isclose(explained, explained.max(), rtol=1e-12, atol=0))
    lower, higher = sorted((left_means[best], right_means[best]))
    return int(n_left[best]) if higher > SHIFT_FLOOR + SHIFT_RATIO * lower else None
