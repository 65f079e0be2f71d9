"""Time series resampling, exponential smoothing and piecewise constant approximation."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    pandas_udf,
    sort_array,
    struct,
    transform,
    unix_micros,
)

from sanmetrics.functions.grouping import aggregate_by
from sanmetrics.functions.numbers import READING_TYPE
from sanmetrics.functions.times import (
    MICROSECOND,
    day_of,
    floor_time,
    to_micros,
    sample_day,
    shift_time,
)
from sanmetrics.model import SERIES_KEY
from sanmetrics.operators.timeline import with_lookback_overlap
from sanmetrics.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# After this many half-lives, even the largest reading contributes less than 10^-29.
HALF_LIVES_PER_BLOCK = 144


def resample_to_grid(
    samples: DataFrame,
    step: timedelta = timedelta(minutes=5),
    max_age: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Forward-fill each series onto multiples of ``step``, using samples under ``max_age`` old."""
    # Only the latest sample at or before a grid point is used. It is valid until the next one.
    first_point = floor_time(shift_time("ts", step - MICROSECOND), step)
    latest = samples.groupBy(*SERIES_KEY, first_point.alias("first_point")).agg(
        F.max("ts").alias("ts"), max_by("value", "ts").alias("value")
    )
    replaced_at = lead("first_point").over(
        Window.partitionBy(*SERIES_KEY, "day").orderBy("ts")
    )
    with_expiry = with_lookback_overlap(latest, max_age).withColumn(
        "until", least(replaced_at, shift_time("ts", max_age))
    )
    points = (
        shift_time("first_point", index * step)
        for index in range(math.ceil(max_age / step))
    )
    filled = with_expiry.withColumn("grid_ts", explode(array(*points)))
    valid = filled.where(
        (col("grid_ts") < col("until")) & (day_of("grid_ts") == col("day"))
    )
    return valid.select(*SERIES_KEY, "grid_ts", col("ts").alias("sample_ts"), "value")


def smoothed(
    samples: DataFrame, half_life: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Add ``smoothed``, an exponential moving average that decays by time, not by sample count.

    The recurrence has a closed form: the average is the current value minus the sum of all
    deltas so far, each decayed from the time of its preceding sample. This running sum is
    computed per time block, and each block then carries over the previous block's final average.
    """

    def decay_factor(start_col: str, end_col: str) -> Column:
        return F.pow(
            0.5, (unix_micros(end_col) - unix_micros(start_col)) / to_micros(half_life)
        )

    value = col("value")
    block = floor_time("ts", half_life * HALF_LIVES_PER_BLOCK)
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("ts")
    points = samples.withColumns({"value": value.cast("double"), "block": block})
    deltas = points.withColumns(
        {
            "jump": value - lag(value).over(block_window),
            "since": lag("ts").over(block_window),
        }
    ).withColumn(
        "weighted", coalesce(col("jump") * decay_factor("since", "block"), lit(0.0))
    )

    block_ends = deltas.groupBy(*SERIES_KEY, "block").agg(
        F.max("ts").alias("ts"),
        max_by(value, "ts").alias("value"),
        F.sum("weighted").alias("weighted"),
    )
    end_state = struct(
        "ts", (value - col("weighted") * decay_factor("block", "ts")).alias("average")
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("block")
    prev_states = block_ends.select(
        *SERIES_KEY, "block", lag(end_state).over(series_window).alias("before")
    )

    local_average = value - F.sum("weighted").over(block_window) * decay_factor(
        "block", "ts"
    )
    carryover = col("before.average") - first(value).over(block_window)
    average = local_average + coalesce(
        carryover * decay_factor("before.ts", "ts"), lit(0.0)
    )
    joined = deltas.join(prev_states, [*SERIES_KEY, "block"])
    return joined.select(*SERIES_KEY, "ts", "value", average.alias("smoothed"))


def fit_constant_segments(samples: DataFrame, error_percent: int = 5) -> DataFrame:
    """Approximate each series with the fewest constant segments per day.

    No sample deviates from its segment's ``level`` by more than ``error_percent`` of the day's
    range.
    """

    @pandas_udf("array<int>")
    def segment_ends_udf(daily_values: pd.Series) -> pd.Series:
        return daily_values.map(
            lambda values: _find_segment_ends(values, error_percent)
        )

    scale_factor = 10**READING_TYPE.scale
    point = struct("ts", (col("value") * scale_factor).cast("bigint").alias("units"))
    points = sort_array(collect_list(point)).alias("points")
    daily = aggregate_by(samples, [*SERIES_KEY, sample_day()], points)
    segmented = daily.select(*SERIES_KEY, "points.ts", "points.units").withColumn(
        "cuts", segment_ends_udf("units")
    )

    def build_segment(end: Column, index: Column) -> Column:
        start = coalesce(get("cuts", index - 1), lit(0))
        values = F.slice("units", start + 1, end - start)
        return struct(
            get("ts", start).alias("start_ts"),
            get("ts", end - 1).alias("end_ts"),
            (end - start).cast("bigint").alias("n"),
            ((array_min(values) + array_max(values)) / (2 * scale_factor)).alias(
                "level"
            ),
        )

    return segmented.select(*SERIES_KEY, inline(transform("cuts", build_segment)))


def _find_segment_ends(scaled_values: np.ndarray, error_percent: int) -> list[int]:
    """Return each segment's exclusive end index. Greedy extension gives the fewest segments."""
    values = scaled_values.tolist()
    max_range = 2 * error_percent * (max(values) - min(values)) // 100
    ends, low, high = [], values[0], values[0]
    for index, value in enumerate(values):
        low, high = min(low, value), max(high, value)
        if high - low > max_range:
            ends.append(index)
            low = high = value
    return [*ends, len(values)]
