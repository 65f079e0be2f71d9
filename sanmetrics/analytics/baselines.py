"""Per-series operating bands, hour-of-day baselines and anomaly scores."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    hour,
    least,
    lit,
    pandas_udf,
    size,
    sort_array,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from sanmetrics.functions.grouping import aggregate_by
from sanmetrics.functions.numbers import nearest_rank_percentile
from sanmetrics.functions.times import sample_day
from sanmetrics.model import SERIES_KEY
from sanmetrics.session import broadcast_if_small, checkpoint
from sanmetrics.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Series with more samples than this use distributed sigma clipping instead of a single task.
SAMPLES_PER_TASK = 1_000_000
# Prevents rounding errors from clipping a sample that lies exactly on the band boundary.
CLIP_TOLERANCE = 1e-6
# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826

_BAND_SCHEMA = (
    "n bigint, n_kept bigint, rounds int, avg_value double, stddev_value double, "
    "min_value double, max_value double"
)


def compute_operating_bands(
    samples: DataFrame, sigmas: float = 3.0, samples_per_task: int = SAMPLES_PER_TASK
) -> DataFrame:
    """Compute summary statistics for each series after sigma clipping to convergence.

    Each iteration drops values more than ``sigmas`` standard deviations from the mean of the
    remaining samples. ``rounds`` counts the iterations that dropped at least one value.
    """

    @pandas_udf(_BAND_SCHEMA)
    def sigma_clip_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(np.sort(values), sigmas) for values in series])

    values_agg = collect_list(col("value").cast("double")).alias("values")
    daily = checkpoint(aggregate_by(samples, [*SERIES_KEY, sample_day()], values_agg))
    series_sizes = daily.groupBy(*SERIES_KEY).agg(F.sum(size("values")).alias("n"))
    large_series = series_sizes.where(col("n") > samples_per_task)
    has_large = not large_series.isEmpty()

    small_series = (
        daily.join(large_series, list(SERIES_KEY), "left_anti") if has_large else daily
    )
    series_values = small_series.groupBy(*SERIES_KEY).agg(
        flatten(collect_list("values")).alias("values")
    )
    bands = series_values.select(
        *SERIES_KEY, sigma_clip_udf("values").alias("band")
    ).select(*SERIES_KEY, "band.*")
    return (
        bands.unionByName(_sigma_clip_distributed(daily, large_series, sigmas))
        if has_large
        else bands
    )


def compute_hourly_baselines(history: DataFrame, min_values: int = 5) -> DataFrame:
    """Compute the median and median absolute deviation (MAD) per series and ``hour_of_day``.

    Each collected array holds one value per day of history.
    """
    values = sort_array(collect_list("value")).alias("values")
    hourly_values = aggregate_by(
        history, [*SERIES_KEY, hour("bucket_start").alias("hour_of_day")], values
    )
    eligible = hourly_values.where(size("values") >= min_values)
    with_median = eligible.withColumn("expected", nearest_rank_percentile("values", 50))
    abs_deviations = sort_array(
        transform("values", lambda x: F.abs(x - col("expected")))
    )
    mad = nearest_rank_percentile(abs_deviations, 50).alias("spread")
    return with_median.select(*SERIES_KEY, "hour_of_day", "expected", mad)


def score_anomalies(
    history: DataFrame, baselines: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute a modified z-score for each hour that has a baseline, and flag anomalies.

    If the baseline has zero spread, any deviation from it is anomalous.
    """
    hourly = history.withColumn("hour_of_day", hour("bucket_start"))
    actual = col("value")
    expected = col("expected")
    score = try_divide(actual - expected, MAD_SCALE_FACTOR * col("spread"))
    return hourly.join(baselines, [*SERIES_KEY, "hour_of_day"]).select(
        *SERIES_KEY,
        "bucket_start",
        actual.alias("actual"),
        "expected",
        "spread",
        score.alias("score"),
        coalesce(F.abs(score) > threshold, actual != expected).alias("anomalous"),
    )


def _sigma_clip(sorted_values: np.ndarray, sigmas: float) -> tuple:
    values, iterations = sorted_values, 0
    while values[0] != values[-1]:
        mean, stddev = values.mean(), values.std()
        inliers = values[np.abs(values - mean) <= sigmas * stddev + CLIP_TOLERANCE]
        if len(inliers) == len(values):
            return (
                len(sorted_values),
                len(values),
                iterations,
                mean,
                stddev,
                values[0],
                values[-1],
            )
        values, iterations = inliers, iterations + 1
    return (
        len(sorted_values),
        len(values),
        iterations,
        values[0],
        0.0,
        values[0],
        values[0],
    )


def _sigma_clip_distributed(
    daily: DataFrame, series_sizes: DataFrame, sigmas: float
) -> DataFrame:
    """Sigma-clip the series in ``series_sizes`` using one aggregation per iteration.

    Between iterations, each series' inliers are tracked only by their lower and upper bounds.
    """
    initial_state = {"low": lit(-np.inf), "high": lit(np.inf), "rounds": lit(0)}
    bounds = checkpoint(series_sizes.withColumns(initial_state))
    daily = checkpoint(
        daily.join(broadcast_if_small(bounds), list(SERIES_KEY), "left_semi")
    )
    min_value = col("min_value")
    max_value = col("max_value")
    max_deviation = sigmas * col("stddev_value") + CLIP_TOLERANCE
    low = col("avg_value") - max_deviation
    high = col("avg_value") + max_deviation
    has_converged = (min_value >= low) & (max_value <= high)
    next_state = {
        "low": greatest(low, min_value),
        "high": least(high, max_value),
        "rounds": col("rounds") + 1,
    }
    result = None
    while not bounds.isEmpty():
        with_bounds = daily.join(broadcast_if_small(bounds), list(SERIES_KEY))
        inliers = with_bounds.withColumn("value", explode("values")).where(
            "value BETWEEN low AND high"
        )
        bands = checkpoint(
            inliers.groupBy(*SERIES_KEY, "n", "rounds").agg(
                count("*").alias("n_kept"),
                avg("value").alias("avg_value"),
                stddev_pop("value").alias("stddev_value"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
        converged = bands.where(has_converged)
        result = converged if result is None else result.unionByName(converged)
        bounds = (
            bands.where(~has_converged).withColumns(next_state).select(*bounds.columns)
        )
    stddev = when(min_value == max_value, 0.0).otherwise(col("stddev_value"))
    return result.withColumn("stddev_value", stddev)
