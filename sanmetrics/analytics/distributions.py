"""Sustained peaks, percentiles, subtotals and sketches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    grouping_id,
    lit,
    percentile_approx,
    size,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from sanmetrics.functions.grouping import aggregate_by
from sanmetrics.functions.metrics import max_with_timestamp, severity
from sanmetrics.functions.numbers import nearest_rank_percentile, rounded_ratio
from sanmetrics.functions.times import DAY_FORMAT, HOUR_FORMAT, hour_start, sample_day
from sanmetrics.model import SERIES_KEY
from sanmetrics.operators.timeline import trailing_sum, with_lookback_overlap

WHOLE_PERIOD = "all"

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Theta sketches are exact up to 2^14 distinct values, with a 0.8% standard error beyond that.
SKETCH_LOG_SIZE = 14


def compute_sustained_peaks(
    samples: DataFrame,
    duration: timedelta = timedelta(minutes=15),
    min_samples: int = 3,
) -> DataFrame:
    """Return the worst rolling mean per series and day.

    Each window covers ``duration`` and ends at one of that day's samples.
    """
    windows = with_lookback_overlap(samples, duration).withColumns(
        {
            "n": trailing_sum(lit(1), SERIES_KEY, duration),
            "total": trailing_sum(col("value"), SERIES_KEY, duration),
        }
    )
    valid_windows = windows.where(~col("lead_in") & (col("n") >= min_samples))
    worst = max_with_timestamp(severity(rounded_ratio(col("total"), col("n"))), "n")
    return valid_windows.groupBy(*SERIES_KEY, "day").agg(
        severity(worst["value"]).alias("sustained_value"),
        worst["ts"].alias("window_end"),
        worst["n"].alias("n"),
    )


def compute_series_percentiles(
    samples: DataFrame, percentiles: tuple[int, ...] = (5, 50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles per series and day.

    Grouping by day bounds the size of each sorted array.
    """
    sorted_values = sort_array(collect_list(col("value").cast("double"))).alias(
        "ordered"
    )
    daily = aggregate_by(samples, [*SERIES_KEY, sample_day()], sorted_values)
    return daily.select(
        *SERIES_KEY,
        "day",
        size("ordered").cast("bigint").alias("n"),
        *(nearest_rank_percentile("ordered", p).alias(f"p{p:02}") for p in percentiles),
    )


def compute_subtotals(samples: DataFrame) -> DataFrame:
    """Aggregate each metric at device and fleet level, both per day and for the whole period."""
    daily = samples.groupBy(*SERIES_KEY, sample_day()).agg(
        count("*").alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    metric_key = ("device_type", "metric")
    grouping_sets = {
        "device_day": (*metric_key, "serial", "day"),
        "device": (*metric_key, "serial"),
        "fleet_day": (*metric_key, "day"),
        "fleet": metric_key,
    }
    totals = daily.groupingSets(
        list(grouping_sets.values()), *metric_key, "serial", "day"
    ).agg(
        get(lit(list(grouping_sets)), grouping_id().cast("int")).alias("level"),
        count_distinct("serial", "component").alias("n_series"),
        F.sum("n").alias("n"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
        (F.sum("total").cast("double") / F.sum("n")).alias("avg_value"),
    )
    stat_cols = ("n_series", "n", "min_value", "max_value", "avg_value")
    return totals.fillna({"serial": ""}).select(
        "level", *metric_key, "serial", _period_label(), *stat_cols
    )


def compute_fleet_percentiles(
    samples: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate fleet-wide percentiles per metric, by day and for the whole period."""
    metric_key = ("device_type", "metric")
    values = samples.select(*metric_key, sample_day(), col("value").cast("double"))
    quantiles = [p / 100 for p in percentiles]
    period_stats = values.groupingSets(
        [(*metric_key, "day"), metric_key], *metric_key, "day"
    ).agg(
        count("*").alias("n"),
        percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias("found"),
    )
    percentile_cols = (
        get("found", i).alias(f"p{p:02}") for i, p in enumerate(percentiles)
    )
    return period_stats.select(*metric_key, _period_label(), "n", *percentile_cols)


def estimate_active_series(writes: DataFrame) -> DataFrame:
    """Estimate distinct series and sample counts per hour, per day and for the whole period.

    Only hourly sketches are built from rows; longer periods union those sketches. A theta sketch
    depends only on the set of input values, so row order and duplicate writes do not affect it.
    """
    series_hash = xxhash64("serial", "metric", "component")
    hourly_sketches = writes.groupBy(hour_start(), "device_type").agg(
        count("*").alias("n_writes"),
        theta_sketch_agg(series_hash, SKETCH_LOG_SIZE).alias("series"),
        theta_sketch_agg(xxhash64(series_hash, "ts"), SKETCH_LOG_SIZE).alias("samples"),
    )
    periods = array(
        HOUR_FORMAT.format("bucket_start"),
        DAY_FORMAT.format("bucket_start"),
        lit(WHOLE_PERIOD),
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_LOG_SIZE)).alias(
            f"approx_{name}"
        )
        for name in ("series", "samples")
    )
    by_period = hourly_sketches.withColumn("period", explode(periods)).groupBy(
        "device_type", "period"
    )
    return by_period.agg(F.sum("n_writes").alias("n_writes"), *estimates)


def _period_label() -> Column:
    return coalesce(DAY_FORMAT.format("day"), lit(WHOLE_PERIOD)).alias("period")
