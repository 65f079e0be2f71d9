"""Peak, peak timestamp and mean of each series at 10-minute, hourly and daily grains.

The standard rollups follow the definition of the stored rollup records, which has two quirks
that reports rely on. A 10-minute optical row pairs the minimum with the timestamp of the maximum,
and a daily row aggregates its three statistics from the hourly rows independently.
:func:`corrected_rollups` has neither quirk.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from sanmetrics.functions.metrics import max_with_timestamp, peak_is_minimum
from sanmetrics.functions.numbers import exact_mean, rounded_ratio
from sanmetrics.functions.times import floor_time, hour_start, to_micros
from sanmetrics.model import DAY, DEVICE_KEY, HOUR, SERIES_KEY
from sanmetrics.operators.samples import drop_idle_samples

TEN_MINUTE_GRAIN = "10min"
HOUR_GRAIN = "hour"
DAY_GRAIN = "day"
GRAIN_DURATIONS = {
    TEN_MINUTE_GRAIN: timedelta(minutes=10),
    HOUR_GRAIN: HOUR,
    DAY_GRAIN: DAY,
}

ROLLUP_KEY = ("grain", "bucket_start", *SERIES_KEY)
STAT_COLUMNS = ("peak_value", "peak_ts", "avg_value")
SERIES_HOUR = "series_hour"


def repartition_by_series_hour(df: DataFrame) -> DataFrame:
    """Repartition by a hash of the series key and hour, added as the ``SERIES_HOUR`` column.

    As long as the samples keep this column, 10-minute and hourly rollups need no further shuffle.
    """
    hashed = df.withColumn(SERIES_HOUR, xxhash64(floor_time("ts", HOUR), *SERIES_KEY))
    return hashed.repartition(SERIES_HOUR)


def hour_range_partition_key() -> Column:
    """Return a ``SERIES_HOUR`` key that sorts by hour, for range partitioning.

    All components of a device's metric share the key. It is the start of the hour plus a hashed
    offset within that hour, so devices are distributed evenly across range partitions.
    """
    offset = pmod(xxhash64(*DEVICE_KEY, "metric"), lit(to_micros(HOUR)))
    return (unix_micros(floor_time("ts", HOUR)) + offset).alias(SERIES_HOUR)


def ten_minute_rollups(samples: DataFrame) -> DataFrame:
    """Aggregate ``samples`` into one row per series and non-empty 10-minute bucket."""
    return _finalize_rollups(
        _partial_aggregates(samples, TEN_MINUTE_GRAIN), time_of_maximum=True
    )


def hour_rollups(samples: DataFrame) -> DataFrame:
    """Aggregate ``samples`` into one row per series and non-empty clock hour."""
    return _finalize_rollups(_partial_aggregates(samples, HOUR_GRAIN))


def day_rollups(hourly: DataFrame) -> DataFrame:
    """Aggregate ``hourly`` rollups into one row per series and day.

    Each row has the highest hourly peak, the last hour's peak timestamp and the unweighted mean
    of the hourly means.
    """
    aggregates = (
        count("*").alias("n_hours"),
        F.sum("n").alias("n"),
        F.max("peak_value").alias("peak_value"),
        F.max("peak_ts").alias("peak_ts"),
        exact_mean("avg_value").alias("avg_value"),
    )
    return _aggregate_by_bucket(hourly, "bucket_start", DAY_GRAIN, *aggregates)


def intraday_rollups(samples: DataFrame) -> DataFrame:
    """Compute 10-minute and hourly rollups in a single pass over ``samples``."""
    ten_minute = _partial_aggregates(samples, TEN_MINUTE_GRAIN)
    # Nest the six 10-minute aggregates in their hourly row; a union would recompute them.
    partial = struct("grain", "bucket_start", "n", "sum_value", "top", "bottom")
    hourly = _merge_aggregates(
        ten_minute, HOUR_GRAIN, collect_list(partial).alias("tens")
    )
    combined = hourly.select(*SERIES_KEY, inline(concat("tens", array(partial))))
    return _finalize_rollups(combined, time_of_maximum=col("grain") == TEN_MINUTE_GRAIN)


def standard_rollups(samples: DataFrame) -> DataFrame:
    """Compute rollups at all three grains in a single pass over ``samples``."""
    intraday = intraday_rollups(samples).drop("sum_value")
    daily = day_rollups(intraday.where(col("grain") == HOUR_GRAIN))
    return intraday.unionByName(daily.drop("n_hours"))


def corrected_rollups(samples: DataFrame) -> DataFrame:
    """Compute rollups at all three grains, each defined on the samples, excluding idle markers."""
    ten_minute = _partial_aggregates(drop_idle_samples(samples), TEN_MINUTE_GRAIN)
    hourly = _merge_aggregates(ten_minute, HOUR_GRAIN)
    return _finalize_rollups(
        ten_minute.unionByName(hourly).unionByName(_merge_aggregates(hourly, DAY_GRAIN))
    )


def hourly_extremes(samples: DataFrame) -> DataFrame:
    """Return the maximum and minimum per series and hour, each with its latest timestamp."""
    value = col("value")
    hourly = samples.groupBy(hour_start(), *SERIES_KEY).agg(
        max_with_timestamp(value).alias("top"),
        max_with_timestamp(-value).alias("bottom"),
    )
    return hourly.select(
        *SERIES_KEY,
        "bucket_start",
        col("top.value").alias("max_value"),
        col("top.ts").alias("max_ts"),
        (-col("bottom.value")).alias("min_value"),
        col("bottom.ts").alias("min_ts"),
    )


def hourly_points(samples: DataFrame) -> DataFrame:
    """Collect ``points`` per series and hour, newest first. The hour bounds the array size."""
    points = sort_array(collect_list(struct("ts", "value")), asc=False)
    return samples.groupBy(hour_start(), *SERIES_KEY).agg(points.alias("points"))


def _aggregate_by_bucket(
    df: DataFrame, time_col: str, grain: str, *aggregates: Column
) -> DataFrame:
    start = floor_time(time_col, GRAIN_DURATIONS[grain]).alias("bucket_start")
    partition_cols = (
        [SERIES_HOUR] if SERIES_HOUR in df.columns and grain != DAY_GRAIN else []
    )
    return (
        df.groupBy(*partition_cols, start, *SERIES_KEY)
        .agg(*aggregates)
        .withColumn("grain", lit(grain))
    )


def _partial_aggregates(samples: DataFrame, grain: str) -> DataFrame:
    """Compute unrounded partial aggregates per bucket that can be merged into coarser buckets.

    Every grain uses every aggregate, so the grains in one query plan reuse the same shuffles.
    """
    value = col("value")
    aggregates = (
        count("*").alias("n"),
        F.sum(value).alias("sum_value"),
        max_with_timestamp(value).alias("top"),
        F.max(when(peak_is_minimum(), struct((-value).alias("value"), "ts"))).alias(
            "bottom"
        ),
    )
    return _aggregate_by_bucket(samples, "ts", grain, *aggregates)


def _merge_aggregates(
    partials: DataFrame, grain: str, *extra_aggregates: Column
) -> DataFrame:
    aggregates = (
        F.sum("n").alias("n"),
        F.sum("sum_value")
        .cast(partials.schema["sum_value"].dataType)
        .alias("sum_value"),
        F.max("top").alias("top"),
        F.max("bottom").alias("bottom"),
    )
    return _aggregate_by_bucket(
        partials, "bucket_start", grain, *aggregates, *extra_aggregates
    )


def _finalize_rollups(
    partials: DataFrame, time_of_maximum: Column | bool = False
) -> DataFrame:
    peak = coalesce(-col("bottom.value"), "top.value")
    peak_ts = coalesce(when(~lit(time_of_maximum), col("bottom.ts")), "top.ts")
    return partials.select(
        *ROLLUP_KEY,
        "n",
        "sum_value",
        F.round(peak, 2).alias("peak_value"),
        peak_ts.alias("peak_ts"),
        rounded_ratio(col("sum_value"), col("n")).alias("avg_value"),
    )
