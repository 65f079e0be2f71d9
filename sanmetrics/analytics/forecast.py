"""Forecast a day's hourly traffic as each series' daily seasonal profile times its recent level."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    hour,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_add,
    to_date,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from sanmetrics.functions.numbers import finite_or_null
from sanmetrics.model import SERIES_KEY

LEVEL_HALF_LIFE_DAYS = 1.0
# Weight of weekend days when estimating the level of a weekday, and vice versa.
OTHER_DAY_TYPE_WEIGHT = 0.001
SATURDAY = 5


def forecast_day(history: DataFrame, day: date, min_hours: int = 72) -> DataFrame:
    """Compute a ``forecast`` for each hour of ``day``, training only on earlier days.

    The seasonal profile (``shape``) is fitted on the full history to average out noise. The level
    is weighted towards recent days of the same type (weekday or weekend), so it adapts to a host
    migration within a day or two. ``naive`` is a seasonal naive baseline: the last value observed
    at that hour.
    """
    ts, value = col("bucket_start"), col("value")
    hourly = history.withColumns({"day": to_date(ts), "hour": hour(ts)})
    # Each series has one row per calendar hour, so it fits in a single task.
    training = hourly.where(col("day") < day).repartition(*SERIES_KEY)
    hour_window = Window.partitionBy(*SERIES_KEY, "hour")
    day_window = Window.partitionBy(*SERIES_KEY, "day")
    fitted = (
        training.withColumn("shape", avg(value).over(_in_time_order(hour_window)))
        .withColumn("level", _scale_factor(col("shape"), day_window, default=1.0))
        .withColumn("shape", _scale_factor(col("level"), hour_window, default=0.0))
    )

    is_same_day_type = (weekday("day") >= SATURDAY) == (day.weekday() >= SATURDAY)
    age_days = datediff(F.max("day").over(Window.partitionBy(*SERIES_KEY)), "day")
    decay = F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS)
    weight = when(is_same_day_type, decay).otherwise(decay * OTHER_DAY_TYPE_WEIGHT)
    by_hour = fitted.withColumn("weight", weight).groupBy(*SERIES_KEY, "hour")
    profile = by_hour.agg(
        count("*").alias("n"),
        F.sum(F.abs(value)).alias("size"),
        F.sum(col("weight") * value).alias("recent"),
        F.sum(col("weight") * col("shape")).alias("recent_shape"),
        F.max("shape").alias("shape"),
        F.max(struct(ts, value)).alias("last"),
    )
    series_models = profile.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("n"),
        (F.sum("size") / F.sum("n")).alias("scale"),
        coalesce(try_divide(F.sum("recent"), F.sum("recent_shape")), lit(1.0)).alias(
            "level"
        ),
        F.max("last")["value"].alias("last_value"),
        map_from_entries(collect_list(struct("hour", struct("shape", "last")))).alias(
            "at"
        ),
    )

    all_hours = explode(sequence(lit(0), lit(23)))
    forecast_hours = series_models.where(col("n") >= min_hours).withColumn(
        "hour", all_hours
    )
    hour_stats = try_element_at("at", "hour")
    naive = coalesce(hour_stats["last"]["value"], "last_value")
    forecast = greatest(
        coalesce(finite_or_null(hour_stats["shape"] * col("level")), naive), lit(0.0)
    )
    return forecast_hours.select(
        *SERIES_KEY,
        timestamp_add("HOUR", "hour", lit(day).cast("timestamp")).alias("bucket_start"),
        naive.alias("naive"),
        forecast.alias("forecast"),
        "scale",
    )


def with_actuals(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Add each hour's observed value from ``history`` as ``actual``, or null if missing."""
    actuals = history.withColumnRenamed("value", "actual")
    return forecasts.join(actuals, [*SERIES_KEY, "bucket_start"], "left")


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row of mean absolute errors, scaled to give each series equal weight."""
    errors = (
        avg(F.abs(col(name) - col("actual")) / (1 + col("scale"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "naive")
    )
    return forecasts.agg(count("actual").alias("n"), *errors)


def _scale_factor(base: Column, partition_spec: WindowSpec, default: float) -> Column:
    """Return ``sum(value) / sum(base)`` over the window partition, or ``default`` if undefined."""
    window = _in_time_order(partition_spec)
    ratio = try_divide(F.sum("value").over(window), F.sum(base).over(window))
    return coalesce(ratio, lit(default))


def _in_time_order(partition_spec: WindowSpec) -> WindowSpec:
    """Return an unbounded window ordered by time, so floating-point sums are deterministic."""
    ordered = partition_spec.orderBy("bucket_start")
    return ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
