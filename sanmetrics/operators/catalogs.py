"""Build device and metric catalogs, the hour index and sample counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
)

from sanmetrics.functions.metrics import peak_is_minimum, short_code
from sanmetrics.functions.numbers import parse_reading
from sanmetrics.functions.times import hour_start
from sanmetrics.model import DEVICE_KEY, SERIES_KEY
from sanmetrics.operators.samples import get_latest_values
from sanmetrics.operators.settings import with_monitored
from sanmetrics.session import checkpoint, shuffle_partitions


def devices(writes: DataFrame) -> DataFrame:
    """Return each device's sample time range, last write time, and metric and series counts."""
    series = writes.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("latest_ts"),
        F.max("written_at").alias("last_written_at"),
    )
    return series.groupBy(*DEVICE_KEY).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("latest_ts").alias("latest_ts"),
        F.max("last_written_at").alias("last_written_at"),
        count_distinct("metric").alias("n_metrics"),
        count("*").alias("n_series"),
    )


def metrics(writes: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the metric catalog for each device type.

    Includes the short code, peak direction, allow-list status, and device and series counts.
    """
    series = writes.select(*SERIES_KEY).distinct()
    counts = series.groupBy("device_type", "metric").agg(
        count_distinct("serial").alias("n_devices"), count("*").alias("n_series")
    )
    return with_monitored(counts, settings).select(
        "device_type",
        "metric",
        short_code("metric").alias("short_code"),
        peak_is_minimum().alias("peak_is_minimum"),
        "monitored",
        "n_devices",
        "n_series",
    )


def get_latest_timestamps(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Return each device's ``latest_ts``. Late-arriving samples never decrease it."""
    return df.groupBy(*DEVICE_KEY).agg(F.max(time_col).alias("latest_ts"))


def hour_index(df: DataFrame) -> DataFrame:
    """Collect the distinct sample ``times`` per device and clock hour, newest first."""
    timestamps = df.select(*DEVICE_KEY, "ts").distinct()
    sorted_times = sort_array(collect_list("ts"), asc=False).alias("times")
    return timestamps.groupBy(hour_start(), *DEVICE_KEY).agg(sorted_times)


def build_coverage_grid(observed: DataFrame, *dimensions: str) -> DataFrame:
    """Cross join each device with all values of ``dimensions`` observed for its device type.

    The cardinality of the dimensions, such as metric names and hours, must not grow with fleet
    size. They are shuffled as one row of arrays per device type and salt, and exploded only after
    the devices are repartitioned.
    """
    values = observed.groupBy("device_type").agg(
        *(collect_set(dim).alias(dim) for dim in dimensions)
    )
    n_partitions = shuffle_partitions(observed.sparkSession)
    salted_values = values.withColumn(
        "salt", explode(sequence(lit(0), lit(n_partitions - 1)))
    )
    salted_devices = (
        observed.select(*DEVICE_KEY)
        .distinct()
        .withColumn("salt", pmod(F.hash("serial"), n_partitions))
    )
    repartitioned = salted_devices.repartition(n_partitions, "device_type", "salt")
    grid = repartitioned.join(salted_values, ["device_type", "salt"]).drop("salt")
    for dim in dimensions:
        grid = grid.withColumn(dim, explode(dim))
    return grid


def metric_coverage(writes: DataFrame) -> DataFrame:
    """Return whether and when each device last reported each metric of its device type."""
    observed = checkpoint(
        writes.groupBy(*DEVICE_KEY, "metric").agg(F.max("ts").alias("latest_ts"))
    )
    grid = build_coverage_grid(observed, "metric").join(
        observed, [*DEVICE_KEY, "metric"], "left"
    )
    return grid.withColumn("reports", col("latest_ts").isNotNull())


def hourly_counts(writes: DataFrame) -> DataFrame:
    """Count samples, numeric values and components per device, metric and hour.

    Covers every metric and hour observed for the device type, filling gaps with zeros.
    """
    key = [*DEVICE_KEY, "metric", "bucket_start"]
    samples = get_latest_values(writes, parse_reading().isNotNull())
    series = samples.groupBy(*SERIES_KEY, hour_start()).agg(
        count("*").alias("n_cells"), count_if("value").alias("n_numbers")
    )
    counts = checkpoint(
        series.groupBy(*key).agg(
            F.sum("n_cells").alias("n_cells"),
            F.sum("n_numbers").alias("n_numbers"),
            count("*").alias("n_components"),
        )
    )
    return (
        build_coverage_grid(counts, "metric", "bucket_start")
        .join(counts, key, "left")
        .fillna(0)
    )
