"""Load reports for ports, devices and processor boards, and error counts for switch ports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    substring_index,
    when,
)

from sanmetrics.functions.grouping import aggregate_by
from sanmetrics.functions.metrics import max_with_timestamp
from sanmetrics.functions.numbers import exact_mean, rounded_mean
from sanmetrics.functions.times import hour_start, sample_day
from sanmetrics.model import (
    CRC,
    DEVICE_KEY,
    IOPS,
    KBPS,
    PORT_KEY,
    RX_POWER,
    RESPONSE,
    SERIES_KEY,
)
from sanmetrics.operators.timeline import with_previous_sample

PORT_COLUMNS = {"iops": IOPS, "kbps": KBPS, "response": RESPONSE}


def pivot_port_metrics(samples: DataFrame) -> DataFrame:
    """Pivot to ``iops``, ``kbps`` and ``response`` per port and timestamp, with a ``busy`` flag.

    Rows missing any of the three metrics are dropped.
    """
    metric_cols = (
        F.max(when(col("metric") == metric, col("value"))).alias(name)
        for name, metric in PORT_COLUMNS.items()
    )
    port_metrics = (
        samples.groupBy(*PORT_KEY, "ts")
        .agg(*metric_cols)
        .dropna(subset=list(PORT_COLUMNS))
    )
    return port_metrics.withColumn("busy", (col("iops") > 0) & (col("response") >= 0))


def aggregate_hourly_port_performance(port_metrics: DataFrame) -> DataFrame:
    """Aggregate load, I/O size and IOPS-weighted response time per port and hour."""
    busy_iops = when(col("busy"), col("iops").cast("double"))
    total_iops = F.sum("iops").cast("double")
    total_kbps = F.sum("kbps").cast("double")
    return port_metrics.groupBy(*PORT_KEY, hour_start()).agg(
        count("*").alias("n"),
        exact_mean("iops").alias("avg_iops"),
        exact_mean("kbps").alias("avg_kbps"),
        when(total_iops > 0, total_kbps / total_iops).alias("io_size_kb"),
        (F.sum(busy_iops * col("response")) / F.sum(busy_iops)).alias("avg_response"),
        F.max(when(col("busy"), col("response"))).alias("max_response"),
    )


def rank_busiest_series(samples: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` series per day and metric by mean, breaking ties by peak, then name."""
    peak = max_with_timestamp(col("value"))
    daily = aggregate_by(
        samples,
        [*SERIES_KEY, sample_day()],
        rounded_mean("value").alias("avg_value"),
        peak["value"].alias("peak_value"),
        peak["ts"].alias("peak_ts"),
    )
    rank_window = Window.partitionBy("day", "metric").orderBy(
        desc("avg_value"), desc("peak_value"), *PORT_KEY
    )
    # Spark also applies this limit map-side, so the whole fleet is never shuffled to one task.
    ranked = daily.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top
    )
    return ranked.select(
        "day", "metric", "rank", *PORT_KEY, "avg_value", "peak_value", "peak_ts"
    )


def find_device_peaks(samples: DataFrame) -> DataFrame:
    """Find the peak total across components, and its timestamp, per device, metric and day."""
    group_key = [*DEVICE_KEY, "metric"]
    device_totals = samples.groupBy("ts", *group_key).agg(
        F.sum("value").alias("total"),
        count("*").alias("n_ports"),
        F.min(struct(-col("value"), "component"))["component"].alias("top_component"),
    )
    peak = max_with_timestamp(col("total"), "n_ports", "top_component")
    daily_peaks = device_totals.groupBy(*group_key, sample_day()).agg(
        peak["value"].alias("peak_total"),
        peak["ts"].alias("peak_ts"),
        peak["n_ports"].alias("n_ports"),
        peak["top_component"].alias("top_component"),
        exact_mean("total").alias("avg_total"),
    )
    component_peaks = samples.groupBy(*SERIES_KEY, sample_day()).agg(
        F.max("value").alias("peak")
    )
    peak_sums = component_peaks.groupBy(*group_key, "day").agg(
        F.sum("peak").alias("sum_of_peaks")
    )
    return daily_peaks.join(peak_sums, [*group_key, "day"])


def find_idle_series(
    samples: DataFrame, min_samples: int = 12, samples_per_active: int = 20
) -> DataFrame:
    """Return idle series that have at least ``min_samples`` samples.

    A series is idle if at most ``1 / samples_per_active`` of its samples are above zero.
    """
    is_active = col("value") > 0
    series_stats = samples.groupBy(*SERIES_KEY).agg(
        count("*").alias("n"),
        count_if(is_active).alias("n_active"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(when(is_active, col("ts"))).alias("last_active_ts"),
    )
    return series_stats.where(
        (col("n") >= min_samples) & (col("n_active") * samples_per_active <= col("n"))
    )


def compute_board_imbalance(samples: DataFrame) -> DataFrame:
    """Compare the most and least loaded processor boards per array and hour.

    Component names must have the form ``board.processor``.
    """
    board = substring_index("component", ".", 1).alias("board")
    board_loads = samples.groupBy(*DEVICE_KEY, hour_start(), board).agg(
        rounded_mean("value").alias("load")
    )
    load = col("load")
    return board_loads.groupBy(*DEVICE_KEY, "bucket_start").agg(
        count("*").alias("n_boards"),
        F.min(struct(-load, "board"))["board"].alias("busiest_board"),
        F.max(load).alias("max_load"),
        F.min(struct(load, "board"))["board"].alias("lightest_board"),
        F.min(load).alias("min_load"),
        (F.max(load) - F.min(load)).alias("spread"),
    )


def new_errors(samples: DataFrame) -> DataFrame:
    """Return new CRC errors and the minimum optical RX power per port and hour.

    The counter is cumulative, so a decrease indicates a reset and the full value counts as new.
    """
    value = col("value")
    prev_value = col("previous.value")
    counters = with_previous_sample(samples.where(col("metric") == CRC))
    hourly = counters.groupBy(*PORT_KEY, hour_start()).agg(
        F.sum(when(value < prev_value, value).otherwise(value - prev_value)).alias(
            "new_errors"
        ),
        count_if(value < prev_value).alias("n_resets"),
    )
    rx_by_hour = samples.where(col("metric") == RX_POWER).groupBy(
        *PORT_KEY, hour_start()
    )
    errors_or_resets = hourly.where((col("new_errors") > 0) | (col("n_resets") > 0))
    return errors_or_resets.join(
        rx_by_hour.agg(F.min(value).alias("min_rx")),
        [*PORT_KEY, "bucket_start"],
        "left",
    )
