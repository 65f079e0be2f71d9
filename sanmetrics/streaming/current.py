"""Streaming jobs that keep tables up to date, no matter how late a correction arrives.

Without a watermark, Spark could never evict per-sample state. These streams instead append each
batch to a merge-on-read table that resolves the latest writes, so corrections need no rewrite.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from sanmetrics.analytics.load import PORT_COLUMNS
from sanmetrics.functions.numbers import parse_reading
from sanmetrics.functions.times import instant
from sanmetrics.model import DEVICE_KEY, HOUR, IDLE_SENTINEL, PORT_KEY, PORT_METRICS
from sanmetrics.operators import snapshots
from sanmetrics.plans.collect import update_catalogs
from sanmetrics.plans.rollups import add_hour_records
from sanmetrics.session import cached
from sanmetrics.sources.warehouse import Warehouse
from sanmetrics.streaming.runner import DRAIN, Running, Schedule, compacting, start


def start_samples_stream(
    warehouse: Warehouse, writes: DataFrame, schedule: Schedule = DRAIN
) -> Running:
    """Start a stream that keeps the write with the highest ``seq`` per series and timestamp."""
    target = warehouse.current_samples
    append_batch = compacting(target.table.append, schedule, target)
    return start(warehouse, "current_samples", writes, append_batch, schedule)


def start_port_readings_stream(
    warehouse: Warehouse, hashes: DataFrame, schedule: Schedule = DRAIN
) -> Running:
    """Start a stream that pivots the three port metrics into one row per port and timestamp.

    Each metric arrives in a separate snapshot.
    """
    cells = snapshots.snapshot_cells(hashes).where(col("metric").isin(*PORT_METRICS))
    cell = struct("write_id", "entry_no", parse_reading())
    pivot_columns = {
        name: when(col("metric") == metric, cell)
        for name, metric in PORT_COLUMNS.items()
    }
    target = warehouse.port_readings
    append_batch = compacting(target.table.append, schedule, target)
    return start(
        warehouse,
        "port_readings",
        cells.withColumns(pivot_columns),
        append_batch,
        schedule,
    )


def read_port_records(warehouse: Warehouse) -> DataFrame:
    """Read numeric port readings and the count of metrics received. Idle sentinels become null."""
    metric_count = sum(col(name).isNotNull().cast("int") for name in PORT_COLUMNS)
    return warehouse.port_readings.read().select(
        *PORT_KEY,
        "ts",
        col("iops.value").alias("iops"),
        col("kbps.value").alias("kbps"),
        nullif("response.value", lit(IDLE_SENTINEL)).alias("response"),
        metric_count.alias("n_metrics"),
    )


def start_day_records_stream(
    warehouse: Warehouse, records: DataFrame, schedule: Schedule = DRAIN
) -> Running:
    """Start a stream that stores hourly records and recomputes the affected daily records."""
    return start(
        warehouse,
        "day_records",
        records,
        partial(add_hour_records, warehouse),
        schedule,
    )


def start_catalogs_stream(
    warehouse: Warehouse, hashes: DataFrame, schedule: Schedule = DRAIN
) -> Running:
    """Start a stream that maintains the catalogs and the device activity table.

    The streaming state holds one row per device and metric.
    """
    key = [*DEVICE_KEY, "metric"]
    writes = snapshots.keyed_writes(hashes)
    activity = writes.groupBy(*key).agg(
        F.max("ts").alias("latest_ts"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        count("*").alias("n_writes"),
    )

    def upsert_batch(batch_df: DataFrame, _load_id: str) -> None:
        with cached(batch_df) as changed_df:
            warehouse.device_activity.upsert(changed_df, key)
            update_catalogs(warehouse, changed_df, "latest_ts")

    return start(
        warehouse, "catalogs", activity, upsert_batch, schedule, output_mode="update"
    )


def read_device_states(
    warehouse: Warehouse, as_of: datetime, inactivity_timeout: timedelta = HOUR
) -> DataFrame:
    """Return each device's activity summary, its metrics and a ``silent`` inactivity flag."""
    by_device = warehouse.device_activity.read().groupBy(*DEVICE_KEY)
    return by_device.agg(
        F.max("latest_ts").alias("latest_ts"),
        F.min("first_written_at").alias("first_written_at"),
        F.max("last_written_at").alias("last_written_at"),
        F.sum("n_writes").alias("n_writes"),
        array_join(sort_array(collect_list("metric")), ",").alias("metrics"),
        (F.max("last_written_at") < instant(as_of - inactivity_timeout)).alias(
            "silent"
        ),
    )
