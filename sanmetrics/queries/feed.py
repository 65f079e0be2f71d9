"""Queries on feed coverage, completeness and latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size, transform

from sanmetrics.functions.numbers import decimals_to_doubles
from sanmetrics.functions.times import HOUR_FORMAT, SECOND_FORMAT
from sanmetrics.model import DEVICE_KEY
from sanmetrics.operators import catalogs, quality
from sanmetrics.queries import AS_OF
from sanmetrics.queries.inputs import read_samples
from sanmetrics.sources.dataset import Dataset


def device_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices by type, with their latest sample time and metric and series counts."""
    return catalogs.devices(Dataset(spark, data_dir).read("counter_samples"))


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the metrics of each device type.

    Includes the short code, peak direction, allow-list status, and device and series counts.
    """
    dataset = Dataset(spark, data_dir)
    return catalogs.metrics(
        dataset.read("counter_samples"), dataset.read("metric_settings")
    )


def device_metric_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each device with every metric of its type to show which it has never reported."""
    return catalogs.metric_coverage(Dataset(spark, data_dir).read("counter_samples"))


def hour_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sample timestamps per device and hour, newest first."""
    formatted_times = transform("times", lambda ts: SECOND_FORMAT.format(ts))
    return catalogs.hour_index(Dataset(spark, data_dir).read("counter_samples")).select(
        *DEVICE_KEY,
        HOUR_FORMAT.format("bucket_start").alias("hour_label"),
        size("times").cast("bigint").alias("n_times"),
        array_join(formatted_times, ",").alias("times"),
    )


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells received per device, metric of its type and hour, including zero counts."""
    return catalogs.hourly_counts(Dataset(spark, data_dir).read("counter_samples"))


def cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, idle, resent and revised cells per device, metric and day."""
    return quality.profile_cells(Dataset(spark, data_dir).read("counter_samples"))


def collection_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the intervals in which a series has no valid samples."""
    settings = Dataset(spark, data_dir).read("metric_settings")
    return quality.gaps(read_samples(spark, data_dir), settings, as_of)


def reexport_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the minimal set of export time ranges needed to backfill each array's gaps."""
    settings = Dataset(spark, data_dir).read("metric_settings")
    return quality.build_reexport_ranges(
        collection_gaps(spark, data_dir, as_of), settings
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each device's arrival lag and detect clock skew relative to the host."""
    return quality.arrival_lags(Dataset(spark, data_dir).read("counter_samples"))


def long_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each 15-minute sample with the one-minute samples it covers."""
    return decimals_to_doubles(
        quality.reconcile_long_range(read_samples(spark, data_dir))
    )
