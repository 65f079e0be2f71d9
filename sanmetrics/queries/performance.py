"""Load, response time and error reports built from the clean samples."""

from pyspark.sql import DataFrame, SparkSession

from sanmetrics.analytics import baselines, distributions, incidents, load, resampling
from sanmetrics.analytics.port_groups import find_correlated_groups
from sanmetrics.functions.numbers import decimals_to_doubles
from sanmetrics.model import (
    CRC,
    IOPS,
    PORT_METRICS,
    PROCESSOR,
    RX_POWER,
    RESPONSE,
    THROUGHPUT,
    TRAFFIC_METRICS,
    UTILIZATION_METRICS,
)
from sanmetrics.operators.samples import clean_samples, drop_idle_samples
from sanmetrics.operators.settings import having_limit
from sanmetrics.queries.inputs import read_history, read_samples
from sanmetrics.session import checkpoint
from sanmetrics.sources.dataset import Dataset


def port_performance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each array port's hourly load, transfer size and IOPS-weighted response time."""
    port_samples = load.pivot_port_metrics(read_samples(spark, data_dir, PORT_METRICS))
    return decimals_to_doubles(load.aggregate_hourly_port_performance(port_samples))


def busiest_ports(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the fleet's busiest ports per day and traffic metric."""
    return decimals_to_doubles(
        load.rank_busiest_series(read_samples(spark, data_dir, TRAFFIC_METRICS), top)
    )


def device_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's daily peak load, summed across its ports."""
    return decimals_to_doubles(
        load.find_device_peaks(read_samples(spark, data_dir, TRAFFIC_METRICS))
    )


def idle_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find array and switch ports that carry almost no traffic and could be reclaimed."""
    return load.find_idle_series(read_samples(spark, data_dir, [IOPS, THROUGHPUT]))


def processor_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load imbalance across processor boards per array and hour."""
    return decimals_to_doubles(
        load.compute_board_imbalance(read_samples(spark, data_dir, [PROCESSOR]))
    )


def crc_error_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new CRC errors per switch port and hour, with the port's minimum optical Rx power."""
    samples = read_samples(spark, data_dir, [CRC, RX_POWER])
    return decimals_to_doubles(load.new_errors(samples))


def sustained_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' peak 15-minute window per day, so that spikes do not drive sizing."""
    return decimals_to_doubles(
        distributions.compute_sustained_peaks(read_samples(spark, data_dir))
    )


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles for every series."""
    return distributions.compute_series_percentiles(
        drop_idle_samples(read_samples(spark, data_dir))
    )


def fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric by device and day, with fleet-wide and whole-period subtotals."""
    samples = drop_idle_samples(read_samples(spark, data_dir))
    return decimals_to_doubles(distributions.compute_subtotals(samples))


def approx_fleet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide percentiles for every metric, per day and for the whole period."""
    return distributions.compute_fleet_percentiles(
        drop_idle_samples(read_samples(spark, data_dir))
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and sample counts per hour, per day and for the whole period."""
    return distributions.estimate_active_series(
        Dataset(spark, data_dir).read("counter_samples")
    )


def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a common five-minute grid, regardless of sampling rate."""
    return decimals_to_doubles(
        resampling.resample_to_grid(read_samples(spark, data_dir))
    )


def smoothed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth processor and write-cache utilization with a ten-minute half-life."""
    return resampling.smoothed(read_samples(spark, data_dir, UTILIZATION_METRICS))


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress samples into piecewise-constant segments with bounded error.

    The segments preserve spikes after the raw samples are purged.
    """
    return resampling.fit_constant_segments(read_samples(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' normal operating band by removing outliers until convergence."""
    return baselines.compute_operating_bands(
        drop_idle_samples(read_samples(spark, data_dir))
    )


def correlated_port_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of an array's ports with correlated load, such as the paths of one host."""
    return find_correlated_groups(read_samples(spark, data_dir, [IOPS]))


def threshold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of samples breaching their metric's alert limit, with start, end and worst value."""
    dataset = Dataset(spark, data_dir)
    settings = dataset.read("metric_settings")
    samples = clean_samples(having_limit(dataset.read("counter_samples"), settings))
    return decimals_to_doubles(incidents.find_breach_episodes(samples, settings))


def slow_port_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each slow port response with the port load and array utilization just before it."""
    settings = Dataset(spark, data_dir).read("metric_settings")
    return decimals_to_doubles(
        incidents.find_slow_responses(read_samples(spark, data_dir), settings)
    )


def slowdown_root_cause(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank processors, caches and other ports by load increase in each slow-response episode."""
    settings = Dataset(spark, data_dir).read("metric_settings")
    episodes = checkpoint(
        incidents.find_breach_episodes(
            read_samples(spark, data_dir, [RESPONSE]), settings
        )
    )
    hourly_baselines = baselines.compute_hourly_baselines(
        read_history(spark, data_dir, incidents.ROOT_CAUSE_TYPES)
    )
    scores = incidents.compute_pressure_scores(
        read_samples(spark, data_dir), hourly_baselines, settings
    )
    return decimals_to_doubles(incidents.rank_root_causes(episodes, scores, top))
