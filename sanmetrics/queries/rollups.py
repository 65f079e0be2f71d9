"""Queries that aggregate samples into rollups and maintain the stored rollup records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, size, to_date, transform

from sanmetrics.functions.numbers import decimals_to_doubles
from sanmetrics.functions.times import format_time_of_day
from sanmetrics.model import DAY, SERIES_KEY, SWITCH
from sanmetrics.operators import audits, rollups
from sanmetrics.operators.clocks import align_to_host_clock
from sanmetrics.operators.records import RECORD_COLUMNS, publishable_records
from sanmetrics.operators.rollups import STAT_COLUMNS, HOUR_GRAIN
from sanmetrics.operators.samples import clean_samples
from sanmetrics.plans import rollups as jobs
from sanmetrics.queries import AS_OF, IMPORT, RUN
from sanmetrics.queries.inputs import read_samples
from sanmetrics.sources.database import ReportingTable
from sanmetrics.sources.dataset import Dataset
from sanmetrics.sources.tables import LOAD_ID
from sanmetrics.sources.warehouse import Warehouse


def rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak, peak timestamp and mean per series and hour."""
    hourly_rollups = rollups.hour_rollups(read_samples(spark, data_dir))
    return decimals_to_doubles(
        hourly_rollups.select(*SERIES_KEY, "bucket_start", "n", *STAT_COLUMNS)
    )


def rollup_hourly_host_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rollups in host time to align devices across time zones."""
    return _hours_on_host_clock(Dataset(spark, data_dir).read("counter_samples"))


def remote_rollup_host_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rollups in host time for remote sites, accounting for their clock resets."""
    return _hours_on_host_clock(Dataset(spark, data_dir).read("remote_samples"))


def rollup_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak, timestamp of the maximum and mean per series and 10-minute bucket."""
    ten_minute_rollups = rollups.ten_minute_rollups(read_samples(spark, data_dir))
    return decimals_to_doubles(
        ten_minute_rollups.select(*SERIES_KEY, "bucket_start", "n", *STAT_COLUMNS)
    )


def rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly rollups by day, matching the definition of the stored daily records."""
    daily_rollups = rollups.day_rollups(
        rollups.hour_rollups(read_samples(spark, data_dir))
    )
    day = to_date("bucket_start").alias("day")
    return decimals_to_doubles(
        daily_rollups.select(*SERIES_KEY, day, "n_hours", *STAT_COLUMNS)
    )


def rollup_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the entire rollup records table from the samples."""
    warehouse = Warehouse.scratch(spark)
    jobs.rebuild_records(warehouse, Dataset(spark, data_dir).read("counter_samples"))
    return warehouse.rollup_records.read().select(*RECORD_COLUMNS)


def rollup_all_grains_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true extremes and sample-weighted means at all grains, excluding idle markers."""
    return decimals_to_doubles(rollups.corrected_rollups(read_samples(spark, data_dir)))


def extremes_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum per series and hour, with their timestamps."""
    return decimals_to_doubles(rollups.hourly_extremes(read_samples(spark, data_dir)))


def series_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the points per series and hour as a string, newest first, for drill-down charts."""
    formatted_points = transform(
        "points",
        lambda point: concat_ws(
            "=", format_time_of_day(point["ts"]), point["value"].cast("string")
        ),
    )
    return rollups.hourly_points(read_samples(spark, data_dir)).select(
        *SERIES_KEY,
        "bucket_start",
        size("points").cast("bigint").alias("n"),
        array_join(formatted_points, ";").alias("points"),
    )


def rollup_previous_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    device_type: str | None = None,
) -> DataFrame:
    """Run the hourly job, which stores rollups of the last complete hour's indexed snapshots."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    hashes = dataset.read("snapshot_hashes")
    time_index = dataset.read("time_index")
    jobs.roll_up_previous_hour(warehouse, hashes, time_index, as_of, device_type)
    return warehouse.rollup_records.read().select(*RECORD_COLUMNS)


def refresh_day_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    device_type: str = SWITCH,
) -> DataFrame:
    """Recompute a device type's daily records for yesterday and today, then return all records."""
    warehouse = _warehouse_with_records(spark, data_dir)
    jobs.refresh_days(warehouse, device_type, [as_of.date() - DAY, as_of.date()])
    return warehouse.rollup_records.read().select(*RECORD_COLUMNS)


def late_rollup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute hours with late-arriving samples and return all hourly records."""
    warehouse = _warehouse_with_records(spark, data_dir)
    jobs.repair_late_hours(
        warehouse, Dataset(spark, data_dir).read("counter_samples"), RUN
    )
    hourly_records = warehouse.rollup_records.read(grain=HOUR_GRAIN)
    return hourly_records.select(
        *RECORD_COLUMNS, (col(LOAD_ID) == RUN).alias("repaired")
    )


def import_rollup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the records as typed rollups, inferring the grain from the time label's length."""
    warehouse = Warehouse.scratch(spark)
    jobs.import_records(warehouse, _read_records(spark, data_dir))
    return warehouse.imported_rollups.read().select(*warehouse.imported_rollups.columns)


def migrate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing hourly and daily records from raw table summaries and return all records."""
    dataset = Dataset(spark, data_dir)
    warehouse = _warehouse_with_records(spark, data_dir)
    jobs.migrate_summaries(
        warehouse, dataset.read("hour_summaries"), dataset.read("day_summaries"), RUN
    )
    records = warehouse.rollup_records.read()
    return records.select(*RECORD_COLUMNS, (col(LOAD_ID) == RUN).alias("inserted"))


def publish_rollups_to_database(
    spark: SparkSession, data_dir: str, target: ReportingTable | None = None
) -> DataFrame:
    """Insert the hourly and daily records into a database table (in-process by default)."""
    records = publishable_records(_read_records(spark, data_dir))
    return (target or ReportingTable.in_process(spark)).publish(records)


def peak_below_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupt hourly records whose maximum is less than their mean."""
    return audits.find_peaks_below_mean(_read_records(spark, data_dir))


def rollup_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly records that are missing, duplicated or inconsistent with 10-minute records."""
    return audits.find_inconsistent_hours(_read_records(spark, data_dir))


def day_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned, duplicate or stale daily records that need a refresh."""
    return audits.find_stale_day_records(_read_records(spark, data_dir))


def remote_day_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily records left missing, duplicated or stale by the remote sites' own refreshes."""
    return audits.find_stale_day_records(
        Dataset(spark, data_dir).read("remote_records")
    )


def _hours_on_host_clock(writes: DataFrame) -> DataFrame:
    hourly_rollups = rollups.hour_rollups(clean_samples(align_to_host_clock(writes)))
    return decimals_to_doubles(
        hourly_rollups.select(*SERIES_KEY, "bucket_start", "n", *STAT_COLUMNS)
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("rollup_records")


def _warehouse_with_records(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.rollup_records.append(_read_records(spark, data_dir), IMPORT)
    return warehouse
