"""CLI job commands. Parameters other than the Spark session map to CLI options by name."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sanmetrics.analytics.load import pivot_port_metrics
from sanmetrics.model import IOPS, PORT_METRICS, SWITCH
from sanmetrics.operators import series_buffer, snapshots
from sanmetrics.operators.ranges import TimeRange
from sanmetrics.operators.records import hourly_history, publishable_records
from sanmetrics.operators.rejects import reject_counts
from sanmetrics.operators.rollups import HOUR_GRAIN
from sanmetrics.operators.samples import clean_samples
from sanmetrics.operators.settings import monitored_metrics
from sanmetrics.plans import (
    buffers,
    maintenance,
    models,
    publishing,
    rollups,
    summaries,
)
from sanmetrics.plans.collect import pack_series_buffer
from sanmetrics.sources.database import ReportingTable
from sanmetrics.sources.dataset import Dataset
from sanmetrics.sources.landing import Landing
from sanmetrics.sources.warehouse import Warehouse
from sanmetrics.streaming import closing, current, loaders, service
from sanmetrics.streaming.runner import Running, Schedule

# Maps dataset tables that can be appended unchanged to their target warehouse tables.
IMPORTABLE = {
    "counter_samples": "samples",
    "raw_rows": "raw_rows",
    "hour_summaries": "hour_summaries",
    "day_summaries": "day_summaries",
    "rollup_records": "rollup_records",
}


def serve(
    warehouse: Warehouse,
    landing: Landing,
    schedule: Schedule,
    data: Dataset | None = None,
    settings: DataFrame | None = None,
    target: ReportingTable | None = None,
) -> Running:
    """Ingest archives and a dataset's switch snapshots, finalize each hour and sync a database."""
    hashes = (
        data.stream("snapshot_hashes").where(col("device_type") == SWITCH)
        if data
        else None
    )
    return service.serve(
        warehouse, landing.archives(), hashes, settings, target, schedule
    )


def collect(
    warehouse: Warehouse,
    landing: Landing,
    schedule: Schedule,
    settings: DataFrame | None = None,
) -> Running:
    """Merge landed archives into samples, snapshots, catalogs and the hour index."""
    return loaders.collect_archives(warehouse, landing.archives(), settings, schedule)


def roll_up_files(
    warehouse: Warehouse, landing: Landing, schedule: Schedule
) -> Running:
    """Load landed export files as samples and compute 10-minute, hourly and daily rollups."""
    return loaders.roll_up_files(warehouse, landing.files(), schedule)


def load_raw(warehouse: Warehouse, landing: Landing, schedule: Schedule) -> Running:
    """Append landed archives to the raw table, and back them up by day."""
    return loaders.load_raw_table(warehouse, landing.archives(), schedule)


def load_buffer(
    warehouse: Warehouse, landing: Landing, schedule: Schedule, no_pack: bool = False
) -> Running:
    """Append landed archives to the series buffer, and pack it once all are processed."""
    running = loaders.load_series_buffer(warehouse, landing.archives(), schedule)
    if not running and not no_pack:
        pack_series_buffer(warehouse, schedule.complete_until or datetime.now(UTC))
    return running


def pack_buffer(warehouse: Warehouse, as_of: datetime, delete: bool = False) -> None:
    """Write the series buffer as one map per unexpired key, optionally deleting expired writes."""
    pack_series_buffer(warehouse, as_of)
    if delete:
        maintenance.prune_series_buffer(warehouse, as_of)


def ingest_files(
    warehouse: Warehouse,
    landing: Landing,
    schedule: Schedule,
    settings: DataFrame | None = None,
) -> Running:
    """Append every cell of the landed export files."""
    metrics = (
        None
        if settings is None
        else [metric for (metric,) in monitored_metrics(settings).collect()]
    )
    files = landing.files(metrics)
    return loaders.ingest_files(warehouse, files, schedule=schedule)


def ingest_archives(
    warehouse: Warehouse, landing: Landing, schedule: Schedule
) -> Running:
    """Append every cell of the landed archives, and record which archives were processed."""
    return loaders.consume_archives(warehouse, landing.archives(), schedule)


def append(warehouse: Warehouse, data: Dataset, table: str, load: str) -> None:
    """Append a dataset table to the warehouse. Idempotent per load name."""
    getattr(warehouse, IMPORTABLE[table]).append(data.read(table), load)


def migrate(warehouse: Warehouse, data: Dataset) -> None:
    """Merge a dataset's raw table and both of its buffers into one samples table."""
    buffers.migrate(
        warehouse, *map(data.read, ("raw_rows", "series_hashes", "snapshot_hashes"))
    )


def migrate_summaries(warehouse: Warehouse, data: Dataset | None = None) -> None:
    """Migrate hourly and daily summaries from the warehouse or a dataset to rollup records."""
    names = ("hour_summaries", "day_summaries")
    tables = (
        data.read(name) if data else getattr(warehouse, name).read() for name in names
    )
    rollups.migrate_summaries(warehouse, *tables, "migration")


def import_records(warehouse: Warehouse, data: Dataset) -> None:
    """Store a dataset's rollup records as typed rollups."""
    rollups.import_records(warehouse, data.read("rollup_records"))


def flush_buffer(
    warehouse: Warehouse,
    as_of: datetime,
    data: Dataset | None = None,
    require_single_day: bool = False,
) -> None:
    """Flush the series buffer from the warehouse or a dataset into one raw table per day."""
    if data:
        dump = data.read("series_hashes")
    else:
        pack_series_buffer(warehouse, as_of)
        dump = series_buffer.buffer_to_dump(warehouse.series_buffer.read())
    buffers.flush_series_buffer(warehouse, dump, require_single_day)


def roll_up_hour(
    warehouse: Warehouse,
    as_of: datetime,
    data: Dataset | None = None,
    device_type: str | None = None,
) -> None:
    """Store rollup records for the last complete hour, from warehouse or dataset snapshots."""
    if data:
        hashes = data.read("snapshot_hashes")
        time_index = data.read("time_index")
    else:
        start = TimeRange.previous_hour(as_of).first
        hashes = warehouse.snapshot_writes().read([start.date()])
        time_index = snapshots.as_time_index(warehouse.hour_index.read([start.date()]))
    rollups.roll_up_previous_hour(warehouse, hashes, time_index, as_of, device_type)


def refresh_days(warehouse: Warehouse, device_type: str, days: list[date]) -> None:
    """Recompute one device type's daily records from its hourly records."""
    rollups.refresh_days(warehouse, device_type, days)


def rebuild_records(warehouse: Warehouse, days: list[date] | None = None) -> None:
    """Rebuild the rollup records at all three grains from the stored samples."""
    rollups.rebuild_records(warehouse, warehouse.samples.read(days))


def repair_hours(warehouse: Warehouse, days: list[date] | None = None) -> None:
    """Recompute the hourly records affected by late-arriving samples."""
    rollups.repair_late_hours(warehouse, warehouse.samples.read(days), "repair")


def summarize_hours(warehouse: Warehouse, days: list[date] | None = None) -> None:
    """Insert any missing hourly summaries of the raw table."""
    summaries.summarize_hours(warehouse, warehouse.raw_rows.read(days), "summarize")


def upsert_hours(warehouse: Warehouse, days: list[date] | None = None) -> None:
    """Upsert integer-valued hourly summaries of the raw table."""
    summaries.upsert_hours(warehouse, warehouse.raw_rows.read(days), "upsert")


def nightly(warehouse: Warehouse, as_of: datetime) -> None:
    """Summarize the raw table's completed days, and report the rows that are due for purging."""
    summaries.backfill_days(
        warehouse, warehouse.raw_rows.read(), as_of.date(), "nightly"
    )


def purge_raw(warehouse: Warehouse, as_of: datetime, delete: bool = False) -> None:
    """Report raw rows from days other than today, and optionally delete them."""
    maintenance.purge_raw_rows(warehouse, as_of.date(), delete)


def compact(warehouse: Warehouse, as_of: datetime) -> None:
    """Remove superseded rows for completed days from the samples and streaming tables."""
    maintenance.compact_samples(warehouse, as_of.date())
    maintenance.compact_journals(warehouse, as_of.date())


def publish(
    warehouse: Warehouse,
    target: ReportingTable,
    days: list[date] | None = None,
    replace_days: bool = False,
) -> None:
    """Insert the hourly and daily records into a database table."""
    records = publishable_records(warehouse.rollup_records.read(days))
    if replace_days:
        publishing.publish_with_fresh_days(records, target)
    else:
        target.publish(records)


def replace_days(
    spark: SparkSession,
    target: ReportingTable,
    days: list[date],
    device_type: str | None = None,
) -> None:
    """Recompute a database table's daily records from its own hourly records."""
    publishing.replace_days(spark, target, days, device_type)


def learn_models(warehouse: Warehouse, as_of: datetime) -> None:
    """Train and store baselines, the response time model and workload profiles as of today."""
    records = warehouse.rollup_records.read(grain=HOUR_GRAIN)
    today = as_of.date()
    points = pivot_port_metrics(clean_samples(warehouse.samples.read(), PORT_METRICS))
    models.train_baselines(warehouse, hourly_history(records), today)
    models.train_response_model(warehouse, points, today)
    models.train_workload_clusters(warehouse, hourly_history(records, [IOPS]), today)


def rejects(warehouse: Warehouse, job: str) -> None:
    """Count a job's quarantined records by source and reason."""
    warehouse.report(f"{job}_rejects", reject_counts(warehouse.rejects(job).read()))


def rollup_service(
    warehouse: Warehouse,
    schedule: Schedule,
    data: Dataset | None = None,
    target: ReportingTable | None = None,
) -> Running:
    """Finalize hourly rollups of collected or dataset snapshots, and refresh daily records."""
    if data:
        hashes = data.stream("snapshot_hashes")
        return closing.roll_up_snapshots(warehouse, hashes, schedule, target)
    return service.roll_up_collected(warehouse, target, schedule)


def stream_rollups(warehouse: Warehouse, data: Dataset, schedule: Schedule) -> Running:
    """Aggregate each completed hour of the sample stream into 10-minute and hourly rollups."""
    return closing.roll_up_samples(warehouse, data.stream("counter_samples"), schedule)


def stream_alerts(warehouse: Warehouse, data: Dataset, schedule: Schedule) -> Running:
    """Store an alert when a series' 15-minute mean breaches its metric's limit."""
    samples = data.stream("counter_samples")
    settings = data.read("metric_settings")
    return closing.raise_alerts(warehouse, samples, settings, schedule)


def stream_expiries(warehouse: Warehouse, data: Dataset, schedule: Schedule) -> Running:
    """Record each series that expires after two days without a write."""
    return closing.announce_expiries(
        warehouse, data.stream("counter_samples"), schedule
    )


def stream_samples(warehouse: Warehouse, data: Dataset, schedule: Schedule) -> Running:
    """Maintain the latest value for each series and timestamp."""
    return current.start_samples_stream(
        warehouse, data.stream("counter_samples"), schedule
    )


def stream_ports(warehouse: Warehouse, data: Dataset, schedule: Schedule) -> Running:
    """Maintain each port's IOPS, transfer rate and response time in one record."""
    return current.start_port_readings_stream(
        warehouse, data.stream("snapshot_hashes"), schedule
    )


def stream_catalogs(warehouse: Warehouse, data: Dataset, schedule: Schedule) -> Running:
    """Update the device and metric catalogs as snapshots are written."""
    return current.start_catalogs_stream(
        warehouse, data.stream("snapshot_hashes"), schedule
    )


def stream_days(warehouse: Warehouse, data: Dataset, schedule: Schedule) -> Running:
    """Update the daily records as hourly records arrive."""
    return current.start_day_records_stream(
        warehouse, data.stream("rollup_records"), schedule
    )
