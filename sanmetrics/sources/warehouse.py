"""Definitions of the tables that the jobs maintain under a single root directory."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_date,
    explode,
    hour,
    lit,
    sort_array,
    struct,
    to_json,
)

from sanmetrics.functions.times import day_of, parse_date_prefix
from sanmetrics.model import (
    PORT_KEY,
    RAW_SCHEMA,
    RECORD_SCHEMA,
    SAMPLE_KEY,
    SERIES_KEY,
    SERIES_SCHEMA,
    SUMMARY_SCHEMA,
    WRITE_SCHEMA,
)
from sanmetrics.operators.catalogs import hour_index
from sanmetrics.operators.exports import write_order
from sanmetrics.operators.records import parse_ins_date, grain_from_label_length
from sanmetrics.operators.rejects import REJECT_SCHEMA
from sanmetrics.operators.rollups import ROLLUP_KEY
from sanmetrics.operators.samples import last_writes
from sanmetrics.session import configure, new_scratch_path
from sanmetrics.sources.dataset import SCHEMAS, create_stream_reader
from sanmetrics.sources.folders import Folder
from sanmetrics.sources.journals import (
    REVISION_SCHEMA,
    MergeOnReadTable,
    VersionedResultTable,
)
from sanmetrics.sources.tables import Table

logger = logging.getLogger(__name__)

_DEVICE_SCHEMA = "device_type string, serial string"
_READING_SCHEMA = (
    f"{SERIES_SCHEMA}, ts timestamp, value_raw string, value decimal(18,4)"
)
_CELL_SCHEMA = (
    f"file_id bigint, member_no int, line_no int, position int, {_READING_SCHEMA}"
)
_HASH_SCHEMA = "hash_key string, fields map<string,string>"
_BUCKET_SCHEMA = f"grain string, bucket_start timestamp, {SERIES_SCHEMA}"
_AGGREGATES_SCHEMA = "peak_value double, peak_ts timestamp, avg_value double"
_LATEST_CELL_TYPE = "struct<write_id: bigint, entry_no: int, value: decimal(18,4)>"


def _partition_by_day(time_column: str) -> dict[str, Column]:
    return {"day": day_of(time_column)}


def _partition_by_type() -> dict[str, Column]:
    return {"device_type": col("device_type")}


def _partition_by_type_and_day(time_column: str = "ts") -> dict[str, Column]:
    return _partition_by_type() | _partition_by_day(time_column)


def _partition_by_hour() -> dict[str, Column]:
    """Partition by day and hour, for tables from which jobs read individual hours."""
    return _partition_by_day("ts") | {"hour": hour("ts")}


def _partition_by_type_grain_and_day() -> dict[str, Column]:
    return (
        _partition_by_type()
        | {"grain": col("grain")}
        | _partition_by_day("bucket_start")
    )


def _partition_by_check_date() -> dict[str, Column]:
    return {"day": parse_date_prefix("check_date")}


def _get_latest_port_cells(rows: DataFrame) -> DataFrame:
    metric_columns = rows.drop("ts", *PORT_KEY).columns
    return rows.groupBy("ts", *PORT_KEY).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def _merge_hour_index(index: DataFrame) -> DataFrame:
    return hour_index(index.withColumn("ts", explode("times")))


class RollupRecordTable(Table):
    """Rollup records, whose partition day may differ from ``check_date`` for external data.

    Each append records these mismatches in marker files, so jobs can find a day's records
    without a full table scan.
    """

    def append(self, rows: DataFrame, load_id: str) -> None:
        mismatched_df = rows.where("NOT left(check_date, 10) <=> ins_date")
        days_df = mismatched_df.select(
            parse_date_prefix("check_date").alias("own"), parse_ins_date()
        )
        for record_day, partition_day in (
            days_df.where("own IS NOT NULL").distinct().collect()
        ):
            self._folder.mark(f"_misfiled/{record_day}/{partition_day or 'undated'}")
        super().append(rows, load_id)

    def filing_days(self, days: Iterable[date]) -> set[date | None]:
        """Return the partition days that hold records whose ``check_date`` falls in ``days``."""
        days = set(days)
        markers = self._folder.matching(f"_misfiled/{{{','.join(map(str, days))}}}/*")
        partition_days = {marker.rpartition("/")[2] for marker in markers}
        return days | {
            None if day == "undated" else date.fromisoformat(day)
            for day in partition_days
        }


class Warehouse:
    """A root directory with one subdirectory per table. Tables are created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def rejects(self, job: str) -> Table:
        """Return the table of records rejected by ``job``, with their rejection reasons.

        Each job has its own table so that jobs can run concurrently.
        """
        partitions = {"source": col("source")} | _partition_by_day("received_at")
        return self._table(f"rejects/{job}", REJECT_SCHEMA, partitions)

    def quarantine(self, job: str, rejects: DataFrame) -> None:
        """Store records rejected by ``job``, skipping any that are already quarantined."""
        table = self.rejects(job)
        table.insert_if_absent(rejects, table.columns)

    def report(self, name: str, summary: DataFrame) -> None:
        """Store and log a job's latest ``summary``: a few rows, such as one per day or reason."""
        rows = sort_array(collect_list(struct(*summary.columns)))
        report_df = summary.agg(
            to_json(rows, {"ignoreNullFields": "false"}).alias("figures")
        )
        self.reports.overwrite(report_df.withColumn("report", lit(name)))
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %s", name, self.reports.read(report=name).first().figures)

    def landed(self, job: str) -> Table:
        """Return the table of files ingested by ``job``. Modification times are in milliseconds."""
        schema = (
            "id bigint, file_path string, modified bigint, length bigint, batch bigint"
        )
        partitions = {"day": current_date()}
        return self._table(
            f"streams/{job}/landed", schema, partitions, in_time_order=True
        )

    def counted_writes(self, job: str) -> Table:
        """Return the table of on-time writes for ``job``. The highest rank per sample wins."""
        schema = (
            f"{SERIES_SCHEMA}, ts timestamp, rank decimal(31,0), value decimal(18,4)"
        )
        return self._table(
            f"streams/{job}/counted", schema, _partition_by_hour(), in_time_order=True
        )

    def open_buckets(self, job: str) -> Table:
        """Return the table of per-device hours or windows that ``job`` has yet to compute."""
        return self._table(
            f"streams/{job}/open",
            f"{_DEVICE_SCHEMA}, bucket_start timestamp",
            _partition_by_type(),
        )

    def snapshot_writes(self, collector: str = "exports") -> Table:
        """Return the table of a collector's snapshot writes, keyed by ``time::serial::metric``."""
        name = f"snapshot_writes/{collector}"
        return self._table(
            name, SCHEMAS["snapshot_hashes"], {"day": parse_date_prefix("hash_key")}
        )

    def collected_snapshots(self) -> DataFrame:
        """Read the :meth:`snapshot_writes` of all collectors as a stream."""
        folder = Folder(self.spark, f"{self.root}/snapshot_writes")
        folder.make()
        reader = create_stream_reader(self.spark, SCHEMAS["snapshot_hashes"])
        return reader.parquet(folder.uri, recursiveFileLookup=True)

    def _results(
        self, name: str, schema: str, partitions: dict[str, Column], keys: Sequence[str]
    ) -> VersionedResultTable:
        return VersionedResultTable(
            self._table(name, f"{schema}, {REVISION_SCHEMA}", partitions), keys
        )

    def _table(
        self, name: str, schema: str, partitions: dict[str, Column], **options
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partitions, **options)

    def _model(self, name: str, schema: str) -> Table:
        return self._table(
            name, f"{schema}, trained_on date", {"trained_on": col("trained_on")}
        )

    @cached_property
    def reports(self) -> Table:
        """Summaries written by :meth:`report`, each stored as a JSON array of rows."""
        return self._table(
            "reports", "report string, figures string", {"report": col("report")}
        )

    @cached_property
    def samples(self) -> Table:
        """All collector writes, including resent ones until their day is compacted."""
        return self._table(
            "samples", WRITE_SCHEMA, _partition_by_type_and_day(), in_time_order=True
        )

    @cached_property
    def current_samples(self) -> MergeOnReadTable:
        """The latest write per series and timestamp."""
        table = self._table(
            "current_samples",
            WRITE_SCHEMA,
            _partition_by_type_and_day(),
            in_time_order=True,
        )
        return MergeOnReadTable(table, last_writes, SAMPLE_KEY)

    @cached_property
    def late_samples(self) -> Table:
        """Writes that arrived after their hourly window had closed."""
        return self._table("late_samples", WRITE_SCHEMA, _partition_by_type_and_day())

    @cached_property
    def migrated_samples(self) -> Table:
        """Numeric samples from the raw table and both buffers, with normalized names."""
        schema = f"{SERIES_SCHEMA}, ts timestamp, value decimal(18,4), source string, n_sources int"
        return self._table("migrated_samples", schema, _partition_by_type_and_day())

    @cached_property
    def export_cells(self) -> Table:
        """All cells from ingested exports. ``file_id`` identifies the source file or archive."""
        return self._table(
            "export_cells",
            _CELL_SCHEMA,
            _partition_by_type_and_day(),
            in_time_order=True,
        )

    @cached_property
    def export_samples(self) -> MergeOnReadTable:
        """The latest exported cell per series and timestamp."""
        table = self._table("export_samples", _CELL_SCHEMA, _partition_by_hour())
        return MergeOnReadTable(
            table, partial(last_writes, order=write_order()), SAMPLE_KEY
        )

    @cached_property
    def archive_ledger(self) -> Table:
        """The status and content summary of each ingested archive."""
        schema = (
            "archive_id bigint, landed_at timestamp, file_path string, status string, "
            "n_members bigint, n_cells bigint, first_ts timestamp, last_ts timestamp"
        )
        return self._table("archive_ledger", schema, _partition_by_day("landed_at"))

    @cached_property
    def archive_backup(self) -> Table:
        """Exact copies of the archives loaded into the raw table, partitioned by landing day."""
        schema = SCHEMAS["export_archives"]
        return self._table(
            "archive_backup", schema, _partition_by_day("landed_at"), in_time_order=True
        )

    @cached_property
    def snapshots(self) -> Table:
        """One component-to-value map per timestamp, device and metric."""
        schema = f"{_DEVICE_SCHEMA}, metric string, ts timestamp, {_HASH_SCHEMA}"
        return self._table("snapshots", schema, _partition_by_hour())

    @cached_property
    def series_hashes(self) -> Table:
        """One timestamp-to-value map of recent samples per series."""
        schema = (
            f"{SERIES_SCHEMA}, hash_key string, fields map<timestamp,string>, "
            "first_ts timestamp, last_ts timestamp"
        )
        return self._table("series_hashes", schema, _partition_by_type())

    @cached_property
    def buffer_writes(self) -> Table:
        """All writes to the series buffer, one row per field."""
        schema = (
            "hash_key string, written_at timestamp, field string, value_raw string, "
            "file_id bigint, member_no int, line_no int, position int"
        )
        return self._table(
            "buffer_writes", schema, _partition_by_day("written_at"), in_time_order=True
        )

    @cached_property
    def series_buffer(self) -> Table:
        """One timestamp-to-value map per unexpired series key."""
        schema = f"{_HASH_SCHEMA}, written_at timestamp"
        return self._table("series_buffer", schema, _partition_by_day("written_at"))

    @cached_property
    def devices(self) -> Table:
        """The known devices and their latest sample timestamps."""
        return self._table(
            "devices", f"{_DEVICE_SCHEMA}, latest_ts timestamp", _partition_by_type()
        )

    @cached_property
    def metrics(self) -> Table:
        """The known metrics of each device type."""
        return self._table(
            "metrics", "device_type string, metric string", _partition_by_type()
        )

    @cached_property
    def device_activity(self) -> Table:
        """Write timestamps and counts per device and metric."""
        schema = (
            f"{_DEVICE_SCHEMA}, metric string, latest_ts timestamp, first_written_at timestamp, "
            "last_written_at timestamp, n_writes bigint"
        )
        return self._table("device_activity", schema, _partition_by_type())

    @cached_property
    def hour_index(self) -> MergeOnReadTable:
        """Sample timestamps per device and hour, in descending order."""
        schema = f"{_DEVICE_SCHEMA}, bucket_start timestamp, times array<timestamp>"
        table = self._table(
            "hour_index", schema, _partition_by_type_and_day("bucket_start")
        )
        return MergeOnReadTable(table, _merge_hour_index)

    @cached_property
    def raw_rows(self) -> Table:
        """Storage array cells as strings, with short metric codes and no primary key."""
        return self._table(
            "raw_rows", RAW_SCHEMA, _partition_by_check_date(), in_time_order=True
        )

    @cached_property
    def flushed_rows(self) -> Table:
        """Series buffer entries as raw rows, with second-precision timestamps."""
        return self._table("flushed_rows", RAW_SCHEMA, _partition_by_check_date())

    @cached_property
    def hour_summaries(self) -> Table:
        """Hourly summaries of the raw table. ``updated`` flags rows that replaced earlier ones."""
        schema = f"{SUMMARY_SCHEMA}, updated boolean"
        return self._table(
            "hour_summaries", schema, _partition_by_check_date(), optional=["updated"]
        )

    @cached_property
    def day_summaries(self) -> Table:
        """Daily summaries aggregated from the hourly summaries."""
        return self._table("day_summaries", SUMMARY_SCHEMA, _partition_by_check_date())

    @cached_property
    def rollups(self) -> VersionedResultTable:
        """Typed 10-minute, hourly and daily rollups."""
        schema = f"{_BUCKET_SCHEMA}, n bigint, {_AGGREGATES_SCHEMA}"
        return self._results(
            "rollups", schema, _partition_by_type_grain_and_day(), ROLLUP_KEY
        )

    @cached_property
    def imported_rollups(self) -> Table:
        """Typed rollups parsed from records, each with its source record count."""
        schema = f"{_BUCKET_SCHEMA}, {_AGGREGATES_SCHEMA}, copies bigint"
        return self._table(
            "imported_rollups", schema, _partition_by_type_grain_and_day()
        )

    @cached_property
    def rollup_records(self) -> RollupRecordTable:
        """Rollups in the eleven-column schema expected by reporting databases."""
        partitions = _partition_by_type() | {
            "grain": grain_from_label_length(),
            "day": parse_ins_date(),
        }
        return RollupRecordTable(
            self.spark, f"{self.root}/rollup_records", RECORD_SCHEMA, partitions
        )

    @cached_property
    def port_readings(self) -> MergeOnReadTable:
        """The latest cell for each of the three port metrics, per port and timestamp."""
        schema = (
            f"{_DEVICE_SCHEMA}, component string, ts timestamp, "
            f"iops {_LATEST_CELL_TYPE}, kbps {_LATEST_CELL_TYPE}, response {_LATEST_CELL_TYPE}"
        )
        return MergeOnReadTable(
            self._table("port_readings", schema, _partition_by_type_and_day()),
            _get_latest_port_cells,
        )

    @cached_property
    def alerts(self) -> VersionedResultTable:
        """Windows in which a series' mean breached its alert threshold."""
        schema = (
            f"{SERIES_SCHEMA}, window_start timestamp, n bigint, avg_value double, "
            "worst_value double"
        )
        key = ("window_start", *SERIES_KEY)
        return self._results(
            "alerts", schema, _partition_by_type_and_day("window_start"), key
        )

    @cached_property
    def series_lives(self) -> Table:
        """Write sessions per series. ``n_earlier`` counts the writes from earlier loads."""
        schema = (
            f"{SERIES_SCHEMA}, first_written_at timestamp, last_written_at timestamp, "
            "n_writes bigint, n_earlier bigint"
        )
        return self._table("series_lives", schema, _partition_by_type())

    @cached_property
    def expired_series(self) -> VersionedResultTable:
        """One row per series expiration event."""
        schema = (
            f"{SERIES_SCHEMA}, first_written_at timestamp, last_written_at timestamp, "
            "expired_at timestamp, n_writes bigint"
        )
        key = ("first_written_at", *SERIES_KEY)
        return self._results(
            "expired_series",
            schema,
            _partition_by_type_and_day("first_written_at"),
            key,
        )

    @cached_property
    def baselines(self) -> Table:
        """The expected value and spread per series and hour of day."""
        schema = f"{SERIES_SCHEMA}, hour_of_day int, expected double, spread double"
        return self._model("baselines", schema)

    @cached_property
    def response_models(self) -> Table:
        """Coefficients relating response time to load, at port, device and fleet level."""
        coefficients_ddl = (
            "coefficients struct<base: double, iops: double, kbps: double>"
        )
        return self._model(
            "response_models", f"{_DEVICE_SCHEMA}, component string, {coefficients_ddl}"
        )

    @cached_property
    def workload_profiles(self) -> Table:
        """The mean daily profile of each cluster of ports."""
        schema = "cluster int, n_ports bigint, mean_profile array<double>"
        return self._model("workload_profiles", schema)
