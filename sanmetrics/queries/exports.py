"""Queries on export files and archives."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from sanmetrics.functions.numbers import decimals_to_doubles
from sanmetrics.functions.text import parent_name
from sanmetrics.functions.times import shift_time
from sanmetrics.model import SERIES_KEY, SERIES_TTL
from sanmetrics.operators import exports
from sanmetrics.operators.exports import ExportRequest
from sanmetrics.operators.raw_table import RAW_COLUMNS
from sanmetrics.operators.rejects import reject_counts
from sanmetrics.operators.rollups import STAT_COLUMNS, ROLLUP_KEY
from sanmetrics.operators.samples import last_writes
from sanmetrics.operators.series_buffer import dump_to_writes
from sanmetrics.plans import collect
from sanmetrics.queries import AS_OF, IMPORT, RUN
from sanmetrics.sources.archives import unpack
from sanmetrics.sources.dataset import Dataset
from sanmetrics.sources.warehouse import Warehouse

CELL_COLUMNS = (
    *("file_id", "line_no", "position"),
    *("serial", "metric", "component", "ts", "value_raw", "value"),
)
USUAL_REQUESTS = (
    ExportRequest("ports_short", ("Port_dat",), sampling_minutes=1),
    ExportRequest("hardware_long", ("PhyProc_dat", "PhyESW_dat"), sampling_minutes=15),
)


def export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files with their metric, short code, allow-list status, size and line counts."""
    dataset = Dataset(spark, data_dir)
    return exports.build_file_inventory(
        dataset.read("export_files"), dataset.read("metric_settings")
    )


def zip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every archive, with one row for each empty or unreadable archive."""
    archives = Dataset(spark, data_dir).read("export_archives")
    return unpack(archives.select("archive_id", "zip_bytes"))


def export_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the serial, model, time window and sampling rate from each file's preamble."""
    return exports.parse_preambles(Dataset(spark, data_dir).read("export_files"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV table line with its field count and the line number of its header."""
    lines = exports.table_lines(_read_csv_files(spark, data_dir))
    field_count = size("pieces").alias("n_pieces")
    return lines.select(
        "file_id", "line_no", "is_header", "header_no", field_count, "line_text"
    )


def export_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide CSV files into one row per cell."""
    return decimals_to_doubles(
        exports.cells(_read_csv_files(spark, data_dir)).select(*CELL_COLUMNS)
    )


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine files and lines that would fail or corrupt a load, with a reject reason."""
    warehouse = Warehouse.scratch(spark)
    warehouse.quarantine(
        "export_rejects", exports.file_rejects(_read_csv_files(spark, data_dir))
    )
    rejects = warehouse.rejects("export_rejects").read()
    warehouse.report("export_rejects", reject_counts(rejects))
    renamed = rejects.withColumnsRenamed(
        {"origin_id": "file_id", "content": "line_text"}
    )
    return renamed.select("file_id", "line_no", "reason", "line_text")


def export_group_select(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[ExportRequest] = USUAL_REQUESTS,
) -> DataFrame:
    """Return deduplicated samples for the requested counter groups and sampling intervals."""
    files = exports.match_export_requests(
        Dataset(spark, data_dir).read("export_files"), requests
    )
    cells = exports.cells(files.withColumn("counter_group", parent_name("file_path")))
    key_columns = ("request", "serial", "metric", "component")
    writes = cells.select(
        *key_columns, "ts", "counter_group", "value", *exports.WRITE_ORDER
    )
    latest_writes = last_writes(writes, exports.write_order(), ("ts", *key_columns))
    return decimals_to_doubles(
        latest_writes.select(*key_columns, "ts", "counter_group", "value")
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect components added or removed between a device's consecutive export files."""
    return exports.detect_component_changes(
        Dataset(spark, data_dir).read("export_files")
    )


def collect_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monitored metrics from all archives, keeping one value per series and timestamp."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    collect.collect_archives(
        warehouse, dataset.read("export_archives"), dataset.read("metric_settings")
    )
    samples = warehouse.export_samples.read().withColumnRenamed("file_id", "archive_id")
    return decimals_to_doubles(
        samples.select(*SERIES_KEY, "ts", "value_raw", "value", "archive_id")
    )


def exports_to_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store 10-minute, hourly and daily rollups from export files in one run."""
    warehouse = Warehouse.scratch(spark)
    collect.roll_up_files(warehouse, Dataset(spark, data_dir).read("export_files"))
    return warehouse.rollups.read().select(*ROLLUP_KEY, *STAT_COLUMNS)


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all archive cells to the raw table using metric short codes and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_rows.append(dataset.read("raw_rows"), IMPORT)
    collect.load_raw_table(warehouse, dataset.read("export_archives"), RUN)
    return warehouse.raw_rows.read().select(*RAW_COLUMNS)


def load_series_buffer(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge all archives into the series buffer, evict expired keys and return its fields."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.buffer_writes.append(
        dump_to_writes(dataset.read("series_hashes")), IMPORT
    )
    collect.load_series_buffer(warehouse, dataset.read("export_archives"), RUN)
    collect.pack_series_buffer(warehouse, as_of)
    return warehouse.series_buffer.read().select(
        "hash_key",
        explode("fields").alias("field", "value_raw"),
        shift_time("written_at", SERIES_TTL).alias("expires_at"),
    )


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.csv_files(Dataset(spark, data_dir).read("export_files"))
