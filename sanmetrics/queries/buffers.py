"""Queries on the snapshot buffer, its time index and the series buffer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from sanmetrics.functions.numbers import decimals_to_doubles, parse_reading
from sanmetrics.functions.text import fields_text
from sanmetrics.functions.times import SECOND_FORMAT, format_compact_date, day_of
from sanmetrics.model import DEVICE_KEY, SAMPLE_KEY, SERIES_KEY
from sanmetrics.operators import audits, series_buffer, snapshots
from sanmetrics.operators.raw_table import RAW_COLUMNS
from sanmetrics.operators.samples import last_writes
from sanmetrics.operators.timeline import drop_expired_writes
from sanmetrics.plans import buffers
from sanmetrics.queries import AS_OF
from sanmetrics.sources.dataset import Dataset
from sanmetrics.sources.warehouse import Warehouse


def snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode buffered snapshots into samples, keeping the last write; quarantine malformed keys."""
    hashes = Dataset(spark, data_dir).read("snapshot_hashes")
    Warehouse.scratch(spark).quarantine(
        "snapshot_decode", snapshots.snapshot_rejects(hashes)
    )
    return decimals_to_doubles(snapshots.decode_snapshots(hashes))


def index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buffered samples referenced by the time index, which the hourly job will count."""
    dataset = Dataset(spark, data_dir)
    writes = snapshots.keyed_writes(dataset.read("snapshot_hashes"))
    indexed_writes = snapshots.indexed(
        writes, snapshots.listed_times(dataset.read("time_index"))
    )
    return decimals_to_doubles(snapshots.decode_snapshots(indexed_writes))


def snapshot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one component-to-value snapshot per timestamp, device and metric."""
    warehouse = Warehouse.scratch(spark)
    buffers.store_snapshots(warehouse, Dataset(spark, data_dir).read("counter_samples"))
    stored = warehouse.snapshots.read()
    text_col = fields_text("fields").alias("fields_text")
    return stored.select(*DEVICE_KEY, "metric", "ts", "hash_key", _n_fields(), text_col)


def time_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamps a rollup would miss, duplicate or misassign, per device and hour."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_time_index(
        dataset.read("time_index"), dataset.read("snapshot_hashes")
    )


def series_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the series buffer into samples with padded serials and full metric names."""
    samples = series_buffer.buffer_to_samples(
        Dataset(spark, data_dir).read("series_hashes")
    )
    return decimals_to_doubles(samples.select("*", parse_reading()))


def series_encode(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store the last two days of samples as one timestamp-to-value hash per series."""
    warehouse = Warehouse.scratch(spark)
    buffers.store_series_hashes(
        warehouse, Dataset(spark, data_dir).read("counter_samples"), as_of
    )
    stored = warehouse.series_hashes.read()
    text_col = fields_text("fields", SECOND_FORMAT.format).alias("fields_text")
    return stored.select(
        *SERIES_KEY, "hash_key", _n_fields(), "first_ts", "last_ts", text_col
    )


def series_expiry(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the unexpired samples, where a whole series expires two days after its last write."""
    writes = Dataset(spark, data_dir).read("counter_samples")
    # All writes of a sample share its day. Hashing the day gives a join key that is never null.
    with_day_hash = writes.withColumn("day_hash", F.hash(day_of("ts")))
    unexpired = drop_expired_writes(with_day_hash, SERIES_KEY, as_of, part="day_hash")
    samples = last_writes(unexpired.drop("written_at"), keys=[*SAMPLE_KEY, "day_hash"])
    return samples.select(*SERIES_KEY, "ts", "value_raw", "expires_at")


def series_buffer_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, maximum and mean per buffered series and hour."""
    dump = Dataset(spark, data_dir).read("series_hashes")
    return decimals_to_doubles(series_buffer.hourly_stats(dump))


def flush_series_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush the series buffer into one raw table per day via bulk-load files."""
    warehouse = Warehouse.scratch(spark)
    buffers.flush_series_buffer(
        warehouse, Dataset(spark, data_dir).read("series_hashes")
    )
    return warehouse.flushed_rows.read().select(
        format_compact_date("day").alias("day_label"), *RAW_COLUMNS
    )


def reconcile_buffer_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between the series buffer and raw table, per series and day."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_series_buffer(
        dataset.read("series_hashes"), dataset.read("raw_rows")
    )


def migrate_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw table and both buffers into one samples table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    buffers.migrate(
        warehouse, *map(dataset.read, ("raw_rows", "series_hashes", "snapshot_hashes"))
    )
    table = warehouse.migrated_samples
    return decimals_to_doubles(table.read().select(*table.columns))


def _n_fields() -> Column:
    return size("fields").cast("bigint").alias("n_fields")
