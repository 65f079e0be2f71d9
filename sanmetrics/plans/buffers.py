"""Jobs that populate, flush and migrate the key-value buffers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sanmetrics.functions.times import format_compact_date, sample_day
from sanmetrics.model import RAW_KEY, SAMPLE_KEY, SERIES_TTL
from sanmetrics.operators import migration, series_buffer
from sanmetrics.operators.ranges import TimeRange
from sanmetrics.operators.raw_table import RAW_COLUMNS
from sanmetrics.operators.samples import last_writes
from sanmetrics.operators.snapshots import SNAPSHOT_KEY, encode_snapshots
from sanmetrics.session import checkpoint
from sanmetrics.sources import bulk
from sanmetrics.sources.warehouse import Warehouse


def store_snapshots(warehouse: Warehouse, writes: DataFrame) -> None:
    """Encode ``writes`` as snapshots and upsert them by snapshot key.

    Deduplication, encoding and the write share one range shuffle on the snapshot key.
    """
    samples = _latest_raw_values(writes.repartitionByRange(*SNAPSHOT_KEY))
    warehouse.snapshots.upsert(
        encode_snapshots(samples), SNAPSHOT_KEY, in_time_order=True
    )


def store_series_hashes(
    warehouse: Warehouse, writes: DataFrame, as_of: datetime
) -> None:
    """Replace the series hashes with the samples from the two days up to ``as_of``."""
    table = warehouse.series_hashes
    recent = writes.where(TimeRange.look_back(as_of, SERIES_TTL).holds())
    table.replace(
        table.read_for_update(), series_buffer.encode_series(_latest_raw_values(recent))
    )


def flush_series_buffer(
    warehouse: Warehouse, dump: DataFrame, require_single_day: bool = False
) -> None:
    """Write a buffer dump as bulk-load files, then load them into the daily tables.

    Reports whether the buffer spans exactly one date. With ``require_single_day``, the flush is
    skipped if it does not.
    """
    days = checkpoint(
        series_buffer.parse_series_entries(dump).select(sample_day()).distinct()
    )
    n_days = count("*").alias("n_days")
    warehouse.report("buffer_span", days.agg(n_days, (n_days == 1).alias("single_day")))
    day_labels = [
        label for (label,) in days.select(format_compact_date("day")).collect()
    ]
    if require_single_day and len(day_labels) != 1:
        return
    warehouse.quarantine("flush_series_buffer", series_buffer.series_rejects(dump))
    bulk_dir = f"{warehouse.root}/bulk_files"
    lines = series_buffer.decode_series(dump).select(
        format_compact_date("ts").alias("day_label"),
        bulk.format_bulk_line(*RAW_COLUMNS).alias("line"),
    )
    bulk.write_bulk_files(lines, bulk_dir)
    is_flushed_day = col("day_label").isin(day_labels)
    loaded = bulk.read_bulk_files(warehouse.spark, bulk_dir, RAW_COLUMNS).where(
        is_flushed_day
    )
    warehouse.flushed_rows.upsert(loaded, RAW_KEY)


def migrate(
    warehouse: Warehouse, raw: DataFrame, dump: DataFrame, hashes: DataFrame
) -> None:
    """Merge the raw table, the series buffer and the snapshot buffer into one samples table."""
    warehouse.quarantine("migrate", migration.migration_rejects(raw, dump, hashes))
    merged = migration.merge_readings(migration.union_readings(raw, dump, hashes))
    warehouse.migrated_samples.upsert(merged, SAMPLE_KEY)


def _latest_raw_values(writes: DataFrame) -> DataFrame:
    return last_writes(writes.select(*SAMPLE_KEY, "seq", "value_raw"))
