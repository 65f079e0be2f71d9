"""Compaction and retention jobs for stored tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sanmetrics.functions.times import instant
from sanmetrics.model import SAMPLE_KEY
from sanmetrics.operators.raw_table import count_rows_to_purge, is_retained
from sanmetrics.operators.samples import last_writes
from sanmetrics.operators.timeline import drop_expired_writes
from sanmetrics.session import checkpoint
from sanmetrics.sources.journals import MergeOnReadTable
from sanmetrics.sources.tables import LOAD_ID
from sanmetrics.sources.warehouse import Warehouse


def compact_samples(warehouse: Warehouse, today: date) -> None:
    """Drop superseded writes from closed days that have new rows since their last compaction."""
    MergeOnReadTable(warehouse.samples, last_writes, SAMPLE_KEY).compact(today)


def compact_journals(warehouse: Warehouse, today: date) -> None:
    """Compact the closed days of the merge-on-read tables. Read results are unchanged."""
    for table in (
        warehouse.current_samples,
        warehouse.export_samples,
        warehouse.hour_index,
        warehouse.port_readings,
        warehouse.rollups,
        warehouse.alerts,
        warehouse.expired_series,
    ):
        table.compact(today)


def prune_series_buffer(warehouse: Warehouse, as_of: datetime) -> None:
    """Delete buffer writes that had expired by ``as_of``. Later archives cannot restore them."""
    table = warehouse.buffer_writes
    stored = table.read_for_update()
    writes = stored.select(*table.columns, LOAD_ID)
    unexpired = drop_expired_writes(writes, ["hash_key"], as_of).drop("expires_at")
    table.replace(
        stored, unexpired.unionByName(writes.where(col("written_at") > instant(as_of)))
    )


def purge_raw_rows(
    warehouse: Warehouse, today: date, delete: bool = False
) -> DataFrame:
    """Report daily counts of raw rows not dated ``today``, and purge them if ``delete`` is set."""
    table = warehouse.raw_rows
    report = checkpoint(count_rows_to_purge(table.read_for_update(), today))
    if delete:
        affected = table.read_around(report)
        table.replace(affected, affected.where(is_retained(today)))
    warehouse.report("raw_rows_removed" if delete else "raw_rows_due", report)
    return report
