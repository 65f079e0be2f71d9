"""Queries that select, store and export the samples written by the collectors."""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sanmetrics.functions.numbers import decimals_to_doubles, parse_reading
from sanmetrics.functions.times import SECOND_FORMAT, TimeFormat, instant
from sanmetrics.model import DAY, SERIES_KEY
from sanmetrics.operators.ranges import match_time_ranges
from sanmetrics.operators.samples import last_writes
from sanmetrics.plans.maintenance import compact_samples
from sanmetrics.queries import AS_OF, IMPORT
from sanmetrics.session import new_scratch_path
from sanmetrics.sources import bulk
from sanmetrics.sources.dataset import Dataset
from sanmetrics.sources.warehouse import Warehouse

USUAL_RANGES = ("202402282300:202402290600", "-0300:", "-010000:")


def dedupe_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest write per series and timestamp, with its raw and parsed values."""
    latest_writes = last_writes(_read_writes(spark, data_dir).drop("written_at"))
    columns = (*SERIES_KEY, "ts", "seq", "value_raw", parse_reading(), "n_writes")
    return decimals_to_doubles(latest_writes.select(*columns))


def time_range_select(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[str] = USUAL_RANGES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Select the samples in each of the export tool's absolute or lookback ``ranges``."""
    latest_writes = last_writes(_read_writes(spark, data_dir).drop("written_at"))
    selected = match_time_ranges(latest_writes, ranges, as_of)
    return decimals_to_doubles(
        selected.select("range_text", *SERIES_KEY, "ts", "value_raw", parse_reading())
    )


def samples_append(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append samples written before yesterday, then the rest, and aggregate by device and day."""
    writes = _read_writes(spark, data_dir)
    table = Warehouse.scratch(spark).samples
    is_backlog = col("written_at") < instant(
        datetime.combine(as_of.date() - DAY, time.min)
    )
    table.append(writes.where(is_backlog), "backlog")
    table.append(writes.where(~is_backlog), "recent")
    by_device_day = (
        table.read()
        .select("*", parse_reading())
        .groupBy("device_type", "day", "serial")
    )
    return by_device_day.agg(
        count("*").alias("n_rows"),
        count("value").alias("n_numbers"),
        F.sum("value").cast("double").alias("sum_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def compact_closed_days(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compact closed days by dropping superseded writes and return the samples table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.samples.append(_read_writes(spark, data_dir), IMPORT)
    compact_samples(warehouse, as_of.date())
    return warehouse.samples.read().select(*warehouse.samples.columns)


def bulk_tsv_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    time_label: TimeFormat = SECOND_FORMAT,
) -> DataFrame:
    """Export all writes as five-column TSV files for bulk loading, partitioned by day."""
    lines = bulk.format_bulk_lines(_read_writes(spark, data_dir), time_label)
    bulk.write_bulk_files(lines, folder or new_scratch_path(spark))
    return lines


def _read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("counter_samples")
