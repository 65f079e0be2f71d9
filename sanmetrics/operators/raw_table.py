"""The raw table and its hourly and daily summaries. All of their columns are strings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from sanmetrics.functions.metrics import metric_of_code
from sanmetrics.functions.numbers import (
    rounded_mean,
    format_reading,
    to_number,
    format_integer,
)
from sanmetrics.functions.text import pad_serial
from sanmetrics.functions.times import (
    DAY_FORMAT,
    HOUR_FORMAT,
    MINUTE_FORMAT,
    TimeFormat,
    format_compact_date,
    parse_date_prefix,
    table_suffix,
    with_parsed_time,
)
from sanmetrics.model import ARRAY, RAW_KEY, RAW_SERIES_KEY

RAW_COLUMNS = (*RAW_KEY, "cols_value")
SUMMARY_COLUMNS = (
    *RAW_KEY,
    "cols_value_max",
    "cols_value_max_datetime",
    "cols_value_avg",
)


def to_raw_rows(cells: DataFrame) -> DataFrame:
    """Convert export cells to raw table rows, using unpadded serials and short metric codes."""
    columns = (
        MINUTE_FORMAT.format("ts"),
        "short_serial",
        "short_code",
        "component",
        "value_raw",
    )
    return cells.select(*columns).toDF(*RAW_COLUMNS)


def parse_raw_timestamps(raw: DataFrame) -> DataFrame:
    """Parse ``check_date`` into ``ts``, dropping rows where it is invalid."""
    return with_parsed_time(raw, MINUTE_FORMAT.parse(col("check_date")))


def series_from_codes() -> list[Column]:
    """Return the series key columns for a raw row, with padded serial and full metric name."""
    return [
        lit(ARRAY).alias("device_type"),
        pad_serial("ctrl_unum").alias("serial"),
        metric_of_code("flag_nm").alias("metric"),
        col("cols_nm").alias("component"),
    ]


def hour_summaries(raw: DataFrame) -> DataFrame:
    """Compute each series' hourly max, its latest time and the mean; null if nothing is numeric."""
    value = to_number(col("cols_value"))
    return _build_summaries(
        parse_raw_timestamps(raw), HOUR_FORMAT, value, "check_date", value
    )


def integer_hour_summaries(raw: DataFrame) -> DataFrame:
    """Compute each series' hourly max and mean as integers, with the last row's timestamp."""
    parsed = parse_raw_timestamps(raw).select(
        HOUR_FORMAT.cut("check_date").alias("check_date"),
        *RAW_SERIES_KEY,
        "ts",
        to_number(col("cols_value")).alias("value"),
    )
    return parsed.groupBy(*RAW_KEY).agg(
        format_integer(F.max("value")).alias("cols_value_max"),
        MINUTE_FORMAT.format(F.max("ts")).alias("cols_value_max_datetime"),
        format_integer(rounded_mean("value")).alias("cols_value_avg"),
    )


def day_summaries(hourly: DataFrame) -> DataFrame:
    """Roll up hourly summaries to each series' daily max, its time and the mean of hourly means."""
    return _build_summaries(
        with_parsed_time(hourly, HOUR_FORMAT.parse(col("check_date"))),
        DAY_FORMAT,
        to_number(col("cols_value_max")),
        "cols_value_max_datetime",
        to_number(col("cols_value_avg")),
    )


def closed_days(raw: DataFrame, today: date) -> DataFrame:
    """Return the distinct days before ``today`` that have raw rows."""
    labels = raw.select(DAY_FORMAT.cut("check_date").alias("label")).distinct()
    return labels.select(parse_date_prefix("label").alias("day")).where(
        col("day") < today
    )


def day_overview(raw: DataFrame, today: date) -> DataFrame:
    """Return each day's labels, row and device counts, and ``closed`` and ``single_day`` flags."""
    device_counts = raw.groupBy(
        DAY_FORMAT.cut("check_date").alias("label"), "ctrl_unum"
    ).count()
    days = device_counts.groupBy(parse_date_prefix("label").alias("day")).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_devices")
    )
    days = days.where(col("day").isNotNull())
    n_days = days.select(count("*")).scalar()
    return days.select(
        "day",
        format_compact_date("day").alias("day_label"),
        table_suffix("day").alias("table_suffix"),
        "n_rows",
        "n_devices",
        (col("day") < today).alias("closed"),
        (n_days == 1).alias("single_day"),
    )


def is_retained(today: date) -> Column:
    """Match rows the nightly purge retains: ``check_date``, valid or not, contains ``today``."""
    return col("check_date").contains(today.isoformat())


def count_rows_to_purge(raw: DataFrame, today: date) -> DataFrame:
    """Count the rows a purge would delete per ``day``, which is null for malformed dates."""
    to_purge = raw.where(~is_retained(today))
    return to_purge.groupBy(parse_date_prefix("check_date").alias("day")).agg(
        count("*").alias("n_rows")
    )


def find_unsummarized_hours(
    raw: DataFrame, hourly: DataFrame, today: date
) -> DataFrame:
    """Find the (series, hour) groups that a purge would delete but that have no hourly summary."""
    to_purge = parse_raw_timestamps(raw.where(~is_retained(today)))
    counts = to_purge.groupBy(
        HOUR_FORMAT.cut("check_date").alias("check_date"), *RAW_SERIES_KEY
    ).agg(
        count("*").alias("n_rows"),
        count(to_number(col("cols_value"))).alias("n_numbers"),
    )
    return counts.join(hourly.select(*RAW_KEY).distinct(), list(RAW_KEY), "left_anti")


def _build_summaries(
    df: DataFrame,
    time_format: TimeFormat,
    peak_col: Column,
    peak_time_col: str,
    avg_col: Column,
) -> DataFrame:
    bucketed = df.select(
        time_format.cut("check_date").alias("check_date"),
        *RAW_SERIES_KEY,
        peak_col.alias("peak"),
        col(peak_time_col).alias("peak_time"),
        avg_col.alias("averaged"),
    )
    max_peak = F.max(when(col("peak").isNotNull(), struct("peak", "peak_time")))
    summaries = bucketed.groupBy(*RAW_SERIES_KEY, "check_date").agg(
        format_reading(max_peak["peak"]).alias("cols_value_max"),
        max_peak["peak_time"].alias("cols_value_max_datetime"),
        rounded_mean("averaged").cast("string").alias("cols_value_avg"),
    )
    return summaries.select(*SUMMARY_COLUMNS)
