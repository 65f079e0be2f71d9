"""Merge the raw table and both buffers, normalizing serials and metric names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from sanmetrics.functions.grouping import aggregate_by
from sanmetrics.functions.keys import series_key
from sanmetrics.functions.numbers import parse_reading, to_number
from sanmetrics.functions.text import pad_serial
from sanmetrics.functions.times import (
    DAY_FORMAT,
    HOUR_FORMAT,
    MINUTE_FORMAT,
    TimeFormat,
)
from sanmetrics.model import RAW_SERIES_KEY, SAMPLE_KEY, SERIES_KEY
from sanmetrics.operators.raw_table import (
    RAW_COLUMNS,
    SUMMARY_COLUMNS,
    series_from_codes,
    parse_raw_timestamps,
)
from sanmetrics.operators.records import to_records
from sanmetrics.operators.rejects import to_rejects
from sanmetrics.operators.rollups import DAY_GRAIN, HOUR_GRAIN, ROLLUP_KEY
from sanmetrics.operators.series_buffer import (
    parse_hash_keys,
    series_rejects,
    timed_entries,
)
from sanmetrics.operators.snapshots import cells_of, keyed_writes, snapshot_rejects

# Ordered from lowest to highest priority.
SOURCES = ("raw", "series", "snapshot")


def union_readings(
    raw: DataFrame, series_dump: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Union readings with a valid key and timestamp, with ``source``, raw and parsed values."""
    # Normalize names once per hash, before exploding it into entries.
    series_hashes = parse_hash_keys(series_dump).select(*series_from_codes(), "entries")
    snapshot_writes = keyed_writes(snapshots).withColumn("serial", pad_serial("serial"))
    value_raw = col("cols_value").alias("value_raw")
    source_dfs = (
        parse_raw_timestamps(raw).select(*series_from_codes(), "ts", value_raw),
        timed_entries(series_hashes).select(*SAMPLE_KEY, "value_raw"),
        cells_of(snapshot_writes).select(*SAMPLE_KEY, "value_raw", "write_id"),
    )
    tagged_dfs = (
        df.withColumn("source", lit(source)) for source, df in zip(SOURCES, source_dfs)
    )
    readings = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return readings.select("*", parse_reading())


def merge_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate numeric readings per series and timestamp by source priority, then latest write.

    The raw table and the series buffer have no write order, so their highest value is kept.
    """
    priority = array_position(lit(list(SOURCES)), col("source")).cast("int")
    numeric_readings = readings.where(col("value").isNotNull()).withColumn(
        "trust", priority
    )
    merged = numeric_readings.groupBy(*SAMPLE_KEY).agg(
        F.max(struct("trust", "write_id", "value")).alias("best"),
        bit_count(bit_or(expr("shiftleft(1, trust)"))).alias("n_sources"),
    )
    source = element_at(lit(list(SOURCES)), col("best.trust")).alias("source")
    return merged.select(*SERIES_KEY, "ts", "best.value", source, "n_sources")


def migration_rejects(
    raw: DataFrame, series_dump: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return malformed keys, time labels and values from all three sources as quarantine rows."""
    label_rejects = to_rejects(
        raw.where(MINUTE_FORMAT.parse(col("check_date")).isNull()),
        source="raw",
        reason=lit("bad_label"),
        origin=concat_ws(".", *RAW_SERIES_KEY),
        content=to_json(struct(*RAW_COLUMNS)),
    )
    value_rejects = to_rejects(
        union_readings(raw, series_dump, snapshots).where(col("value").isNull()),
        source=col("source"),
        reason=lit("not_a_number"),
        origin=series_key("metric"),
        origin_id="write_id",
        content=to_json(struct("ts", "value_raw")),
    )
    buffer_rejects = snapshot_rejects(snapshots).unionByName(
        series_rejects(series_dump)
    )
    return buffer_rejects.unionByName(label_rejects).unionByName(value_rejects)


def union_summaries(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Union the summaries, adding ``grain`` and ``bucket_start`` (null for invalid time labels)."""

    def with_grain(df: DataFrame, grain: str, time_format: TimeFormat) -> DataFrame:
        bucket_start = time_format.parse(col("check_date")).alias("bucket_start")
        return df.select(*SUMMARY_COLUMNS, lit(grain).alias("grain"), bucket_start)

    return with_grain(hourly, HOUR_GRAIN, HOUR_FORMAT).unionByName(
        with_grain(daily, DAY_GRAIN, DAY_FORMAT)
    )


def summaries_to_records(summaries: DataFrame) -> DataFrame:
    """Convert the valid rows from :func:`union_summaries` to one record per rollup key.

    Duplicates are resolved by highest mean, then highest peak, then latest peak time. A peak
    time outside the summary's hour or day is set to null.
    """
    peak_label = col("cols_value_max_datetime")
    peak_ts = when(
        peak_label.startswith(col("check_date")), MINUTE_FORMAT.parse(peak_label)
    )
    stats = struct(
        to_number(col("cols_value_avg")).alias("avg_value"),
        to_number(col("cols_value_max")).alias("peak_value"),
        peak_ts.alias("peak_ts"),
    )
    valid = summaries.where(col("bucket_start").isNotNull())
    parsed = valid.select(
        "grain", "bucket_start", *series_from_codes(), stats.alias("figures")
    )
    deduplicated = aggregate_by(parsed, ROLLUP_KEY, F.max("figures").alias("best"))
    return to_records(deduplicated.select(*ROLLUP_KEY, "best.*"))


def summary_rejects(summaries: DataFrame) -> DataFrame:
    """Return the rows from :func:`union_summaries` with invalid time labels as quarantine rows."""
    return to_rejects(
        summaries.where(col("bucket_start").isNull()),
        source=concat("grain", lit("_summary")),
        reason=lit("bad_label"),
        origin=concat_ws(".", *RAW_SERIES_KEY),
        content=to_json(struct(*SUMMARY_COLUMNS)),
    )
