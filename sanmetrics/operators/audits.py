"""Data quality checks for rollup records, the time index, and buffer-to-raw-table consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from sanmetrics.functions.metrics import peak_is_minimum, severity
from sanmetrics.functions.numbers import finite_or_null
from sanmetrics.functions.times import HOUR_FORMAT, floor_time, hour_start, sample_day
from sanmetrics.model import DEVICE_KEY, HOUR, RAW_SERIES_KEY, SERIES_KEY
from sanmetrics.operators.raw_table import parse_raw_timestamps
from sanmetrics.operators.records import (
    DAY_RECORD_KEY,
    day_records,
    from_records,
    grain_from_label_length,
    series_columns,
)
from sanmetrics.operators.rollups import DAY_GRAIN, HOUR_GRAIN
from sanmetrics.operators.series_buffer import parse_series_entries
from sanmetrics.operators.snapshots import keyed_writes, listed_times

# Peaks are stored to two decimal places. Daily means are unrounded and differ only by
# floating-point summation error.
PEAK_TOLERANCE = 0.005
MEAN_TOLERANCE = 1e-9


def find_peaks_below_mean(records: DataFrame) -> DataFrame:
    """Return hourly records whose maximum is below their mean, which indicates corrupt data."""
    peak = col("cols_value_max")
    mean = col("cols_value_avg")
    corrupt = records.where(
        (grain_from_label_length() == HOUR_GRAIN)
        & (finite_or_null(peak) < finite_or_null(mean))
    )
    with_series_key = corrupt.select("check_date", *series_columns(), peak, mean)
    return with_series_key.where(~peak_is_minimum()).withColumn(
        "shortfall", mean - peak
    )


def find_inconsistent_hours(records: DataFrame) -> DataFrame:
    """Return series-hours with a ``problem`` caused by an interrupted or repeated rollup run."""
    peak = col("peak_value")
    mean = col("avg_value")
    intraday = from_records(records).where(col("grain") != DAY_GRAIN)
    buckets = intraday.groupBy(*SERIES_KEY, "grain", "bucket_start").agg(
        count("*").alias("copies"),
        bool_or(peak.isNull() | mean.isNull()).alias("incomplete"),
        ((F.min(peak) != F.max(peak)) | (F.min(mean) != F.max(mean))).alias(
            "conflicting"
        ),
        severity(F.max(peak)).alias("worst"),
    )
    is_hour = col("grain") == HOUR_GRAIN
    n_hour_records = F.sum(when(is_hour, col("copies")).otherwise(0))
    hour_peak = F.max(when(is_hour, col("worst")))
    ten_minute_peak = F.max(when(~is_hour, col("worst")))
    problem = (
        when(n_hour_records == 0, "hour_missing")
        .when(bool_or("incomplete"), "value_missing")
        .when(bool_or("conflicting"), "conflict")
        .when(F.max("copies") > 1, "repeated")
        .when(F.abs(hour_peak - ten_minute_peak) > PEAK_TOLERANCE, "peak_mismatch")
    )
    hours = buckets.groupBy(
        *SERIES_KEY, floor_time("bucket_start", HOUR).alias("bucket_start")
    ).agg(
        problem.alias("problem"),
        n_hour_records.alias("hour_records"),
        (F.sum("copies") - n_hour_records).alias("ten_minute_records"),
    )
    return hours.where(col("problem").isNotNull())


def find_stale_day_records(records: DataFrame) -> DataFrame:
    """Return daily records that a refresh from the hourly records would add, remove or change."""
    key = list(DAY_RECORD_KEY)
    peak, mean = (
        finite_or_null(col(name)) for name in ("cols_value_max", "cols_value_avg")
    )
    stats = struct(struct(peak, "cols_max_date").alias("peak"), mean.alias("mean"))
    stored = records.where(grain_from_label_length() == DAY_GRAIN).groupBy(*key)
    stored = stored.agg(count("*").alias("day_records"), F.max(stats).alias("stored"))
    joined = stored.join(
        day_records(records).select(*key, stats.alias("fresh")), key, "full"
    )
    old_mean = col("stored.mean")
    new_mean = col("fresh.mean")
    within_tolerance = F.abs(old_mean - new_mean) <= MEAN_TOLERANCE * (
        1 + F.abs(new_mean)
    )
    same_mean = coalesce(within_tolerance, old_mean.eqNullSafe(new_mean))
    problem = (
        when(col("stored").isNull(), "missing")
        .when(col("fresh").isNull(), "orphaned")
        .when(col("day_records") > 1, "repeated")
        .when((col("stored.peak") != col("fresh.peak")) | ~same_mean, "stale")
    )
    audited = joined.select(
        "ins_date",
        *series_columns(),
        problem.alias("problem"),
        old_mean.alias("stored_avg"),
        new_mean.alias("fresh_avg"),
    )
    return audited.where(col("problem").isNotNull())


def reconcile_time_index(time_index: DataFrame, hashes: DataFrame) -> DataFrame:
    """Compare indexed timestamps with snapshot timestamps per device and hour."""
    hour_mismatch = HOUR_FORMAT.cut("label") != col("hour_label")
    index_entries = listed_times(time_index).select(
        *DEVICE_KEY, "ts", hour_mismatch.alias("misfiled")
    )
    writes = keyed_writes(hashes).select(*DEVICE_KEY, "ts", lit(True).alias("written"))
    combined = index_entries.unionByName(writes, allowMissingColumns=True)
    timestamps = combined.groupBy(*DEVICE_KEY, "ts").agg(
        count("misfiled").alias("pushes"),
        (count("written") > 0).alias("stored"),
        bool_or("misfiled").alias("misfiled"),
    )
    is_indexed = col("pushes") > 0
    is_stored = col("stored")
    return timestamps.groupBy(*DEVICE_KEY, hour_start()).agg(
        count_if(is_indexed).alias("n_listed"),
        count_if(is_stored).alias("n_stored"),
        F.sum("pushes").alias("n_pushes"),
        count_if(is_stored & ~is_indexed).alias("n_unlisted"),
        count_if(is_indexed & ~is_stored).alias("n_dangling"),
        count_if("misfiled").alias("n_misfiled"),
    )


def reconcile_series_buffer(dump: DataFrame, raw: DataFrame) -> DataFrame:
    """Count buffer-only, raw-only, matching and mismatched samples per series and day."""
    buffer_samples = parse_series_entries(dump).select(
        "ts",
        *RAW_SERIES_KEY,
        "entry_no",
        struct(col("value_raw").alias("text")).alias("buffered"),
    )
    raw_samples = parse_raw_timestamps(raw).select(
        "ts", *RAW_SERIES_KEY, struct(col("cols_value").alias("text")).alias("loaded")
    )
    combined = buffer_samples.unionByName(raw_samples, allowMissingColumns=True)
    # Wrapping values in a struct makes comparisons null-safe; a null struct means a missing row.
    samples = combined.groupBy("ts", *RAW_SERIES_KEY).agg(
        max_by("buffered", "entry_no").alias("buffered"),
        F.min("loaded").alias("least"),
        F.max("loaded").alias("greatest"),
    )
    is_match = (col("buffered") == col("least")) & (col("buffered") == col("greatest"))
    return samples.groupBy(*RAW_SERIES_KEY, sample_day()).agg(
        count_if(col("least").isNull()).alias("n_buffer_only"),
        count_if(col("buffered").isNull()).alias("n_raw_only"),
        count_if(is_match).alias("n_equal"),
        count_if(~is_match).alias("n_different"),
    )
