"""Data quality checks: invalid and resent cells, gaps, lag and sampling range reconciliation."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    timestamp_micros,
    unix_micros,
    when,
    zip_with,
)

from sanmetrics.functions.grouping import aggregate_by
from sanmetrics.functions.numbers import parse_reading, rounded_ratio
from sanmetrics.functions.text import trim
from sanmetrics.functions.times import (
    MICROSECOND,
    day_of,
    floor_time,
    hour_start,
    instant,
    interval,
    is_late,
    to_micros,
    sample_day,
    shift_time,
)
from sanmetrics.model import (
    ARRAY,
    DAY,
    DEVICE_KEY,
    HOUR,
    IDLE_SENTINEL,
    MINUTE,
    PORT_KEY,
    SAMPLE_KEY,
    SERIES_KEY,
)
from sanmetrics.operators.ranges import range_text
from sanmetrics.operators.samples import get_latest_values
from sanmetrics.operators.settings import sampling_steps
from sanmetrics.operators.skew import ROWS_PER_KEY, split_skewed_keys
from sanmetrics.operators.timeline import (
    trailing_sum,
    with_lookback_overlap,
    with_previous,
)

# Hardware metrics have two sampling ranges, whose metric names differ only by this prefix.
LONG_RANGE = "PHY_Long_"
SHORT_RANGE = "PHY_Short_"
LONG_RANGE_STEP = timedelta(minutes=15)


def profile_cells(writes: DataFrame, rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """Count writes by value category, plus resends and revisions, per device, metric and day."""
    keys = [*DEVICE_KEY, "metric", "day"]
    value = col("value")
    value_raw = col("value_raw")
    grouped = writes.select(
        *SERIES_KEY, sample_day(), value_raw, parse_reading()
    ).groupBy(*keys)
    counts = grouped.agg(
        count("*").alias("n_writes"),
        count_if(value_raw.isNull()).alias("n_null"),
        count_if(value.isNull() & (trim(value_raw) == "")).alias("n_blank"),
        count(value).alias("n_numbers"),
        count_if(value.isNull() & (trim(value_raw) != "")).alias("n_other"),
        count_if(value == IDLE_SENTINEL).alias("n_idle"),
    )
    resent = find_resent_writes(writes, rows_per_key).groupBy(
        *DEVICE_KEY, "metric", sample_day()
    )
    resent_counts = resent.agg(
        count("*").alias("n_resent"), count_if("revised").alias("n_revised")
    )
    return counts.join(resent_counts, keys, "left").fillna(0)


def find_resent_writes(
    writes: DataFrame, rows_per_key: int = ROWS_PER_KEY
) -> DataFrame:
    """Return writes after a sample's first; ``revised`` flags a text change from the prior one."""
    # Counting per hour detects heavily duplicated samples with minimal shuffle.
    bucketed = writes.select(*SAMPLE_KEY, "seq", "value_raw", hour_start())
    with_blocks = split_skewed_keys(
        bucketed, [*SERIES_KEY, "bucket_start"], "seq", rows_per_key
    )
    write_pairs = with_previous(with_blocks, SAMPLE_KEY, "seq", "value_raw")
    is_revised = ~col("value_raw").eqNullSafe(col("previous.value_raw"))
    resent = write_pairs.where(col("previous").isNotNull())
    return resent.select(
        *SERIES_KEY, "ts", "seq", "value_raw", is_revised.alias("revised")
    )


def gaps(
    samples: DataFrame,
    settings: DataFrame,
    as_of: datetime,
    stale_after: timedelta = HOUR,
) -> DataFrame:
    """Find gaps longer than 1.5 sampling intervals and count the ``missed`` samples in each.

    A series with no samples for longer than ``stale_after`` gets a gap with a null ``gap_end``.
    """
    step = col("step_minutes").cast("bigint") * to_micros(MINUTE)

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def is_gap(span: Column) -> Column:
        return 2 * (span["end"] - span["start"]) > 3 * step

    # Shuffle each day's timestamps as one array; only its gaps and bounds reach the series window.
    timestamps = sort_array(collect_list(unix_micros("ts"))).alias("times")
    daily_timestamps = aggregate_by(samples, [*SERIES_KEY, sample_day()], timestamps)
    spans = zip_with("times", F.slice("times", 2, size("times")), make_span)
    daily = daily_timestamps.join(sampling_steps(settings), "metric").select(
        *SERIES_KEY,
        "step_minutes",
        array_min("times").alias("first"),
        array_max("times").alias("last"),
        F.filter(spans, is_gap).alias("gaps"),
    )
    next_time = lead("first").over(Window.partitionBy(*SERIES_KEY).orderBy("first"))
    with_overnight = daily.withColumn("overnight", make_span(col("last"), next_time))
    candidates = with_overnight.withColumn(
        "gap", explode(array_append("gaps", col("overnight")))
    )
    start, end = col("gap.start"), col("gap.end")
    is_stale = end.isNull() & (start < unix_micros(instant(as_of - stale_after)))
    return candidates.where(is_gap(col("gap")) | is_stale).select(
        *SERIES_KEY,
        timestamp_micros(start).alias("gap_start"),
        timestamp_micros(end).alias("gap_end"),
        (call_function("div", 2 * (end - start) + step, 2 * step) - 1).alias("missed"),
    )


def build_reexport_ranges(detected_gaps: DataFrame, settings: DataFrame) -> DataFrame:
    """Merge the storage arrays' closed :func:`gaps` into a minimal set of ranges to re-export.

    Each range covers one array and sampling rate within a single day, in the export tool's format.
    """
    closed_gaps = detected_gaps.where(
        (col("device_type") == ARRAY) & col("gap_end").isNotNull()
    )
    spans = closed_gaps.join(sampling_steps(settings), "metric").select(
        "serial",
        col("step_minutes").alias("sampling_minutes"),
        shift_time(floor_time("gap_start", MINUTE), MINUTE).alias("first_ts"),
        floor_time(shift_time("gap_end", -MICROSECOND), MINUTE).alias("last_ts"),
    )
    days = sequence(floor_time("first_ts", DAY), "last_ts", interval(DAY))
    keys = ("serial", "sampling_minutes", "midnight")
    # Pre-aggregate to at most one row per key and minute, regardless of the number of series.
    spans_by_start = (
        spans.withColumn("midnight", explode(days))
        .groupBy(*keys, greatest("first_ts", "midnight").alias("first_ts"))
        .agg(
            F.max(least("last_ts", shift_time("midnight", DAY - MINUTE))).alias(
                "last_ts"
            ),
            count("*").alias("n_gaps"),
        )
    )
    day_window = Window.partitionBy(*keys).orderBy("first_ts")
    prev_max_end = F.max("last_ts").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = coalesce(
        col("first_ts") <= shift_time(prev_max_end, MINUTE), lit(False)
    )
    numbered = spans_by_start.withColumn("opens", ~is_contiguous)
    numbered = numbered.withColumn("range_no", count_if("opens").over(day_window))
    ranges = numbered.groupBy(*keys, "range_no").agg(
        range_text(F.min("first_ts"), F.max("last_ts")).alias("range_text"),
        F.sum("n_gaps").alias("n_gaps"),
    )
    return ranges.drop("midnight", "range_no")


def arrival_lags(
    writes: DataFrame, lag_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute first-write lag statistics and classify clock skew per device and write date.

    The exact median is computed from counts per lag, so no task gets all rows of a large device.
    """
    first_writes = get_latest_values(
        writes, col("written_at"), order=bitwise_not("seq")
    )
    first_writes = first_writes.withColumnRenamed("value", "written_at")
    lag = floor((unix_micros("written_at") - unix_micros("ts")) / 1_000_000)
    lag_counts = first_writes.groupBy(
        *DEVICE_KEY, day_of("written_at").alias("day"), lag.alias("lag")
    ).agg(count("*").alias("n"), count_if(is_late()).alias("n_late"))
    lag_window = Window.partitionBy(*DEVICE_KEY, "day").orderBy("lag")
    day_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = lag_counts.withColumn(
        "past_half", 2 * F.sum("n").over(lag_window) >= F.sum("n").over(day_window)
    )
    daily_stats = ranked.groupBy(*DEVICE_KEY, "day").agg(
        F.sum("n").alias("n"),
        F.min("lag").alias("min_lag_s"),
        F.min(when(col("past_half"), col("lag"))).alias("median_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.sum("n_late").alias("n_late"),
    )
    min_lag = col("min_lag_s")
    clock_status = when(min_lag < 0, "ahead").when(
        min_lag > lag_threshold.total_seconds(), "behind"
    )
    return daily_stats.withColumn("clock", clock_status.otherwise("ok"))


def reconcile_long_range(samples: DataFrame) -> DataFrame:
    """Compare each long-range reading with the mean of the short-range readings it covers."""
    metric, value = col("metric"), col("value")
    is_long = metric.startswith(LONG_RANGE)
    is_short = metric.startswith(SHORT_RANGE)
    prefix_length = when(is_long, len(LONG_RANGE)).otherwise(len(SHORT_RANGE))
    hardware_samples = samples.where(is_long | is_short)
    hardware_samples = hardware_samples.withColumn(
        "counter", substr(metric, prefix_length + 1)
    )
    keys = (*PORT_KEY, "counter")
    windowed = with_lookback_overlap(hardware_samples, LONG_RANGE_STEP).withColumns(
        {
            "n_short": trailing_sum(is_short.cast("int"), keys, LONG_RANGE_STEP),
            "short_sum": trailing_sum(when(is_short, value), keys, LONG_RANGE_STEP),
        }
    )
    short_avg = rounded_ratio(col("short_sum"), col("n_short"))
    return windowed.where(is_long & ~col("lead_in")).select(
        *SERIES_KEY,
        "ts",
        value.alias("long_value"),
        "n_short",
        short_avg.alias("short_avg"),
        (value - short_avg).alias("difference"),
    )
