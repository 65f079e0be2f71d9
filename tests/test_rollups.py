"""Tests for rollups against manually computed results."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from sanmetrics.model import SERIES_KEY
from sanmetrics.operators import rollups
from sanmetrics.operators.samples import clean_samples
from sanmetrics.sources.dataset import Dataset
from tests.builders import assert_rows, at, collect_row_counts, write, make_writes_df

AGGREGATE_COLUMNS = "grain peak_value peak_ts avg_value"


def make_samples_df(spark, *rows):
    return clean_samples(make_writes_df(spark, rows))


def test_last_write_wins_even_if_non_numeric(spark):
    rows = [
        write("10:00", 5),
        write("10:00", 8),
        write("10:01", 5),
        write("10:01", "N/A"),
    ]
    assert_rows(make_samples_df(spark, *rows), "ts value", [(at("10:00"), 8)])


def test_distinct_timestamps_in_same_minute_are_not_deduplicated(spark):
    timestamps = [at("10:04"), at("10:04:00.000001"), at("10:04:59"), at("10:05")]
    rows = [write(ts, value) for value, ts in enumerate(timestamps)]
    assert_rows(make_samples_df(spark, *rows), "value ts", enumerate(timestamps))


def test_rollups_of_poll_spanning_two_buckets(spark):
    rows = [
        write(f"17:{19 + offset}", value)
        for offset, value in enumerate([60, 50, 70, 70, 61])
    ]
    expected = [
        ("10min", 60, at("17:19"), 60),
        ("10min", 70, at("17:22"), 62.75),
        ("hour", 70, at("17:22"), 62.2),
        ("day", 70, at("17:22"), 62.2),
    ]
    assert_rows(
        rollups.standard_rollups(make_samples_df(spark, *rows)),
        AGGREGATE_COLUMNS,
        expected,
    )


def test_optical_power_uses_minimum_as_peak(spark):
    readings = {"09:01": 300, "09:02": 500, "10:05": 400}
    samples_df = make_samples_df(
        spark, *(write(ts, value, "SFP_RX") for ts, value in readings.items())
    )
    common_rows = [
        ("hour", 300, at("09:01"), 400),
        ("10min", 400, at("10:05"), 400),
        ("hour", 400, at("10:05"), 400),
    ]
    standard_rows = [("10min", 300, at("09:02"), 400), ("day", 400, at("10:05"), 400)]
    corrected_rows = [("10min", 300, at("09:01"), 400), ("day", 300, at("09:01"), 400)]
    assert_rows(
        rollups.standard_rollups(samples_df),
        AGGREGATE_COLUMNS,
        common_rows + standard_rows,
    )
    assert_rows(
        rollups.corrected_rollups(samples_df),
        AGGREGATE_COLUMNS,
        common_rows + corrected_rows,
    )


def test_only_corrected_daily_rollup_weights_hours_by_sample_count(spark):
    samples_df = make_samples_df(
        spark,
        write("09:05", 100),
        *(write(f"10:0{minute}", 10) for minute in (1, 2, 3)),
    )
    standard_df = rollups.standard_rollups(samples_df).where("grain = 'day'")
    corrected_df = rollups.corrected_rollups(samples_df).where("grain = 'day'")
    assert_rows(standard_df, AGGREGATE_COLUMNS, [("day", 100, at("10:03"), 55)])
    assert_rows(corrected_df, AGGREGATE_COLUMNS, [("day", 100, at("09:05"), 32.5)])


def test_peak_is_selected_before_rounding_half_away_from_zero(spark):
    readings = {
        "close": ("1.234", "1.233"),
        "up": ("1.01", "1.00"),
        "down": ("-1.00", "-1.01"),
    }
    rows = [
        write(f"10:0{minute}", value, component=component)
        for component, values in readings.items()
        for minute, value in enumerate(values)
    ]
    expected = [
        ("close", "1.23", "1.23"),
        ("up", "1.01", "1.01"),
        ("down", "-1.00", "-1.01"),
    ]
    assert_rows(
        rollups.hour_rollups(make_samples_df(spark, *rows)),
        "component peak_value avg_value peak_ts",
        [
            (component, Decimal(peak), Decimal(mean), at("10:00"))
            for component, peak, mean in expected
        ],
    )


def test_only_corrected_rollups_exclude_idle_sentinel(spark):
    readings = {"10:00": -3, "10:01": 203, "10:02": -3, "10:03": -3}
    samples_df = make_samples_df(
        spark, *(write(ts, value, "Port_Response") for ts, value in readings.items())
    )
    assert_rows(rollups.hour_rollups(samples_df), "n avg_value", [(4, 48.5)])
    assert_rows(rollups.corrected_rollups(samples_df), "n avg_value", [(1, 203)] * 3)


def test_corrected_rollups_are_order_independent_and_reconcile_across_grains(
    spark, datasets
):
    writes_df = Dataset(spark, datasets["awkward"]).read("counter_samples")
    result_df = rollups.corrected_rollups(clean_samples(writes_df))
    reordered_df = writes_df.repartition(5).sortWithinPartitions(desc("seq"))
    assert collect_row_counts(
        rollups.corrected_rollups(clean_samples(reordered_df))
    ) == collect_row_counts(result_df)
    totals_df = (
        result_df.groupBy("grain", *SERIES_KEY)
        .agg(F.sum("n"), F.sum("sum_value"))
        .drop("grain")
    )
    assert set(collect_row_counts(totals_df).values()) == {3}
