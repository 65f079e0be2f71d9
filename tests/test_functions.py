"""Example-based and property-based tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct

from sanmetrics.functions import keys, metrics, numbers, text, times
from sanmetrics.operators.ranges import TimeRange
from tests import plain
from tests.builders import at, make_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"given {data_type}")
    return dict(df.select("given", expression(F.col("given"))).collect())


def assert_evaluates_to(spark, expression, expected, data_type="string"):
    assert evaluate(spark, expression, expected, data_type) == expected


def test_to_number_rounds_half_away_from_zero(spark):
    expected = {
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "\t+17 ": 17,
        "2.5e2": 250,
        "5.": 5,
    }
    expected |= {
        ".5": "0.5",
        "5e-5": "0.0001",
        "0e99": 0,
        "1e-99999999999": 0,
        "0" * 60 + "1": 1,
    }
    expected |= {"99999999999999.99994": "99999999999999.9999"}
    assert_evaluates_to(
        spark,
        numbers.to_number,
        {raw: Decimal(value) for raw, value in expected.items()},
    )


def test_to_number_returns_null_for_invalid_or_out_of_range_input(spark):
    inputs = [
        None,
        "",
        ".",
        "-",
        "N/A",
        "NaN",
        "inf",
        "1a",
        "1d",
        "1e",
        "0x1",
        "1 2",
        "٣",
        "\xa01",
    ]
    inputs += ["1e14", "-100000000000000", "99999999999999.99995", "1e99999999999"]
    assert_evaluates_to(spark, numbers.to_number, dict.fromkeys(inputs))


@few_examples
@given(st.lists(st.text("0159.e+- ", max_size=9), min_size=60, max_size=90))
def test_to_number_matches_python_reference(spark, inputs):
    assert_evaluates_to(
        spark, numbers.to_number, {raw: plain.number(raw) for raw in inputs}
    )


def test_number_formatting(spark):
    expected_readings = {
        "250.00": "250",
        "0.50": "0.5",
        "0": "0",
        "-0.0": "0",
        "-10.0100": "-10.01",
    }
    assert_evaluates_to(
        spark,
        lambda col: numbers.format_reading(numbers.to_number(col)),
        expected_readings,
    )
    expected_integers = {
        "2.5": "         3",
        "-2.5": "        -3",
        "-0.4": "         0",
        "1e10": "10000000000",
    }
    assert_evaluates_to(
        spark,
        lambda col: numbers.format_integer(numbers.to_number(col)),
        expected_integers,
    )


def test_hour_label_requires_exact_format_and_valid_timestamp(spark):
    invalid = [
        "2023-02-29 10",
        "2024-01-01 24",
        "2024-1-1 10",
        "2024-01-01T10",
        "2024-01-01 10\n",
    ]
    invalid += ["2024-01-01 10:00", "0000-01-01 10", None]
    expected = {"2024-02-29 23": datetime(2024, 2, 29, 23), **dict.fromkeys(invalid)}
    assert_evaluates_to(spark, times.HOUR_FORMAT.parse, expected)


def test_parse_export_time_accepts_unpadded_fields(spark):
    expected = {"2024/01/01 09:05": at("09:05"), "2024/1/1 9:5": at("09:05")}
    expected |= dict.fromkeys(
        ["24/1/1 9:5", "2024/2/30 9:5", "2024/1/1 9:60", "2024-01-01 09:05"]
    )
    assert_evaluates_to(spark, times.parse_export_time, expected)


def test_days_and_buckets_round_down_before_and_after_epoch(spark):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert_evaluates_to(
        spark, times.day_of, {pre_epoch_ts: date(1969, 12, 31)}, "timestamp"
    )
    bucket_starts = {
        pre_epoch_ts: datetime(1969, 12, 31, 23, 50),
        at("10:10"): at("10:10"),
    }
    assert_evaluates_to(
        spark,
        lambda col: times.floor_time(col, timedelta(minutes=10)),
        bucket_starts,
        "timestamp",
    )
    assert_evaluates_to(
        spark, times.table_suffix, {date(2024, 2, 29): "y2024m02d29"}, "date"
    )


def test_pad_serial_does_not_truncate(spark):
    assert_evaluates_to(
        spark,
        text.pad_serial,
        {" 12\t": "12".zfill(20), "9" * 22: "9" * 22, None: None},
    )


def test_metric_short_codes(spark):
    codes_by_file = {
        "Port_IOPS.csv": "PI",
        "Port_IOPS.1.csv": "Port_IOPS",
        "Port_IOPS.CSV": "Port_IOPS",
    }
    assert_evaluates_to(
        spark, lambda col: metrics.short_code(col, ".csv"), codes_by_file
    )
    assert_evaluates_to(
        spark,
        metrics.metric_of_code,
        {"WP": "PHY_Short_Write_Pending_Rate", "wp": "wp"},
    )


def test_snapshot_key_parsing(spark):
    ts = at("10:00:34")
    valid = {
        f"{ts}::7::CRC": ("7", "CRC", None),
        f"{ts}:::7::CRC::count": (":7", "CRC", "count"),
    }
    assert_evaluates_to(
        spark, lambda col: struct(*keys.parse_snapshot_key(col).values()), valid
    )
    malformed = [f"{ts}::7", f"{ts}::::CRC", f"{ts}::7::CRC::", f"{ts}::7::a::b::c", ""]
    assert_evaluates_to(
        spark,
        keys.snapshot_key_time,
        dict.fromkeys(valid, ts) | dict.fromkeys(malformed),
    )


def test_series_key_component_may_contain_dots(spark):
    expected = {"1000.MP.U0.P0": ["1000", "MP", "U0.P0"], "..": ["", "", ""]}
    assert_evaluates_to(
        spark, lambda col: array(*keys.parse_series_key(col).values()), expected
    )
    assert_evaluates_to(
        spark, keys.is_series_key, {"..": True, "a\n.b.c": True, "one.dot": False}
    )


@pytest.mark.parametrize(
    ("given", "first", "last"),
    [
        ("202401010900:202401011000", at("09:00"), at("10:00")),
        ("-0005:", at("12:00:00.000001"), at("12:05")),
        ("-2400:", at("12:05:00.000001", "2023-12-31"), at("12:05")),
        ("-020100:", at("11:05:00.000001", "2023-12-30"), at("12:05")),
    ],
)
def test_time_range_parsing(given, first, last):
    assert TimeRange.from_text(given, at("12:05")) == TimeRange(first, last)


@pytest.mark.parametrize(
    "given",
    [
        "",
        "-0300",
        "-300:",
        "-0060:",
        "202402300000:202403010000",
        "202401020000:202401010000",
    ],
)
def test_malformed_time_ranges_are_rejected(given):
    with pytest.raises(ValueError):
        TimeRange.from_text(given, at("12:05"))
