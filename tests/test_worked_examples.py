"""Test queries against hand-calculated results. Order-sensitive cases cross midnight."""

from datetime import date

import pytest

from sanmetrics.model import DAY, HOUR, MINUTE
from sanmetrics.queries import buffers, feed, performance, raw_table, rollups
from tests.builders import (
    SERIAL,
    assert_rows,
    at,
    entries,
    add_row_numbers,
    record,
    write,
    write_dataset,
)

MIDNIGHT = at("00:00", "2024-01-02")


def minute(offset):
    return MIDNIGHT + offset * MINUTE


def series(values, metric="Port_IOPS", component="P1"):
    """Build sample writes from a {minutes after midnight: value} mapping."""
    return [
        write(minute(offset), value, metric, component)
        for offset, value in values.items()
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, writes=(), *args, **tables):
        data_dir = write_dataset(
            tmp_path, {"counter_samples": add_row_numbers(writes), **tables}
        )
        return query(spark, data_dir, *args)

    return run_query


def test_outlier_timestamp_does_not_shift_other_samples(run):
    writes = [write(at("10:00") + offset * MINUTE, 1) for offset in range(50)]
    writes += [write("18:00", 9, written_at=at("10:50"))]
    result = run(rollups.rollup_hourly_host_time, writes)
    assert_rows(result, "bucket_start n", [(at("10:00"), 50), (at("18:00"), 1)])


def test_host_time_rollup_handles_clock_set_back_mid_poll(run):
    # The device clock is one hour fast until 00:02, so it reports some timestamps twice.
    writes = [
        write(minute(offset) + HOUR * (offset < 2), offset, written_at=minute(offset))
        for offset in range(-60, 60)
    ]
    expected = [(minute(-60), 60, minute(-1), -30.5), (MIDNIGHT, 60, minute(59), 29.5)]
    result = run(rollups.rollup_hourly_host_time, writes)
    assert_rows(result, "bucket_start n peak_ts avg_value", expected)


def test_backlog_flush_is_not_treated_as_clock_change(run):
    writes = [
        write(
            minute(offset) - 365 * DAY,
            1,
            written_at=minute(120 if 60 <= offset < 120 else offset),
        )
        for offset in range(180)
    ]
    expected = [(minute(start), 60) for start in (0, 60, 120)]
    assert_rows(
        run(rollups.rollup_hourly_host_time, writes), "bucket_start n", expected
    )


def test_series_decode_merges_keys_differing_by_leading_space(run):
    first_ts = str(minute(-1))
    second_ts = str(MIDNIGHT)
    dump = [
        (
            "123.PI.P1",
            minute(1),
            entries((first_ts, "1"), (second_ts, "5"), (second_ts, "6")),
        ),
        (" 123.PI.P1", minute(2), entries((first_ts, "2"))),
        ("foreign", minute(3), entries((first_ts, "3"))),
    ]
    series_key = ("123".zfill(20), "Port_IOPS")
    expected = [(*series_key, minute(-1), 2), (*series_key, MIDNIGHT, 6)]
    assert_rows(
        run(buffers.series_decode, series_hashes=dump),
        "serial metric ts value",
        expected,
    )


def test_index_lookup_returns_each_indexed_snapshot_once(run):
    hashes = [
        (
            minute(5),
            "array",
            f"{minute(offset)}::{SERIAL}::Port_IOPS",
            entries(("P1", value)),
        )
        for offset, value in [(-1, "1"), (-1, "2"), (0, "3")]
    ]
    index_row = (SERIAL, "array", "2024-01-02 00", [str(minute(1)), str(minute(-1))])
    index = [index_row, index_row, (SERIAL, "switch", "2024-01-02 00", [str(MIDNIGHT)])]
    result = run(
        buffers.index_lookup, snapshot_hashes=add_row_numbers(hashes), time_index=index
    )
    assert_rows(result, "ts value", [(minute(-1), 2)])


def test_device_metric_grid_joins_on_device_type(run):
    reports = [("array", "1", "A", -1), ("array", "1", "A", 1), ("array", "2", "B", 0)]
    writes = [
        (*key_values, "P1", minute(offset), None, MIDNIGHT)
        for *key_values, offset in [*reports, ("switch", "1", "C", 0)]
    ]
    expected = [
        ("1", "A", minute(1)),
        ("1", "B", None),
        ("2", "A", None),
        ("2", "B", MIDNIGHT),
    ]
    result = run(feed.device_metric_grid, writes)
    assert_rows(result, "serial metric latest_ts", [*expected, ("1", "C", MIDNIGHT)])


def test_detects_collection_gaps_and_builds_reexport_ranges(run):
    writes = series({-4: 1, -3: 1, -1: "N/A", 2: 1}) + series(
        {1: 1, 5: 1, 6: 1}, component="P2"
    )
    args = (writes, minute(63))
    settings = [("Port_IOPS", True, 1, None)]
    gaps = [
        (minute(-3), minute(2), 4),
        (minute(1), minute(5), 3),
        (minute(2), None, None),
    ]
    result = run(feed.collection_gaps, *args, metric_settings=settings)
    assert_rows(result, "gap_start gap_end missed", gaps)
    ranges = [("202401012358:202401012359", 1), ("202401020000:202401020004", 2)]
    result = run(feed.reexport_requests, *args, metric_settings=settings)
    assert_rows(result, "range_text n_gaps", ranges)


def test_day_record_audit_reports_each_problem_type(run):
    hour_records = [
        record(f"2024-01-01 {hour}", peak, mean, component=name)
        for name in ("right", "missing", "repeated", "stale")
        for hour, peak, mean in [("00", 9.0, 1.0), ("23", 5.0, 2.0)]
    ]
    components = ("right", "repeated", "repeated", "orphaned")
    day_records = [
        record("2024-01-01", 9.0, 1.5, component=name) for name in components
    ]
    day_records += [record("2024-01-01", 9.0, 1.0, component="stale")]
    expected = [("missing", None, 1.5), ("repeated", 1.5, 1.5)]
    expected += [("stale", 1, 1.5), ("orphaned", 1.5, None)]
    result = run(rollups.day_record_audit, rollup_records=hour_records + day_records)
    assert_rows(
        result,
        "component problem stored_avg fresh_avg",
        [(row[0], *row) for row in expected],
    )


def test_purge_safety_check_flags_hours_without_summary(run):
    cells = [
        ("01 22:59", "1"),
        ("01 23:00", "1"),
        ("01 23:59", "N/A"),
        ("02 00:00", "1"),
    ]
    raw = [(f"2024-01-{label}", "1000", "PI", "P1", value) for label, value in cells]
    summaries = [("2024-01-01 22", "1000", "PI", "P1", "1", "", "1")]
    result = run(
        raw_table.purge_safety_check,
        (),
        minute(5),
        raw_rows=raw,
        hour_summaries=summaries,
    )
    assert_rows(result, "check_date n_rows n_numbers", [("2024-01-01 23", 2, 1)])


def test_episode_ends_at_threshold_or_after_long_gap(run):
    values = {-3: 70, -2: 90, -1: 71, 14: 90, 30: 99, 31: 99}
    settings = [("Port_IOPS", True, 1, 70)]
    result = run(
        performance.threshold_episodes, series(values), metric_settings=settings
    )
    expected = [(minute(-2), minute(14), 3, 90, minute(14))]
    assert_rows(result, "start_ts end_ts n worst_value worst_ts", expected)


def test_smoothing_uses_ten_minute_half_life(run):
    result = run(
        performance.smoothed_utilization,
        series({-15: 80, -5: 40, 15: 20}, "PHY_Short_MP"),
    )
    assert [row.smoothed for row in result.orderBy("ts").collect()] == pytest.approx(
        [80, 60, 30]
    )


def test_align_to_grid_forward_fills_for_less_than_fifteen_minutes(run):
    result = run(performance.align_to_grid, series({-7: 1, -5: 2, 21: 3}))
    expected = {-5: 2, 0: 2, 5: 2, 25: 3, 30: 3, 35: 3}
    assert_rows(
        result,
        "grid_ts value",
        [(minute(offset), value) for offset, value in expected.items()],
    )


def test_sustained_peak_window_spans_midnight(run):
    result = run(
        performance.sustained_peak, series({-15: 100, -10: 10, -5: 10, 0: 20, 5: 1})
    )
    expected = [
        (date(2024, 1, 1), 40, minute(-5), 3),
        (date(2024, 1, 2), 13.33, MIDNIGHT, 3),
    ]
    assert_rows(result, "day sustained_value window_end n", expected)


def test_slow_port_context_uses_last_five_minutes_of_array_metrics(run):
    writes = series({0: 1500, 1: 1501}, "Port_Response") + series(
        {1: 2000}, "Port_Response", "P2"
    )
    writes += series({0: 6, 1: 7}) + series(
        {-4: 99, -3: 60, 1: 50, 2: 98}, "PHY_Short_MP", "B0.P0"
    )
    settings = [("Port_Response", True, 1, 1500)]
    result = run(performance.slow_port_context, writes, metric_settings=settings)
    expected = [("P1", 7, 60, None, 2), ("P2", None, 60, None, 2)]
    assert_rows(
        result, "component iops max_processor max_write_pending slow_ports", expected
    )


def test_crc_errors_count_from_zero_after_counter_reset(run):
    writes = series({-10: 50, -5: 50, 0: 53, 5: 2, 10: 6}, "CRC")
    result = run(
        performance.crc_error_increase,
        writes + series({-1: 1, 3: 300, 8: 280}, "SFP_RX"),
    )
    assert_rows(
        result, "bucket_start new_errors n_resets min_rx", [(MIDNIGHT, 9, 1, 280)]
    )
