"""Test iterative, approximate and heuristic analytics against Python references or known results."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate
from statistics import fmean, mean, pstdev

import numpy as np
import pytest

from sanmetrics.analytics import baselines, incidents
from sanmetrics.analytics.graph import find_connected_components
from sanmetrics.analytics.port_groups import find_correlated_groups
from sanmetrics.model import DAY, HOUR, MINUTE, SERIES_KEY, TRAFFIC_METRICS
from sanmetrics.operators.samples import clean_samples
from sanmetrics.queries import history, performance
from sanmetrics.queries.inputs import read_history, read_samples
from sanmetrics.sources.dataset import Dataset
from tests import plain
from tests.builders import (
    assert_rows,
    at,
    make_df,
    add_row_numbers,
    record,
    write,
    write_dataset,
    make_writes_df,
)

parametrize_datasets = pytest.mark.parametrize("dataset", ["awkward", "sf0.001"])


def sigma_clip(values):
    retained, passes = values, 0
    while True:
        avg, stddev = fmean(retained), pstdev(retained)
        inliers = [value for value in retained if abs(value - avg) <= 3 * stddev + 1e-6]
        if inliers == retained:
            return (
                len(values),
                len(retained),
                passes,
                avg,
                stddev,
                min(retained),
                max(retained),
            )
        retained, passes = inliers, passes + 1


def assert_bands(result, values_by_series):
    bands = {
        plain.get_series_key(row): tuple(row)[len(SERIES_KEY) :]
        for row in result.collect()
    }
    assert bands == {
        key: pytest.approx(sigma_clip(values_by_series[key]), 1e-9, 0)
        for key in values_by_series
    }


@parametrize_datasets
def test_clipped_baseline(spark, datasets, dataset):
    samples = plain.read_clean_series(datasets[dataset], keep_idle=False)
    values_by_series = {
        series: [float(value) for _, value in points]
        for series, points in samples.items()
    }
    assert_bands(
        performance.clipped_baseline(spark, datasets[dataset]), values_by_series
    )


def test_sigma_clipping_matches_reference_for_series_exceeding_task_limit(spark):
    readings = {
        "layered": [0.1] * 60 + [10, 1e4, 1e13],
        "noisy": [i % 7 for i in range(70)] + [-500],
        "short": [1, 2, 3],
    }
    rows = [
        write(at("00:00") + step * HOUR, value, component=name)
        for name, values in readings.items()
        for step, value in enumerate(values)
    ]
    bands = baselines.compute_operating_bands(
        clean_samples(make_writes_df(spark, rows)), samples_per_task=10
    )
    assert_bands(
        bands, {(*rows[0][:3], name): values for name, values in readings.items()}
    )


def count_min_segments(values, tolerance):
    min_counts = [0]
    for end in range(1, len(values) + 1):
        reversed_prefix = values[:end][::-1]
        ranges = zip(
            accumulate(reversed_prefix, min),
            accumulate(reversed_prefix, max),
            reversed(min_counts),
        )
        min_counts.append(
            1 + min(count for low, high, count in ranges if high - low <= 2 * tolerance)
        )
    return min_counts[-1]


@parametrize_datasets
def test_compress_series(spark, datasets, dataset):
    rows = (
        performance.compress_series(spark, datasets[dataset])
        .orderBy("start_ts")
        .collect()
    )
    daily_segments = plain.group_by_key(
        ((plain.get_series_key(row), row.start_ts.date()), row) for row in rows
    )
    daily_points = plain.group_by_key(
        ((series, ts.date()), (ts, value))
        for series, points in plain.read_clean_series(datasets[dataset]).items()
        for ts, value in points
    )
    assert daily_segments.keys() == daily_points.keys()
    for key, points in daily_points.items():
        values = [value for _, value in points]
        tolerance = (max(values) - min(values)) / 20
        assert len(daily_segments[key]) == count_min_segments(values, tolerance)
        for segment in daily_segments[key]:
            covered, points = points[: segment.n], points[segment.n :]
            assert (covered[0][0], covered[-1][0]) == (segment.start_ts, segment.end_ts)
            assert all(
                abs(float(value) - segment.level) <= float(tolerance) + 1e-6
                for _, value in covered
            )
        assert not points


@pytest.mark.parametrize("dataset", ["awkward", "sf0.01"])
def test_approx_fleet_percentiles(spark, datasets, dataset):
    groups = plain.group_by_key(
        ((series[0], series[2], period), float(value))
        for series, points in plain.read_clean_series(
            datasets[dataset], keep_idle=False
        ).items()
        for ts, value in points
        for period in (str(ts.date()), "all")
    )
    rows = performance.approx_fleet_percentiles(spark, datasets[dataset]).collect()
    assert Counter(row[:4] for row in rows) == {
        (*key, len(groups[key])): 1 for key in groups
    }
    for row in rows:
        values = np.array(groups[row[:3]])
        for quantile, actual in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert (
                (values < actual).mean() - 0.005
                <= quantile
                <= (values <= actual).mean() + 0.005
            )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.01"])
def test_approx_active_series(spark, datasets, dataset):
    groups = plain.group_by_key(
        ((row["device_type"], period), (plain.get_series_key(row), row["ts"]))
        for row in plain.read(datasets[dataset], "counter_samples")
        for period in (str(row["ts"])[:13], str(row["ts"])[:10], "all")
    )
    rows = performance.approx_active_series(spark, datasets[dataset]).collect()
    assert Counter(row[:3] for row in rows) == {
        (*key, len(groups[key])): 1 for key in groups
    }
    for row in rows:
        samples = set(groups[row[:2]])
        assert row.approx_samples == pytest.approx(len(samples), rel=0.05)
        assert row.approx_series == pytest.approx(
            len({series for series, _ in samples}), rel=0.05
        )


def segments(days):
    def sum_squared_errors(segment):
        return sum(
            (level - mean(value for _, value in segment)) ** 2 for _, level in segment
        )

    splits = range(3, len(days) - 2)
    if splits:
        split = min(
            splits,
            key=lambda i: sum_squared_errors(days[:i]) + sum_squared_errors(days[i:]),
        )
        low, high = sorted(
            mean(level for _, level in segment)
            for segment in (days[:split], days[split:])
        )
        if high > 1 + Fraction(3, 2) * low:
            return segments(days[:split]) + segments(days[split:])
    return [days]


@pytest.mark.parametrize("dataset", ["steps", "sf0.01"])
def test_level_shifts(spark, datasets, dataset, tmp_path):
    levels = {
        "tied cuts": [0, 0, 0, 5, 10, 10, 10],
        "just too small": [10, 10, 10, 16, 16, 16],
        "up and down": [1, 1, 1, 90, 90, 90, 90, 9, 9, 9],
        "brief": [1, 1, 50, 50],
    }
    step_records = [
        record(
            str(at("00:00") + day * DAY + hour * HOUR)[:13],
            None,
            float(level),
            component=name,
        )
        for name in levels
        for day, level in enumerate(levels[name])
        for hour in range(20)
    ]
    data_dir = datasets.get(dataset) or write_dataset(
        tmp_path, {"rollup_records": step_records}
    )
    expected = {}
    for series, hourly_means in plain.history(data_dir, TRAFFIC_METRICS).items():
        by_day = plain.group_by_key(
            (ts.date(), Fraction(value)) for ts, value in sorted(hourly_means.items())
        )
        days = [
            (day, mean(values)) for day, values in by_day.items() if len(values) >= 20
        ]
        for segment in segments(days) if days else []:
            expected[*series, segment[0][0], segment[-1][0], len(segment)] = fmean(
                value for _, value in segment
            )
    actual = {
        row[:-1]: row.avg_value
        for row in history.level_shifts(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("rows_per_key", [3, 1000])
def test_long_chain_forms_single_connected_component(spark, rows_per_key):
    nodes = [f"{i:02}" for i in np.random.default_rng(0).permutation(40)]
    edges = [("chain", max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges += [("other", "07", "05")]
    graphs = make_df(spark, edges, "graph string, node string, root string")
    roots = find_connected_components(graphs, ["graph"], rows_per_key)
    expected = [("chain", node, "00") for node in nodes if node != "00"]
    assert_rows(roots, "graph node root", [*expected, ("other", "07", "05")])


@pytest.mark.parametrize(
    ("ports_per_block", "pace"), [(2, 10 * MINUTE), (512, 10 * MINUTE), (3, 3 * DAY)]
)
def test_ports_are_grouped_by_correlation_over_shared_buckets(
    spark, ports_per_block, pace
):
    signal = [1, 5, 2, 8, 3, 9]
    other_signal = [7, 1, 1, 2, 9, 4]
    missing = [None] * 6
    values_by_port = {
        "a": signal + missing,
        "m": [10**13 + value / 100 for value in signal] + other_signal,
        "z": missing + [3 * value for value in other_signal],
        "opposite": [-value for value in signal] + missing,
        "too short": signal[:5] + [None] + missing,
        "flat where shared": [4] * 6 + missing + list(range(10, 18)),
        "on the threshold": missing * 5 + [1, -1, 0, 0, 0, 0, 0, 0, 0, 0],
        "with it": missing * 5 + [19, -19, 5, -5, 3, -3, 2, -2, 1, -1],
    }
    rows = [
        write(at("00:00") + step * pace, value, component=name)
        for name, values in values_by_port.items()
        for step, value in enumerate(values)
    ]
    samples = clean_samples(make_writes_df(spark, rows))
    expected = {name: (name, 1) for name in values_by_port} | dict.fromkeys(
        "amz", ("a", 3)
    )
    expected |= dict.fromkeys(["on the threshold", "with it"], ("on the threshold", 2))
    groups = find_correlated_groups(samples, ports_per_block=ports_per_block)
    assert_rows(
        groups,
        "component group_name group_size",
        [(name, *expected[name]) for name in expected],
    )


def test_injected_slowdown_root_cause_ranks_first(spark, tmp_path):
    # (baseline level, level during the slowdown) for each series.
    levels = {
        ("Port_Response", "victim"): (300, 5000),
        ("Port_IOPS", "victim"): (100, 9000),
        ("Port_IOPS", "noisy"): (100, 2000),
        ("Port_IOPS", "steady"): (5000, 5000),
        ("PHY_Short_MP", "B0.P0"): (20, 95),
        ("PHY_Short_Write_Pending_Rate", "ALL"): (10, 9),
    }
    rows = [
        write(at("10:00") + minute * MINUTE, level_pair[30 <= minute < 40], *series)
        for series, level_pair in levels.items()
        for minute in range(60)
    ]
    rows += [
        write(f"20:0{minute}", 9000, "Port_Response", "alone") for minute in range(3)
    ]
    settings = [("Port_Response", True, 1, 1500), ("PHY_Short_MP", True, 1, 70)]
    tables = {"counter_samples": add_row_numbers(rows), "metric_settings": settings}
    expected = [
        ("victim", at("10:30"), 1, "processor", "B0.P0"),
        ("victim", at("10:30"), 2, "port", "noisy"),
        ("alone", at("20:00"), None, None, None),
    ]
    causes = performance.slowdown_root_cause(spark, write_dataset(tmp_path, tables))
    assert_rows(causes, "component start_ts rank suspect_kind suspect", expected)


def test_root_cause_ranking_matches_brute_force(spark, datasets):
    data_dir = datasets["sf0.01"]
    settings = Dataset(spark, data_dir).read("metric_settings")
    samples = read_samples(spark, data_dir)
    episodes = incidents.find_breach_episodes(
        samples.where("metric = 'Port_Response'"), settings
    ).cache()
    hourly_baselines = baselines.compute_hourly_baselines(read_history(spark, data_dir))
    scores = incidents.compute_pressure_scores(
        samples, hourly_baselines, settings
    ).cache()
    scores_by_device = plain.group_by_key(
        (row[:2], row) for row in scores.where("score > 0").collect()
    )
    expected = []
    for episode in episodes.collect():
        candidates = sorted(
            (-row.score, row.metric, row.component)
            for row in scores_by_device[episode.device_type, episode.serial]
            if episode.start_ts - 10 * MINUTE < row.slot <= episode.end_ts
            and (row.metric, row.component) != ("Port_IOPS", episode.component)
        )
        top_candidates = [
            (name,)
            for _, name in dict.fromkeys(candidate[1:] for candidate in candidates)
        ][:2]
        ranked = add_row_numbers(top_candidates) or [(None, None)]
        expected += [
            (episode.serial, episode.component, episode.start_ts, *entry)
            for entry in ranked
        ]
    causes = incidents.rank_root_causes(episodes, scores, top=2)
    assert len(expected) > 20
    assert_rows(causes, "serial component start_ts rank suspect", expected)
    spark.catalog.clearCache()
