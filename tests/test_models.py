"""Tests that evaluate models on held-out data."""

from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from sanmetrics.analytics import clusters, forecast, response_model
from sanmetrics.model import DAY, HOUR, MINUTE, SERIES_SCHEMA, TRAFFIC_METRICS
from sanmetrics.plans import models
from sanmetrics.queries import history
from sanmetrics.queries.inputs import read_history
from tests import plain
from tests.builders import at, make_df, collect_row_counts

FORECAST_DAY = datetime(2024, 2, 29)
TODAY = datetime(2024, 3, 1)
POINT_SCHEMA = (
    "device_type string, serial string, component string, ts timestamp, iops double, "
    "kbps double, response double, busy boolean"
)


@pytest.mark.parametrize(("dataset", "allowed"), [("awkward", None), ("sf0.1", 0.95)])
def test_forecast_outperforms_seasonal_naive_baseline(
    spark, datasets, dataset, allowed
):
    rows = history.hourly_load_forecast(spark, datasets[dataset]).collect()
    expected, scales = {}, {}
    for series_key, hourly_values in plain.history(
        datasets[dataset], TRAFFIC_METRICS
    ).items():
        train_values = {
            ts: hourly_values[ts] for ts in sorted(hourly_values) if ts < FORECAST_DAY
        }
        if len(train_values) >= 72:
            scales[series_key] = 1 + fmean(map(abs, train_values.values()))
            latest = {ts.hour: value for ts, value in train_values.items()}
            for hour in range(24):
                ts = FORECAST_DAY + hour * HOUR
                expected[*series_key, ts] = hourly_values.get(ts), latest.get(
                    hour, hourly_values[max(train_values)]
                )
    assert {row[:5]: (row.actual, row.naive) for row in rows} == expected
    assert len(rows) == len(expected) and all(
        0 <= row.forecast < np.inf for row in rows
    )

    def sum_scaled_errors(column):
        rows_with_actuals = [row for row in rows if row.actual is not None]
        return sum(
            abs(row[column] - row.actual) / scales[row[:4]] for row in rows_with_actuals
        )

    assert allowed is None or sum_scaled_errors(
        "forecast"
    ) <= allowed * sum_scaled_errors("naive")


def test_future_data_does_not_leak_into_forecast(spark, datasets):
    history_df = read_history(spark, datasets["sf0.01"], TRAFFIC_METRICS)
    train_df = history_df.where(col("bucket_start") < FORECAST_DAY)
    first, second = (
        forecast.forecast_day(df, FORECAST_DAY.date()) for df in (history_df, train_df)
    )
    assert collect_row_counts(first, *first.columns[:-1]) == collect_row_counts(
        second, *first.columns[:-1]
    )


def test_response_model_halves_mae_of_mean_baseline(spark, datasets):
    readings = plain.group_by_key(
        ((*series_key[:2], series_key[3], ts), float(value))
        for series_key, points in plain.read_clean_series(datasets["sf0.01"]).items()
        if series_key[2] in ("Port_IOPS", "Port_KBPS", "Port_Response")
        for ts, value in points
    )
    complete_readings = {
        key: values for key, values in readings.items() if len(values) == 3
    }
    points = [
        (*key, *values)
        for key, values in complete_readings.items()
        if values[0] > 0 and values[2] >= 0
    ]
    train_mean = fmean(point[-1] for point in points if point[3] < TODAY)
    rows = history.response_time_model(spark, datasets["sf0.01"]).collect()
    assert sorted(row[:-1] for row in rows) == sorted(
        point for point in points if point[3] >= TODAY
    )
    model_mae = fmean(abs(row.response - row.expected_response) for row in rows)
    assert model_mae <= 0.5 * fmean(abs(row.response - train_mean) for row in rows)


def test_stored_response_model_scores_unseen_ports_despite_outlier(spark, warehouse):
    def make_point(serial, component, ts, iops, response):
        return "array", serial, component, ts, iops, 8 * iops, response, True

    train_rows = [
        make_point(
            serial,
            "seen",
            at("00:00") + step * MINUTE,
            10.0 * step,
            200.0 + slope * 10 * step,
        )
        for serial, slope in (("fast", 0.1), ("slow", 0.9))
        for step in range(1, 200)
    ]
    train_rows.append(make_point("wild", "seen", at("00:00"), 9e13, 9e13))
    ports = [("slow", "seen"), ("slow", "new"), ("fast", "seen"), ("new", "new")]
    test_df = make_df(
        spark,
        [make_point(*port, at("00:00") + DAY, 1000.0, 0.0) for port in ports],
        POINT_SCHEMA,
    )
    points_df = make_df(spark, train_rows, POINT_SCHEMA).unionByName(test_df)

    model = models.train_response_model(warehouse, points_df, before=date(2024, 1, 2))
    predictions = {
        row[1:3]: row.expected_response
        for row in response_model.predict(test_df, model).collect()
    }
    assert [predictions[port] for port in ports[:3]] == pytest.approx(
        [1100, 1100, 300], rel=0.02
    )
    assert 300 < predictions["new", "new"] < 1100

    empty_model = models.train_response_model(
        warehouse, points_df, before=date(2024, 1, 1)
    )
    assert collect_row_counts(
        response_model.predict(test_df, empty_model), "expected_response"
    ) == {(None,): 4}


def test_workload_clusters(spark, datasets):
    profiles, avg_iops_by_port = {}, {}
    for series_key, hourly_values in plain.history(
        datasets["sf0.01"], ["Port_IOPS"]
    ).items():
        values_by_hour = plain.group_by_key(
            (ts.hour, value) for ts, value in hourly_values.items()
        )
        means = np.array(
            [fmean(values) for _, values in sorted(values_by_hour.items())]
        )
        if len(means) == 24 and means.mean() > 0:
            port = (*series_key[:2], series_key[3])
            profiles[port], avg_iops_by_port[port] = means / means.mean(), means.mean()
    rows = history.workload_clusters(spark, datasets["sf0.01"]).collect()
    assert {row[:3]: row.avg_iops for row in rows} == pytest.approx(avg_iops_by_port)

    points = np.array([profiles[row[:3]] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(labels)
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    rerun_rows = history.workload_clusters(spark, datasets["sf0.01"]).collect()
    assert {row[:3]: row.cluster for row in rerun_rows} == {
        row[:3]: row.cluster for row in rows
    }


def test_rare_profiles_get_separate_clusters_in_imbalanced_data(spark, warehouse):
    peak_hours = {f"common {index}": 3 for index in range(3000)} | {
        "a": 9,
        "b": 15,
        "c": 21,
    }
    rows = [
        (
            "array",
            "1",
            "Port_IOPS",
            component,
            at(f"{hour:02}:00"),
            scale * (1.0 + 9 * (hour == peak_hour)),
        )
        for scale, (component, peak_hour) in enumerate(peak_hours.items(), 1)
        for hour in range(24)
    ]
    hourly_df = make_df(
        spark, rows, f"{SERIES_SCHEMA}, bucket_start timestamp, value double"
    )
    profiles_df = clusters.build_daily_profiles(hourly_df)
    first, second = (
        clusters.cluster_profiles(profiles_df.repartition(n)) for n in (1, 7)
    )
    assert collect_row_counts(first, "cluster") == {
        (0,): 3000,
        (1,): 1,
        (2,): 1,
        (3,): 1,
    }
    assert collect_row_counts(first, "component", "cluster") == collect_row_counts(
        second, "component", "cluster"
    )

    models.train_workload_clusters(warehouse, hourly_df, date(2024, 1, 2))
    stored_profiles = warehouse.workload_profiles.read().orderBy("cluster").collect()
    assert [np.argmax(row.mean_profile) for row in stored_profiles] == [3, 9, 15, 21]
