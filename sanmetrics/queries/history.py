"""Trend queries and models trained on historical data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sanmetrics.analytics import baselines, forecast, load, response_model, trends
from sanmetrics.functions.numbers import decimals_to_doubles
from sanmetrics.model import (
    DAY,
    IOPS,
    PORT_KEY,
    PORT_METRICS,
    SERIES_KEY,
    TRAFFIC_METRICS,
)
from sanmetrics.plans import models
from sanmetrics.queries import AS_OF
from sanmetrics.queries.inputs import read_history, read_samples
from sanmetrics.session import checkpoint
from sanmetrics.sources.dataset import Dataset
from sanmetrics.sources.warehouse import Warehouse


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' daily mean with the mean of the same hours one week earlier."""
    return trends.compare_week_over_week(read_history(spark, data_dir))


def capacity_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a linear trend per series and project when it will cross the alert limit.

    Load metrics breach the limit by rising; optical power breaches it by falling.
    """
    settings = Dataset(spark, data_dir).read("metric_settings")
    current_hour = as_of.replace(minute=0, second=0, microsecond=0)
    return trends.fit_trend_lines(read_history(spark, data_dir), settings, current_hour)


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each traffic series at sustained level shifts, such as after a host migration."""
    return trends.detect_level_shifts(read_history(spark, data_dir, TRAFFIC_METRICS))


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days_back: int = 3
) -> DataFrame:
    """Score today and the prior ``days_back`` days against each series' hour-of-day baseline."""
    scoring_start = as_of.date() - days_back * DAY
    training = read_history(spark, data_dir, before=scoring_start)
    hourly_baselines = models.train_baselines(
        Warehouse.scratch(spark), training, scoring_start
    )
    return baselines.score_anomalies(
        read_history(spark, data_dir, since=scoring_start), hourly_baselines
    )


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast yesterday's hourly traffic from earlier days and join it to the actuals."""
    forecast_date = as_of.date() - DAY
    training = read_history(spark, data_dir, TRAFFIC_METRICS, before=forecast_date)
    actuals = read_history(
        spark,
        data_dir,
        TRAFFIC_METRICS,
        since=forecast_date,
        before=forecast_date + DAY,
    )
    forecasts = checkpoint(
        forecast.with_actuals(forecast.forecast_day(training, forecast_date), actuals)
    )
    Warehouse.scratch(spark).report(
        "forecast_error", forecast.compute_forecast_errors(forecasts)
    )
    return forecasts.select(*SERIES_KEY, "bucket_start", "actual", "naive", "forecast")


def response_time_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict today's port response times from load and return them with the actuals."""
    warehouse = Warehouse.scratch(spark)
    today = as_of.date()
    training = load.pivot_port_metrics(
        read_samples(spark, data_dir, PORT_METRICS, before=today)
    )
    holdout = load.pivot_port_metrics(
        read_samples(spark, data_dir, PORT_METRICS, since=today)
    )
    model = models.train_response_model(warehouse, training, today)
    predictions = checkpoint(response_model.predict(holdout.where("busy"), model))
    warehouse.report(
        "response_model_error", response_model.compute_prediction_errors(predictions)
    )
    return decimals_to_doubles(predictions.drop("busy"))


def workload_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster array ports by daily load profile, such as business hours or nightly batch."""
    history = read_history(spark, data_dir, [IOPS])
    clustered = models.train_workload_clusters(
        Warehouse.scratch(spark), history, as_of.date()
    )
    return clustered.select(
        *PORT_KEY, col("level").alias("avg_iops"), "cluster", "distance"
    )
