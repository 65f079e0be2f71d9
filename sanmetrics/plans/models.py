"""Jobs that train models and save them to the warehouse, one version per training day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from sanmetrics.analytics import baselines, clusters, response_model
from sanmetrics.sources.tables import Table
from sanmetrics.sources.warehouse import Warehouse


def train_baselines(
    warehouse: Warehouse, history: DataFrame, before: date
) -> DataFrame:
    """Compute, save and return the baseline of each series per hour of day."""
    training = history.where(to_date("bucket_start") < before)
    return _save_model(
        warehouse.baselines, baselines.compute_hourly_baselines(training), before
    )


def train_response_model(
    warehouse: Warehouse, points: DataFrame, before: date
) -> DataFrame:
    """Fit the response time model on the busy ``points``, then save and return it."""
    training = points.where(col("busy") & (to_date("ts") < before))
    return _save_model(warehouse.response_models, response_model.fit(training), before)


def train_workload_clusters(
    warehouse: Warehouse, history: DataFrame, day: date
) -> DataFrame:
    """Cluster ports by one metric's ``history``, and save each cluster's mean profile."""
    clustered = clusters.cluster_profiles(clusters.build_daily_profiles(history))
    _save_model(
        warehouse.workload_profiles, clusters.compute_mean_profiles(clustered), day
    )
    return clustered


def _save_model(table: Table, model: DataFrame, day: date) -> DataFrame:
    table.overwrite(model.withColumn("trained_on", lit(day)))
    return table.read(trained_on=day).select(*model.columns)
