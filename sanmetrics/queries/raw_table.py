"""Queries on the raw table and its summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sanmetrics.operators import raw_table
from sanmetrics.operators.raw_table import RAW_COLUMNS, SUMMARY_COLUMNS
from sanmetrics.plans import summaries
from sanmetrics.plans.maintenance import purge_raw_rows
from sanmetrics.queries import AS_OF, IMPORT, RUN
from sanmetrics.sources.dataset import Dataset
from sanmetrics.sources.tables import LOAD_ID
from sanmetrics.sources.warehouse import Warehouse


def raw_days(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """List each day in the raw table with its table suffix and closed and single-day flags."""
    return raw_table.day_overview(
        Dataset(spark, data_dir).read("raw_rows"), as_of.date()
    )


def raw_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Purge all but today's rows from a scratch copy of the raw table and return the result."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_rows.append(Dataset(spark, data_dir).read("raw_rows"), IMPORT)
    purge_raw_rows(warehouse, as_of.date(), delete=True)
    return warehouse.raw_rows.read().select(*RAW_COLUMNS)


def purge_safety_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the series-hours that have no summary and would be lost in a purge."""
    dataset = Dataset(spark, data_dir)
    return raw_table.find_unsummarized_hours(
        dataset.read("raw_rows"), dataset.read("hour_summaries"), as_of.date()
    )


def summarize_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing hourly summaries from the raw table and return all hourly summaries."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.hour_summaries.append(dataset.read("hour_summaries"), IMPORT)
    summaries.summarize_hours(warehouse, dataset.read("raw_rows"), RUN)
    return _with_inserted_flag(warehouse.hour_summaries.read())


def upsert_hour_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert integer-rounded hourly summaries from the raw table and return the merged table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.hour_summaries.append(dataset.read("hour_summaries"), IMPORT)
    summaries.upsert_hours(warehouse, dataset.read("raw_rows"), RUN)
    action = when(col(LOAD_ID) != RUN, "kept").when(col("updated"), "updated")
    stored_summaries = warehouse.hour_summaries.read()
    return stored_summaries.select(
        *SUMMARY_COLUMNS, action.otherwise("inserted").alias("action")
    )


def daily_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the nightly backfill of the raw table's closed days and return all daily summaries."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.hour_summaries.append(dataset.read("hour_summaries"), IMPORT)
    warehouse.day_summaries.append(dataset.read("day_summaries"), IMPORT)
    summaries.backfill_days(warehouse, dataset.read("raw_rows"), as_of.date(), RUN)
    return _with_inserted_flag(warehouse.day_summaries.read())


def _with_inserted_flag(stored_summaries: DataFrame) -> DataFrame:
    return stored_summaries.select(
        *SUMMARY_COLUMNS, (col(LOAD_ID) == RUN).alias("inserted")
    )
