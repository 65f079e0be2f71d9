"""Readers for clean samples and hourly history, the derived inputs to most queries.

Metric and date filters are applied here, on the source columns, to allow predicate pushdown.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sanmetrics.operators.records import hourly_history
from sanmetrics.operators.samples import clean_samples
from sanmetrics.sources.dataset import Dataset


def read_samples(
    spark: SparkSession,
    data_dir: str,
    metrics: Iterable[str] | None = None,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Read and clean a dataset's samples."""
    writes = Dataset(spark, data_dir).read("counter_samples")
    return clean_samples(_filter_time_range(writes, "ts", since, before), metrics)


def read_history(
    spark: SparkSession,
    data_dir: str,
    metrics: Iterable[str] | None = None,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Read a dataset's historical hourly means."""
    records = Dataset(spark, data_dir).read("rollup_records")
    return hourly_history(
        _filter_time_range(records, "check_date", since, before), metrics
    )


def _filter_time_range(
    df: DataFrame, time_column: str, since: date | None, before: date | None
) -> DataFrame:
    """Filter rows to the range ``[since, before)``.

    ``time_column`` may hold timestamps or strings, since valid time strings sort chronologically.
    """
    if since:
        df = df.where(col(time_column) >= since.isoformat())
    return df.where(col(time_column) < before.isoformat()) if before else df
