"""Grouping helper for sort-based aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def aggregate_by(
    df: DataFrame, keys: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggs)`` for sort-based aggregates, such as lists or a struct max.

    Spark compares only the first sort key cheaply. Series key columns often tie, so a hash of
    all keys is used as the first grouping key.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("key_hash"), *keys).agg(*aggs).drop("key_hash")
    )
