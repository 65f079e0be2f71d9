"""Merge new rows into existing rows by key. Key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``."""
    # A struct key makes the join null-safe and lets it reuse the shuffle from distinct().
    join_key = struct(*keys)
    right_keys = right.select(join_key.alias("whole_key")).distinct()
    return (
        left.withColumn("whole_key", join_key)
        .join(right_keys, "whole_key", "left_anti")
        .drop("whole_key")
    )


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all ``updates`` plus the ``existing`` rows with no matching key in ``updates``."""
    return anti_join(existing, updates, keys).unionByName(updates)
