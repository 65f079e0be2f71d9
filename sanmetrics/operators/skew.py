"""Mitigate data skew by splitting keys that have too many rows for one task.

Skewed keys are detected by counting rows up front. There can be only a few of them, and if there
are none, the query plan has no skew handling.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from sanmetrics.session import broadcast_if_small, checkpoint, shuffle_partitions

ROWS_PER_KEY = 100_000


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], order: str, rows_per_key: int = ROWS_PER_KEY
) -> DataFrame:
    """Add a ``block`` that splits skewed keys into even ``order`` ranges; null for other keys."""
    key_counts = df.groupBy(*keys).count()
    skewed_keys = checkpoint(key_counts.where(col("count") > rows_per_key))
    if skewed_keys.isEmpty():
        return df.withColumn("block", lit(None).cast("int"))
    skewed_keys = broadcast_if_small(skewed_keys)
    partitioned = df.join(skewed_keys, list(keys), "left_semi").repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, order
    )
    # Range boundaries are sampled, so checkpoint to keep them stable across repeated reads.
    skewed_rows = checkpoint(partitioned.withColumn("block", spark_partition_id()))
    non_skewed_rows = df.join(skewed_keys, list(keys), "left_anti")
    return non_skewed_rows.unionByName(skewed_rows, allowMissingColumns=True)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_key: int = ROWS_PER_KEY,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting the skewed keys.

    The ``n_rows`` column of ``lookup`` gives the number of matching rows in ``df``.
    """
    lookup = checkpoint(
        lookup.withColumn("n_salts", ceil(col("n_rows") / rows_per_key))
    )
    skewed_keys = lookup.where(col("n_salts") > 1).select(*keys, "n_salts").distinct()
    if not skewed_keys.isEmpty():
        salt = coalesce(pmod(xxhash64(*df.columns), "n_salts"), lit(0))
        df = df.join(broadcast_if_small(skewed_keys), list(keys), "left").withColumn(
            "salt", salt
        )
        lookup = lookup.withColumn(
            "salt", explode(sequence(lit(0), col("n_salts") - 1))
        )
        keys = [*keys, "salt"]
    return df.join(broadcast_if_small(lookup), list(keys)).drop(
        "n_rows", "n_salts", "salt"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    max_rows: int = ROWS_PER_KEY,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key.

    Uses a broadcast join if ``lookup`` has at most ``max_rows`` rows, otherwise a salted join.
    Join keys must not be null. Both sides may be read more than once.
    """
    maybe_broadcast = broadcast_if_small(lookup, max_rows)
    if maybe_broadcast is not lookup:
        return df.join(maybe_broadcast, list(keys), how)
    # A skewed key must be salted even if it has no match in the lookup.
    key_counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    with_counts = key_counts.join(
        lookup.withColumn("has_partner", lit(True)), list(keys), "left"
    )
    joined = salted_join(df, with_counts, keys, max_rows)
    return (joined if how == "left" else joined.where("has_partner")).drop(
        "has_partner"
    )
