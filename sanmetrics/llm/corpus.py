"""Shared Spark helpers for corpus operators: row keys, exact duplicates and running totals."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from sanmetrics.operators.skew import salted_join
from sanmetrics.session import (
    TEXT_TASK_SIZES,
    broadcast_if_small,
    checkpoint,
    configure,
)
from sanmetrics.sources.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    configure(spark, TEXT_TASK_SIZES)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path``, computing it first if it has no ``_SUCCESS`` marker.

    Never deletes data. Raises ``FileExistsError`` if data files exist without the marker.
    """
    folder = Folder(spark, path)
    if not folder.has("_SUCCESS"):
        if folder.matching("[^_.]*"):
            raise FileExistsError(
                f"{folder.uri} holds files of an unfinished or foreign table"
            )
        # With the default attempt ID, Hadoop would also commit leftover output from a killed job.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        compute().write.mode("append").options(**write_options).parquet(path)
    return spark.read.parquet(path)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 25% held out from training; false for a null ID."""
    return (crc32(col(doc_id).cast("string").cast("binary")) % 4).eqNullSafe(2)


def utf8_bytes(text: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def is_unique(df: DataFrame, column: str) -> bool:
    """Return whether a column has no nulls and no duplicates."""
    value_counts = df.groupBy(column).count()
    return value_counts.where(col(column).isNull() | (col("count") > 1)).isEmpty()


def add_row_key(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row as a unique ``key``, its ``text``, and a ``row`` struct of other columns.

    The ID is used as the key if all IDs are non-null and unique. Otherwise surrogate keys are
    assigned in ID order, with nulls last and ties broken by text hash, so that every row is a
    separate document. Nesting columns in ``row`` avoids name collisions with intermediate columns.
    """
    packed = df.select(
        col(id_column).cast("long").alias("key"),
        col(text_column).cast("string").alias("text"),
        struct("*").dropFields(text_column).alias("row"),
    )
    if is_unique(packed, "key"):
        # Joins add no null filter on a non-nullable key, so they can all reuse one text shuffle.
        return packed.withColumn("key", coalesce("key", lit(0)))
    sort_cols = [asc_nulls_last("key"), "content", "place"]
    tiebreakers = {"content": xxhash64("text"), "place": monotonically_increasing_id()}
    sorted_df = checkpoint(packed.withColumns(tiebreakers)).orderBy(*sort_cols)
    return checkpoint(
        sorted_df.select(monotonically_increasing_id().alias("key"), "text", "row")
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *extra_cols: str, text_column: str = "text"
) -> DataFrame:
    """Undo ``add_row_key``, selecting the columns of ``original_df`` followed by ``extra_cols``.

    Extra columns replace any original columns with the same name.
    """
    columns = [
        (col("text") if name.lower() == text_column else col("row")[name]).alias(name)
        for name in original_df.columns
        if name.lower() not in extra_cols
    ]
    return df.select(*columns, *extra_cols)


def exclude_keys(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows whose ``key`` appears in ``excluded_df``."""
    return df.join(
        broadcast_if_small(checkpoint(excluded_df.select("key"))), "key", "left_anti"
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each key's ``n_bytes`` and ``original``, the minimum key with identical text."""
    digest = unhex(sha2(utf8_bytes(), 256)).alias("digest")
    digests = checkpoint(
        docs.select("key", digest, length(utf8_bytes()).alias("n_bytes"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("key").alias("original"), count("*").alias("n_rows")
    )
    return checkpoint(salted_join(digests, groups, ["digest"]).drop("digest"))


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, sorted by ascending ID within and across partitions."""
    partitioned = add_row_key(docs.select("doc_id", "text")).repartitionByRange("key")
    doc_id = col("row.doc_id").cast("long").alias("doc_id")
    return partitioned.sortWithinPartitions("key").select(doc_id, "text")


def partition_offset(column: str) -> Column:
    """Sum ``column`` over all preceding partitions. Expects one row per ``part``."""
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding), lit(0))
