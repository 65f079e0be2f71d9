"""Partitioned Parquet tables whose writes can be retried after a failure.

A table is a plain Parquet directory and supports one writer at a time. Data is modified only
through Spark's append mode and dynamic partition overwrite.
"""

import json
import re
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StringType, StructType

from sanmetrics.operators.merges import anti_join, upsert
from sanmetrics.session import cached
from sanmetrics.sources.folders import Folder

# Every stored row records the ID of the load that wrote it.
LOAD_ID = "load_id"
DEFAULT_LOAD_ID = "job"
# Readers cannot split a row group, and Parquet's default of 128 MB holds many millions of rows.
ROWS_PER_GROUP = 250_000

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    """Tag every row of ``df`` with ``load_id``."""
    return df.withColumn(LOAD_ID, lit(load_id))


class Table:
    """A partitioned Parquet table with a declared ``schema``.

    ``partitions`` maps each partition column to the expression used to derive it when the input
    lacks that column. The input may also omit the ``optional`` columns, which default to null.

    Input that is ``in_time_order`` touches few partitions per task, so it skips the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitions: Mapping[str, Column],
        optional: Sequence[str] = (),
        in_time_order: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.partitions = list(partitions)
        self._in_time_order = in_time_order
        self._folder = Folder(spark, path)
        self._defaults = {name: lit(None) for name in optional}
        self._defaults |= {**partitions, LOAD_ID: lit(DEFAULT_LOAD_ID)}

    def read(
        self, days: Iterable[date] | None = None, **filters: str | int | date
    ) -> DataFrame:
        """Read the stored rows, optionally restricted by ``days`` and partition ``filters``."""
        paths = self._folders(days)
        if not paths:
            return self._no_rows
        storage_schema = self._no_rows.schema
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        df = reader.parquet(*paths).where(col(LOAD_ID).isNotNull())
        for name in self.partitions:
            if storage_schema[name].dataType == StringType():
                # Spark reads an empty string partition value back as null.
                df = df.withColumn(name, coalesce(name, lit("")))
        for name, value in filters.items():
            df = df.where(col(name) == value)
        return df

    def read_for_update(
        self, days: Iterable[date] | None = None, **filters: str
    ) -> DataFrame:
        """Complete any interrupted rewrites, then :meth:`read` the table."""
        self._finish_rewrites()
        return self.read(days, **filters)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read all stored rows in the partitions touched by ``df``, ready for an update."""
        return (
            self._read_keys(self._keys_of(df)) if self._folder.has() else self._no_rows
        )

    def create_day(self, day: date) -> None:
        """Ensure the directory for ``day`` exists. The table must be partitioned only by day."""
        if self.partitions != ["day"]:
            raise ValueError(f"{self.path} is not partitioned by day alone")
        self._folder.make(f"day={day}")

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append ``rows`` idempotently per ``load_id``, preserving duplicates in the input."""
        if not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(
                f"a load name takes letters, digits, '_', '.' and '-': {load_id!r}"
            )
        started_marker = f"_loads/{load_id}.started"
        done_marker = f"_loads/{load_id}.done"
        if self._folder.has(done_marker):
            return
        self._finish_rewrites()
        rows = self._conform(with_load_id(rows, load_id))
        if self._folder.has(started_marker):
            rows = rows.exceptAll(
                self._conform(self.read().where(col(LOAD_ID) == load_id))
            )
        else:
            self._folder.mark(started_marker)
        self.add(rows)
        self._folder.rename(started_marker, done_marker)

    def add(self, df: DataFrame, in_time_order: bool = False) -> None:
        """Append ``df``. A retry may write duplicates, so readers must tolerate them."""
        self._finish_rewrites()
        self._write(self._arrange(df, in_time_order or self._in_time_order), "append")

    def next_number(self) -> int:
        """Return the next value of this table's strictly increasing sequence."""
        counter = self._folder.counter("number")
        counter.raise_to(next_value := counter.value() + 1)
        return next_value

    def insert_if_absent(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows with new keys (first write wins). Each key must map to a single partition."""
        if not self._folder.has():
            self.overwrite(df)
            return
        with cached(self._conform(df)) as incoming_df:
            if partition_keys := self._keys_of(incoming_df):
                new_df = anti_join(incoming_df, self._read_keys(partition_keys), keys)
                self._write(self._rebalance(new_df), "append")

    def upsert(
        self, df: DataFrame, keys: Sequence[str], in_time_order: bool = False
    ) -> None:
        """Upsert ``df``, replacing all stored rows with matching ``keys`` (last write wins)."""
        self.merge(
            df,
            lambda stored_df, incoming_df: upsert(stored_df, incoming_df, keys),
            in_time_order,
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        in_time_order: bool = False,
    ) -> DataFrame:
        """Rewrite the partitions touched by ``df`` as ``combine(stored_df, df)`` and return them.

        If the table does not exist yet, ``df`` is written without calling ``combine``.
        """
        if not self._folder.has():
            self.overwrite(df, in_time_order)
            return self.read()
        with cached(self._conform(df)) as incoming_df:
            if partition_keys := self._keys_of(incoming_df):
                self._stage_and_publish(
                    combine(self._read_keys(partition_keys), incoming_df)
                )
        return self._read_keys(partition_keys)

    def overwrite(self, df: DataFrame, in_time_order: bool = False) -> None:
        """Overwrite the partitions touched by ``df``. ``df`` must not be derived from them."""
        self._finish_rewrites()
        self._write(self._arrange(df, in_time_order), "overwrite")

    def replace(
        self,
        stale_df: DataFrame,
        df: DataFrame,
        in_time_order: bool = False,
        may_empty: bool = True,
    ) -> None:
        """Clear the partitions of ``stale_df`` and overwrite those of ``df``.

        Unlike in :meth:`overwrite`, ``df`` may be derived from ``stale_df``.

        Finding the partitions left empty requires scanning both the old and the new rows.
        Set ``may_empty=False`` if ``df`` is guaranteed to cover every partition of ``stale_df``.
        """
        self._finish_rewrites()
        if not may_empty:
            self._stage_and_publish(df, in_time_order=in_time_order)
        elif partition_keys := self._keys_of(stale_df):
            self._stage_and_publish(df, partition_keys, in_time_order)
        else:
            self.overwrite(df, in_time_order)

    def _stage_and_publish(
        self,
        df: DataFrame,
        partition_keys: Sequence[str] = (),
        in_time_order: bool = False,
    ) -> None:
        """Write ``df`` to a staging directory, then overwrite the target partitions from it.

        Overwrites are not atomic, so data derived from its own target must be staged first.

        Dynamic overwrite also skips partitions with no rows. Any such partition in
        ``partition_keys`` gets a placeholder row with a null load ID, which :meth:`read` ignores.
        """
        with self._folder.working_folder("_staged") as staging_dir:
            self._arrange(df, in_time_order).write.parquet(f"{self.path}/{staging_dir}")
            if partition_keys and (
                empty_keys := set(partition_keys)
                - set(self._keys_of(self._staged_rows(staging_dir)))
            ):
                placeholders = self._partitions_of(sorted(empty_keys))
                placeholders.write.mode("append").parquet(f"{self.path}/{staging_dir}")
            self._folder.mark(f"{staging_dir}/_READY")
            self._publish(staging_dir)

    def _staged_rows(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self._no_rows.schema).parquet(
            f"{self.path}/{staging_dir}"
        )

    def _publish(self, staging_dir: str) -> None:
        self._write(self._staged_rows(staging_dir), "overwrite")
        self._folder.rename(f"{staging_dir}/_READY", f"{staging_dir}/_PUBLISHED")

    def _finish_rewrites(self) -> None:
        for marker in self._folder.matching("_staged/*/_READY"):
            self._publish(marker.removesuffix("/_READY"))

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        # With the default attempt ID, Hadoop would also commit leftover output from a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer = writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
        writer.partitionBy(*self.partitions).parquet(self.path)

    def _arrange(self, df: DataFrame, in_time_order: bool) -> DataFrame:
        df = self._conform(df)
        return df if in_time_order else self._rebalance(df)

    def _rebalance(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones are split across tasks."""
        return df.hint("rebalance", *self.partitions)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the storage schema."""
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        ]
        derived_columns = [name for name in self.partitions if name not in self.columns]
        return self._with_defaults(df).selectExpr(
            *cast_exprs, LOAD_ID, *derived_columns
        )

    def _with_defaults(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        missing_columns = {
            name: value
            for name, value in self._defaults.items()
            if name not in input_columns
        }
        return df.withColumns(missing_columns)

    @cached_property
    def _no_rows(self) -> DataFrame:
        empty_df = self.spark.range(0).selectExpr(
            *(f"NULL AS {name}" for name in self.columns)
        )
        return self._conform(empty_df).limit(0)

    def _folders(self, days: Iterable[date | str | None] | None) -> list[str]:
        """Return the paths to read, pruned to ``days`` to avoid listing other partitions' files."""
        if days is None or "day" not in self.partitions:
            return [self.path] if self._folder.has() else []
        parent_glob = "".join(
            f"{name}=*/" for name in self.partitions[: self.partitions.index("day")]
        )
        day_values = ",".join(str(day or _NULL_PARTITION) for day in days)
        return [
            f"{self.path}/{subdir}"
            for subdir in self._folder.matching(f"{parent_glob}day={{{day_values}}}")
        ]

    def _key(self) -> Column:
        return to_json(struct(*self.partitions))

    def _keys_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition keys of ``df`` as JSON strings.

        The result stays small because it grows with the date range, not the row count.
        """
        partitions_df = self._with_defaults(df).select(*self.partitions).distinct()
        return [key for (key,) in partitions_df.select(self._key()).collect()]

    def _read_keys(self, partition_keys: list[str]) -> DataFrame:
        days = {json.loads(key).get("day") for key in partition_keys}
        return self.read_for_update(days).where(self._key().isin(partition_keys))

    def _partitions_of(self, partition_keys: list[str]) -> DataFrame:
        schema = self._no_rows.select(*self.partitions).schema
        keys_df = self.spark.range(1).select(explode(lit(partition_keys)).alias("key"))
        return keys_df.select(from_json("key", schema).alias("partition")).select(
            "partition.*"
        )
