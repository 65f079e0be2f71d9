"""Run vectorized functions on size-limited Arrow batches, and access shared storage from tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sanmetrics.session import set_defaults

# Intermediate arrays are many times larger than the input text, so batches must be small.
BATCH_SIZE_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Columns = Mapping[str, object]


def limit_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the user has configured it."""
    set_defaults(spark, BATCH_SIZE_CONF)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches and cast its output to ``schema``."""
    limit_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of one or more complete groups, sorted by ``group_col``.

    The caller must ensure that group sizes are bounded.
    """
    sorted_df = df.repartition(group_col).sortWithinPartitions(group_col)
    return map_partitions(
        sorted_df,
        lambda batches: map(func, _rebatch_by_group(batches, group_col)),
        schema,
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_col: str
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if buffered:
            last_key = buffered[-1][group_col][-1].as_py()
            split_idx = int(
                np.searchsorted(batch[group_col].to_numpy(), last_key, "right")
            )
            if split_idx < batch.num_rows:
                yield pa.concat_batches([*buffered, batch.slice(0, split_idx)])
                buffered, batch = [], batch.slice(split_idx)
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def build_list_array(
    parent_indices: np.ndarray, n_lists: int, **fields: object
) -> pa.ListArray:
    """Build lists of structs from flat ``fields``, grouped by ascending ``parent_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)


def build_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``values`` delimited by ``bounds``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return FileSystem.from_uri("/" + uri.removeprefix("file:").lstrip("/"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
