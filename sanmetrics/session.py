"""Spark session configuration and the shared directory for checkpoints and scratch tables."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_BROADCAST_ROWS = 100_000
STORED_BYTES_PER_PARTITION = 4 * 2**20
ROWS_PER_PARTITION = 500_000

# A counter takes a few bytes on disk but a few hundred in a sort or a hash table. These sizes
# give each task a few hundred thousand rows, which it can process without spilling.
COUNTER_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "3m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Hashes and archives expand to millions of rows per split but span only a few days. With one
    # open writer per day, a task can write rows without buffering and sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
TEXT_TASK_SIZES = COUNTER_TASK_SIZES | {
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "0",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches run the same plans repeatedly; these settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("sanmetrics")
    builder = builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(
    spark: SparkSession, task_sizes: Mapping[str, str] = COUNTER_TASK_SIZES
) -> SparkSession:
    """Configure an existing session for this library.

    Device timestamps have no time zone. The session must use UTC; otherwise day boundaries would
    shift and timestamps inside a daylight-saving gap would be invalid.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    set_defaults(spark, task_sizes)
    if is_local(spark):
        set_defaults(
            spark, {SHUFFLE_SETTING: str(spark.sparkContext.defaultParallelism)}
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` as defaults, replacing earlier defaults but preserving user overrides."""
    for key, value in settings.items():
        applied_default_key = f"sanmetrics.default.{key}"
        if spark.conf.get(key, None) in (
            None,
            spark.conf.get(applied_default_key, None),
        ):
            spark.conf.set(key, value)
            spark.conf.set(applied_default_key, value)


def scale_shuffle_partitions(
    spark: SparkSession, stored_bytes: int = 0, n_rows: int = 0
) -> None:
    """Raise the initial shuffle partition count to fit ``stored_bytes`` of counters or ``n_rows``.

    Adaptive query execution coalesces small partitions but never splits those of an aggregation.
    """
    n_partitions = math.ceil(
        max(stored_bytes / STORED_BYTES_PER_PARTITION, n_rows / ROWS_PER_PARTITION)
    )
    if n_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None) or shuffle_partitions(spark)
    ):
        set_defaults(spark, {INITIAL_PARTITIONS_SETTING: str(n_partitions)})


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_SETTING))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be set except in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sanmetrics-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/sanmetrics-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` across actions. Lineage is preserved, so lost blocks can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``max_rows``. Assumes narrow rows."""
    return broadcast(rows) if rows.offset(max_rows).isEmpty() else rows
