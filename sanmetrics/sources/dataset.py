"""Batch and streaming readers for the Parquet tables from collectors and upstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sanmetrics.model import (
    ENTRIES_TYPE,
    RAW_SCHEMA,
    RECORD_SCHEMA,
    SUMMARY_SCHEMA,
    WRITE_SCHEMA,
)
from sanmetrics.session import configure, scale_shuffle_partitions
from sanmetrics.sources.folders import Folder

_ENTRIES_SCHEMA = f"entries {ENTRIES_TYPE}"

SCHEMAS = {
    "counter_samples": WRITE_SCHEMA,
    "export_files": "file_id bigint, landed_at timestamp, file_path string, file_text string",
    "export_archives": "archive_id bigint, landed_at timestamp, file_path string, zip_bytes binary",
    "snapshot_hashes": (
        f"write_id bigint, written_at timestamp, device_type string, hash_key string, {_ENTRIES_SCHEMA}"
    ),
    "time_index": "serial string, device_type string, hour_label string, times array<string>",
    "series_hashes": f"hash_key string, written_at timestamp, {_ENTRIES_SCHEMA}",
    "raw_rows": RAW_SCHEMA,
    "hour_summaries": SUMMARY_SCHEMA,
    "day_summaries": SUMMARY_SCHEMA,
    "rollup_records": RECORD_SCHEMA,
    "metric_settings": "metric string, monitored boolean, step_minutes int, alert_limit int",
    "remote_samples": WRITE_SCHEMA,
    "remote_records": RECORD_SCHEMA,
}


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that also picks up files arriving with an old modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Dataset:
    """Input tables stored at ``<folder>/<name>.parquet``, each a single file or a directory."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        self._prepare_for(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, including both existing and newly added files."""
        self._prepare_for(name)
        # The file stream source only accepts a single file as a glob pattern, hence the braces.
        reader = create_stream_reader(self.spark, SCHEMAS[name], self.files_per_batch)
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _prepare_for(self, name: str) -> None:
        scale_shuffle_partitions(
            self.spark, Folder(self.spark, self.folder).size(f"{name}.parquet")
        )
