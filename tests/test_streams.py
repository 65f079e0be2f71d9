"""Check that streaming jobs store the same rows regardless of micro-batch boundaries or failures."""

import random

import pytest
from sanmetrics.plans.maintenance import compact_journals
from sanmetrics.sources.dataset import Dataset
from sanmetrics.streaming import current
from tests.awkward import METRIC_SETTINGS
from tests.builders import (
    SERIAL,
    assert_rows,
    at,
    entries,
    add_row_numbers,
    make_table_df,
    write,
    write_table,
)
from tests.comparison import connect_duckdb


class FileStreamSource:
    """A Parquet source table that accepts new files across streaming query restarts."""

    def __init__(self, spark, data_dir, table):
        self.folder = data_dir / f"{table}.parquet"
        self.table = table
        self.n_files = 0
        self.data = Dataset(spark, str(data_dir))

    def add(self, rows):
        self.n_files += 1
        staging_path = self.folder / f".{self.n_files}"
        write_table(staging_path, self.table, rows)
        staging_path.rename(self.folder / f"{self.n_files}.parquet")
        return self.data.stream(self.table)


def with_settings(job):
    def start_job(warehouse, stream, schedule):
        settings_df = make_table_df(warehouse.spark, "metric_settings", METRIC_SETTINGS)
        return job(warehouse, stream, settings_df, schedule)

    return start_job


def newest_first(rows, time, _kind):
    rows, batch_size = (
        sorted(rows, key=lambda row: row[time], reverse=True),
        len(rows) // 4 + 1,
    )
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def shuffled(rows, _time, _kind):
    rows = random.Random(0).sample(rows, len(rows))
    return [rows[start::4] for start in range(4)]


def switches_first(rows, _time, kind):
    switch_rows, other_rows = (
        [row for row in rows if (row[kind] == "switch") == is_switch]
        for is_switch in (1, 0)
    )
    return [switch_rows, [], other_rows[::2], other_rows[1::2]]


ARRIVAL_ORDERS = {
    order.__name__: order for order in (newest_first, shuffled, switches_first)
}


def test_late_row_does_not_rewrite_existing_files(spark, warehouse, tmp_path):
    samples, hashes = (
        FileStreamSource(spark, tmp_path, table)
        for table in ("counter_samples", "snapshot_hashes")
    )

    def ingest_and_list_files(start_seq, *serials):
        writes = [
            ("array", serial, *write("10:00", start_seq)[2:]) for serial in serials
        ]
        keys = [f"{at('10:00')}::{serial}::Port_IOPS" for serial in serials]
        snapshots = [
            (at("10:01"), "array", key, entries(("P1", str(start_seq)))) for key in keys
        ]
        current.start_samples_stream(
            warehouse, samples.add(add_row_numbers(writes, start_seq))
        )
        current.start_port_readings_stream(
            warehouse, hashes.add(add_row_numbers(snapshots, start_seq))
        )
        return set(tmp_path.glob("warehouse/**/*.parquet"))

    files_before = ingest_and_list_files(1, SERIAL, "other")
    files_after = ingest_and_list_files(7, SERIAL)
    assert files_before < files_after
    appended_df = spark.read.parquet(*map(str, files_after - files_before))
    assert_rows(appended_df, "serial", [(SERIAL,)] * 2)
    assert_rows(
        current.read_port_records(warehouse), "serial iops", [(SERIAL, 7), ("other", 1)]
    )
