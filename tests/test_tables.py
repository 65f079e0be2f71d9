"""Tests for stored tables, bulk files and the database, including partial write failures."""

import pytest
from pyspark.sql.functions import col

from sanmetrics.functions.times import MINUTE_FORMAT
from sanmetrics.sources import bulk
from sanmetrics.sources.tables import Table, with_load_id
from tests.builders import (
    SERIAL,
    assert_rows,
    make_df,
    collect_row_counts,
    write,
    make_writes_df,
)

SCHEMA = "part string, key string, value int"


class SimulatedWriteFailure(Exception):
    pass


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, {"part": col("part")})


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, records, SCHEMA)


def fail_after_partial_write(monkeypatch, condition):
    """Make the next write commit only the rows that match ``condition``, and then fail."""
    original_write = Table._write

    def partial_write(self, df, mode):
        monkeypatch.undo()
        original_write(self, df.where(condition), mode)
        raise SimulatedWriteFailure

    monkeypatch.setattr(Table, "_write", partial_write)


def test_missing_table_reads_as_empty(table):
    assert_rows(table.read(part="a"), "part key value", [])


def test_partition_values_round_trip_as_strings(table, rows):
    records = [("007", "k", 1), ("", "k", 2), ("a/b=c", "k", 3), ("A/b=c", "k", 4)]
    table.append(rows(*records), "first")
    table.upsert(rows(("", "k", 9)), ["part", "key"])
    assert_rows(
        table.read(), "part key value", [records[0], ("", "k", 9), *records[2:]]
    )


def test_append_retry_completes_partial_write_and_is_idempotent(
    table, rows, monkeypatch
):
    records = [("a", "k", 1), ("a", "k", 1), ("b", "k", None)]
    table.append(rows(records[0]), "first")
    fail_after_partial_write(monkeypatch, "part = 'a'")
    with pytest.raises(SimulatedWriteFailure):
        table.append(rows(*records), "second")
    table.append(rows(*records), "second")
    table.append(rows(*records), "second")
    assert_rows(table.read(), "part key value", [records[0], *records])


def test_append_ignores_orphaned_task_output_from_killed_job(table, rows):
    orphaned_path = f"{table.path}/_temporary/0/task_202401010000_0001_m_000000/part=a"
    with_load_id(rows(("a", "k", 1)), "first").drop("part").write.parquet(orphaned_path)
    table.append(rows(("a", "k", 1)), "first")
    assert_rows(table.read(), "part key value", [("a", "k", 1)])


def test_append_rejects_path_as_load_id(table, rows):
    with pytest.raises(ValueError):
        table.append(rows(), "../elsewhere")


def test_insert_if_absent_keeps_existing_rows_and_upsert_overwrites(table, rows):
    table.append(rows(("a", "old", 5), ("a", None, 5)), "first")
    table.insert_if_absent(
        rows(("a", "old", 9), ("a", None, 9), ("a", "new", 9)), ["key"]
    )
    assert_rows(table.read(), "key value", [("old", 5), (None, 5), ("new", 9)])
    table.upsert(rows(("a", None, 7)), ["key"])
    assert_rows(table.read(), "key value", [("old", 5), (None, 7), ("new", 9)])


def test_failed_partition_overwrite_recovers_without_data_loss(
    table, rows, monkeypatch, tmp_path
):
    table.append(
        rows(("a", "kept", 1), ("a", "changed", 1), ("b", "other", 1)), "first"
    )
    unaffected_files = set(tmp_path.glob("table/part=b/*"))
    fail_after_partial_write(monkeypatch, "key = 'changed'")
    with pytest.raises(SimulatedWriteFailure):
        table.upsert(rows(("a", "changed", 2)), ["key"])
    assert ("kept",) not in collect_row_counts(table.read(), "key")
    table.upsert(rows(("a", "changed", 3)), ["key"])
    assert_rows(
        table.read_for_update(),
        "key value",
        [("kept", 1), ("changed", 3), ("other", 1)],
    )
    assert set(tmp_path.glob("table/part=b/*")) == unaffected_files


def test_replace_can_empty_a_partition(table, rows, tmp_path):
    table.append(
        rows(("a", "x", 1), ("b", "x", 1), ("b", "y", 2), ("c", "x", 1)), "first"
    )
    existing_df = table.read_around(rows(("a", "", 0), ("b", "", 0)))
    table.replace(existing_df, existing_df.where("value > 1"))
    assert_rows(table.read(), "part key", [("b", "y"), ("c", "x")])
    assert not list(tmp_path.glob("table/_staged/*"))


def test_bulk_files_round_trip_nulls_and_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " 1 ",
        "\\N",
        "\\\\N",
        "a\tb\r\nc",
        "\\t",
        "\\\t\\",
        '"é😀",',
        "\u2028",
    ]
    lines_df = bulk.format_bulk_lines(
        make_writes_df(spark, [write("10:00:07", value) for value in values])
    )
    for _ in range(2):
        bulk.write_bulk_files(lines_df, str(tmp_path))
    columns = ["time", "serial", "metric", "component", "value"]
    expected = [("20240101", "2024-01-01 10:00:07", SERIAL, value) for value in values]
    restored_df = bulk.read_bulk_files(spark, str(tmp_path), columns)
    assert_rows(restored_df, "day_label time serial value", expected)


def test_bulk_files_support_minute_precision_timestamps(spark, tmp_path):
    lines_df = bulk.format_bulk_lines(
        make_writes_df(spark, [write("10:00:07", "é")]), MINUTE_FORMAT
    )
    bulk.write_bulk_files(lines_df, str(tmp_path))
    (output_file,) = tmp_path.glob("day_label=20240101/*.txt")
    assert (
        output_file.read_bytes()
        == f"2024-01-01 10:00\t{SERIAL}\tPort_IOPS\tP1\té\n".encode()
    )
