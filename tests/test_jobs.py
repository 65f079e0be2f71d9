"""Tests for running and rerunning batch jobs against a populated warehouse."""

import json
from datetime import date

import pytest

from sanmetrics.plans import buffers, maintenance, summaries
from tests.builders import (
    SERIAL,
    assert_rows,
    at,
    entries,
    make_export_text,
    make_table_df,
    write,
    make_writes_df,
    zip_bytes,
)

FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


def make_raw_row(label, value):
    return label, "1000", "PI", "P1", value


def make_archive_row(archive_id, landed_at, *lines):
    content = zip_bytes({"Port_dat/Port_IOPS.csv": make_export_text(["P1"], lines)})
    return archive_id, landed_at, "c0/Port_dat.ZIP", content


def store_records(warehouse, *records):
    warehouse.rollup_records.append(
        make_table_df(warehouse.spark, "rollup_records", records), "given"
    )


def list_parquet_files(tmp_path, pattern):
    return set(tmp_path.glob(f"warehouse/{pattern}/*.parquet"))


def test_summaries_keep_first_write_until_upserted(spark, warehouse, tmp_path):
    rows = [
        make_raw_row("2024-01-01 09:10", "9"),
        make_raw_row("2024-01-01 10:10", "10.50"),
    ]
    summaries.summarize_hours(
        warehouse, make_table_df(spark, "raw_rows", rows), "first"
    )
    raw_df = make_table_df(
        spark, "raw_rows", [*rows, make_raw_row("2024-01-01 10:20", "99")]
    )
    summaries.summarize_hours(warehouse, raw_df, "second")
    stored_df = warehouse.hour_summaries.read()
    assert_rows(
        stored_df, "cols_value_max load_id", [("9", "first"), ("10.5", "first")]
    )

    for _ in range(2):
        backfill_days_df = summaries.backfill_days(
            warehouse, raw_df, SECOND_DAY, "nightly"
        )
    aggregate_columns = "cols_value_max cols_value_max_datetime cols_value_avg"
    assert_rows(
        warehouse.day_summaries.read(),
        aggregate_columns,
        [("10.5", "2024-01-01 10:10", "9.75")],
    )
    assert_rows(backfill_days_df, "day n_rows", [(FIRST_DAY, 3)])
    assert (tmp_path / "warehouse/hour_summaries/day=2024-01-02").is_dir()

    summaries.upsert_hours(warehouse, raw_df, "third")
    stored_df = warehouse.hour_summaries.read()
    assert_rows(stored_df, "cols_value_avg", [("         9",), ("        55",)])


def test_purge_defaults_to_dry_run(spark, warehouse):
    labels = [
        "2024-01-01 09:00",
        "2024-01-02 09:00",
        " 2024-01-02",
        "never",
        "2024-01-03 00:00",
    ]
    raw_df = make_table_df(
        spark, "raw_rows", [make_raw_row(label, None) for label in labels]
    )
    warehouse.raw_rows.append(raw_df, "given")
    expected_counts = [(FIRST_DAY, 1), (None, 1), (date(2024, 1, 3), 1)]
    assert_rows(
        maintenance.purge_raw_rows(warehouse, SECOND_DAY), "day n_rows", expected_counts
    )
    assert warehouse.raw_rows.read().count() == len(labels)
    assert_rows(
        maintenance.purge_raw_rows(warehouse, SECOND_DAY, delete=True),
        "day n_rows",
        expected_counts,
    )
    assert_rows(
        maintenance.purge_raw_rows(warehouse, SECOND_DAY, delete=True), "day n_rows", []
    )
    assert_rows(warehouse.raw_rows.read(), "check_date", [(labels[1],), (labels[2],)])
    assert_rows(warehouse.reports.read(report="raw_rows_removed"), "figures", [("[]",)])


def test_compaction_rewrites_only_closed_days_with_new_rows(spark, warehouse, tmp_path):
    writes = [
        write(at("09:00", day), value)
        for day in (FIRST_DAY, SECOND_DAY)
        for value in (1, 2)
    ]
    warehouse.samples.append(make_writes_df(spark, writes), "given")
    current_day_files = list_parquet_files(tmp_path, "samples/*/day=2024-01-02")
    maintenance.compact_samples(warehouse, SECOND_DAY)
    files_after = list_parquet_files(tmp_path, "samples/*/*")
    maintenance.compact_samples(warehouse, SECOND_DAY)
    assert current_day_files and current_day_files < files_after == list_parquet_files(
        tmp_path, "samples/*/*"
    )
    assert_rows(warehouse.samples.read(), "seq", [(2,), (3,), (4,)])
    assert_rows(warehouse.samples.read([FIRST_DAY]), "seq", [(2,)])


def test_compaction_scans_for_partition_keys_once(spark, warehouse, monkeypatch):
    table, scanned_dfs = warehouse.samples, []
    table.append(make_writes_df(spark, [write("09:00", 1), write("09:00", 2)]), "given")
    original_keys_of = table._keys_of

    def spy_keys_of(df):
        scanned_dfs.append(df)
        return original_keys_of(df)

    monkeypatch.setattr(table, "_keys_of", spy_keys_of)
    maintenance.compact_samples(warehouse, SECOND_DAY)
    assert len(scanned_dfs) == 1
    assert_rows(table.read(), "seq", [(2,)])


def test_compaction_keeps_rows_with_nulls_and_recovers_from_partial_write(
    spark, warehouse, monkeypatch
):
    table = warehouse.samples
    original_write = warehouse.samples._write
    maintenance.compact_samples(warehouse, SECOND_DAY)
    assert table.read().isEmpty()
    writes = [
        write("09:00", 1),
        write("09:00", None),
        write("09:00", 3, component=None),
        write("09:00", 4, component=None),
        write("09:00", 5, device_type=None),
        write(None, 6),
    ]
    for load_id in ("given", "repeated"):
        table.append(make_writes_df(spark, writes), load_id)

    def partial_write(df, mode):
        monkeypatch.undo()
        original_write(df.where("seq = 2"), mode)
        raise OSError("made-up failure")

    monkeypatch.setattr(table, "_write", partial_write)
    with pytest.raises(OSError, match="made-up failure"):
        maintenance.compact_samples(warehouse, SECOND_DAY)
    maintenance.compact_samples(warehouse, SECOND_DAY)
    assert_rows(
        table.read(),
        "seq value_raw",
        [(2, None), (4, "4"), (5, "5"), (6, "6"), (6, "6")],
    )


def test_flush_preserves_previously_flushed_rows(spark, warehouse):
    def make_series_hash_df(key, *pairs):
        return make_table_df(
            spark, "series_hashes", [(key, at("23:59"), entries(*pairs))]
        )

    one_day_df = make_series_hash_df(
        "1000.MP.U0.P0", (str(at("23:58")), "1"), ("made-up bad label", "2")
    )
    two_days_df = make_series_hash_df(
        "1000.PI.P1", (str(at("23:59")), None), (str(at("00:00", SECOND_DAY)), "4")
    )
    for hashes_df, expected_span in (
        (one_day_df, (1, True)),
        (two_days_df, (2, False)),
    ):
        buffers.flush_series_buffer(warehouse, hashes_df, require_single_day=True)
        report = warehouse.reports.read(report="buffer_span").first()
        assert tuple(json.loads(report.figures)[0].values()) == expected_span
        assert warehouse.flushed_rows.read().count() == 1
    for _ in range(2):
        buffers.flush_series_buffer(warehouse, two_days_df)
    expected = [
        (FIRST_DAY, "U0.P0", "1"),
        (FIRST_DAY, "P1", None),
        (SECOND_DAY, "P1", "4"),
    ]
    assert_rows(warehouse.flushed_rows.read(), "day cols_nm cols_value", expected)
    assert_rows(
        warehouse.rejects("flush_series_buffer").read(), "reason", [("bad_label",)]
    )


def test_migration_records_source_of_rejected_rows(spark, warehouse):
    raw_rows = [make_raw_row("2024-01-01 09:00", "1"), make_raw_row("never", "1")]
    series_hashes = [
        (" 1000.PI.P1", at("09:01"), entries((str(at("09:00")), "2"))),
        ("x", at("09:01"), []),
    ]
    snapshot_hashes = [
        (
            1,
            at("09:01"),
            "array",
            f"{at('09:00')}::1000::Port_IOPS",
            entries(("P1", "N/A")),
        )
    ]
    sources = {
        "raw_rows": raw_rows,
        "series_hashes": series_hashes,
        "snapshot_hashes": snapshot_hashes,
    }
    for _ in range(2):
        buffers.migrate(
            warehouse, *(make_table_df(spark, *source) for source in sources.items())
        )
    stored_df = warehouse.migrated_samples.read()
    assert_rows(stored_df, "serial value source n_sources", [(SERIAL, 2, "series", 2)])
    expected_rejects = [
        ("raw", "bad_label"),
        ("series", "foreign_key"),
        ("snapshot", "not_a_number"),
    ]
    assert_rows(warehouse.rejects("migrate").read(), "source reason", expected_rejects)
