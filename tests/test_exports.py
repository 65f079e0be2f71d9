"""Tests for parsing and loading export files and archives."""

from collections import Counter
from datetime import timedelta

import pytest
from sanmetrics.operators import exports
from sanmetrics.queries import AS_OF
from sanmetrics.queries import common_sql as sql
from sanmetrics.queries import exports as queries
from tests import plain
from tests.builders import (
    assert_rows,
    at,
    make_export_text,
    add_row_numbers,
    collect_row_counts,
    make_table_df,
)
from tests.comparison import connect_duckdb

parametrize_datasets = pytest.mark.parametrize("dataset", ["awkward", "sf0.01"])


def make_export_files_df(spark, *texts):
    rows = [(at("10:02"), "c0/Port_dat/Port_IOPS.csv", text) for text in texts]
    return make_table_df(spark, "export_files", add_row_numbers(rows))


def test_lines_are_parsed_with_nearest_preceding_header(spark):
    # Synthetic malformed file: data before the header, a short line, a long line and a second header.
    lines = [
        ("2024/01/01 09:59", 1),
        ("2024/1/1 10:0", " 2 ", "N/A", 9),
        ("yesterday", 3, 4),
    ]
    text = '"0","2024/01/01 09:58",7,7\r\n' + make_export_text(
        ["A", "B"], lines, line_end="\r\n"
    )
    text += '"No.","time","C"\n"1","2024/01/01 10:01",5'
    expected = [
        (9, 3, "A", at("09:59"), "1", 1),
        (9, 4, "B", at("09:59"), None, None),
        (10, 3, "A", at("10:00"), "2", 2),
        (10, 4, "B", at("10:00"), "N/A", None),
        (13, 3, "C", at("10:01"), "5", 5),
    ]
    files_df = make_export_files_df(spark, text)
    assert_rows(
        exports.cells(files_df),
        "line_no position component ts value_raw value",
        expected,
    )
    expected_errors = [
        (1, "before_header"),
        (9, "short_line"),
        (10, "long_line"),
        (11, "bad_time"),
    ]
    assert_rows(exports.find_parse_errors(files_df), "line_no reason", expected_errors)


def test_invalid_file_reports_first_applicable_error(spark):
    valid_text = make_export_text(["A", "B"], [("2024/01/01 10:00", 1, 2)])
    # Synthetic malformed variants of the valid file.
    errors_by_text = {
        None: (0, "empty"),
        " \r\n\t": (0, "empty"),
        valid_text.replace("1000", ""): (0, "no_serial"),
        valid_text.replace("No.", "Nr."): (0, "no_header"),
        make_export_text(["A", "A"], []): (0, "no_data"),
        valid_text.replace('"B"', '" A"'): (7, "repeated_component"),
        valid_text.replace(",2\n", ",2%\n"): (8, "not_a_number"),
    }
    errors_df = exports.find_parse_errors(
        make_export_files_df(spark, *errors_by_text, valid_text)
    )
    assert_rows(
        errors_df, "file_id line_no reason", add_row_numbers(errors_by_text.values())
    )


@parametrize_datasets
def test_zip_scan(spark, datasets, dataset):
    expected = Counter()
    for archive in plain.read(datasets[dataset], "export_archives"):
        members = plain.members(archive["zip_bytes"])
        rows = add_row_numbers(
            ("ok", name, len(text.encode()), text) for name, text in members or []
        )
        status = "unreadable" if members is None else "empty"
        expected.update(
            (archive["archive_id"], *row) for row in rows or [(0, status, *[None] * 3)]
        )
    assert {"ok", "unreadable"} <= {row[2] for row in expected}
    assert collect_row_counts(queries.zip_scan(spark, datasets[dataset])) == expected


@parametrize_datasets
def test_collect_exports(spark, datasets, dataset):
    data_dir = datasets[dataset]
    settings = plain.read(data_dir, "metric_settings")
    monitored_files = {f"{row['metric']}.csv" for row in settings if row["monitored"]}
    latest_cells = {
        (
            "array",
            cell.serial.rjust(20, "0"),
            cell.name[:-4],
            cell.component,
            cell.ts,
        ): cell
        for cell in plain.read_archive_cells(data_dir)
        if cell.name in monitored_files
    }
    expected = Counter(
        (*key, cell.text, plain.as_float(plain.number(cell.text)), cell.archive_id)
        for key, cell in latest_cells.items()
    )
    assert collect_row_counts(queries.collect_exports(spark, data_dir)) == expected


@parametrize_datasets
def test_load_raw_table(spark, datasets, dataset):
    expected = Counter(
        tuple(row.values()) for row in plain.read(datasets[dataset], "raw_rows")
    )
    expected.update(
        (
            str(cell.ts)[:16],
            cell.serial,
            plain.METRIC_CODES_BY_FILE[cell.name],
            cell.component,
            cell.text,
        )
        for cell in plain.read_archive_cells(datasets[dataset])
        if cell.name in plain.METRIC_CODES_BY_FILE
    )
    assert (
        collect_row_counts(queries.load_raw_table(spark, datasets[dataset])) == expected
    )


@parametrize_datasets
def test_load_series_buffer(spark, datasets, dataset):
    writes = [
        (
            row["written_at"],
            row["hash_key"],
            [tuple(entry.values()) for entry in row["entries"] if entry],
        )
        for row in plain.read(datasets[dataset], "series_hashes")
    ]
    for cell in plain.read_archive_cells(datasets[dataset]):
        metric_code = plain.METRIC_CODES_BY_FILE.get(cell.name, cell.name.split(".")[0])
        key = f"{cell.serial}.{metric_code}.{cell.component}"
        writes.append((cell.landed_at, key, [(str(cell.ts), cell.text)]))
    buffer, expiry_by_key = {}, {}
    for written_at, key, entries in sorted(writes, key=lambda write: write[0]):
        if written_at <= AS_OF:
            if key not in buffer or written_at > expiry_by_key[key]:
                buffer[key] = {}
            buffer[key].update(entries)
            expiry_by_key[key] = written_at + timedelta(hours=48)
    expected = Counter(
        (key, field, value, expiry_by_key[key])
        for key, fields in buffer.items()
        for field, value in fields.items()
        if field is not None and expiry_by_key[key] >= AS_OF
    )
    assert (
        collect_row_counts(queries.load_series_buffer(spark, datasets[dataset]))
        == expected
    )
