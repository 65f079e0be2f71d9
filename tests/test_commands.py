"""End-to-end CLI tests, from files in a landing directory to warehouse tables."""

import os
import time
from datetime import UTC, date, datetime, timedelta

import pytest

from sanmetrics.analytics.baselines import score_anomalies
from sanmetrics.cli import main
from sanmetrics.queries.history_sql import SEASONAL_ANOMALIES
from sanmetrics.queries.inputs import read_history
from sanmetrics.queries.rollups_sql import ROLLUP_ALL_GRAINS
from tests.builders import (
    SERIAL,
    assert_rows,
    at,
    make_export_text,
    write_table,
    zip_bytes,
)
from tests.comparison import assert_matches_sql, connect_duckdb


@pytest.fixture
def land(tmp_path):
    """Return a function that writes landing files, by default with mtimes one second apart."""
    mtimes = iter(range(int(time.time()) - 100, int(time.time())))

    def write_landing_file(name, content, landed_at=None):
        path = tmp_path / "landing area" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (landed_at.timestamp() if landed_at else next(mtimes),) * 2)
        return path

    return write_landing_file


@pytest.fixture
def run(warehouse, tmp_path):
    def run_command(command, *options, landing=True):
        landing_args = ["--landing", str(tmp_path / "landing area")] if landing else []
        main([command, "--warehouse", warehouse.root, *landing_args, *options])

    return run_command


def poll(components, *rows):
    timestamped_rows = [
        (f"2024/01/01 {time_of_day}", *values) for time_of_day, *values in rows
    ]
    return make_export_text(components, timestamped_rows)


def make_port_archive(components, *rows):
    return zip_bytes({"Port_dat/Port_IOPS.csv": poll(components, *rows)})


def test_only_monitored_files_are_ingested(warehouse, land, run, tmp_path):
    for metric in ("Port_IOPS", "Port_KBPS", "Pool[0],(a)", "Pool0"):
        land(f"c0/{metric}.csv", poll(["A"], ("10:00", 1), ("25:00", 2)))
    monitored = {"Port_IOPS": True, "Port_KBPS": False, "Pool[0],(a)": True}
    settings = [(*entry, 1, None) for entry in monitored.items()]
    write_table(tmp_path / "settings.parquet", "metric_settings", settings)
    run("ingest-files", "--settings", str(tmp_path / "settings.parquet"))
    assert_rows(
        warehouse.export_cells.read(), "metric", [("Port_IOPS",), ("Pool[0],(a)",)]
    )
    assert_rows(
        warehouse.rejects("append_files").read(),
        "line_no reason",
        [(9, "bad_time")] * 2,
    )


def test_zero_byte_files_are_quarantined(warehouse, land, run):
    for name, command in [
        ("c0/Port_dat.ZIP", "collect"),
        ("c0/Port_IOPS.csv", "roll-up-files"),
    ]:
        land(name, b"")
        run(command)
    assert_rows(
        warehouse.rejects("collect_archives").read(), "reason", [("unreadable",)]
    )
    assert_rows(warehouse.rejects("roll_up_files").read(), "reason", [("empty",)])


def test_files_with_same_mtime_get_distinct_ids_in_path_order(warehouse, land, run):
    for numbers in ([5, 3, 0, 4, 2, 1], [7, 6]):
        for number in numbers:
            land(f"{number}.csv", poll(["A"], ("10:00", number)), at("10:01"))
        run("ingest-files")
    cells = warehouse.export_cells.read().orderBy("file_id").collect()
    assert [cell.value for cell in cells] == list(range(8))
    assert len({cell.file_id for cell in cells}) == 8


def test_late_data_does_not_rewrite_files_of_other_devices(
    spark, warehouse, land, run, tmp_path
):
    def ingest_and_list_files(value, *serials):
        for serial in serials:
            text = make_export_text(["A"], [("2024/01/01 10:00", value)], serial)
            land(f"{serial}/Port_IOPS.csv", text)
            land(f"{serial}/Port_dat.ZIP", zip_bytes({"Port_dat/Port_KBPS.csv": text}))
        run("collect")
        run("roll-up-files")
        tables = ("export_samples", "snapshot_writes", "hour_index", "rollups")
        return {
            path
            for table in tables
            for path in tmp_path.glob(f"warehouse/{table}/**/*.parquet")
        }

    before = ingest_and_list_files(1, "1000", "2000")
    after = ingest_and_list_files(5, "1000")
    assert before < after
    new_rows = spark.read.schema("serial string, hash_key string").parquet(
        *map(str, after - before)
    )
    assert all(SERIAL in (row.serial or row.hash_key) for row in new_rows.collect())
    daily_rollups = warehouse.rollups.read(grain="day")
    assert_rows(daily_rollups, "serial avg_value", [(SERIAL, 5), ("2000".zfill(20), 1)])


def test_buffer_does_not_expire_between_backlog_batches(warehouse, land, run, tmp_path):
    for hours_ago in (72, 40, 1):
        content = make_port_archive(["A"], (f"10:{hours_ago % 60}", hours_ago))
        land(
            f"{hours_ago}.ZIP", content, datetime.now(UTC) - timedelta(hours=hours_ago)
        )
    run("load-buffer", "--files-per-batch", "1")
    (buffer_row,) = warehouse.series_buffer.read().collect()
    assert sorted(buffer_row.fields.values()) == ["1", "40", "72"]

    for path in tmp_path.glob("warehouse/*buffer*/day=*/*.parquet"):
        path.write_bytes(b"made-up damage that fails any poll which reads the history")
    land("0.ZIP", make_port_archive(["A"], ("11:00", 0)))
    run("load-buffer", "--no-pack")
    assert len(list(tmp_path.glob("warehouse/buffer_writes/*/*.parquet"))) == 4


def test_correction_in_later_file_updates_rollups(warehouse, land, run):
    land(
        "c0/1/Port_IOPS.csv", poll(["A"], ("09:59", 120), ("10:00", 180), ("11:00", 60))
    )
    run("roll-up-files")
    land("c0/2/Port_IOPS.csv", poll(["A"], ("10:00", "N/A")))
    run("roll-up-files")
    coarse_rollups = warehouse.rollups.read().where("grain != '10min'")
    expected = [
        ("hour", at("09:00"), 120),
        ("hour", at("11:00"), 60),
        ("day", at("00:00"), 90),
    ]
    assert_rows(coarse_rollups, "grain bucket_start avg_value", expected)


def test_builds_day_summaries_from_archives(warehouse, land, run, caplog):
    first_archive = land("c0/1/Port_dat.ZIP", make_port_archive(["A"], ("10:00", 3)))
    land("c0/2/Port_dat.ZIP", make_port_archive(["A"], ("10:00", 3), ("10:01", 9)))
    run("load-raw", "--files-per-batch", "1")
    run("load-raw")
    run("summarize-hours", landing=False)
    run("nightly", landing=False)
    assert first_archive.exists()
    assert_rows(
        warehouse.day_summaries.read(), "flag_nm cols_value_avg", [("PI", "5.00")]
    )
    assert 'raw_rows_due: [{"day":"2024-01-01","n_rows":3}]' in caplog.text


def test_loads_archives_into_series_buffer_and_flushes_to_day_tables(
    warehouse, land, run
):
    land("c0/1/Port_dat.ZIP", make_port_archive(["A.0"], ("10:00", 3)))
    run("load-buffer")
    run("flush-buffer", landing=False)
    expected = [("2024-01-01 10:00:00", "1000", "PI", "A.0", "3")]
    assert_rows(
        warehouse.flushed_rows.read(),
        " ".join(warehouse.flushed_rows.columns),
        expected,
    )


def test_consumed_archives_are_moved_when_archive_folder_is_set(
    warehouse, land, run, tmp_path
):
    paths = [
        land(f"c0/{i}/Port_dat.ZIP", make_port_archive(["A"], ("10:00", i)))
        for i in range(3)
    ]
    options = ["--archive-folder", str(tmp_path / "consumed")]
    run("ingest-archives", "--files-per-batch", "1", *options)
    assert_rows(warehouse.export_cells.read(), "value", [(0,), (1,), (2,)])
    assert_rows(warehouse.archive_ledger.read(), "status n_cells", [("loaded", 1)] * 3)
    assert not any(path.exists() for path in paths)
    assert list(tmp_path.glob("consumed/**/c0/0/Port_dat.ZIP"))


def test_persisted_models_score_new_data(spark, warehouse, datasets, run):
    data_dir = datasets["sf0.001"]
    day = date(2024, 2, 27)
    run(
        "append",
        "--data",
        data_dir,
        "--table",
        "rollup_records",
        "--load",
        "all",
        landing=False,
    )
    run("learn-models", "--as-of", str(day), landing=False)
    stored_baselines = warehouse.baselines.read(trained_on=day)
    scores = score_anomalies(read_history(spark, data_dir, since=day), stored_baselines)
    assert_matches_sql(scores, connect_duckdb(data_dir), SEASONAL_ANOMALIES)
    assert_rows(warehouse.workload_profiles.read(), "cluster", [(0,), (1,), (2,), (3,)])


def test_named_query_uses_as_of_option(spark, datasets, tmp_path, capsys):
    main(["list"])
    assert "raw_days: " in capsys.readouterr().out
    output = str(tmp_path / "days")
    as_of = datetime(2024, 2, 29)
    options = ["--data", datasets["sf0.001"], "--as-of", str(as_of), "--output", output]
    main(["query", "raw_days", *options])
    days = spark.read.parquet(output).collect()
    assert days and all(row.closed == (row.day < as_of.date()) for row in days)
