"""Row-by-row Python reference implementations for testing queries that SQL cannot express."""

import io
import math
import re
import zipfile
import zlib
from collections import defaultdict, namedtuple
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tests.comparison import normalize_arrow_table

WHITESPACE = " \t\n\v\f\r"
METRIC_CODES_BY_FILE = {
    "PHY_Short_MP.csv": "MP",
    "PHY_Short_Write_Pending_Rate.csv": "WP",
    "Port_IOPS.csv": "PI",
    "Port_KBPS.csv": "PK",
    "Port_Response.csv": "PR",
}

Cell = namedtuple("Cell", "archive_id landed_at name serial component ts text")


def read(data_dir, table):
    return normalize_arrow_table(
        pq.read_table(f"{data_dir}/{table}.parquet")
    ).to_pylist()


def number(text):
    text = (text or "").strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if not 1e-9 < abs(float(text)) < 1e20:
        return Decimal(0) if abs(float(text)) < 1 else None
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return value if abs(value) < 10**14 else None


def as_float(value):
    return None if value is None else float(value)


def parse_time_label(text, time_format):
    try:
        ts = datetime.strptime(text, time_format)
    except ValueError:
        return None
    width = len(datetime.max.strftime(time_format))
    return ts if str(ts)[:width] == text else None


def parse_export_time(text):
    match = re.fullmatch(
        r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})", text
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def members(content):
    """Return ``(filename, text)`` for each file in a ZIP archive, or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        files = [entry for entry in archive.infolist() if not entry.is_dir()]
        return [(entry.filename, archive.read(entry).decode()) for entry in files]
    except (zipfile.BadZipFile, zlib.error, UnicodeDecodeError):
        return None


def parse_file_cells(text):
    lines = re.split("\r?\n", text)
    serial_line = next((line for line in lines if "Serial number :" in line), "")
    serial = serial_line.split(":")[-1].split("(")[0].strip(WHITESPACE)
    header = []
    for line in lines:
        if not (serial and "," in line and '"' in line):
            continue
        fields = dict(
            enumerate(
                field.strip(WHITESPACE) for field in line.replace('"', "").split(",")
            )
        )
        if any("No." in field for field in fields.values()):
            header = list(fields.items())[2:]
        elif ts := parse_export_time(fields[1]):
            yield from (
                (serial, component, ts, fields.get(index))
                for index, component in header
            )


def read_archive_cells(data_dir):
    """Return the cells of all archives in write order."""
    return [
        Cell(archive["archive_id"], archive["landed_at"], path.split("/")[-1], *cell)
        for archive in sorted(
            read(data_dir, "export_archives"), key=lambda row: row["archive_id"]
        )
        for path, text in members(archive["zip_bytes"]) or []
        for cell in parse_file_cells(text)
    ]


def get_series_key(row):
    return row["device_type"], row["serial"], row["metric"], row["component"]


def read_clean_series(data_dir, keep_idle=True):
    """Return the deduplicated, valid ``(ts, value)`` samples per series, sorted by timestamp."""
    writes = sorted(read(data_dir, "counter_samples"), key=lambda row: row["seq"])
    latest = {(get_series_key(row), row["ts"]): row["value_raw"] for row in writes}
    samples = defaultdict(list)
    for (series, ts), text in sorted(latest.items()):
        value = number(text)
        if value is not None and (
            keep_idle or (series[2], value) != ("Port_Response", -3)
        ):
            samples[series].append((ts, value))
    return samples


def history(data_dir, metrics):
    """Return the hourly means per series, keyed by timestamp."""
    means_by_series = defaultdict(dict)
    for row in read(data_dir, "rollup_records"):
        ts = parse_time_label(row["check_date"], "%Y-%m-%d %H")
        mean = row["cols_value_avg"]
        if ts and mean is not None and math.isfinite(mean) and row["flag_2"] in metrics:
            hourly_means = means_by_series[
                row["device_type"], row["flag_1"], row["flag_2"], row["flag_4"]
            ]
            hourly_means[ts] = max(mean, hourly_means.get(ts, mean))
    return means_by_series


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
