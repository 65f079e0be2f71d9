"""A small edge-case dataset: ties, boundary values, nulls, duplicates and malformed text.

All data, including the corrupted files and archives, is synthetic.
"""

import zipfile
from datetime import datetime, timedelta
from functools import cache
from itertools import product
from random import Random

from sanmetrics.model import DAY, HOUR, MINUTE, PORT_METRICS, SERIES_TTL
from sanmetrics.queries import AS_OF
from tests.builders import make_export_text, add_row_numbers, zip_bytes

SECOND = timedelta(seconds=1)
MIDNIGHT = datetime(2024, 2, 29)

PADDED_SERIAL = "7".zfill(20)
DEVICES = [
    ("array", PADDED_SERIAL),
    ("switch", PADDED_SERIAL),
    ("", " A-VERY-LONG\tSERIAL-000042 "),
]
COMPONENTS = ["B0.P0", "b0.P0", "B1.P1(x)", "é 😀", "￮", ""]
METRICS = [
    *PORT_METRICS,
    *("PHY_Short_MP", "PHY_Long_MP", "PHY_Short_Write_Pending_Rate"),
    *("SFP_RX", "sfp_temp.1", "CRC", "throughput"),
]
NUMBERS = [
    "0",
    "-3",
    "-3.0",
    "1",
    "1.01",
    "1.005",
    "-0.004",
    "70",
    "70.00004",
    "250",
    "249.995",
]
HIGH_NUMBERS = ["1500", "1501", "2e3", "2000", " +2000. ", ".25E+4", "5000000000.5"]
INVALID_NUMBERS = [
    None,
    "",
    " \t",
    "N/A",
    "NaN",
    "inf",
    "1a",
    "1e14",
    "٣",
    "1_0",
    "a\\N\tb\r\n",
    "\\N",
]

METRIC_SETTINGS = [
    ("Port_IOPS", True, 1, None),
    ("Port_KBPS", False, 0, None),
    ("Port_Response", True, 2, 1500),
    ("PHY_Short_MP", True, None, 70),
    ("PHY_Short_Write_Pending_Rate", False, 1, 0),
    ("SFP_RX", True, 5, 250),
    ("Never_Reported", True, 1, 1),
]


@cache
def awkward_tables(seed=0):
    """Return the generated rows for every table, keyed by table name."""
    rng = Random(seed)
    files = _generate_export_files(rng)
    snapshots = _generate_snapshots(rng)
    raw_rows = _generate_raw_rows(rng)
    return {
        "counter_samples": _generate_writes(rng),
        "export_files": add_row_numbers(files),
        "export_archives": add_row_numbers(_generate_archives(rng, files)),
        "snapshot_hashes": add_row_numbers(snapshots, first=-50),
        "time_index": _generate_time_index(rng),
        "series_hashes": _generate_series_hashes(rng),
        "raw_rows": raw_rows,
        "hour_summaries": _generate_summaries(rng, raw_rows, width=13, count=150),
        "day_summaries": _generate_summaries(rng, raw_rows, width=10, count=12),
        "rollup_records": _generate_rollup_records(rng),
        "metric_settings": METRIC_SETTINGS,
    }


def _random_value(rng):
    return rng.choice(
        rng.choices([NUMBERS, HIGH_NUMBERS, INVALID_NUMBERS], [4, 5, 1])[0]
    )


def _random_minute(rng):
    """Return a minute-aligned timestamp near midnight, ``AS_OF`` or a query range boundary."""
    anchors = [
        MIDNIGHT,
        MIDNIGHT + DAY,
        AS_OF - 8 * MINUTE,
        AS_OF - SERIES_TTL,
        AS_OF - 3 * HOUR,
    ]
    return rng.choices(anchors, [6, 1, 3, 1, 1])[0] + rng.randint(-9, 9) * MINUTE


def _random_written_at(rng, ts):
    hour_cutoff = ts.replace(minute=5, second=0, microsecond=0) + HOUR
    boundaries = [
        hour_cutoff,
        hour_cutoff + SECOND / 1e6,
        ts + 30 * MINUTE,
        ts + 30 * MINUTE + SECOND,
    ]
    return rng.choice(
        [*boundaries, ts - HOUR - SECOND / 2, ts + 2 * DAY, *[ts + SECOND] * 14]
    )


def _random_time_label(rng, ts, width):
    label = str(ts)[:width]
    malformed = [
        label.replace("-", "/"),
        f" {label}",
        f"2024-02-30{label[10:]}",
        label[:7],
        "",
    ]
    malformed += [f"{label[:11]}24{label[13:]}", label.replace(" ", "T"), f"{label}\n"]
    return rng.choice(malformed) if rng.random() < 0.06 else label


def _generate_writes(rng):
    rows = []
    for device, n_rows in zip(DEVICES, (3600, 900, 150)):
        for _ in range(n_rows):
            ts = (
                _random_minute(rng)
                + rng.choice([0] * 12 + [1, 59, 0.5, -960, 1800]) * SECOND
            )
            (component,) = rng.choices(COMPONENTS, [6, 3, 1, 1, 1, 1])
            series = (*device, rng.choice(METRICS), component)
            rows.append((*series, ts, _random_value(rng), _random_written_at(rng, ts)))
    rows += [(*rows[0][:5], _random_value(rng), rows[0][6]) for _ in range(200)]
    for past_ttl in (0 * SECOND, SECOND):
        series = (*DEVICES[0], "CRC", f"pause of two days and {past_ttl}")
        times = [AS_OF - n_gaps * (SERIES_TTL + past_ttl) for n_gaps in (3, 2, 1)]
        rows += [(*series, time, "5", time) for time in times]
        rows += [
            (*series[:3], f"back after {past_ttl}", times[0], "6", written_at)
            for written_at in times[1:]
        ]
        rows.append((*series[:3], f"back after {past_ttl}", times[0], "7", AS_OF))
    for index in range(40):
        ts = MIDNIGHT + (index - 20) * 15 * MINUTE
        sawtooth = index % 7
        loads = {
            "idle": index < 2,
            "quiet": index < 3,
            "wave": sawtooth,
            "echo": 9 * sawtooth,
            "flat": 4,
        }
        rows += [
            (*DEVICES[0], "Port_IOPS", port, ts, str(int(loads[port])), ts)
            for port in loads
        ]
    for index in range(200):
        ts = MIDNIGHT + (index - 100) * 15 * MINUTE
        rows.append((*DEVICES[1], "SFP_RX", "dim for days", ts, str(index % 9), ts))
    for metric, value in zip(PORT_METRICS, ("5", "40", "0")):
        rows.append((*DEVICES[0], metric, "instant but late", MIDNIGHT, value, AS_OF))
    rng.shuffle(rows)
    seqs = rng.sample(range(-(2**40), 2**61), len(rows))
    return [(seq, *row) for seq, row in zip(seqs, rows)]


def _generate_export_text(rng):
    components = rng.choices(COMPONENTS, k=rng.randint(1, 4))
    lines = []
    for _ in range(rng.randint(0, 5)):
        ts = _random_minute(rng)
        unpadded = f" 2024/{ts.month}/{ts.day} {ts.hour}:{ts.minute}"
        valid_labels = [f"{ts:%Y/%m/%d %H:%M}", unpadded]
        label = rng.choice(
            valid_labels * 8 + ["2024/02/30 10:00", "2024/02/29 24:00", str(ts), ""]
        )
        width = len(components) + rng.choice([0] * 8 + [-1, 1])
        lines.append((label, *(_random_value(rng) or "" for _ in range(width))))
    serial = rng.choice(
        ["7(M 1)"] * 8 + [" 7\t", "x: 8 ( a ) (b)", "9(open", "(M)", "9" * 22]
    )
    rate = rng.choice([1] * 6 + [15] * 4 + ["015", 0, "1234567", "x"])
    text = make_export_text(components, lines, serial, rate, rng.choice(["\n", "\r\n"]))
    corrupted = [
        None,
        " \r\n",
        text[: rng.randrange(len(text))],
        text.replace("Serial number", "Serial"),
        text.replace("No.", "Nr."),
        text.replace("09:58", "10:20"),
        '"0","2024/02/29 00:00",1\n' + text,
        text
        + '"N"o.,time,second\n"1","2024/02/29 00:01",4\nunquoted,1\n"No.",\n"2",2024/2/29 0:2',
    ]
    return rng.choice(corrupted) if rng.random() < 0.35 else text


def _generate_export_files(rng):
    names = [f"{metric}.csv" for metric in METRICS] + ["Port_IOPS.csv"] * 6
    names += ["Port_IOPS.CSV", "Port_IOPS.1.csv", "export.log", ".csv"]
    groups = ["Port_dat/"] * 3 + ["PhyProc_dat/", "PhyESW_dat/"]
    folders = [
        f"{collector}/7/0/{group}" for collector in ("c0", "c1") for group in groups
    ] + [""]
    return [
        (
            _random_minute(rng),
            rng.choice(folders) + rng.choice(names),
            _generate_export_text(rng),
        )
        for _ in range(240)
    ]


def _generate_archives(rng, files):
    archives = []
    for start in range(0, len(files), 4):
        members = {path: text or "" for _, path, text in files[start : start + 4]}
        archives.append(zip_bytes({"Port_dat/": "", **members}))
    valid_members = {
        "Port_dat/Port_IOPS.csv": make_export_text(
            ["spoilt"], [("2024/02/29 00:00", 123456)]
        )
    }
    bad_checksum = zip_bytes(valid_members, zipfile.ZIP_STORED).replace(
        b"123456", b"654321"
    )
    not_utf8 = zip_bytes({**valid_members, "notes.txt": b"\xff\xfe"})
    archives += [None, b"", b"no archive", archives[0][:-9], bad_checksum, not_utf8]
    archives += [zip_bytes({}), zip_bytes({"folder/": ""}), archives[1]]
    rng.shuffle(archives)
    return [
        (_random_minute(rng), f"c0/{rng.randint(1, 40)}.ZIP", archive)
        for archive in archives
    ]


def _generate_entries(rng, fields):
    entries = [{"field": field, "value_raw": _random_value(rng)} for field in fields]
    return entries + rng.choice(
        [[]] * 4 + [[None], [{"field": None, "value_raw": "1"}]]
    )


def _generate_snapshots(rng):
    rows = []
    for _ in range(900):
        device_type, serial = rng.choices([*DEVICES, ("array", " 7")], [6, 2, 1, 1])[0]
        ts = _random_minute(rng)
        key = f"{_random_time_label(rng, ts, 19)}::{serial}::{rng.choice(METRICS)}"
        key += rng.choice([""] * 16 + ["::unit", ":::unit", "::", "::a::b"])
        entries = _generate_entries(rng, rng.choices(COMPONENTS, k=rng.randint(0, 5)))
        entries = entries or rng.choice([[], None])
        rows.append((_random_written_at(rng, ts), device_type, key, entries))
    return [*rows, (MIDNIGHT, "array", f"{MIDNIGHT}::gone silent::CRC", None)]


def _generate_time_index(rng):
    rows = []
    for _ in range(120):
        device_type, serial = rng.choice(DEVICES)
        times = [
            _random_time_label(rng, _random_minute(rng), 19)
            for _ in range(rng.randint(0, 4))
        ]
        rows.append((serial, device_type, max(times, default="")[:13], [*times, None]))
    return rows + rows[:20]


def _generate_series_hashes(rng):
    keys = map(".".join, product(("7", " 7"), ("PI", "x"), COMPONENTS))
    rows = []
    for key in [*keys, "foreign", "one.dot", ".."]:
        fields = [
            _random_time_label(rng, _random_minute(rng), 19)
            for _ in range(rng.choice([0, 5, 60]))
        ]
        age = rng.choice(
            [-SECOND, HOUR, SERIES_TTL, SERIES_TTL + SECOND, 3 * DAY, 9 * DAY]
        )
        rows.append((key, AS_OF - age, _generate_entries(rng, fields)))
    for buffered in (None, "1", "2"):
        rows.append(
            (
                f"8.PI.{buffered}",
                AS_OF,
                [{"field": str(MIDNIGHT), "value_raw": buffered}],
            )
        )
    return rows


def _generate_raw_rows(rng):
    rows = []
    for _ in range(900):
        series = (
            rng.choice(["7", " 7"]),
            rng.choice(["PI", "MP"]),
            rng.choice(COMPONENTS),
        )
        rows.append(
            (
                _random_time_label(rng, _random_minute(rng), 16),
                *series,
                _random_value(rng),
            )
        )
    for buffered, loaded in (
        (None, None),
        ("1", "1"),
        ("1", "2"),
        ("2", "2"),
        ("2", None),
    ):
        rows.append((str(MIDNIGHT)[:16], "8", "PI", str(buffered), loaded))
    return rows + rows[:40]


def _generate_summaries(rng, raw_rows, width, count):
    rows = [
        (
            label[:width],
            *series,
            _random_value(rng) or "#########",
            label,
            _random_value(rng) or "",
        )
        for label, *series, _ in rng.sample(raw_rows, count)
    ]
    return [*rows, *rows[:3], ("2024-02-10 05"[:width], "7", "PI", "", "9", "", "9")]


def _generate_rollup_records(rng):
    rows = []

    def add_record(device, metric, component, ts, width, mean):
        stats = [mean + rng.choice([0, 2, 2, 2, -1]), mean]
        if rng.random() < 0.03:
            stats[rng.randrange(2)] = rng.choice([None, float("nan"), float("-inf")])
        partition_date = rng.choice(
            [str(ts)[:10]] * 150 + ["2024-03-01", "2024-03-01 00", "o'dd"]
        )
        peak_at = rng.choice(
            [f"{ts:%H}:07:00", f"{ts:%H}:30:59"] * 9 + [None, "", "9:5:1"]
        )
        series_fields = (*device, metric, "", component)
        key = f"{device[1]}::{metric}"
        rows.append(
            (
                partition_date,
                _random_time_label(rng, ts, width),
                *series_fields,
                *stats,
                peak_at,
                key,
            )
        )

    mean_fns = {
        ("Port_IOPS", "B0.P0"): lambda hour: (10 + hour % 24)
        * (1 + 2 * (hour // 96 % 2)),
        ("PHY_Short_MP", "rising"): lambda hour: 20 + hour / 10 + rng.randint(0, 3),
        ("PHY_Short_MP", "at its limit"): lambda hour: 70.0,
        ("SFP_RX", "fading"): lambda hour: 400 - hour / 4,
    }
    for series, mean_fn in mean_fns.items():
        for hour in range(11 * 24 + 12):
            add_record(
                DEVICES[0],
                *series,
                datetime(2024, 2, 19) + hour * HOUR,
                13,
                float(mean_fn(hour)),
            )
    for _ in range(500):
        ts = _random_minute(rng)
        ts -= ts.minute % rng.choice([10] * 9 + [1]) * MINUTE
        series = (rng.choice(["Port_IOPS", "SFP_RX"]), rng.choice(COMPONENTS))
        width = rng.choice([10, 13, 13, 16, 16])
        add_record(
            rng.choice(DEVICES), *series, ts, width, rng.choice([0.0, -0.0, 5.5])
        )
    return rows + rng.sample(rows, 60) + _make_edge_case_records()


def _make_edge_case_records():
    """Build hourly rollups matching only one 10-minute peak, plus a late one under the wrong date."""
    peaks = [
        ("2024-02-29", f"2024-02-29 05{minutes}", metric, f"hour of {hour_peak}", peak)
        for metric, hour_peak in product(("SFP_RX", "CRC"), (1.0, 2.0))
        for minutes, peak in (("", hour_peak), (":00", 1.0), (":10", 2.0))
    ]
    peaks.append(("2024-01-15", "2024-02-29 00", "Port_IOPS", "instant but late", 1.0))
    return [
        (
            partition_date,
            label,
            *DEVICES[0],
            metric,
            "",
            component,
            peak,
            1.0,
            None,
            f"{PADDED_SERIAL}::{metric}",
        )
        for partition_date, label, metric, component, peak in peaks
    ]
