"""Builders for small test inputs. All serials, models and readings are synthetic."""

import io
import zipfile
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sanmetrics.model import WRITE_SCHEMA
from sanmetrics.sources.dataset import SCHEMAS

SERIAL = "1000".zfill(20)


def at(time_of_day, day="2024-01-01"):
    return datetime.fromisoformat(f"{day} {time_of_day}")


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_table_df(spark, name, rows):
    return make_df(spark, rows, SCHEMAS[name])


def write_table(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), path)


def write_dataset(dataset_dir, tables):
    """Write a Parquet dataset and return its path. Tables not in ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(dataset_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(dataset_dir)


def write(
    ts, value, metric="Port_IOPS", component="P1", device_type="array", written_at=None
):
    """Build a write record without ``seq``. ``ts`` is a datetime or a time-of-day string."""
    ts = at(ts) if isinstance(ts, str) else ts
    value_raw = None if value is None else str(value)
    return device_type, SERIAL, metric, component, ts, value_raw, written_at or ts


def add_row_numbers(rows, first=1):
    return [(row_number, *row) for row_number, row in enumerate(rows, first)]


def make_writes_df(spark, rows):
    return make_df(spark, add_row_numbers(rows), WRITE_SCHEMA)


def entries(*pairs):
    return [{"field": field, "value_raw": value} for field, value in pairs]


def record(
    label, peak, mean, peak_time="00:00:00", device_type="array", component="P1"
):
    series_fields = (SERIAL, "Port_IOPS", "", component)
    return (
        label[:10],
        label,
        device_type,
        *series_fields,
        peak,
        mean,
        peak_time,
        f"{SERIAL}::Port_IOPS",
    )


def make_export_text(
    components, rows, serial="1000(MODEL)", sampling_rate=1, line_end="\n"
):
    """Build the text of a CSV export. Each row is a timestamp followed by its values."""
    preamble = [
        "export.csv",
        f"Serial number : {serial}",
        "From : 2024/01/01 09:58",
        "To   : 2024/01/01 10:01",
        f"sampling rate : {sampling_rate}",
        "",
    ]
    header = ",".join(f'"{name}"' for name in ("No.", "time", *components))
    body = [
        ",".join([f'"{row_number}"', f'"{time}"', *map(str, values)])
        for row_number, (time, *values) in enumerate(rows, 1)
    ]
    return line_end.join([*preamble, header, *body, ""])


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def fail_after_next_write(table):
    """Patch ``table`` to fail once, after writing its rows but before the batch is committed."""
    table = getattr(table, "table", table)

    def write_and_fail(df, mode):
        del table._write
        table._write(df, mode)
        raise OSError("made-up failure")

    table._write = write_and_fail


def collect_row_counts(df, *columns):
    """Collect the rows into a Counter of tuples, optionally selecting ``columns`` first."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows(df, columns, expected):
    assert collect_row_counts(df, *columns.split()) == Counter(expected)
