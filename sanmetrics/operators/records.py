"""Rollup records: the eleven-column schema used to store rollups in reporting databases.

All grains share one table and are distinguished only by the length of ``check_date``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    to_json,
    when,
)

from sanmetrics.functions.grouping import aggregate_by
from sanmetrics.functions.keys import metric_key
from sanmetrics.functions.numbers import finite_or_null
from sanmetrics.functions.times import (
    DAY_FORMAT,
    HOUR_FORMAT,
    MINUTE_FORMAT,
    SECOND_FORMAT,
    format_time_of_day,
    with_parsed_time,
)
from sanmetrics.model import SERIES_KEY
from sanmetrics.operators.rejects import to_rejects
from sanmetrics.operators.rollups import (
    DAY_GRAIN,
    STAT_COLUMNS,
    HOUR_GRAIN,
    ROLLUP_KEY,
    TEN_MINUTE_GRAIN,
)

RECORD_COLUMNS = (
    "ins_date",
    "check_date",
    "device_type",
    "flag_1",
    "flag_2",
    "flag_3",
    "flag_4",
    "cols_value_max",
    "cols_value_avg",
    "cols_max_date",
    "mdb_key",
)
RECORD_KEY = ("check_date", "device_type", "flag_1", "flag_2", "flag_4")
DAY_RECORD_KEY = ("ins_date", "device_type", "flag_1", "flag_2", "flag_4", "mdb_key")
RECORD_COLUMN_MAP = {"serial": "flag_1", "metric": "flag_2", "component": "flag_4"}
GRAIN_LABELS = {
    TEN_MINUTE_GRAIN: MINUTE_FORMAT,
    HOUR_GRAIN: HOUR_FORMAT,
    DAY_GRAIN: DAY_FORMAT,
}


def grain_from_label_length() -> Column:
    """Infer the grain from the length of ``check_date``, without validating its value."""
    length = F.length("check_date")
    grains = (when(length == fmt.width, grain) for grain, fmt in GRAIN_LABELS.items())
    return coalesce(*grains, lit("unknown"))


def parse_ins_date() -> Column:
    """Parse ``ins_date`` as a date, returning null if it is invalid."""
    return DAY_FORMAT.parse(col("ins_date")).cast("date")


def to_records(rollups: DataFrame) -> DataFrame:
    """Convert typed rollups of any grain to the record schema."""
    labels = (
        when(col("grain") == grain, fmt.format("bucket_start"))
        for grain, fmt in GRAIN_LABELS.items()
    )
    records = rollups.withColumns(
        {
            "ins_date": DAY_FORMAT.format("bucket_start"),
            "check_date": coalesce(*labels),
            "flag_3": lit(""),
            "cols_value_max": col("peak_value").cast("double"),
            "cols_value_avg": col("avg_value").cast("double"),
            "cols_max_date": format_time_of_day("peak_ts"),
            "mdb_key": metric_key(),
        }
    )
    return records.withColumnsRenamed(RECORD_COLUMN_MAP).select(*RECORD_COLUMNS)


def from_records(records: DataFrame) -> DataFrame:
    """Convert records with a valid ``check_date`` to typed rollups. Invalid stats become null."""
    peak_label = concat(DAY_FORMAT.cut("check_date"), lit(" "), "cols_max_date")
    return with_parsed_time(records, _bucket_start(), "bucket_start").select(
        grain_from_label_length().alias("grain"),
        "bucket_start",
        *series_columns(),
        finite_or_null(col("cols_value_max")).alias("peak_value"),
        SECOND_FORMAT.parse(peak_label).alias("peak_ts"),
        finite_or_null(col("cols_value_avg")).alias("avg_value"),
    )


def import_records(records: DataFrame) -> DataFrame:
    """Convert records to one typed rollup per key, with the source row count in ``copies``.

    Duplicates are resolved by highest mean, then highest peak, then latest peak time.
    """
    max_stats = F.max(struct("avg_value", "peak_value", "peak_ts")).alias("best")
    deduplicated = aggregate_by(
        from_records(records), ROLLUP_KEY, max_stats, count("*").alias("copies")
    )
    return deduplicated.select(
        *ROLLUP_KEY, *(f"best.{name}" for name in STAT_COLUMNS), "copies"
    )


def record_rejects(records: DataFrame) -> DataFrame:
    """Return the records dropped by :func:`from_records` as quarantine rows."""
    return to_rejects(
        records.where(_bucket_start().isNull()),
        source="record",
        reason=lit("bad_label"),
        origin="mdb_key",
        content=to_json(struct(*RECORD_COLUMNS)),
    )


def day_records(records: DataFrame) -> DataFrame:
    """Aggregate the hourly rows of ``records`` into daily records, without deduplicating them."""
    hourly = records.where(grain_from_label_length() == HOUR_GRAIN)
    daily = aggregate_by(
        hourly,
        DAY_RECORD_KEY,
        F.max(finite_or_null(col("cols_value_max"))).alias("cols_value_max"),
        avg(finite_or_null(col("cols_value_avg"))).alias("cols_value_avg"),
        F.max("cols_max_date").alias("cols_max_date"),
    )
    labelled = daily.withColumns({"check_date": col("ins_date"), "flag_3": lit("")})
    return labelled.select(*RECORD_COLUMNS)


def publishable_records(records: DataFrame) -> DataFrame:
    """Return distinct hourly and daily records with valid labels. Non-finite stats become null."""
    hourly_and_daily = records.where(
        grain_from_label_length().isin(HOUR_GRAIN, DAY_GRAIN)
    )
    valid = hourly_and_daily.where(_bucket_start().isNotNull())
    stats = {
        name: finite_or_null(col(name)) for name in ("cols_value_max", "cols_value_avg")
    }
    return valid.withColumns(stats).select(*RECORD_COLUMNS).distinct()


def hourly_history(
    records: DataFrame, metrics: Iterable[str] | None = None
) -> DataFrame:
    """Return the highest finite hourly mean per series and ``bucket_start`` as ``value``."""
    if metrics is not None:
        records = records.where(col("flag_2").isin(*metrics))
    mean = finite_or_null(col("cols_value_avg")).alias("value")
    finite_means = records.select(*series_columns(), "check_date", mean).where(
        "value IS NOT NULL"
    )
    hourly = with_parsed_time(
        finite_means, HOUR_FORMAT.parse(col("check_date")), "bucket_start"
    )
    return hourly.groupBy(*SERIES_KEY, "bucket_start").agg(
        F.max("value").alias("value")
    )


def series_columns() -> list[Column]:
    """Return a record's series columns, aliased to their ``SERIES_KEY`` names."""
    return [col(RECORD_COLUMN_MAP.get(name, name)).alias(name) for name in SERIES_KEY]


def _bucket_start() -> Column:
    label = col("check_date")
    ten_minute_start = when(label.endswith("0"), MINUTE_FORMAT.parse(label))
    return coalesce(HOUR_FORMAT.parse(label), ten_minute_start, DAY_FORMAT.parse(label))
