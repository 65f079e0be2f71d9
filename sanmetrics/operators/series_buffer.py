"""The series buffer: one timestamp-to-value hash per series, with a TTL reset by each write.

A buffer dump has one row per key: ``hash_key``, ``written_at`` and an array of ``entries``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
)

from sanmetrics.functions.grouping import aggregate_by
from sanmetrics.functions.keys import is_series_key, series_key, parse_series_key
from sanmetrics.functions.numbers import parse_reading, rounded_mean
from sanmetrics.functions.times import (
    HOUR_FORMAT,
    SECOND_FORMAT,
    hour_start,
    shift_time,
    with_parsed_time,
)
from sanmetrics.model import ENTRIES_TYPE, RAW_SERIES_KEY, SERIES_KEY, SERIES_TTL
from sanmetrics.operators.exports import WRITE_ORDER
from sanmetrics.operators.raw_table import series_from_codes
from sanmetrics.operators.rejects import to_rejects
from sanmetrics.operators.samples import get_latest_values, last_writes
from sanmetrics.operators.timeline import drop_expired_writes


def entries(dump: DataFrame) -> DataFrame:
    """Explode a dump into one row per entry, with ``entry_no``, ``field`` and ``value_raw``."""
    exploded = dump.select("*", posexplode("entries").alias("entry_no", "entry")).drop(
        "entries"
    )
    return exploded.select("*", "entry.field", "entry.value_raw").drop("entry")


def timed_entries(dump: DataFrame) -> DataFrame:
    """Return the entries whose field is a valid timestamp, parsed into ``ts``."""
    return with_parsed_time(entries(dump), SECOND_FORMAT.parse(col("field")))


def parse_hash_keys(dump: DataFrame) -> DataFrame:
    """Keep hashes with a series key and parse it into the raw table's three series columns."""
    return dump.where(is_series_key(col("hash_key"))).withColumns(
        parse_series_key("hash_key")
    )


def parse_series_entries(dump: DataFrame) -> DataFrame:
    """Parse keys with :func:`parse_hash_keys`, then entries with :func:`timed_entries`."""
    return timed_entries(parse_hash_keys(dump))


def decode_series(dump: DataFrame) -> DataFrame:
    """Decode the buffer into raw rows with ``ts``, keeping the last entry of a duplicate field."""
    parsed = parse_series_entries(dump).select(
        "ts", *RAW_SERIES_KEY, "entry_no", "value_raw"
    )
    return last_writes(parsed, "entry_no", ("ts", *RAW_SERIES_KEY)).select(
        SECOND_FORMAT.format("ts").alias("check_date"),
        *RAW_SERIES_KEY,
        col("value_raw").alias("cols_value"),
        "ts",
    )


def buffer_to_samples(dump: DataFrame) -> DataFrame:
    """Return ``value_raw`` per series and timestamp, with padded serials and full metric names.

    Keys that normalize to the same series are merged. The latest write is kept, with ties going
    to the later entry.
    """
    normalized = parse_hash_keys(dump).select(
        *series_from_codes(), "hash_key", "written_at", "entries"
    )
    order = struct("written_at", "entry_no", "hash_key")
    return last_writes(timed_entries(normalized), order).select(
        *SERIES_KEY, "ts", "value_raw"
    )


def encode_series(samples: DataFrame) -> DataFrame:
    """Encode deduplicated ``samples`` as one map per series.

    Pass samples from a limited time range, since nothing else bounds the map size.
    """
    fields = map_from_entries(sort_array(collect_list(struct("ts", "value_raw"))))
    time_bounds = (F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    encoded = aggregate_by(samples, SERIES_KEY, fields.alias("fields"), *time_bounds)
    return encoded.withColumn("hash_key", series_key("metric"))


def series_rejects(dump: DataFrame) -> DataFrame:
    """Return quarantine rows for non-series keys and for entries with an invalid timestamp."""
    is_valid_key = is_series_key(col("hash_key"))
    common_kwargs = {
        "source": "series",
        "origin": "hash_key",
        "received_at": "written_at",
    }
    invalid_keys = to_rejects(
        dump.where(~is_valid_key),
        reason=lit("foreign_key"),
        content=to_json("entries"),
        **common_kwargs,
    )
    invalid_timestamps = to_rejects(
        entries(dump.where(is_valid_key)).where(
            SECOND_FORMAT.parse(col("field")).isNull()
        ),
        reason=lit("bad_label"),
        line_no=col("entry_no") + 1,
        content=to_json(struct("field", "value_raw")),
        **common_kwargs,
    )
    return invalid_keys.unionByName(invalid_timestamps)


def hourly_stats(dump: DataFrame) -> DataFrame:
    """Compute the count, maximum and mean of the numeric values per key and hour."""
    readings = get_latest_values(
        timed_entries(dump), parse_reading(), "entry_no", ["hash_key"]
    )
    hourly = readings.groupBy("hash_key", hour_start()).agg(
        count("*").alias("n"),
        F.max("value").alias("max_value"),
        rounded_mean("value").alias("avg_value"),
    )
    hour_label = HOUR_FORMAT.format("bucket_start").alias("hour_label")
    return hourly.select("hash_key", hour_label, "n", "max_value", "avg_value")


def cells_to_writes(cells: DataFrame) -> DataFrame:
    """Convert export ``cells`` to single-field writes, timestamped with their landing time."""
    return cells.withColumn("serial", col("short_serial")).select(
        series_key("short_code").alias("hash_key"),
        col("landed_at").alias("written_at"),
        SECOND_FORMAT.format("ts").alias("field"),
        "value_raw",
        *WRITE_ORDER,
    )


def dump_to_writes(dump: DataFrame) -> DataFrame:
    """Convert a dump to single-field writes, ordered before cells that land at the same time."""
    # A hash with no entries still counts as a write and resets its key's TTL.
    exploded = dump.select("*", posexplode_outer("entries").alias("position", "entry"))
    null_file_cols = (lit(None).alias(name) for name in WRITE_ORDER[:-1])
    return exploded.select(
        "hash_key", "written_at", "entry.*", *null_file_cols, "position"
    )


def build_series_buffer(
    writes: DataFrame, as_of: datetime, ttl: timedelta = SERIES_TTL
) -> DataFrame:
    """Build the buffer at ``as_of``: one ``hash_key, written_at, fields`` row per unexpired key.

    With too many keys to broadcast, expiry, deduplication and encoding share one shuffle by key.
    """
    unexpired = drop_expired_writes(writes, ["hash_key"], as_of, ttl, part="hash_key")
    field_writes = unexpired.where(col("field").isNotNull())
    last_value = max_by("value_raw", struct("written_at", *WRITE_ORDER)).alias(
        "value_raw"
    )
    deduplicated = aggregate_by(
        field_writes, ["hash_key", "field", "expires_at"], last_value
    )
    fields = map_from_entries(sort_array(collect_list(struct("field", "value_raw"))))
    last_write = shift_time("expires_at", -ttl).alias("written_at")
    return deduplicated.groupBy("hash_key", last_write).agg(fields.alias("fields"))


def buffer_to_dump(buffer: DataFrame) -> DataFrame:
    """Convert a stored buffer of maps to the dump schema."""
    entry_array = map_entries("fields").cast(ENTRIES_TYPE)
    return buffer.select("hash_key", "written_at", entry_array.alias("entries"))
