"""Read and write tab-separated files in a database bulk-load text format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    get,
    lit,
    replace,
    split,
    transform,
    when,
)

from sanmetrics.functions.times import SECOND_FORMAT, TimeFormat, format_compact_date

NULL_FIELD = r"\N"
BACKSLASH = "\\"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def format_bulk_line(*fields: Column | str) -> Column:
    """Join the fields with tabs, escaping them so that any string or null round-trips."""
    return concat_ws("\t", *map(_escape, fields))


def format_bulk_lines(
    writes: DataFrame, time_format: TimeFormat = SECOND_FORMAT
) -> DataFrame:
    """Return ``seq, day_label, line`` for each write.

    ``line`` contains the timestamp, serial, metric, component and raw value.
    """
    line = format_bulk_line(
        time_format.format("ts"), "serial", "metric", "component", "value_raw"
    )
    return writes.select(
        "seq", format_compact_date("ts").alias("day_label"), line.alias("line")
    )


def write_bulk_files(lines: DataFrame, path: str) -> None:
    """Write ``line`` as headerless UTF-8, overwriting the affected ``day_label`` partitions."""
    writer = lines.select("line", "day_label").write.partitionBy("day_label")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(path)


def read_bulk_files(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read bulk files into a DataFrame with ``day_label`` and the given string ``columns``."""
    lines = spark.read.schema("value string, day_label string").text(path, lineSep="\n")
    split_df = lines.select("day_label", split("value", "\t").alias("fields"))
    fields = (
        _unescape(get("fields", index)).alias(name)
        for index, name in enumerate(columns)
    )
    return split_df.select("day_label", *fields)


def _escape(field: Column | str) -> Column:
    for char, escaped in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
        field = replace(field, lit(char), lit(escaped))
    return coalesce(field, lit(NULL_FIELD))


def _unescape(field: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    # Split on escaped backslashes first so they are not read as the start of another escape.
    unescaped = array_join(
        transform(split(field, r"\\\\"), unescape_segment), BACKSLASH
    )
    return when(~field.contains(BACKSLASH), field).when(field != NULL_FIELD, unescaped)
