"""Jobs that maintain the hourly and daily summaries of the raw table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sanmetrics.model import RAW_KEY
from sanmetrics.operators import raw_table
from sanmetrics.operators.merges import upsert
from sanmetrics.sources.tables import with_load_id
from sanmetrics.sources.warehouse import Warehouse


def summarize_hours(warehouse: Warehouse, raw: DataFrame, load_id: str) -> None:
    """Insert the hourly summaries of ``raw`` that are not stored yet."""
    summaries = with_load_id(raw_table.hour_summaries(raw), load_id)
    warehouse.hour_summaries.insert_if_absent(summaries, RAW_KEY)


def upsert_hours(warehouse: Warehouse, raw: DataFrame, load_id: str) -> None:
    """Upsert the integer hourly summaries of ``raw``, flagging existing keys as ``updated``."""

    def merge_summaries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        existing_keys = (
            stored.select(*RAW_KEY).distinct().withColumn("updated", lit(True))
        )
        flagged = incoming.drop("updated").join(existing_keys, list(RAW_KEY), "left")
        return upsert(stored, flagged, RAW_KEY)

    summaries = with_load_id(raw_table.integer_hour_summaries(raw), load_id)
    warehouse.hour_summaries.merge(summaries, merge_summaries)


def backfill_days(
    warehouse: Warehouse, raw: DataFrame, today: date, load_id: str
) -> DataFrame:
    """Run the nightly batch: insert the missing daily summaries for every closed day in ``raw``.

    Also creates today's hourly table and reports the raw rows due for purging per day.
    """
    closed_days = [day for (day,) in raw_table.closed_days(raw, today).collect()]
    hourly = warehouse.hour_summaries.read_for_update(closed_days)
    summaries = with_load_id(raw_table.day_summaries(hourly), load_id)
    warehouse.day_summaries.insert_if_absent(summaries, RAW_KEY)
    warehouse.hour_summaries.create_day(today)
    purge_counts = raw_table.count_rows_to_purge(raw, today)
    warehouse.report("raw_rows_due", purge_counts)
    return purge_counts
