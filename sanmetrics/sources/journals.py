"""Merge-on-read tables that append every batch and resolve the current rows at read time.

Write cost is proportional to batch size: a late row adds one small file and rewrites none.
Closed days are compacted once so that superseded rows do not accumulate.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from sanmetrics.model import DAY
from sanmetrics.session import broadcast_if_small
from sanmetrics.sources.folders import Folder
from sanmetrics.sources.tables import LOAD_ID, Table, with_load_id

COMPACTION_LOAD_ID = "compaction"
REVISION_SCHEMA = "revision bigint, withdrawn boolean"


class MergeOnReadTable:
    """A ``table`` whose current rows are selected by ``resolve``, e.g. the latest write per key.

    ``resolve`` must be insensitive to duplicates and must not combine rows across partitions.
    If ``time_key`` is given (the grouping key of ``resolve``, timestamp first), compaction uses a
    single range shuffle to both resolve and write the rows. ``resolve`` must then keep a row for
    every key, so that no partition is left empty.
    """

    def __init__(
        self,
        table: Table,
        resolve: Callable[[DataFrame], DataFrame],
        time_key: Sequence[str] = (),
    ):
        self.table = table
        self.columns = table.columns
        self._resolve = resolve
        self._time_key = time_key

    def add(self, df: DataFrame, in_time_order: bool = False) -> None:
        """Append ``df``. Appending the same rows again does not change read results."""
        self.table.add(df, in_time_order)

    def read(
        self, days: Iterable[date] | None = None, **filters: str | int
    ) -> DataFrame:
        """Read the current rows, optionally restricted by ``days`` and partition ``filters``."""
        return self._current(self.table.read(days, **filters))

    def compact(self, before: date) -> None:
        """Drop superseded rows from partitions older than ``before`` that have uncompacted data."""
        stored_df = self.table.read_for_update()
        pending_df = stored_df.where(
            (col("day") < before) & (col(LOAD_ID) != COMPACTION_LOAD_ID)
        )
        stale_df = self.table.read_around(pending_df)
        df = stale_df.select(*self.table.columns)
        if has_time_key := bool(self._time_key):
            df = df.repartitionByRange(*self._time_key)
        compacted_df = with_load_id(self._resolve(df), COMPACTION_LOAD_ID)
        self.table.replace(
            stale_df,
            compacted_df,
            in_time_order=has_time_key,
            may_empty=not has_time_key,
        )

    def compact_daily(self, today: date) -> None:
        """Compact partitions older than yesterday, at most once per day."""
        last_compaction = Folder(self.table.spark, self.table.path).counter("compacted")
        if last_compaction.value() < today.toordinal():
            self.compact(today - DAY)
            last_compaction.raise_to(today.toordinal())

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return self._resolve(stored_df.select(*self.table.columns)).select(
            *self.columns
        )


class VersionedResultTable(MergeOnReadTable):
    """Computed results, where a row gets a new revision only if late data updates or deletes it.

    ``table`` must end with the ``REVISION_SCHEMA`` columns, and ``keys`` must be non-null.
    """

    def __init__(self, table: Table, keys: Sequence[str]):
        super().__init__(table, self._latest)
        self.columns = table.columns[:-2]
        self._keys = list(keys)
        self._figures = [name for name in self.columns if name not in keys]

    def read_within(
        self, scope: DataFrame, days: Iterable[date], **derived_columns
    ) -> DataFrame:
        """Read the current rows for ``days`` that match a row in ``scope``.

        ``derived_columns`` are added before the semi-join, so they can be used as join keys.
        """
        stored_df = self.table.read_for_update(days).withColumns(derived_columns)
        return self._current(
            stored_df.join(broadcast_if_small(scope), scope.columns, "left_semi")
        )

    def revise(self, current_df: DataFrame, updated_df: DataFrame) -> None:
        """Replace ``current_df`` with ``updated_df``, writing only changes and tombstones."""
        typed_columns = (
            col(name).cast(self.table.schema[name].dataType).alias(name)
            for name in self._figures
        )
        value_struct = struct(*typed_columns)
        old_df = current_df.select(*self._keys, value_struct.alias("old"))
        new_df = updated_df.select(*self._keys, value_struct.alias("new"))
        changed_df = new_df.join(old_df, self._keys, "full").where("NOT new <=> old")
        revision = lit(self.table.next_number()).alias("revision")
        is_deleted = col("new").isNull().alias("withdrawn")
        self.add(changed_df.select(*self._keys, "new.*", revision, is_deleted))

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        columns = [*self._figures, "revision", "withdrawn"]
        latest_values = (max_by(name, "revision").alias(name) for name in columns)
        return (
            stored_df.groupBy(*self._keys).agg(*latest_values).where(~col("withdrawn"))
        )
