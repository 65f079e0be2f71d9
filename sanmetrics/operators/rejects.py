"""Shared schema and helpers for rejected input that jobs quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

REJECT_SCHEMA = (
    "source string, reason string, origin string, origin_id bigint, line_no int, "
    "content string, received_at timestamp"
)


def to_rejects(
    df: DataFrame, source: Column | str, **details: Column | str
) -> DataFrame:
    """Convert ``df`` to the reject schema, tagged with a ``source`` such as ``"export"``.

    ``details`` maps reject fields to columns of ``df``; omitted fields are null. ``origin`` is a
    path or key, ``origin_id`` is its ID, and ``content`` is the rejected text.
    """
    columns = {
        name: F.col(col) if isinstance(col, str) else col
        for name, col in details.items()
    }
    columns["source"] = lit(source)
    return df.select(
        *(
            columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(REJECT_SCHEMA)
        )
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Count rejects per source and reason."""
    return rejects.groupBy("source", "reason").agg(count("*").alias("n_rejects"))
