"""Synthetic text and DataFrame helpers for the tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "score",
    "count",
    "start",
    "ids",
    "class_id",
    "cut",
    "token",
    "a.b",
)


def generate_text(seed, n_words, alphabet="abcdefghijklmnop"):
    """Generate random words. Different seeds are very unlikely to produce a common phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def table(
    spark,
    rows,
    columns=("doc_id", "text"),
    types=(pa.int64(), pa.string()),
    partitions=3,
):
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    arrays = [
        pa.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate(types)
    ]
    df = spark.createDataFrame(pa.table(arrays, list(columns))).repartition(partitions)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_numbered_docs(spark, texts, **options):
    """Build a documents DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)), **options)


def collect_by_id(df, id_col="doc_id"):
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
