"""Compare a query's result with its reference SQL, run on the same tables."""

import importlib

import duckdb
import numpy as np
import pyarrow as pa

from sanmetrics.sources.dataset import SCHEMAS


def get_reference_sql(query):
    """Return the query's reference SQL from the matching ``_sql`` module, or None."""
    module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(module, query.__name__.upper(), None)


def connect_duckdb(dataset_dir):
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'")
    return connection


def normalize_arrow_table(table):
    """Cast an Arrow table to timezone-naive timestamps and make every column nullable."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_matches_sql(df, connection, sql):
    """Assert equal schemas and rows, ignoring row order. Floats are compared with a tolerance."""
    actual = normalize_arrow_table(df.toArrow())
    expected = normalize_arrow_table(pa.table(connection.sql(sql)))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not actual.select(exact_cols).equals(expected.select(exact_cols)):
        pairs = zip(
            actual.select(exact_cols).to_pylist(),
            expected.select(exact_cols).to_pylist(),
        )
        for actual_row, expected_row in pairs:
            assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )
