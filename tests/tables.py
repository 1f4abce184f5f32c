"""Helpers for writing small input tables and comparing results with each other or with DuckDB."""

import os
import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillgate.schemas import INPUT_TABLES


def add_rows(data_dir, table_name, rows, days_old=0):
    """Append tuples or an Arrow table to an input table as a new Parquet file."""
    schema = to_arrow_schema(INPUT_TABLES[table_name])
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file, then rename it, so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / "_incoming")
    if days_old:
        os.utime(table_dir / "_incoming", (time.time() - 86_400 * days_old,) * 2)
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_input_table(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _sort_rows(table):
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {
            str(n): column
            for n, column in enumerate(exact_cols + rounded_cols + table.columns)
        }
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert two DataFrames or Arrow tables have equal column names, types and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def collect_by_key(df, *keys):
    """Collect rows into a dict by unique key, using a tuple for composite keys."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_cached_bytes(spark, java_rdd):
    """Return the in-memory size of a Java RDD when cached, in bytes."""
    java_rdd.cache().count()
    jvm_spark = spark._jvm.org.apache.spark
    block_ids = [
        jvm_spark.storage.RDDBlockId(java_rdd.id(), n)
        for n in range(java_rdd.getNumPartitions())
    ]
    size = sum(
        jvm_spark.SparkEnv.get().blockManager().getStatus(block_id).get().memSize()
        for block_id in block_ids
    )
    java_rdd.unpersist(True)
    return size
