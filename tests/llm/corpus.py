"""Synthetic text and small DataFrames for testing the text operators."""

import random

import duckdb

from tillgate.llm.jobs import TABLE_SCHEMAS
from tillgate.schemas import LONG, STRING, table
from tillgate.sources.tables import literal_table

SYLLABLES = "ba de fi go hu ka lé mi no pu ra sö ti vo wu za".split()
# Column names used internally by the operators that may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "result",
    "size",
    "block",
    "lines",
    "target",
    "root",
    "odd.name",
)


def words(count, seed):
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(n_words, seed):
    return " ".join(words(n_words, seed))


def documents(spark, rows):
    """Create a (doc_id, text) DataFrame from pairs or a dict."""
    pairs = rows.items() if isinstance(rows, dict) else rows
    return literal_table(spark, pairs, table(doc_id=LONG, text=STRING))


def create_input_df(spark, table_name, rows):
    return literal_table(spark, rows, TABLE_SCHEMAS[table_name])


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_matches_sql(df, sql, data_dir, *table_names):
    """Assert that ``df`` matches the DuckDB query result on the columns the query returns."""
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        actual = df.select(expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())
