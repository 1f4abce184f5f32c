"""Label encoding, label decoding and one-hot encoding of categorical columns.

A dictionary is a lookup table of ``column_name``, ``value`` and ``code``. It is applied with a
join, and broadcast only if it is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate import schemas, storage
from tillgate.errors import ValidationError
from tillgate.operators import ranking

DICTIONARY_SCHEMA = schemas.table(
    column_name=schemas.STRING, value=schemas.STRING, code=schemas.INT
)


def fit_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign 0-based codes to each string column's distinct non-null values in code point order."""
    values = df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    return storage.snapshot(
        ranking.with_row_number(values, ["column_name"], ["value"], "code", 0)
    )


def _select_entries(
    dictionary: DataFrame, column: str, value_alias: str, code_alias: str
) -> DataFrame:
    return dictionary.filter(F.col("column_name") == column).select(
        F.col("value").alias(value_alias), F.col("code").alias(code_alias)
    )


def encode(
    df: DataFrame, dictionary: DataFrame, code_columns: Mapping[str, str]
) -> DataFrame:
    """Add a code column for each label column; a null or unknown label gets a null code."""
    encoded_df = df
    dictionary = storage.prepare_lookup_table(dictionary)
    for column, code_column in code_columns.items():
        encoded_df = encoded_df.join(
            _select_entries(dictionary, column, column, code_column), column, "left"
        )
    return encoded_df.select(*df.columns, *code_columns.values())


def decode(
    df: DataFrame,
    dictionary: DataFrame,
    column: str,
    code_column: str,
    label_column: str,
) -> DataFrame:
    """Decode ``code_column`` into ``label_column`` using the dictionary entries for ``column``."""
    entries = _select_entries(
        storage.prepare_lookup_table(dictionary), column, label_column, code_column
    )
    return df.join(entries, code_column, "left").select(*df.columns, label_column)


def get_vocabulary(
    dictionary: DataFrame, column: str, max_values: int | None = None
) -> list[str]:
    """Return a column's values in code order, raising if ``max_values`` is set and exceeded."""
    entries = _select_entries(dictionary, column, "value", "code")
    if max_values is not None and entries.count() > max_values:
        raise ValidationError(
            f"{column} has more than {max_values} values; use codes or indicator text"
        )
    return [row.value for row in sorted(entries.collect(), key=lambda row: row.code)]


def build_indicator_columns(
    column: str, prefix: str, values: Sequence[str], reserved: Sequence[str] = ()
) -> dict[str, Column]:
    """Return one boolean ``<prefix>_<value>`` column per value, false for null.

    Spark column names are case-insensitive, so a name that collides with an earlier or ``reserved``
    name is suffixed with ``_2``, ``_3`` and so on.
    """
    indicators: dict[str, Column] = {}
    used_names = {name.casefold() for name in reserved}
    for value in values:
        name, suffix = f"{prefix}_{value}", 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{prefix}_{value}_{suffix}"
        used_names.add(name.casefold())
        indicators[name] = F.col(column).eqNullSafe(value)
    return indicators


def one_hot(
    df: DataFrame,
    dictionary: DataFrame,
    prefixes: Mapping[str, str],
    max_values: int | None = None,
) -> DataFrame:
    """Add a boolean column for every dictionary value of each column in ``prefixes``.

    Query planning is slow for very wide tables; ``max_values`` rejects high-cardinality columns.
    """
    for column, prefix in prefixes.items():
        df = df.withColumns(
            build_indicator_columns(
                column, prefix, get_vocabulary(dictionary, column, max_values)
            )
        )
    return df


def one_hot_encode_as_string(
    df: DataFrame, dictionary: DataFrame, prefixes: Mapping[str, str]
) -> DataFrame:
    """One-hot encode into ``<prefix>_flags``, a string of 0s and 1s, so the schema stays fixed."""
    cardinalities = dict(dictionary.groupBy("column_name").count().collect())
    output_columns = {column: f"{prefix}_flags" for column, prefix in prefixes.items()}
    bit_strings = {}
    for column, output_column in output_columns.items():
        zeros = F.repeat(F.lit("0"), cardinalities.get(column, 0))
        bit_strings[output_column] = F.coalesce(
            F.overlay(zeros, F.lit("1"), F.col(output_column) + 1), zeros
        )
    return encode(df, dictionary, output_columns).withColumns(bit_strings)
