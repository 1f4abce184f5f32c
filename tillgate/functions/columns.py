"""Column expressions for IDs, dates, missing values and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eighteen digits always fit in a bigint.
_CUSTOMER_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
# yyyy-MM-dd with an optional HH:mm:ss, allowing surrounding spaces. Year 0 is invalid.
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *\z"


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name."""
    return F.expr(quoted(name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values are always null."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    null = F.lit(None)
    return df.withColumns({name: F.nanvl(quoted(name), null) for name in float_cols})


def parse_customer_number(text: Column) -> Column:
    """Parse an ID such as ``A52`` as 52; null unless removing ``A`` and padding leaves only digits."""
    digits = F.trim(F.replace(text, F.lit("A")))
    return F.when(digits.rlike(_CUSTOMER_NUMBER_PATTERN), digits.try_cast("long"))


def is_valid_date(text: Column) -> Column:
    """Check whether a string is a valid ``yyyy-MM-dd`` date with an optional time of day."""
    return text.rlike(_DATE_PATTERN) & text.try_cast("date").isNotNull()


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour; ``date_trunc`` would apply the session time zone."""
    date_parts = (F.year(timestamp), F.month(timestamp), F.day(timestamp))
    return F.make_timestamp_ntz(*date_parts, F.hour(timestamp), F.lit(0), F.lit(0))


def title_case(label: Column) -> Column:
    """Convert a snake_case label to title case, e.g. ``pitch_shift`` to ``Pitch Shift``."""
    return F.initcap(F.translate(label, "_", " "))


def last_token(label: Column) -> Column:
    """Extract the last token of a label, e.g. ``rotated`` from ``member_1_neutral_rotated``."""
    return F.substring_index(label, "_", -1)


def strip_parenthetical(label: Column) -> Column:
    """Turn ``face (Random Forest)`` into ``face``."""
    return F.trim(F.substring_index(label, "(", 1))


def expand_array_column(
    df: DataFrame, array_col: str, names: Sequence[str]
) -> DataFrame:
    """Replace an array column with one column per name."""
    element_exprs = (
        f"{quoted(array_col)}[{i}] AS {quoted(name)}" for i, name in enumerate(names)
    )
    return df.selectExpr("*", *element_exprs).drop(array_col)
