"""Lossless reading and writing of UTF-8 CSV files with headers.

The dialect is RFC 4180. Nulls are written as empty fields and empty strings as quoted empty fields.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillgate.functions.columns import nan_to_null

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV, overwriting any existing output. NaN is written as null."""
    nan_to_null(df).write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_end: str | None = "\n",
    as_text: bool = False,
) -> DataFrame:
    """Read CSV files, validating headers against ``schema`` or inferring it if omitted.

    ``as_text`` disables schema inference, so columns are read as strings.
    ``line_end=None`` auto-detects line endings for files from other systems, but also normalizes
    line endings inside values to LF.
    """
    # Spark parses an empty field as ``nullValue``, then converts every matching value to null.
    # A random sentinel that appears in no file keeps quoted empty strings distinct from null.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex)
    return reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None and not as_text,
        enforceSchema=False,
        mode="FAILFAST",
        lineSep=line_end,
    )
