"""Parquet table I/O: batch and streaming reads of inputs, and writes of job outputs."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgate import schemas, storage
from tillgate.errors import SchemaError

# Limit the micro-batch size so that a large backlog is processed in restartable steps.
MAX_FILES_PER_BATCH = 2000
# By default Spark skips files over a week older than the newest, such as moved or backfilled files.
ANY_FILE_AGE = "36500d"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) and enforce its schema.

    ``schema`` defaults to the table's entry in ``schemas.INPUT_TABLES``.
    """
    df = spark.read.parquet(location(spark, data_dir, name))
    return schemas.enforce_schema(df, schema or schemas.INPUT_TABLES[name], name)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    return storage.exists(spark, f"{data_dir}/{name}.parquet")


def location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the fully qualified path of an input table; raise ``SchemaError`` if it is missing."""
    _require_table(spark, data_dir, name)
    return storage.qualify_path(spark, f"{data_dir}/{name}.parquet")


def _require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if not has_table(spark, data_dir, name):
        raise SchemaError(f"The input folder {data_dir} has no table {name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    _require_table(spark, data_dir, name)
    # The file stream source treats a plain path as a folder; a glob also matches a single file.
    escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", data_dir)
    return (
        spark.readStream.schema(schemas.INPUT_TABLES[name])
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .option("maxFileAge", ANY_FILE_AGE)
        .parquet(f"{escaped_dir}/{name}[.]parquet")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing output, and return the written table."""
    df.write.mode("overwrite").options(**_get_parquet_payload_options(df)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_parquet_payload_options(df: DataFrame) -> dict[str, int | bool]:
    """Return Parquet write options for binary columns such as pixels, samples or file contents.

    By default the writer checks page size only every 100 to 10,000 rows, and keeps extra copies of
    values for dictionary encoding and statistics. With multi-megabyte values this exhausts the heap.
    Snappy only compresses repeated sequences, which are rare in audio; Zstandard adds entropy coding.
    """
    options = {}
    for field in df.schema:
        if field.dataType == schemas.BINARY:
            options |= {
                "compression": "zstd",
                "parquet.page.size.row.check.min": 1,
                "parquet.page.size.row.check.max": 1,
                f"parquet.enable.dictionary#{field.name}": False,
                f"parquet.column.statistics.enabled#{field.name}": False,
            }
    return options


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as fitted values or names."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Intended for rows that cost far more to process than to shuffle. Large inputs already have
    enough partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
