"""Hash-bucketed tables that can be joined on the bucket key without being shuffled again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillgate.functions.columns import quoted


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by ``key`` with one sorted file per bucket, read through ``rows``."""

    rows: DataFrame
    key: str
    buckets: int

    @staticmethod
    def write(df: DataFrame, location: str, key: str, buckets: int) -> None:
        """Write ``df`` as bucketed Parquet to a new or empty directory."""
        with _temp_table_name(df.sparkSession) as name:
            writer = (
                df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
            )
            writer.saveAsTable(name, "parquet", path=location)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: str,
        buckets: int,
    ) -> BucketedTable:
        """Open a table saved by ``write`` in this or any other Spark application."""
        with _temp_table_name(spark) as name:
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {buckets} BUCKETS "
                f"LOCATION '{escaped_location}'"
            )
            return cls(spark.table(name), key, buckets)

    def buckets_for(self, other: DataFrame) -> DataFrame:
        """Return the rows of the buckets that the keys in ``other`` hash to, pruning the rest."""
        bucket_ids = (
            other.select(F.pmod(F.hash(self.key), self.buckets)).distinct().collect()
        )
        if len(bucket_ids) == self.buckets:
            return self.rows
        file_bucket_id = F.regexp_extract(
            "_metadata.file_name", r"_([0-9]+)\.", 1
        ).cast("int")
        return self.rows.filter(
            file_bucket_id.isin([bucket_id for (bucket_id,) in bucket_ids])
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    name = f"tillgate_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
