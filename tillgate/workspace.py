"""Layout of the output directory that jobs use to share results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillgate import storage
from tillgate.sources import csv_files, tables


@dataclass(frozen=True)
class Workspace:
    """An output directory. Each write overwrites any earlier output with the same name."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Workspace:
        """Open ``output_dir``, defaulting to a new directory on the shared file system."""
        return cls(spark, storage.resolve_output_folder(spark, output_dir))

    def path(self, subdir: str, name: str) -> str:
        """Return the path of ``name`` in a subdirectory such as ``features``, ``models`` or ``tables``."""
        return f"{self.root}/{subdir}/{name}"

    def store(self, subdir: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        return tables.write_table(df, self.path(subdir, name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job's output rows and return the stored table."""
        return self.store("tables", name, df)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write run metrics and return the stored table."""
        return self.store("reports", name, df)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job's rejected rows to quarantine and return the stored table."""
        return self.store("quarantine", name, df)

    def clear(self, subdir: str, name: str) -> None:
        """Truncate a stale table if it exists, preserving its schema."""
        filenames = storage.list_names(self.spark, self.path(subdir, name))
        if any(filename.endswith(".parquet") for filename in filenames):
            schema = self.read(subdir, name).schema
            self.store(subdir, name, tables.literal_table(self.spark, [], schema))

    def read(self, subdir: str, name: str) -> DataFrame:
        """Read a stored Parquet table."""
        return self.spark.read.parquet(self.path(subdir, name))

    def write_features(self, name: str, df: DataFrame) -> None:
        """Publish a feature table as CSV with a header row."""
        csv_files.write_csv(df, self.path("features", name))

    def publish_features(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a feature table as CSV, and as Parquet for downstream jobs."""
        stored_df = self.store("features", f"{name}.parquet", df)
        self.write_features(name, stored_df)
        return stored_df

    def is_published(self, name: str) -> bool:
        """Return whether ``publish_features`` has completed for ``name``."""
        return self.has_features(f"{name}.parquet") and self.has_features(name)

    def published_features(self, name: str) -> DataFrame:
        """Read a published table from Parquet, which supports column pruning and predicate pushdown."""
        return self.read("features", f"{name}.parquet")

    def has_features(self, name: str) -> bool:
        """Return whether a feature table was published, ignoring output from interrupted writes."""
        path = self.path("features", name)
        if not storage.exists(self.spark, path) or storage.exists(
            self.spark, f"{path}/_temporary"
        ):
            return False
        return storage.size_in_bytes(self.spark, path) > 0

    def read_features(self, name: str, schema: StructType | None) -> DataFrame:
        """Read a published feature table from CSV, inferring the schema if none is given."""
        return csv_files.read_csv(self.spark, self.path("features", name), schema)
