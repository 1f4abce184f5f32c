"""Persist the cleaned profiles once for reuse in joins across batch loads and micro-batches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from tillgate import storage
from tillgate.operators import cleaning
from tillgate.sources import ledger, tables
from tillgate.sources.buckets import BucketedTable
from tillgate.sources.versions import VersionedFolder

# Keep buckets small, since each is joined with many times its size in transactions.
# MAX_BUCKETS is Spark's limit on the bucket count.
BYTES_PER_BUCKET = 2**23
MAX_BUCKETS = 100_000


class StoredProfiles(NamedTuple):
    """Cleaned profiles bucketed by ``customer_id``, with the fingerprint of their source files."""

    table: BucketedTable
    stamp: str


def load_or_rebuild_profiles(
    spark: SparkSession, data_dir: str, path: str
) -> StoredProfiles:
    """Load the cleaned profiles at ``path``, rebuilding them only if the source has changed."""
    source_path = tables.location(spark, data_dir, "social_profiles")
    fingerprint = f"{source_path} {ledger.table_stamp(spark, source_path)}"
    cleaned_df = cleaning.clean_profiles(
        tables.read_table(spark, data_dir, "social_profiles")
    )
    folder = VersionedFolder(spark, storage.qualify_path(spark, path))
    if folder.current.get("stamp") != fingerprint:
        target_buckets = storage.size_in_bytes(spark, source_path) // BYTES_PER_BUCKET
        num_buckets = min(
            max(target_buckets, spark.sparkContext.defaultParallelism), MAX_BUCKETS
        )
        part = folder.new_part("profiles")
        BucketedTable.write(
            cleaned_df, folder.location(part), "customer_id", num_buckets
        )
        folder.commit({"stamp": fingerprint, "buckets": num_buckets, "parts": [part]})
    table_path = folder.location(*folder.current["parts"])
    num_buckets = folder.current["buckets"]
    table = BucketedTable.open(
        spark, table_path, cleaned_df.schema, "customer_id", num_buckets
    )
    return StoredProfiles(table, fingerprint)
