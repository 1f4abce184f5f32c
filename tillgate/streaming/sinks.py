"""Streaming query runner, plus append and upsert sinks that are idempotent under batch replay."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillgate import storage
from tillgate.operators import ranking
from tillgate.sources.versions import VersionedFolder
from tillgate.workspace import Workspace

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _prefer_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, since unbounded state outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def run_stream(
    writer: DataStreamWriter, workspace: Workspace, name: str, interval: str | None
) -> None:
    """Run a stream from its checkpoint, every ``interval`` if given, else with ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _prefer_rocksdb_state_store(workspace.spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=workspace.path("progress", name)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own ``batch_id`` partition, which is overwritten on replay."""
    df.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all micro-batches appended to a table; the result is empty if there are none yet."""
    storage.make_folder(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``order`` values for each key.

    Upserts are therefore idempotent and independent of arrival order. To avoid rewriting a large
    table for a small batch, changes are stored as deltas and merged on read. They are compacted
    into the base table once they exceed a quarter of its size.
    """

    MAX_CHANGE_SHARE = 0.25
    MAX_CHANGE_PARTS = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> None:
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._keys = keys
        self._order = order

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows with new keys and replace existing rows that have lower ``order`` values."""
        folder = self._folder
        parts = [*folder.current.get("parts", []), self._store(updates_df)]
        base, deltas = parts[:1], parts[1:]
        if folder.size_in_bytes(deltas) > self.MAX_CHANGE_SHARE * folder.size_in_bytes(
            base
        ):
            parts = [self._store(folder.read(parts, self._schema))]
        elif len(deltas) > self.MAX_CHANGE_PARTS:
            parts = [*base, self._store(folder.read(deltas, self._schema))]
        folder.commit({"parts": parts})

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._folder.current.get("parts", [])
        df = self._folder.read(parts, self._schema)
        return (
            df
            if len(parts) < 2
            else ranking.greatest_per_key(df, self._keys, self._order)
        )

    def _store(self, df: DataFrame) -> str:
        return self._folder.write(
            "rows", ranking.greatest_per_key(df, self._keys, self._order)
        )
