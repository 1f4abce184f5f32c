"""Utilities for managing folders and small files on the cluster's shared file system.

Intermediate results are written there as Parquet so that they survive executor loss.
"""

from __future__ import annotations

import io
import json
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# In-memory limits for ``snapshot``; larger results are written to the shared folder.
MAX_LOCAL_ROWS = 50_000
MAX_LOCAL_BYTES = 16 * 2**20
# Up to this size, rereading the input is cheaper than always materializing the result.
MAX_REREAD_BYTES = 32 * 2**20


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared folder; only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillgate-"))
    return sc.getCheckpointDir()


class ManagedFolder:
    """A newly created, uniquely named folder. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self._spark = spark
        self.name = f"{purpose}-{uuid4().hex}"
        self.location = qualify_path(spark, f"{parent}/{self.name}")
        make_folder(spark, self.location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = _get_fs_and_path(self._spark, self.location)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def resolve_output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return ``requested`` if given, otherwise create an output folder under the shared root."""
    return requested or _create_managed_folder(spark, "output").location


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the shared root that is deleted when the application exits."""
    return _create_managed_scratch_folder(spark, purpose).location


class ScratchTable:
    """A DataFrame materialized to its own scratch folder; ``rows`` reads it back."""

    def __init__(self, df: DataFrame) -> None:
        self._folder = _create_managed_scratch_folder(df.sparkSession, "table")
        df.write.mode("append").parquet(self._folder.location)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(
            self._folder.location
        )

    def size_in_bytes(self) -> int:
        """Return the table's size on disk."""
        return size_in_bytes(self.rows.sparkSession, self._folder.location)

    def discard(self) -> None:
        """Unpersist the table and delete its files without waiting for the application to exit."""
        self.rows.unpersist()
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and truncate its lineage, giving Spark accurate size statistics."""
    return ScratchTable(df).rows


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize`` whose tables are deleted when the context exits."""
    with ExitStack() as cleanup:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            table = ScratchTable(df)
            cleanup.callback(table.discard)
            return table.rows

        yield materialize_scoped


def snapshot(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a result that is expected, but not guaranteed, to be small.

    Results within ``MAX_LOCAL_ROWS`` and ``MAX_LOCAL_BYTES`` are kept in memory (see
    ``is_in_memory``); larger ones are fully materialized. For large inputs, the result is written
    first and collected only if its files are small, so the input is never scanned twice.
    """
    if is_in_memory(df):
        return df
    if _estimate_input_bytes(df) <= MAX_REREAD_BYTES:
        local_df = _try_collect_in_memory(df)
        return materialize(df) if local_df is None else local_df
    table = ScratchTable(df)
    local_df = (
        _try_collect_in_memory(table.rows)
        if table.size_in_bytes() <= MAX_LOCAL_BYTES
        else None
    )
    if local_df is None:
        return table.rows
    table.discard()
    return local_df


def is_in_memory(df: DataFrame) -> bool:
    """Return whether ``df`` is a local relation, or just a filter or projection of one."""
    if df.isLocal():
        return True
    query_execution = df._jdf.queryExecution()
    leaves = query_execution.analyzed().collectLeaves()
    if leaves.size() != 1 or leaves.head().nodeName() != "LocalRelation":
        return False
    return query_execution.optimizedPlan().nodeName() == "LocalRelation"


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare the small side of a join on low-cardinality or skewed keys.

    It is broadcast if ``snapshot`` keeps it in memory. Otherwise it is materialized, which lets
    adaptive query execution split skewed partitions on the other side.
    """
    lookup_df = snapshot(df)
    return lookup_df.hint("broadcast") if is_in_memory(lookup_df) else lookup_df


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified form of a location, with its scheme and absolute path."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def write_code_archive(
    spark: SparkSession, name: str, members: Mapping[str, bytes]
) -> str:
    """Write a zip archive for Spark to distribute to executors, and return its location.

    Spark refetches it for every new executor and stream, so it must exist for the application's
    lifetime. Local mode uses the ``SparkFiles`` root directory; clusters use the shared folder.
    """
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for path, member in members.items():
            archive.writestr(path, member)
    if _is_local(spark):
        folder = f"file:{SparkFiles.getRootDirectory()}/outgoing"
    else:
        folder = create_scratch_folder(spark, "code")
    location = f"{folder}/{uuid4().hex}-{name}"
    _write_bytes(spark, location, content.getvalue())
    return location


def write_json(spark: SparkSession, location: str, record: dict) -> None:
    """Write one small JSON record."""
    _write_bytes(spark, location, json.dumps(record).encode())


def publish_json(spark: SparkSession, location: str, record: dict) -> None:
    """Atomically write a JSON record to a new path by renaming a temporary file."""
    folder, _, name = location.rpartition("/")
    temp_location = f"{folder}/draft-{uuid4().hex}-{name}"
    write_json(spark, temp_location, record)
    file_system, path = _get_fs_and_path(spark, temp_location)
    if not file_system.rename(path, _get_fs_and_path(spark, location)[1]):
        raise OSError(f"Could not publish {location}")


def read_json(spark: SparkSession, location: str) -> dict | None:
    """Read a record written by ``write_json``; return None if missing or partially written."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(content)


def _create_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_shared_root(spark)}/tillgate", purpose)


def _create_managed_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = _create_managed_folder(spark, purpose)
    file_system, path = _get_fs_and_path(spark, folder.location)
    file_system.deleteOnExit(path)
    return folder


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from plan statistics; Spark treats unknown sizes as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def _try_collect_in_memory(df: DataFrame) -> DataFrame | None:
    arrow_table = df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_LOCAL_ROWS or arrow_table.nbytes > MAX_LOCAL_BYTES:
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location with any URI scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
