"""Spark data source for a folder of spreadsheets, for use outside the library's own jobs.

It reads through PyArrow file systems and, like Spark's built-in file sources, plans partitions from
a single listing. The library's jobs list and read through Hadoop instead, which supports every
storage backend configured for Spark. Both use the same parsing logic.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tillgate import schemas
from tillgate.session import ship_package
from tillgate.sources import workbooks

# Compressed workbooks take far longer to parse than to fetch, so keep partitions small.
BYTES_PER_PARTITION = 2**23


@dataclass(order=True)
class _FilePartition(InputPartition):
    """The files that one task reads."""

    size: int = 0
    paths: list[str] = field(default_factory=list)


class WorkbookSource(DataSource):
    """Data source that reads raw rows from all workbooks of a given ``kind`` under ``path``.

    Files are balanced across partitions by size. The ``partitions`` option sets the minimum
    partition count, capped at the number of files.
    """

    @classmethod
    def name(cls) -> str:
        """Return the name of the format."""
        return "tillgate_workbooks"

    def schema(self) -> StructType:
        """Return the schema: the relative file path followed by the raw row columns."""
        return StructType(
            [*schemas.table(file_path=schemas.STRING), *workbooks.RAW_ROW]
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        """Return the reader for the given options."""
        options = self.options
        return _WorkbookReader(
            options["path"], options["kind"], int(options.get("partitions", 1))
        )


@dataclass
class _WorkbookReader(DataSourceReader):
    folder: str
    kind: str
    fewest_partitions: int

    def partitions(self) -> list[_FilePartition]:
        file_system, root = FileSystem.from_uri(self.folder)
        file_infos = file_system.get_file_info(FileSelector(root, recursive=True))
        file_name = workbooks.LAYOUTS[self.kind].file_name
        files = [
            (f.size, f.path)
            for f in file_infos
            if f.is_file and f.base_name == file_name
        ]
        n_partitions = max(
            self.fewest_partitions,
            sum(size for size, _ in files) // BYTES_PER_PARTITION,
        )
        return _partition_files_by_size(files, max(1, min(n_partitions, len(files))))

    def read(self, partition: _FilePartition) -> Iterator[tuple]:
        file_system, root = FileSystem.from_uri(self.folder)
        for path in partition.paths:
            with file_system.open_input_stream(path) as file:
                content = file.read()
            relative_path = path.removeprefix(root.rstrip("/"))
            for row in workbooks.raw_rows(content, workbooks.LAYOUTS[self.kind]):
                yield relative_path, *row


def _partition_files_by_size(
    files: Iterable[tuple[int, str]], count: int
) -> list[_FilePartition]:
    """Greedily assign each file, largest first, to the currently smallest partition."""
    partitions = [_FilePartition() for _ in range(count)]
    for size, path in sorted(files, reverse=True):
        partitions[0].size += size + 1
        partitions[0].paths.append(path)
        heapq.heapreplace(partitions, partitions[0])
    return partitions


def read_sheets(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read ``transactions`` or ``profiles`` under a folder, matching ``scan_sheets`` output."""
    ship_package(spark)
    spark.dataSource.register(WorkbookSource)
    cores = spark.sparkContext.defaultParallelism
    raw_df = spark.read.load(folder, WorkbookSource.name(), kind=kind, partitions=cores)
    keyed_df = raw_df.withColumn("workbook_id", F.xxhash64("file_path"))
    return workbooks.typed_rows(keyed_df, workbooks.LAYOUTS[kind])
