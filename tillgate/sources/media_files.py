"""List and read uploaded media files, and parse labels from their paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillgate import schemas, storage
from tillgate.errors import SchemaError
from tillgate.schemas import BINARY, BOOLEAN, LONG, STRING
from tillgate.sources.java_functions import call_java
from tillgate.sources.tables import literal_table, read_table, spread

# Maximum number of entries from a single folder that a task holds in memory.
MAX_LISTED_ENTRIES = 2**18

_ENTRY_SCHEMA = schemas.table(
    location=STRING,
    is_folder=BOOLEAN,
    bytes=LONG,
    modified=LONG,
    slices=LONG,
    slice=LONG,
)
_SLICE_SCHEMA = schemas.table(location=STRING, slices=LONG, slice=LONG)
_FOLDERS_PER_TASK = 1000
# Target input size per task, and the estimated cost of opening a file, both in bytes.
_BYTES_PER_TASK, _BYTES_PER_OPENING = 2**27, 2**16

_listing_cache: ContextVar[dict[str, tuple[DataFrame, int]]] = ContextVar("listings")


@dataclass(frozen=True)
class MediaLayout:
    """Layout of an upload table with paths of the form ``<folder>/<member>/<kind>.<extension>``."""

    table: str
    id_column: str
    modality: str
    folder: str
    kind_column: str
    kinds: tuple[str, ...]
    extensions: tuple[str, ...]

    def label(self, files_df: DataFrame) -> DataFrame:
        """Add ``member`` and the kind column from ``file_path``; both are null if it is invalid."""
        kinds = "|".join(self.kinds)
        extensions = "|".join(self.extensions)
        pattern = rf"\A{self.folder}/([^/]+)/({kinds})\.(?:{extensions})\z"

        def extract(group: int) -> Column:
            return F.nullif(F.regexp_extract("file_path", pattern, group), F.lit(""))

        return files_df.withColumns(
            {"member": extract(1), self.kind_column: extract(2)}
        )

    def expected(self, files_df: DataFrame) -> DataFrame:
        """Label the files and filter out invalid paths before decoding."""
        return self.label(files_df).filter(F.col("member").isNotNull())


FACE_IMAGES = MediaLayout(
    table="face_images",
    id_column="image_id",
    modality="image",
    folder="images",
    kind_column="expression",
    kinds=("neutral", "smiling", "surprised"),
    extensions=("png", "bmp", "jpg"),
)
PHONE_PHOTOS = replace(
    FACE_IMAGES, table="phone_photos", id_column="photo_id", extensions=("jpg",)
)
VOICE_CLIPS = MediaLayout(
    table="voice_clips",
    id_column="clip_id",
    modality="audio",
    folder="audio",
    kind_column="phrase",
    kinds=("yes_approve", "confirm_transaction"),
    extensions=("wav",),
)


def content_if_valid_path() -> Column:
    """Return the bytes of a labelled file, or null if its path does not match the layout."""
    return F.when(F.col("member").isNotNull(), F.col("file_bytes"))


def file_status(decoded: Column) -> Column:
    """Classify a file as ``ignored`` (invalid path), ``unreadable`` (null ``decoded``) or ``ok``."""
    return (
        F.when(F.col("member").isNull(), "ignored")
        .when(decoded.isNull(), "unreadable")
        .otherwise("ok")
    )


@contextmanager
def listing_once() -> Iterator[None]:
    """Cache file listings within this context so that all jobs see the same files."""
    token = _listing_cache.set({})
    try:
        yield
    finally:
        _listing_cache.reset(token)


def list_files_recursive(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Return ``location``, ``bytes`` and ``modified`` for every file under a qualified ``root``.

    Also returns the estimated read cost in bytes. Spark's built-in listing skips empty files and
    names starting with a dot or underscore, so this runs a distributed breadth-first listing
    instead. A folder with more than ``MAX_LISTED_ENTRIES`` entries is relisted by multiple tasks,
    each keeping one slice of the names. Results are cached within ``listing_once``.
    """
    cache = _listing_cache.get({})
    cache_key = root.rstrip("/")
    if cache_key not in cache:
        cache[cache_key] = _list_files_by_level(spark, root)
    return cache[cache_key]


def _list_files_by_level(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    if not storage.exists(spark, root):
        raise SchemaError(f"There is no folder {root}")
    cores = spark.sparkContext.defaultParallelism
    udf_args = F.struct(*_SLICE_SCHEMA.names, F.lit(MAX_LISTED_ENTRIES))
    entries = call_java(
        spark, "FolderLister", udf_args, ArrayType(_ENTRY_SCHEMA), opens_files=True
    )
    folders_df = literal_table(spark, [(root, 1, 0)], _SLICE_SCHEMA)
    read_cost = F.zeroifnull(F.sum(F.col("bytes") + _BYTES_PER_OPENING))
    agg_exprs = F.count_if("is_folder"), F.count_if(F.col("slices") > 1), read_cost
    levels, n_tasks, total_cost = [], 1, 0
    while n_tasks:
        levels.append(
            storage.materialize(
                folders_df.repartition(n_tasks).select(F.inline(entries))
            )
        )
        n_folders, n_slices, level_cost = levels[-1].agg(*agg_exprs).first()
        n_tasks = max(min(cores, n_folders), n_slices + n_folders // _FOLDERS_PER_TASK)
        folders_df = levels[-1].filter("is_folder")
        total_cost = total_cost + level_cost
    files_df = reduce(DataFrame.union, levels).filter(~F.col("is_folder"))
    return files_df.select("location", "bytes", "modified"), total_cost


def list_file_tree(spark: SparkSession, root: str, id_column: str) -> DataFrame:
    """List every file under ``root`` with its ``location``, partitioned for ``with_file_contents``.

    ``file_path`` is relative to the root and has a leading slash. The ID is a hash of that path.
    """
    base = storage.qualify_path(spark, root).rstrip("/")
    cores = spark.sparkContext.defaultParallelism
    files_df, read_cost = list_files_recursive(spark, base)
    relative_path = F.substr(F.col("location"), F.lit(len(base) + 1))
    return files_df.repartition(
        max(cores, read_cost // _BYTES_PER_TASK), "location"
    ).select(
        F.xxhash64(relative_path).alias(id_column),
        relative_path.alias("file_path"),
        F.timestamp_millis("modified").cast("timestamp_ntz").alias("uploaded_at"),
        "location",
    )


def with_file_contents(df: DataFrame) -> DataFrame:
    """Load each listed file into ``file_bytes`` and drop ``location``."""
    content = call_java(
        df.sparkSession, "FileLoader", df.location, BINARY, opens_files=True
    )
    return df.withColumn("file_bytes", content).drop("location")


def list_media(spark: SparkSession, root: str, layout: MediaLayout) -> DataFrame:
    """List the uploads under ``root``, normalizing ``file_path`` to match the layout's table.

    Member folders may be directly under the root or inside folders named ``layout.folder`` at any
    depth. ``source_path`` preserves the original path relative to the root.
    """
    prefix_pattern = rf"(?s)\A(?:.*/{layout.folder}(?=/[^/]+/[^/]+\z))?/"
    normalized_path = F.regexp_replace("file_path", prefix_pattern, f"{layout.folder}/")
    files_df = list_file_tree(spark, root, layout.id_column)
    return files_df.withColumns(
        {"source_path": F.col("file_path"), "file_path": normalized_path}
    )


def read_media(
    spark: SparkSession,
    data_dir: str,
    layout: MediaLayout,
    media_dir: str | None = None,
) -> DataFrame:
    """Read uploads from the files under ``media_dir`` if given, otherwise from the input table."""
    if media_dir is None:
        return spread(read_table(spark, data_dir, layout.table))
    return with_file_contents(list_media(spark, media_dir, layout))
