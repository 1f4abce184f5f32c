"""SparkSession setup and session utilities shared by all jobs."""

from __future__ import annotations

import threading
import weakref
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from tillgate import storage

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16
_UNIX_SOCKETS_SETTING = "spark.python.unix.domain.socket.enabled"

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    app_name: str = "tillgate",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession tuned for skewed joins and tables with binary file columns."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Small batches of binary data limit memory use and let decoding overlap with Python.
            "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
            "spark.sql.parquet.columnarReaderBatchSize": "1024",
            # Recording the Python call site of every column expression slows planning down.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Unix sockets avoid a ~40 ms TCP ACK delay per Python task. They are opt-in on
            # clusters, where working directories can exceed the socket path length limit.
            **(
                {_UNIX_SOCKETS_SETTING: "true"}
                if (master or "").split("[")[0] == "local"
                else {}
            ),
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        sources = dict(_iter_source_files(resources.files(__package__), __package__))
        context.addPyFile(
            storage.write_code_archive(spark, f"{__package__}.zip", sources)
        )
        _shipped_contexts.add(context)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilisation.

    Results are returned in the order of ``actions``. The first failure is raised once all
    actions have finished. Each action inherits the caller's context variables.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
