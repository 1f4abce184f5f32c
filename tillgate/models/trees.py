"""Shared utilities for tree learners: feature binning and ensemble scoring.

Training takes hundreds of passes over the data, so binned rows stay in the executor JVMs and are
read in place. Using Python workers would mean transferring every row on each pass.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

from tillgate import schemas, storage
from tillgate.models.examples import TrainingSet, as_matrix
from tillgate.models.stages import FEATURES
from tillgate.session import ship_package
from tillgate.sources.java_functions import create_java_object

_JAVA_SOURCES = (
    "BinnedBlock",
    "ScoredBlock",
    "BoostingScan",
    "PackedBlock",
    "ForestScan",
    "TreeScorer",
    "MaskScorer",
    "LinearScorer",
)
# Rows are shuffled in chunks of at most this size.
_ROWS_PER_CHUNK = 1000
_CHUNK_SCHEMA = schemas.table(model=schemas.INT, piece=schemas.BINARY)
_LABEL_AND_SAMPLE_KEY_BYTES = 12
_MAX_BYTES_PER_TASK = 96 * 2**20


def java(spark: SparkSession, class_name: str) -> JavaObject:
    """Return a new instance of one of the learners' Java classes."""
    return create_java_object(spark, __package__, _JAVA_SOURCES, class_name)


def to_java(values: ArrayLike) -> bytes:
    """Serialise integers as little-endian int32 bytes for the Java classes."""
    return np.asarray(values).astype("<i4").tobytes()


def from_java(encoded: str) -> np.ndarray:
    """Decode a base64 string from the Java classes into a little-endian int64 array."""
    return np.frombuffer(base64.b64decode(encoded), "<i8")


def cached(spark: SparkSession, blocks: JavaObject) -> JavaObject:
    """Persist an RDD of blocks in memory, spilling to disk if needed."""
    return blocks.persist(
        spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
    )


@contextmanager
def binned_pieces(
    examples: TrainingSet, held_out: Sequence[int], edges: Sequence[list[np.ndarray]]
) -> Iterator[DataFrame]:
    """Bin each fold's training rows using its ``edges``, and materialise all folds in one pass.

    Each ``piece`` is a binary chunk of rows for one ``model``, the index of its fold in ``held_out``.
    """
    num_features = len(examples.inputs)
    record_dtype = np.dtype(
        [("label", "<i4"), ("ticket", "<i8"), ("bins", np.uint8, (num_features,))]
    )

    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = as_matrix(batch[FEATURES]).T.copy()
            records = np.empty(len(batch), record_dtype)
            records["label"], records["ticket"] = batch["label"], batch["ticket"]
            for model_id, fold in enumerate(held_out):
                records["bins"] = np.transpose(
                    [*map(np.searchsorted, edges[model_id], features)]
                )
                train_records = records[batch["fold"].to_numpy() != fold]
                offsets = range(0, len(train_records), _ROWS_PER_CHUNK)
                chunks = [
                    to_java(model_id) + train_records[i : i + _ROWS_PER_CHUNK].tobytes()
                    for i in offsets
                ]
                model_ids = np.full(len(chunks), model_id, np.int32)
                yield pa.record_batch(
                    {"model": model_ids, "piece": pa.array(chunks, pa.binary())}
                )

    ship_package(examples.rows.sparkSession)
    with storage.scratch_tables() as materialize:
        yield materialize(examples.rows.mapInArrow(bin_and_pack, _CHUNK_SCHEMA))


def build_block_rdd(
    chunks_df: DataFrame,
    num_models: int,
    num_features: int,
    num_rows: int,
    fewest: int,
    most: int,
) -> JavaObject:
    """Build an RDD of ``BinnedBlock`` from ``binned_pieces`` chunks totalling ``num_rows`` rows.

    Targets one partition per core, subject to the minimum (``fewest``) and maximum (``most``) rows
    per partition.
    """
    spark = chunks_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        num_rows
        / min(most, _MAX_BYTES_PER_TASK // (_LABEL_AND_SAMPLE_KEY_BYTES + num_features))
    )
    num_partitions = max(
        min_partitions,
        min(
            math.ceil(num_rows / fewest),
            math.ceil(min_partitions / num_cores) * num_cores,
        ),
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.BINARY()
    chunks_rdd = (
        getattr(chunks_df.select("piece")._jdf, "as")(encoder)
        .javaRDD()
        .repartition(num_partitions)
    )
    return chunks_rdd.mapPartitions(
        java(spark, "BinnedBlock$Gather").of(num_models, num_features)
    )


@contextmanager
def binned_blocks(
    examples: TrainingSet,
    held_out: Sequence[int],
    edges: Sequence[list[np.ndarray]],
    fewest: int,
    most: int,
) -> Iterator[JavaObject]:
    """Yield the ``binned_pieces`` of all folds as a single RDD built by ``build_block_rdd``."""
    num_rows = sum(map(examples.count, held_out))
    with binned_pieces(examples, held_out, edges) as chunks_df:
        yield build_block_rdd(
            chunks_df, len(held_out), len(examples.inputs), num_rows, fewest, most
        )


class TreeNodes(NamedTuple):
    """The nodes of a tree ensemble as flat arrays, with one row of ``values`` per node.

    A row goes to the left child if its feature value is at most the threshold, and otherwise to the
    right child at ``left + 1``. A leaf is its own left child and has an infinite threshold.
    """

    roots: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    values: np.ndarray

    def probabilities(
        self, spark: SparkSession, depth: int, num_classes: int, softmax: bool
    ) -> Column:
        """Sum the leaf values reached by ``features``, then normalise them or apply softmax.

        Trees with a single value per node are assigned to classes round-robin.
        """
        # Rows are routed by the sign of a difference, so NaN or -0.0 thresholds would misroute them.
        thresholds = np.where(np.isnan(self.thresholds), np.inf, self.thresholds + 0.0)
        splits = np.rec.fromarrays(
            [self.inputs, self.lefts, thresholds], formats="<i4,<i4,<f8"
        )
        packed = (
            splits.tobytes() + self.values.astype("<f4").tobytes() + to_java(self.roots)
        )
        dimensions = len(self.roots), *self.values.shape, depth, num_classes
        scorer = java(spark, "TreeScorer").of(
            spark._jsc.broadcast(packed), *dimensions, softmax
        )
        return Column(scorer.on(FEATURES))
