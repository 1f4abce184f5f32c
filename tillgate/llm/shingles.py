"""Per-document word shingle sets, compressed into weighted tokens for a similarity join.

A shingle unique to one document cannot be in any intersection, so it only counts towards that set's
size. Shingles that occur in exactly the same documents are merged into one token, weighted by the
number of shingles. Both steps preserve exact overlaps (up to 64-bit hash collisions) and reduce
hundreds of shingles to a few tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_128_digest

from tillgate.llm.text import (
    TextBatch,
    combine_hashes,
    find,
    counts_to_offsets,
    index_within_groups,
    find_run_starts,
    slices,
    hash_windows,
)
from tillgate.schemas import BINARY, LONG, table

# Target number of shingles per hash bucket. Each bucket is sorted in memory by a single task.
SHINGLES_PER_BUCKET = 2**21
MIN_BUCKETS = 128
# Maximum number of packed rows per slice or group. Two shuffle levels can route about 200 TB.
MAX_FAN_OUT = 2**12
# Maximum number of hot shingles to broadcast. The list only affects load balancing.
MAX_HOT_SHINGLES = 2**20

_SLICE_BYTES = 2**22
# Minimum document frequency of a hot shingle: within a slice, and summed over qualifying slices.
_HOT_IN_SLICE, _HOT_IN_ALL = 4, 64

_SHINGLE_STATS_SCHEMA = table(
    key=LONG, size=LONG, digest=BINARY, shingle=LONG, holders=LONG
)
_PACKED_BUCKET_SCHEMA = table(bucket=LONG, shingles=BINARY, key_steps=BINARY)
_TOKEN_SCHEMA = table(key=LONG, token=LONG, holders=LONG, weight=LONG)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, along with the set sizes.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``width`` words produces a single shingle containing all of them.
    """
    batch = TextBatch(pc.ascii_lower(texts))
    words = batch.words()
    # Zero padding after each text completes short shingles and stops shingles from spanning texts.
    positions = np.arange(len(words.owners)) + (width - 1) * words.owners
    padded = np.zeros(len(positions) + (width - 1) * len(batch), np.uint64)
    padded[positions] = batch.hashes(words)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    doc_indices = np.repeat(np.arange(len(batch)), counts)
    shingles = hash_windows(padded, width)[
        positions[words.offsets[doc_indices] + index_within_groups(counts)]
    ]
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    run_starts = find_run_starts(shingles, doc_indices)
    return shingles[run_starts], np.bincount(
        doc_indices[run_starts], minlength=len(batch)
    )


def compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Compute document and shingle statistics from ``key`` and ``text`` rows in a single pass.

    Output rows with a ``key`` hold the ``size`` and ``digest`` of a document's shingle set. The rest
    hold a ``shingle`` that is frequent in an input slice and its document count there (``holders``).
    """
    schema = to_arrow_schema(_SHINGLE_STATS_SCHEMA)

    def build_batch(num_rows: int, **columns: object) -> pa.RecordBatch:
        return pa.record_batch(
            dict.fromkeys(schema.names, [None] * num_rows) | columns, schema
        )

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, shingles, sizes in _iter_shingle_sets(batches, width):
            digests = [
                xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, counts_to_offsets(sizes)[1:-1])
            ]
            yield build_batch(len(keys), key=keys, size=sizes, digest=digests)
            unique_shingles, doc_freqs = np.unique(
                shingles.view(np.int64), return_counts=True
            )
            is_frequent = doc_freqs >= _HOT_IN_SLICE
            yield build_batch(
                is_frequent.sum(),
                shingle=unique_shingles[is_frequent],
                holders=doc_freqs[is_frequent],
            )

    return texts.mapInArrow(compute_partition_stats, _SHINGLE_STATS_SCHEMA)


def find_shared_tokens(
    texts: DataFrame, shingle_stats: DataFrame, width: int
) -> DataFrame:
    """Return ``key``, ``token``, ``holders`` and ``weight`` for all shared shingles.

    ``shingle_stats`` is the output of ``compute_shingle_stats`` for the same texts. A token's weight
    may be split across several rows and must be summed. ``holders`` is the same in every row of a
    token, and is higher for more frequent tokens.

    Shingles are shuffled as packed rows, one per input slice and bucket. Hot shingles are salted
    with the document key to avoid skew. When there are more than ``MAX_FAN_OUT`` buckets, a packed
    row is first routed to a range of buckets and split further there, so the work per slice does
    not grow with the corpus.
    """
    spark = texts.sparkSession
    total_shingles = shingle_stats.agg(F.sum("size")).first()[0] or 0
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(MIN_BUCKETS, num_partitions, total_shingles // SHINGLES_PER_BUCKET)
    hot_broadcast = spark.sparkContext.broadcast(_HotShingles.of(shingle_stats))
    range_sizes = [1]
    while range_sizes[0] * MAX_FAN_OUT < buckets:
        range_sizes.insert(0, range_sizes[0] * MAX_FAN_OUT)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, shingles, sizes in _iter_shingle_sets(batches, width):
            yield _pack_buckets(
                np.repeat(keys, sizes),
                shingles,
                hot_broadcast.value,
                buckets,
                range_sizes[0],
            )

    def make_repartitioner(range_size: int) -> Callable[[pa.Table], pa.Table]:
        return lambda packed: pa.table(
            _pack_buckets(
                *_unpack_buckets(packed), hot_broadcast.value, buckets, range_size
            )
        )

    def build_tokens(packed: pa.Table) -> pa.Table:
        return _build_bucket_tokens(packed, hot_broadcast.value)

    bucketed = texts.mapInArrow(partition_shingles, _PACKED_BUCKET_SCHEMA)
    for range_size, next_range_size in pairwise(range_sizes):
        salt = F.pmod(F.xxhash64("shingles", "key_steps"), F.lit(range_size))
        salted_groups = bucketed.withColumn("lane", salt).groupBy("bucket", "lane")
        bucketed = salted_groups.applyInArrow(
            make_repartitioner(next_range_size), _PACKED_BUCKET_SCHEMA
        )
    return bucketed.groupBy("bucket").applyInArrow(build_tokens, _TOKEN_SCHEMA)


@dataclass(frozen=True)
class _HotShingles:
    hashes: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, shingle_stats: DataFrame) -> _HotShingles:
        top_shingles = (
            shingle_stats.where(F.col("shingle").isNotNull())
            .groupBy("shingle")
            .agg(F.sum("holders").alias("holders"))
            .where(F.col("holders") >= _HOT_IN_ALL)
            .orderBy(F.desc("holders"), "shingle")
            .limit(MAX_HOT_SHINGLES)
            .toArrow()
        )
        hashes = top_shingles["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], top_shingles["holders"].to_numpy()[order])


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in slices(batch["text"], _SLICE_BYTES):
            texts = batch["text"][row_slice]
            shingle_sets = [
                build_shingle_sets(texts[subslice], width) for subslice in slices(texts)
            ]
            yield batch["key"][row_slice].to_numpy(), *map(
                np.concatenate, zip(*shingle_sets, strict=True)
            )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return combine_hashes(np.ones(1, np.uint64), keys)


def _pack_buckets(
    keys: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: _HotShingles,
    buckets: int,
    range_size: int,
) -> pa.RecordBatch:
    partition_keys = shingles.copy()
    salted, _ = find(hot_shingles.hashes, shingles)
    partition_keys[salted] = _hash_keys(keys[salted])
    partition_keys = partition_keys % np.uint64(buckets) // np.uint64(range_size)
    partition_keys = partition_keys.astype(np.min_scalar_type(buckets // range_size))
    order = np.argsort(partition_keys, kind="stable")
    partition_keys, shingles, keys = partition_keys[order], shingles[order], keys[order]
    run_starts = find_run_starts(partition_keys)
    bucket_slices = [
        slice(*bounds) for bounds in pairwise([*run_starts, len(partition_keys)])
    ]
    columns = {
        "bucket": partition_keys[run_starts].astype(np.int64),
        "shingles": [
            shingles[bucket_slice].tobytes() for bucket_slice in bucket_slices
        ],
        "key_steps": [_pack_keys(keys[bucket_slice]) for bucket_slice in bucket_slices],
    }
    return pa.record_batch(columns, to_arrow_schema(_PACKED_BUCKET_SCHEMA))


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and byte-transpose keys. The mostly zero output compresses well in a shuffle."""
    return np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_keys(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).cumsum()
    )


def _unpack_buckets(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(
        [_unpack_keys(deltas) for deltas in packed["key_steps"].to_pylist()]
    )
    return keys, np.frombuffer(b"".join(packed["shingles"].to_pylist()), np.uint64)


def _build_bucket_tokens(packed: pa.Table, hot_shingles: _HotShingles) -> pa.Table:
    """Hash each shared shingle's document keys to a token, and count shingles per key and token."""
    keys, shingles = _unpack_buckets(packed)
    order = np.argsort(shingles)
    shingles, keys = shingles[order], keys[order]
    run_starts = find_run_starts(shingles)
    run_lengths = np.diff(run_starts, append=len(shingles))
    tokens = np.add.reduceat(_hash_keys(keys), run_starts)
    doc_freqs = run_lengths.copy()
    # A hot shingle is salted across buckets, so it remains a separate token.
    salted, hot_indices = find(hot_shingles.hashes, shingles[run_starts])
    tokens[salted], doc_freqs[salted] = (
        hot_shingles.hashes[hot_indices],
        hot_shingles.holders[hot_indices],
    )
    is_shared = doc_freqs > 1
    postings = pa.table(
        {
            "key": keys[np.repeat(is_shared, run_lengths)],
            "token": np.repeat(
                tokens[is_shared].view(np.int64), run_lengths[is_shared]
            ),
            "holders": np.repeat(doc_freqs[is_shared], run_lengths[is_shared]),
        }
    )
    token_counts = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return token_counts.rename_columns({"count_all": "weight"})
