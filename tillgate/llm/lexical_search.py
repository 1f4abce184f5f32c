"""Ranked lexical search using pipelined term partitioning (Moffat et al. 2007).

1. A single pass builds an inverted index in segments of a few thousand documents, storing postings
   only for query terms. Each term has one bounded row per segment, regardless of its frequency.
2. Each term is assigned to one stage, from the rarest in the first to the most common in the last.
3. Queries are grouped into batches (``bundle``), replicated per segment, with sparse accumulators
   of query, document and partial score. Each stage cogroups the batches with its postings and adds
   their score contributions.
4. The last stage outputs each segment's top-k documents, from which the global top-k are selected.

Between stages, accumulators are pruned if they cannot reach their segment's top-k even with the
maximum contribution from all remaining terms (Turtle and Flood 1995). This does not affect the
results, and avoids shuffling the many documents that share only common words with a query.

BM25 scores use integer arithmetic, so they do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tillgate import storage
from tillgate.functions.columns import named
from tillgate.llm import frames
from tillgate.llm.text import (
    compile_byte_class,
    encode_terms,
    counts_to_offsets,
    rebatch_by_size,
)
from tillgate.operators.ranking import with_row_number
from tillgate.schemas import BINARY, LONG, STRING, table
from tillgate.session import ship_package

# Matches runs of digits, ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOP_K = 10

# BM25 parameters: k1 in tenths and b in percent.
SATURATION_TENTHS = 8
LENGTH_PERCENT = 75
# Fixed-point scales: IDF weights are in thousandths, and term impacts stay below IMPACT_UNIT.
WEIGHT_UNIT = 1000
IMPACT_UNIT = 1_000_000

_TERM_BYTES = compile_byte_class(TERM_PATTERN)
# IDF weight range of each stage after the first. Terms get about 4.5 times as common per stage.
_WEIGHTS_PER_STAGE = 1500
_PARTITION_KEYS = ("bundle", "segment")


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for the search. These do not affect the results.

    A task holds either one segment's text or the score matrix for one query batch and segment.
    """

    stages: int = 4
    bundle_items: int = 256
    segment_bytes: int = 2**23
    segment_documents: int = 2**13


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP_K,
    layout: PartitionConfig = PartitionConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``item_id``, ``rank``, document id and ``score`` for each query's ``top`` documents.

    ``queries`` has columns ``item_id`` and ``text``. Terms are the matches of ``TERM_PATTERN`` in
    the full text after ASCII lowercasing. Given N documents with terms and L term occurrences in
    total, a term with document frequency df has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``.
    With term frequency tf in a document of n terms, its impact is
    ``10^9 tf // (1000 tf + 8 (25 + 75 n N // L))``. The score is the sum of weight times impact
    over the query's terms, including repeats. Only positive scores are ranked.

    Ties are broken by ascending id, nulls last. Null and empty texts have no terms, so they are
    excluded from corpus statistics and never match. An empty input returns no rows. Each row of
    ``docs`` is a separate document, even if duplicated. Rows of ``queries`` with the same id,
    including null, form one query: identical rows are deduplicated, and the terms of different
    texts are combined. Each text is loaded in full, using memory proportional to its length. Other
    columns are ignored regardless of their names.
    """
    if min(top, layout.stages, layout.bundle_items, layout.segment_documents) < 1:
        raise ValueError("top and all sizes of the layout must be 1 at least")
    ship_package(docs.sparkSession)
    query_slots, query_terms = _assign_query_slots(queries, layout)
    texts = docs.select(
        named(id_col).alias("id"), frames.sanitize_utf8(named(text_col)).alias("text")
    )
    segment_metadata, postings = _index(texts, query_terms, layout)
    totals = segment_metadata.agg(F.sum("holders"), F.sum("occurrences")).first()
    corpus_stats = _CorpusStats(*(total or 0 for total in totals))
    weighted_terms = storage.snapshot(
        query_terms.join(_assign_term_stages(postings, corpus_stats, layout), "term")
    )

    accumulators = _init_accumulators(segment_metadata, weighted_terms)
    queries_by_term = storage.prepare_lookup_table(
        _group_queries_by_term(weighted_terms)
    )
    for stage in range(layout.stages):
        stage_postings = postings.join(
            queries_by_term.where(F.col("stage") == stage), "term"
        )
        accumulators = _ScoringStage(stage, corpus_stats, top).pass_through(
            accumulators, stage_postings
        )

    rank = F.row_number().over(
        Window.partitionBy("bundle", "seat").orderBy(
            F.desc("score"), F.asc_nulls_last("id")
        )
    )
    return (
        _unpack_accumulators(accumulators)
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .join(storage.prepare_lookup_table(query_slots), ["bundle", "seat"])
        .select("item.item_id", "rank", F.col("id").alias(id_col), "score")
    )


def _assign_query_slots(
    queries: DataFrame, layout: PartitionConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign each query a batch (``bundle``) and slot (``seat``), and count its term frequencies."""
    text = frames.ascii_lower(frames.sanitize_utf8(F.col("text")))
    distinct_queries = queries.select(
        F.struct("item_id").alias("item"), "text"
    ).distinct()
    query_index = F.col("number")
    query_slots = storage.snapshot(
        with_row_number(
            distinct_queries.select("item").distinct(), [], ["item"], "number", 0
        ).select(
            "item",
            F.floor(query_index / layout.bundle_items).alias("bundle"),
            (query_index % layout.bundle_items).alias("seat"),
        )
    )
    terms = distinct_queries.join(query_slots, "item").select(
        "bundle",
        "seat",
        F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)).alias("term"),
    )
    return query_slots, storage.snapshot(
        terms.groupBy(terms.columns).agg(F.count("*").alias("repeats"))
    )


def _index(
    texts: DataFrame, query_terms: DataFrame, layout: PartitionConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return each segment's document metadata and postings for the query terms.

    Both come from a single write, so their segments are consistent even if tasks are retried.
    """
    schema = table(
        segment=LONG,
        term=STRING,
        holders=LONG,
        postings=BINARY,
        occurrences=LONG,
        ids=ArrayType(texts.schema["id"].dataType),
        lengths=ArrayType(LONG),
    )
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = rebatch_by_size(
            batches, layout.segment_bytes, layout.segment_documents
        )
        for segment_id, segment in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            for columns in _build_inverted_index(segment.sort_by("id")):
                n_rows = len(columns["holders"])
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
                }
                columns["segment"] = np.full(n_rows, segment_id)
                yield pa.record_batch(null_columns | columns, arrow_schema)

    terms = storage.prepare_lookup_table(
        query_terms.select(F.col("term").alias("wanted")).distinct()
    )
    is_metadata = F.col("term").isNull()
    # Key metadata rows by segment to avoid null-key skew if the terms are too large to broadcast.
    join_key = F.coalesce("term", F.col("segment").cast("string"))
    rows = texts.mapInArrow(index_partition, schema).join(
        terms, join_key == F.col("wanted"), "left"
    )
    index = storage.materialize(
        rows.where(is_metadata | F.col("wanted").isNotNull()).drop("wanted")
    )
    return index.where(is_metadata), index.where(~is_metadata)


def _build_inverted_index(segment: pa.RecordBatch) -> Iterator[dict]:
    """Yield columns for the segment metadata, then for the (document index, frequency) postings."""
    terms, term_ids, doc_lengths = encode_terms(segment["text"], _TERM_BYTES)
    yield {
        "holders": [np.count_nonzero(doc_lengths)],
        "occurrences": [len(term_ids)],
        "ids": _to_single_list_array(segment["id"]),
        "lengths": _to_single_list_array(doc_lengths),
    }
    term_doc_keys = term_ids * len(doc_lengths) + np.repeat(
        np.arange(len(doc_lengths)), doc_lengths
    )
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    term_ids, doc_indices = np.divmod(term_doc_keys, len(doc_lengths))
    doc_freqs = np.bincount(term_ids, minlength=len(terms))
    pairs = np.column_stack([doc_indices, term_freqs]).astype("<i4")
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(doc_freqs) * 2 * pairs.itemsize),
        pa.py_buffer(pairs),
    ]
    packed_postings = pa.Array.from_buffers(pa.large_binary(), len(terms), buffers)
    yield {"term": terms, "holders": doc_freqs, "postings": packed_postings}


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


@dataclass(frozen=True)
class _CorpusStats:
    """The number of documents with at least one term, and the total number of term occurrences."""

    documents: int
    occurrences: int

    def damping(self, doc_lengths: list[int]) -> np.ndarray:
        """Return each document's BM25 length normalization, added to the impact denominator."""
        scale = LENGTH_PERCENT * self.documents
        total_terms = max(self.occurrences, 1)
        relative_lengths = np.array(
            [length * scale // total_terms for length in doc_lengths], np.int64
        )
        return SATURATION_TENTHS * (100 - LENGTH_PERCENT + relative_lengths)


def _assign_term_stages(
    postings: DataFrame, corpus_stats: _CorpusStats, layout: PartitionConfig
) -> DataFrame:
    """Return the IDF ``weight`` and scoring ``stage`` of each indexed term."""
    idf_ratio = F.lit(2.0 * corpus_stats.documents + 2) / (2 * F.sum("holders") + 1)
    stages_from_last = F.floor(F.col("weight") / _WEIGHTS_PER_STAGE)
    return (
        postings.groupBy("term")
        .agg(F.floor(WEIGHT_UNIT * F.log(idf_ratio)).alias("weight"))
        .withColumn("stage", F.greatest(layout.stages - 1 - stages_from_last, F.lit(0)))
    )


def _group_queries_by_term(weighted_terms: DataFrame) -> DataFrame:
    """Collect (query slot, query term weight) pairs into ``takers`` for each batch and term."""
    query_weight = F.struct("seat", (F.col("weight") * F.col("repeats")).alias("worth"))
    return weighted_terms.groupBy("stage", "term", "bundle").agg(
        F.collect_list(query_weight).alias("takers")
    )


def _init_accumulators(
    segment_metadata: DataFrame, weighted_terms: DataFrame
) -> DataFrame:
    """Create empty accumulators for each query batch and segment.

    ``prospects`` holds each query's total term weight per stage, used to bound remaining scores.
    """
    stage_weights = storage.prepare_lookup_table(
        weighted_terms.groupBy("bundle", "seat", "stage")
        .agg(F.sum(F.col("weight") * F.col("repeats")).alias("worth"))
        .groupBy("bundle")
        .agg(F.collect_list(F.struct("seat", "stage", "worth")).alias("prospects"))
    )
    max_batch_id = F.lit(stage_weights.agg(F.max("bundle")).first()[0]).cast("long")
    return (
        segment_metadata.withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), max_batch_id))
        )
        .join(stage_weights, "bundle")
        .select(*_PARTITION_KEYS, "ids", "lengths", "prospects")
        .withColumns(
            dict.fromkeys(("cells", "scores"), F.array().cast(ArrayType(LONG)))
        )
    )


@dataclass(frozen=True)
class _ScoringStage:
    """A pipeline stage that scores a subset of the terms.

    Accumulator ``cells`` are flat indices: query slot * documents in segment + document index.
    """

    number: int
    corpus: _CorpusStats
    top: int

    def pass_through(
        self, accumulators: DataFrame, stage_postings: DataFrame
    ) -> DataFrame:
        """Cogroup accumulators and postings by query batch and segment, and update the scores."""
        # Both sides share lineage, so alias the columns to avoid ambiguous references in Spark.
        aliased_postings = stage_postings.select(
            *(
                F.col(name).alias(name)
                for name in (*_PARTITION_KEYS, "postings", "takers")
            )
        )
        cogrouped = accumulators.groupBy(*_PARTITION_KEYS).cogroup(
            aliased_postings.groupBy(*_PARTITION_KEYS)
        )
        return cogrouped.applyInArrow(
            lambda left, right: self._add(left, right), accumulators.schema
        )

    def _add(self, query_batch: pa.Table, postings: pa.Table) -> pa.Table:
        """Add this stage's scores to the single-row ``query_batch`` and prune its accumulators."""
        state = {
            name: query_batch[name][0].values
            for name in ("prospects", "cells", "scores")
        }
        slots, stages, weights = (
            field.to_numpy() for field in state["prospects"].flatten()
        )
        length_norms = self.corpus.damping(query_batch["lengths"][0].values.to_pylist())
        scores = np.zeros((slots.max() + 1, len(length_norms)), np.int64)
        scores.flat[state["cells"].to_numpy()] = state["scores"].to_numpy()
        for packed_postings, query_weights in zip(
            postings["postings"], postings["takers"].to_pylist()
        ):
            pairs = np.frombuffer(packed_postings.as_buffer(), "<i4").astype(np.int64)
            doc_indices = pairs[0::2]
            scaled_freqs = 1000 * pairs[1::2]
            impacts = (
                IMPACT_UNIT * scaled_freqs // (scaled_freqs + length_norms[doc_indices])
            )
            for query_weight in query_weights:
                scores[query_weight["seat"]][doc_indices] += (
                    query_weight["worth"] * impacts
                )
        max_remaining = np.zeros(len(scores), np.int64)
        np.add.at(max_remaining, slots, IMPACT_UNIT * weights * (stages > self.number))
        candidate_indices = np.flatnonzero(
            mark_top_k_candidates(scores, max_remaining, self.top)
        )
        updated_columns = {
            "cells": _to_single_list_array(candidate_indices),
            "scores": _to_single_list_array(scores.flat[candidate_indices]),
        }
        return pa.table(
            {
                name: updated_columns.get(name, query_batch[name])
                for name in query_batch.column_names
            }
        )


def mark_top_k_candidates(
    scores: np.ndarray, max_remaining: np.ndarray, top: int
) -> np.ndarray:
    """Return a mask of the (query, document) scores that can still reach their query's top-k.

    ``max_remaining`` is the per-query upper bound on what later stages can add to a score. Once it
    is zero, ties are broken in favour of the earlier document.
    """
    kth_index = max(scores.shape[1] - top, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_tied = scores == threshold
    max_ties = top - np.count_nonzero(scores > threshold, axis=1, keepdims=True)
    loses_tiebreak = (
        is_tied & (is_tied.cumsum(axis=1) > max_ties) & (max_remaining[:, None] == 0)
    )
    return (
        (scores > 0) & (scores + max_remaining[:, None] >= threshold) & ~loses_tiebreak
    )


def _unpack_accumulators(accumulators: DataFrame) -> DataFrame:
    """Explode accumulators into rows of ``bundle``, ``seat``, document ``id`` and ``score``."""
    n_docs = F.size("ids")
    entries = F.zip_with(
        "cells",
        "scores",
        lambda flat_index, score: F.struct(
            F.floor(flat_index / n_docs).alias("seat"),
            F.get("ids", (flat_index % n_docs).cast("int")).alias("id"),
            score.alias("score"),
        ),
    )
    return accumulators.select("bundle", F.inline(entries))
