"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

A benchmark item that allows k edits is split into k + 1 pieces. Any match contains at least one
piece unchanged, so an exact search for the pieces has no false negatives. Each candidate is
verified with Myers' bit-parallel edit distance: first on a few neighbouring pieces, which rejects
false positives cheaply (Navarro and Baeza-Yates 1999), and then on the whole item.

Case, punctuation and whitespace are normalised in both the documents and the benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillgate import storage
from tillgate.llm import edit_distance, frames
from tillgate.llm.piece_index import PieceIndex, merge_ranges
from tillgate.llm.text import TextBatch
from tillgate.operators.ranking import with_running_total
from tillgate.schemas import LONG, table

ERROR_PERCENT = 10
# The benchmark is broadcast in blocks of this many characters. Each index takes about 100 MB.
BLOCK_CHARS = 2_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each row with the ``benchmark`` items (``item_id``, ``text``) found in its text.

    An item of m normalised characters matches with up to ``m * error_percent // 100`` insertions,
    deletions and substitutions. ``leaks`` is sorted by ``item_id`` and holds the ``distance`` and
    code point range (end exclusive) of each item's best match, with ties going to the earliest.
    ``contaminated`` is true if any item matches.

    Null and empty texts have no matches, nor do items without a letter or digit. Items are
    deduplicated, and duplicate rows get the same result. Word boundaries are ignored, so a very
    short item such as "no" also matches "know": filter out items too short to be distinctive. Time
    and memory are linear in the text length. Input columns with the same name as an output column
    are overwritten.

    A benchmark that fits in one block is searched in a single pass without a shuffle. A larger one
    needs one scan of the texts per block, storing only the matches, and one join by document.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must lie between 0 and 99")
    id_type = benchmark.schema["item_id"].dataType
    leaks_type = ArrayType(table(item_id=id_type, distance=LONG, start=LONG, end=LONG))
    empty_leaks = F.array().cast(leaks_type)

    def build_leaks_column(block: DataFrame) -> Column:
        matcher = BenchmarkMatcher(
            [tuple(item) for item in block.collect()], error_percent
        )
        broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)
        search_udf = frames.make_text_udf(
            docs.sparkSession,
            lambda texts: {"leaks": broadcast_matcher.value.search(texts)},
            table(leaks=leaks_type),
        )
        return search_udf(frames.field(text_col))["leaks"]

    blocks = _blocks(benchmark, block_chars)
    if len(blocks) > 1:
        annotated_df = _with_matches(
            frames.with_row_key(docs, id_col, [text_col]),
            map(build_leaks_column, blocks),
        )
    else:
        annotated_df = frames.packed(docs).withColumn(
            "leaks", build_leaks_column(*blocks) if blocks else empty_leaks
        )
    leaks = F.coalesce("leaks", empty_leaks)
    return frames.unpack_rows(
        annotated_df, {"contaminated": F.size(leaks) > 0, "leaks": F.sort_array(leaks)}
    )


def _blocks(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Split the distinct items into blocks; only a block's last item can overrun the size limit."""
    items_df = benchmark.select(
        "item_id", frames.sanitize_utf8(F.col("text")).alias("text")
    ).distinct()
    assigned_df = with_running_total(
        items_df, [], ["item_id", "text"], F.length("text") + 1
    )
    assigned_df = storage.snapshot(
        assigned_df.select(
            "item_id",
            "text",
            F.floor(F.col("rows_before") / block_chars).alias("block"),
        )
    )
    block_ids = sorted(assigned_df.select("block").distinct().collect())
    return [
        assigned_df.filter(F.col("block") == block_id).drop("block")
        for (block_id,) in block_ids
    ]


def _with_matches(keyed_df: DataFrame, search_exprs: Iterable[Column]) -> DataFrame:
    """Add ``leaks`` from all searches, run sequentially so a worker holds one index at a time."""
    with storage.scratch_tables() as store:
        match_dfs = [
            store(
                keyed_df.withColumn("leaks", search_expr).select(
                    "key", F.explode("leaks").alias("leak")
                )
            )
            for search_expr in search_exprs
        ]
        by_document = reduce(DataFrame.union, match_dfs).groupBy("key")
        leaks_df = storage.materialize(
            by_document.agg(F.collect_list("leak").alias("leaks"))
        )
    return keyed_df.join(leaks_df, "key", "left")


class _NormalisedTexts:
    """Lowercased, concatenated texts with punctuation and whitespace runs collapsed to a space."""

    def __init__(self, texts: pa.Array) -> None:
        self._batch = batch = TextBatch(pc.utf8_lower(texts))
        keep_mask = batch.is_letter.copy()
        keep_mask[1:] |= batch.is_letter[:-1]
        self.text = (
            np.where(batch.is_letter, batch.data, np.uint8(0x20))[keep_mask]
            .tobytes()
            .decode()
        )
        self._source_bytes = np.flatnonzero(keep_mask & ~batch.is_continuation)
        self.offsets = np.searchsorted(self._source_bytes, batch.offsets)

    def each(self) -> list[str]:
        return [
            self.text[start:end].strip(" ") for start, end in pairwise(self.offsets)
        ]

    def source_range(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Map a range of the concatenated text to code point offsets in the original text."""
        first, last = self._batch.char_positions(
            text_idx, self._source_bytes[[start, end - 1]]
        )
        return int(first), int(last) + 1


@dataclass(frozen=True)
class BenchmarkMatcher:
    """Matcher for one benchmark block of (id, text) pairs. Each worker builds the index lazily."""

    items: Sequence[tuple]
    error_percent: int = ERROR_PERCENT

    @cached_property
    def _index(self) -> PieceIndex:
        texts = pa.array([text for _, text in self.items], pa.large_string())
        return PieceIndex(_NormalisedTexts(texts).each(), self.error_percent)

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the (id, distance, start, end) of each item's best match."""
        corpus = _NormalisedTexts(texts)
        index = self._index
        windows = defaultdict(set)
        for item_idx, position, piece_offset in index.candidates(corpus.text):
            text_idx = int(corpus.offsets.searchsorted(position, "right")) - 1
            start = position - piece_offset - index.budgets[item_idx]
            end = start + len(index.patterns[item_idx]) + 2 * index.budgets[item_idx]
            text_start, text_end = corpus.offsets[text_idx : text_idx + 2].tolist()
            windows[text_idx, item_idx].add(
                (max(start, text_start), min(end, text_end))
            )
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), ranges in windows.items():
            pattern, max_distance = index.patterns[item_idx], index.budgets[item_idx]
            matches = [
                (span[0], start + span[1], start + span[2])
                for start, end in merge_ranges(ranges)
                if (
                    span := edit_distance.find_best_match_span(
                        pattern, corpus.text[start:end], max_distance
                    )
                )
            ]
            if matches:
                distance, start, end = min(matches)
                item_id = self.items[item_idx][0]
                leaks[text_idx].append(
                    (item_id, distance, *corpus.source_range(text_idx, start, end))
                )
        return leaks
