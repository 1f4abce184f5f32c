"""Line deduplication with content-defined chunking, using only built-in DataFrame functions.

A rolling hash is computed over each text's line hashes, and a chunk ends at every local maximum.
Boundaries depend only on neighbouring lines, so a block is chunked the same way at any position.
For multi-line chunks that occur more than once in the corpus, only the first occurrence is kept.

The first and last lines of a duplicate block share their chunks with surrounding text. Removal
therefore extends in both directions for as long as each pair of adjacent lines is also a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm import frames

WINDOW_LINES = 2
MAX_CHUNK_LINES = 16


def deduplicate_lines(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    max_chunk_lines: int = MAX_CHUNK_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop chunks of lines that occur earlier in the same text or in a document with a lower id.

    Every row is returned with its deduplicated text, original ``n_lines``, and ``removed_lines``.
    Lines are split on ``\\n``. Chunks average three lines. A chunk with fewer than two non-blank
    lines never triggers a removal, so a single common line is never removed on its own. The first
    occurrence of every line is kept.

    Null and empty texts are unchanged and have zero lines. Each row is a separate document, so a
    duplicate row loses its text like any other copy; null ids sort last. Time and memory are linear
    in text length. Input columns with the same name as an added column are overwritten.

    Chunks are grouped by their bytes, so a hash collision cannot trigger a removal; only the line
    pairs that extend it are compared by their two hashes. With map-side partial aggregation, even
    a chunk shared by a third of the corpus shuffles only one row per task.
    """
    if window_lines < 1 or max_chunk_lines < 2:
        raise ValueError("The window needs one line at least, and a chunk two")
    keyed_df = frames.with_row_key(docs, id_col, [text_col])
    text = frames.field(text_col)

    def get_candidate_chunks(lines: Column) -> Column:
        all_chunks = _chunks_with_offsets(lines, window_lines, max_chunk_lines)
        return F.filter(
            all_chunks, lambda chunk: _has_multiple_nonblank_lines(chunk["lines"])
        )

    def remove_duplicates(lines: Column) -> Column:
        new_chunks, new_pairs = (
            F.coalesce(name, F.array()) for name in ("chunks", "pairs")
        )
        duplicate_starts = F.array_except(
            get_candidate_chunks(lines)["start"], new_chunks
        )
        kept_lines = _drop_duplicate_runs(lines, new_pairs, duplicate_starts)
        return F.struct(
            kept_lines.alias("kept"), F.size(lines).cast("long").alias("n_lines")
        )

    units = _let(
        _split_lines(text),
        lambda lines: _build_dedup_units(lines, get_candidate_chunks(lines)),
    )
    first_occurrences_df = _find_first_occurrences(
        keyed_df.select("key", F.inline(units))
    )
    # Use a generator so the result is computed only once, even if the caller filters on it.
    deduped_df = keyed_df.join(first_occurrences_df, "key", "left").select(
        "row", F.inline(F.transform(F.array(_split_lines(text)), remove_duplicates))
    )
    return frames.unpack_rows(
        deduped_df,
        {
            text_col: F.when(text.isNotNull(), F.array_join("kept", "\n")),
            "n_lines": F.when(text != "", F.col("n_lines")).otherwise(0),
            "removed_lines": F.col("n_lines") - F.size("kept"),
        },
    )


def chunks(
    text: Column,
    window_lines: int = WINDOW_LINES,
    max_chunk_lines: int = MAX_CHUNK_LINES,
) -> Column:
    """Split a text into arrays of at least two lines; a one-line text yields a one-line chunk.

    A run with no local hash maximum, such as identical lines, is split every ``max_chunk_lines``.
    A single trailing line is merged into the previous chunk.
    """
    all_chunks = _let(
        _split_lines(text),
        lambda lines: _chunks_with_offsets(lines, window_lines, max_chunk_lines),
    )
    return all_chunks["lines"]


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _chunks_with_offsets(
    lines: Column, window_lines: int, max_chunk_lines: int
) -> Column:
    """Return the ``start`` offset and the ``lines`` of every chunk."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            return F.xxhash64(
                *(F.get(hashes, index - lag) for lag in range(window_lines))
            )

        return F.transform(hashes, hash_window)

    starts = _let(_let(_hash_lines(lines), compute_rolling_hashes), _find_chunk_starts)
    return _let(starts, lambda offsets: _slice_chunks(lines, offsets, max_chunk_lines))


def _build_dedup_units(lines: Column, candidate_chunks: Column) -> Column:
    """Build one unit per chunk, keyed by ``bytes``, and per adjacent line pair, by ``pair``."""

    def make_unit(
        start: Column, content: Column | None = None, pair: Column | None = None
    ) -> Column:
        content = F.lit(content).cast("string")
        pair = F.lit(pair).cast("array<bigint>")
        return F.struct(
            start.alias("start"), content.alias("bytes"), pair.alias("pair")
        )

    def make_pair_units(hashes: Column) -> Column:
        tail = F.slice(hashes, 2, F.size(hashes))
        return F.transform(
            tail, lambda h, i: make_unit(i + 1, pair=F.array(hashes[i], h))
        )

    chunk_units = F.transform(
        candidate_chunks,
        lambda c: make_unit(c["start"], F.array_join(c["lines"], "\n")),
    )
    return F.concat(chunk_units, _let(_hash_lines(lines), make_pair_units))


def _find_first_occurrences(units_df: DataFrame) -> DataFrame:
    """Return, per ``key``, the offsets of the ``chunks`` and ``pairs`` that first occur there."""
    start = F.col("first.start")
    is_pair = F.col("pair").isNotNull()
    return (
        units_df.groupBy("bytes", "pair")
        .agg(F.min(F.struct("key", "start")).alias("first"))
        .groupBy("first.key")
        .agg(
            F.collect_list(F.when(~is_pair, start)).alias("chunks"),
            F.collect_list(F.when(is_pair, start)).alias("pairs"),
        )
    )


def _drop_duplicate_runs(
    lines: Column, run_starts: Column, duplicate_starts: Column
) -> Column:
    """Split the lines at ``run_starts`` and drop runs that contain any of ``duplicate_starts``.

    Run boundaries are encoded as even numbers and duplicates as odd ones. Once sorted together,
    two consecutive even markers delimit a run to keep.
    """
    bounds = F.concat(F.array(F.lit(0), F.size(lines)), run_starts)
    even = F.transform(bounds, lambda n: 2 * n)
    odd = F.transform(duplicate_starts, lambda n: 2 * n + 1)

    def collect_kept_lines(markers: Column) -> Column:
        def slice_run(marker: Column, index: Column) -> Column:
            next_marker = F.get(markers, index + 1)
            start = F.shiftright(marker, 1)
            length = F.shiftright(next_marker - marker, 1)
            return F.when(
                (marker % 2 == 0) & (next_marker % 2 == 0),
                F.slice(lines, start + 1, length),
            )

        return F.flatten(F.array_compact(F.transform(markers, slice_run)))

    return _let(F.sort_array(F.concat(even, odd)), collect_kept_lines)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _find_chunk_starts(rolling: Column) -> Column:
    def get_start_after_peak(value: Column, index: Column) -> Column:
        is_peak = (value > F.get(rolling, index - 1)) & (
            value >= F.get(rolling, index + 1)
        )
        return F.when(is_peak & (index + 2 < F.size(rolling)), index + 1)

    return F.array_prepend(
        F.array_compact(F.transform(rolling, get_start_after_peak)), 0
    )


def _slice_chunks(lines: Column, starts: Column, max_lines: int) -> Column:
    def split_segment(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(lines))

        def make_chunk(offset: Column) -> Column:
            length = F.when(end - offset <= max_lines + 1, end - offset).otherwise(
                max_lines
            )
            return F.struct(
                offset.alias("start"), F.slice(lines, offset + 1, length).alias("lines")
            )

        return F.transform(
            F.sequence(start, F.greatest(start, end - 2), F.lit(max_lines)), make_chunk
        )

    return F.flatten(F.transform(starts, split_segment))


def _has_multiple_nonblank_lines(chunk: Column) -> Column:
    return F.size(F.filter(chunk, lambda line: F.btrim(line, F.lit(" \t\r")) != "")) > 1
