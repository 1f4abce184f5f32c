"""Index substrings (pieces) of a block of benchmark items to find fuzzy match candidates in a text.

Thousands of items often share boilerplate, such as the opening of a question. A hit on such a piece
would have to be verified once per item. It acts as a *gate* instead: it only selects a window of
the text for a second-stage search, for k + 1 shorter pieces taken from each item's unique text.
Those pieces would give too many false positives on the full text, but they also have no false
negatives, so the two-stage search misses no occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np

from tillgate.llm import edit_distance
from tillgate.llm.edit_distance import WORD_BITS
from tillgate.llm.text import (
    hash_ngrams,
    counts_to_offsets,
    index_within_groups,
    find_run_starts,
)

# An n-gram of SHARED_CHARS characters is boilerplate if it occurs at least SHARED_BY times.
SHARED_CHARS, SHARED_BY = 16, 32

# A piece with fewer unique characters is a gate. Also the minimum length of a second-stage piece.
_MIN_UNIQUE_CHARS = 3
_PIECES_PER_GROUP = 3
# The prefilters map characters to this many classes. Merging characters can only lower the edit
# distance, so this causes no false negatives.
_NUM_CHAR_CLASSES = 64
_HITS_AT_ONCE, _CHECKS_AT_ONCE = 2**13, 2**15


class PieceIndex:
    """A search index over normalised ``patterns`` and their maximum edit distances, ``budgets``."""

    def __init__(self, patterns: list[str], error_percent: int) -> None:
        self.patterns = patterns
        self.budgets = [len(pattern) * error_percent // 100 for pattern in patterns]
        primary_pieces = _PieceList()
        gated_pieces = _PieceList()
        excerpts = []
        for item_id, unique_mask in enumerate(_mark_unique_chars(patterns)):
            pattern, max_edits = patterns[item_id], self.budgets[item_id]
            unique_spans = (
                []
                if unique_mask.all()
                else _split_unique_spans(unique_mask, max_edits + 1)
            )
            even_offsets = _split_evenly(0, len(pattern), max_edits + 1)
            primary_pieces.add(
                item_id, pattern, even_offsets, unique_mask if unique_spans else ()
            )
            for offsets in unique_spans:
                gated_pieces.add(item_id, pattern, offsets)
            excerpts.append(
                _select_distinctive_excerpt(pattern, unique_mask, max_edits)
            )
        self._everywhere = _CompiledPieces(primary_pieces)
        self._gated = _CompiledPieces(gated_pieces)
        self._telling = _ExcerptFilter(excerpts)

    def candidates(self, text: str) -> list[list[int]]:
        """Return [item id, text position, item position] for each hit passing the prefilters."""
        classes = _to_char_classes(text)
        hit_batches = [np.zeros((0, 3), np.int64)]
        windows = []
        for ends, piece_ids in self._everywhere.hits(text):
            hit_batches += self._everywhere.promising(classes, ends, piece_ids)
            radii = self._everywhere.reaches[piece_ids]
            windows += np.column_stack([ends - radii, ends + radii])[radii > 0].tolist()
        starts, stops = (
            np.clip(merge_ranges(windows), 0, len(text)).astype(int).reshape(-1, 2).T
        )
        positions = np.repeat(starts, stops - starts) + index_within_groups(
            stops - starts
        )
        for ends, piece_ids in self._gated.hits(
            "".join(text[a:b] for a, b in zip(starts, stops))
        ):
            hit_batches += self._gated.promising(classes, positions[ends], piece_ids)
        hits = np.concatenate(hit_batches)
        item_ids, ends, item_ends = hits.T
        # Pieces of the same occurrence imply the same item start, so deduplicate before checking.
        alignments, inverse = np.unique(
            [item_ids, ends - item_ends], axis=1, return_inverse=True
        )
        return hits[self._telling.are_close(classes, *alignments)[inverse]].tolist()


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping ranges so that no span of text is searched twice."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class _PieceList:
    """An inverted index from pieces to postings of (item id, group id, last position in the item).

    A group is g consecutive pieces with a limit of g - 1 edits. By the pigeonhole principle, a
    match within the item's limit is within some group's limit, so one of its pieces is exact.
    """

    def __init__(self) -> None:
        self.uses: dict[str, list[tuple]] = defaultdict(list)
        self.reaches: dict[str, int] = defaultdict(int)
        self.groups: list[tuple[str, int, int]] = []

    def add(
        self,
        item_id: int,
        pattern: str,
        offsets: list[int],
        unique_mask: Sequence[bool] = (),
    ) -> None:
        """Add the pieces between ``offsets``; given a mask, boilerplate pieces become gates."""
        n_pieces = len(offsets) - 1
        bounds = (
            _split_evenly(0, n_pieces, max(n_pieces // _PIECES_PER_GROUP, 1))
            if pattern
            else ()
        )
        for first, last in pairwise(bounds):
            for start, end in pairwise(offsets[first : last + 1]):
                piece = pattern[start:end]
                postings = self.uses[piece]
                if (
                    len(unique_mask)
                    and np.count_nonzero(unique_mask[start:end]) < _MIN_UNIQUE_CHARS
                ):
                    self.reaches[piece] = max(
                        self.reaches[piece], len(pattern) + n_pieces
                    )
                else:
                    postings.append((item_id, len(self.groups), end - 1))
            self.groups.append(
                (
                    pattern[offsets[first] : offsets[last]],
                    offsets[first],
                    last - first - 1,
                )
            )


class _CompiledPieces:
    """A ``_PieceList`` compiled to an automaton and arrays; ``reaches`` holds gate window radii."""

    def __init__(self, piece_list: _PieceList) -> None:
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(piece_list.uses):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._offsets = counts_to_offsets(
            [len(postings) for postings in piece_list.uses.values()]
        )
        self._uses = np.array(
            [*chain.from_iterable(piece_list.uses.values())], np.int64
        ).reshape(-1, 3)
        self._groups = _ExcerptFilter(piece_list.groups)
        self.reaches = np.array(
            [piece_list.reaches.get(piece, 0) for piece in piece_list.uses], np.int64
        )

    def hits(self, text: str) -> Iterator[np.ndarray]:
        """Yield batches of inclusive end positions and ids for the pieces found in a text."""
        hits = chain.from_iterable(
            self._automaton.iter(text) if len(self.reaches) else ()
        )
        while len(batch := np.fromiter(islice(hits, 2 * _HITS_AT_ONCE), np.int64)):
            yield batch.reshape(-1, 2).T

    def promising(
        self, classes: np.ndarray, ends: np.ndarray, piece_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (item id, text position, item position) rows whose group passes the prefilter."""
        starts = self._offsets[piece_ids]
        counts = self._offsets[piece_ids + 1] - self._offsets[piece_ids]
        batch_starts = find_run_starts(
            counts_to_offsets(counts)[:-1] // _CHECKS_AT_ONCE
        )
        for batch in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(ends)])
        ):
            posting_ids = np.repeat(starts[batch], counts[batch]) + index_within_groups(
                counts[batch]
            )
            (item_ids, group_ids, item_ends), text_ends = self._uses[
                posting_ids
            ].T, np.repeat(ends[batch], counts[batch])
            is_close = self._groups.are_close(classes, group_ids, text_ends - item_ends)
            yield np.column_stack([item_ids, text_ends, item_ends])[is_close]


class _ExcerptFilter:
    """A vectorised edit-distance prefilter over (text, offset in item, maximum edits) excerpts.

    A prefix cannot need more edits than the whole excerpt, so one machine word is enough.
    """

    def __init__(self, excerpts: Sequence[tuple[str, int, int]]) -> None:
        texts = [text[:WORD_BITS] for text, _, _ in excerpts]
        self._lengths = np.array([len(text) for text in texts], np.int64)
        self._starts, self._budgets = (
            np.array([e[1:] for e in excerpts], int).reshape(-1, 2).T
        )
        self._matches = np.zeros(len(texts) * _NUM_CHAR_CLASSES, np.uint64)
        np.bitwise_or.at(
            self._matches,
            np.repeat(np.arange(len(texts)) * _NUM_CHAR_CLASSES, self._lengths)
            + _to_char_classes("".join(texts)),
            np.uint64(1) << index_within_groups(self._lengths).astype(np.uint64),
        )

    def are_close(
        self, classes: np.ndarray, excerpt_ids: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of excerpts within their edit limit, given approximate ``item_starts``."""
        lengths = self._lengths[excerpt_ids]
        max_edits = self._budgets[excerpt_ids]
        window_starts = item_starts + self._starts[excerpt_ids] - max_edits
        row_offsets = excerpt_ids * _NUM_CHAR_CLASSES
        columns = (
            self._matches[row_offsets + classes.take(window_starts + step, mode="clip")]
            for step in range((lengths + 2 * max_edits).max(initial=0))
        )
        return edit_distance.compute_min_distances(lengths, columns) <= max_edits


def _mark_unique_chars(patterns: list[str]) -> Iterator[np.ndarray]:
    """Yield, for each pattern, a mask of the characters that are not shared boilerplate."""
    lengths = np.array([len(pattern) for pattern in patterns], np.int64)
    code_points = np.frombuffer("".join(patterns).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    ngram_hashes, _ = hash_ngrams(
        code_points, np.repeat(np.arange(len(patterns)), lengths), SHARED_CHARS
    )
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_ngram_start = index_within_groups(lengths) + SHARED_CHARS <= np.repeat(
        lengths, lengths
    )
    shared_starts = np.flatnonzero(is_ngram_start)[counts[inverse] >= SHARED_BY]
    unique_mask = np.ones(len(code_points), bool)
    for shift in range(SHARED_CHARS):
        unique_mask[shared_starts + shift] = False
    return (
        unique_mask[start:end] for start, end in pairwise(counts_to_offsets(lengths))
    )


def _split_unique_spans(unique_mask: np.ndarray, n_pieces: int) -> list[list[int]]:
    """Split the unique spans into ``n_pieces`` pieces of maximal length; return [] if too short."""
    starts, ends = (
        np.flatnonzero(np.diff(unique_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = ends - starts
    piece_counts = np.zeros(len(starts), np.int64)
    if (lengths // _MIN_UNIQUE_CHARS).sum() < n_pieces:
        return []
    for _ in range(n_pieces):
        piece_counts[np.argmax(lengths / (piece_counts + 1))] += 1
    spans = np.column_stack([starts, ends, piece_counts])[piece_counts > 0]
    return [_split_evenly(*span) for span in spans.tolist()]


def _select_distinctive_excerpt(
    pattern: str, unique_mask: np.ndarray, max_edits: int
) -> tuple[str, int, int]:
    """Return the ``WORD_BITS``-long excerpt with the least boilerplate, its offset and edit limit.

    A limit of half a machine word or more would filter out almost nothing, so such items get a
    trivial excerpt that is cheap to check.
    """
    if 2 * max_edits >= WORD_BITS:
        return pattern[:1], 0, 1
    prefix_sums = counts_to_offsets(unique_mask)
    start = (
        int(np.argmax(prefix_sums[WORD_BITS:] - prefix_sums[:-WORD_BITS]))
        if len(unique_mask) > WORD_BITS
        else 0
    )
    return pattern[start : start + WORD_BITS], start, max_edits


def _split_evenly(start: int, end: int, n_parts: int) -> list[int]:
    return [start + (end - start) * part // n_parts for part in range(n_parts + 1)]


def _to_char_classes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] % np.uint8(
        _NUM_CHAR_CLASSES
    )
