"""Feature extraction for the block labeller: tag path, hashed words, shape and context."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from math import log1p
from zlib import crc32

import numpy as np
import pyarrow as pa

from tillgate.llm.html_blocks import Element, ContentHint, Page, ElementRole
from tillgate.llm.text import TextBatch

PATH_FEATURES = 128
WORD_FEATURES = 32
SHAPE_FEATURES = 8
CONTEXT_FEATURES = 16
FEATURES = PATH_FEATURES + WORD_FEATURES + SHAPE_FEATURES + CONTEXT_FEATURES

# The block length feature is capped at this many characters.
LONG_BLOCK_CHARS = 2000

# Context features are outnumbered by tag features and would be learnt too slowly without scaling.
_CONTEXT_SCALE = 3
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))


def features(pages: Sequence[Page]) -> np.ndarray:
    """Return the feature matrix for the pages, with one row per block."""
    paths = b"".join(path for page in pages for path in _tag_path_features(page))
    shapes = [shape for page in pages for shape in _shape_features(page)]
    contexts = [context for page in pages for context in _context_features(page)]
    feature_groups = [
        np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, PATH_FEATURES),
        _word_frequency_features(
            [block.text for page in pages for block in page.blocks]
        ),
        np.array(shapes, np.float32).reshape(-1, SHAPE_FEATURES),
        np.array(contexts, np.float32).reshape(-1, CONTEXT_FEATURES) * _CONTEXT_SCALE,
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def find_nearest_ancestors(
    page: Page, predicate: Callable[[Element], bool]
) -> list[int]:
    """Return the index of each element's nearest matching ancestor-or-self, or 0 if none."""
    ancestors = [0]
    for element_idx, element in enumerate(page.elements[1:], 1):
        ancestors.append(
            element_idx if predicate(element) else ancestors[element.parent]
        )
    return ancestors


def is_suspect(element: Element) -> bool:
    """Return whether an element's content hint suggests boilerplate, fully or partly."""
    return element.hint >= ContentHint.PARTLY_CHROME


@lru_cache(maxsize=4096)
def _hash_tag_to_bit(relation: str, tag: str) -> int:
    return 1 << crc32(f"{relation} {tag}".encode()) % PATH_FEATURES


def _tag_path_features(page: Page) -> Iterator[bytes]:
    """Hash each block's own tag, parent tag and ancestor tags into a bitmask."""
    elements, ancestor_masks = page.elements, [0]
    for element in elements[1:]:
        ancestor_masks.append(
            ancestor_masks[element.parent] | _hash_tag_to_bit("within", element.tag)
        )
    for block in page.blocks:
        element = elements[block.element]
        local_mask = _hash_tag_to_bit("leaf", element.tag) | _hash_tag_to_bit(
            "parent", elements[element.parent].tag
        )
        yield (ancestor_masks[block.element] | local_mask).to_bytes(PATH_FEATURES // 8)


def _word_frequency_features(texts: list[str]) -> np.ndarray:
    batch = TextBatch(pa.array(texts, pa.large_string()))
    words = batch.words()
    buckets = (batch.hashes(words) % np.uint64(WORD_FEATURES)).view(np.int64)
    counts = np.bincount(
        words.owners * WORD_FEATURES + buckets, None, len(texts) * WORD_FEATURES
    )
    # Smooth the denominator to downweight short blocks, whose word frequencies are noisy.
    return counts.reshape(-1, WORD_FEATURES) / (words.counts[:, None] + 8)


def _shape_features(page: Page) -> Iterator[tuple]:
    """Yield each block's size, link density and position relative to the previous block."""
    elements = page.elements
    previous = elements[0]
    for block in page.blocks:
        element = elements[block.element]
        parent = elements[element.parent]
        n_chars = len(block.text)
        yield (
            log1p(min(n_chars, LONG_BLOCK_CHARS)) / 2 - 2,
            min(block.link_chars / n_chars, 1),
            block.text[-1] in ".!?。",
            parent.chars / elements[0].chars,
            n_chars / parent.chars,
            element.parent == previous.parent,
            element.depth > previous.depth,
            element.depth < previous.depth,
        )
        previous = element


def _context_features(page: Page) -> Iterator[tuple]:
    """Yield each block's ancestor roles and content hints, plus indicators of their reliability.

    A boilerplate hint is weaker on a heading or section, or when it covers most of the text. An
    ``article`` is weaker if it is not the first and has no headline, as is typical of comments.
    """
    elements, ancestor_masks = page.elements, [0]
    for element in elements[1:]:
        ancestor_masks.append(
            ancestor_masks[element.parent]
            | 1 << element.role
            | 1 << len(ElementRole) + element.hint
        )
    boilerplate_ancestors = find_nearest_ancestors(page, is_suspect)
    article_ancestors = find_nearest_ancestors(
        page, lambda element: element.role is ElementRole.ARTICLE
    )
    first_article_idx = next(filter(None, article_ancestors), 0)
    chars_by_names = Counter()
    for block in page.blocks:
        chars_by_names[elements[boilerplate_ancestors[block.element]].names] += len(
            block.text
        )
    for block in page.blocks:
        element_idx, boilerplate = (
            block.element,
            elements[boilerplate_ancestors[block.element]],
        )
        article = elements[article_ancestors[element_idx]]
        has_boilerplate_hint = boilerplate_ancestors[element_idx] > 0
        yield (
            *(
                ancestor_masks[element_idx] >> role & 1
                for role in range(1, len(ElementRole))
            ),
            *(
                ancestor_masks[element_idx] >> len(ElementRole) + hint & 1
                for hint in range(1, len(ContentHint))
            ),
            boilerplate.tag in _HEADING_TAGS,
            boilerplate.tag == "section"
            and elements[element_idx].parent == boilerplate_ancestors[element_idx],
            has_boilerplate_hint
            and boilerplate_ancestors[element_idx] <= article_ancestors[element_idx],
            has_boilerplate_hint and boilerplate.has_headline,
            has_boilerplate_hint
            and min(chars_by_names[boilerplate.names] / article.chars, 1),
            first_article_idx > 0,
            article_ancestors[element_idx] > 0 and article.has_headline,
            article_ancestors[element_idx] > first_article_idx
            and not article.has_headline,
        )
