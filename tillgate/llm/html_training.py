"""Weakly supervised and synthetic training data for the block labeller.

A sampled page that marks exactly one article with a standard landmark is labelled from its markup.
To generalise to pages with missing or misleading markup, the sampled texts are also inserted into
random layouts, where the article is known by construction and the markup may be informative,
neutral or misleading. Class names never determine a label, so the model must learn when to trust
them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from html import escape
from random import Random
from typing import NamedTuple

import numpy as np

from tillgate.llm.html_blocks import Page, ElementRole, parse
from tillgate.llm.html_features import (
    LONG_BLOCK_CHARS,
    features,
    is_suspect,
    find_nearest_ancestors,
)

# Private-use character that marks article text in a synthetic page. It is stripped after parsing.
_SENTINEL_CHAR = "\ue000"


class TrainingExample(NamedTuple):
    """Block features flattened in row-major order, their labels, and texts for synthetic pages."""

    inputs: Sequence[float]
    labels: Sequence[bool]
    texts: Sequence[str] = ()


def build_training_example(html: str, max_blocks: int) -> TrainingExample:
    """Parse a full page of any size and build an example from at most ``max_blocks`` blocks.

    Blocks are taken from both ends of the page, where the article borders the boilerplate. A page
    with missing or ambiguous landmarks yields texts but no labels.
    """
    page = parse(html)
    n_excess = max(len(page.blocks) - max_blocks, 0)
    block_indices = np.delete(
        np.arange(len(page.blocks)), np.arange(n_excess) + max_blocks // 2
    )
    blocks = (page.blocks[idx] for idx in block_indices)
    texts = [block.text[-LONG_BLOCK_CHARS:] for block in blocks if not block.link_chars]
    if not any(labels := label_blocks_by_landmarks(page)):
        return TrainingExample([], [], texts)
    return TrainingExample(
        features([page])[block_indices].ravel(), np.array(labels)[block_indices], texts
    )


def label_blocks_by_landmarks(page: Page) -> list[bool]:
    """Label blocks inside the page's ``article`` landmark as content, falling back to ``main``.

    Boilerplate is excluded, as is header text other than headings. Returns an empty list unless
    there is exactly one such landmark and no content within it has a boilerplate hint.
    """

    def find_role_ancestors(role: ElementRole) -> list[int]:
        return find_nearest_ancestors(page, lambda element: element.role is role)

    content_ancestors = (
        find_role_ancestors(ElementRole.ARTICLE)
        if any(find_role_ancestors(ElementRole.ARTICLE))
        else find_role_ancestors(ElementRole.MAIN)
    )
    chrome_ancestors = find_role_ancestors(ElementRole.CHROME)
    header_ancestors = find_role_ancestors(ElementRole.HEADER)
    hint_ancestors = find_nearest_ancestors(page, is_suspect)
    element_indices = [block.element for block in page.blocks]
    labels = [
        bool(content_ancestors[idx] and not chrome_ancestors[idx])
        and (not header_ancestors[idx] or page.elements[idx].tag in ("h1", "h2"))
        for idx in element_indices
    ]
    has_conflicting_hint = any(
        label and hint_ancestors[idx] > content_ancestors[idx]
        for idx, label in zip(element_indices, labels)
    )
    return [] if has_conflicting_hint or len(set(content_ancestors)) != 2 else labels


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int
) -> Iterator[TrainingExample]:
    """Yield training examples from ``count`` random layouts filled with the given texts."""
    rng = Random(seed)
    for _ in range(count if texts else 0):
        page = parse(_LayoutGenerator(texts, rng).page())
        labels = [_SENTINEL_CHAR in block.text for block in page.blocks]
        for block in page.blocks:
            block.text = block.text.replace(_SENTINEL_CHAR, "")
        yield TrainingExample(features([page]).ravel(), labels)


class _LayoutGenerator:
    """Generates synthetic pages from common page components, with random markup and ordering."""

    def __init__(self, texts: Sequence[str], rng: Random) -> None:
        self._texts, self._random = texts, rng
        self._marks_content = self._chance(0.55)
        self._marked_chrome = rng.choice((0, 0.5, 1, 1 if self._marks_content else 0))
        self._misleading = rng.choice((0, 0.5))
        self._inside = False

    def page(self) -> str:
        """Return the HTML for a page with one article."""
        before = self._some(0.7, self._masthead, self._menu)
        before += self._some(0.3, self._notice, self._advert, self._sidebar)
        before = self._some(0.2, self._notice) + before
        after = self._some(
            0.45, self._comments, self._sidebar, self._advert, self._form
        )
        footer = self._some(0.85, self._footer) + self._some(0.2, self._notice)
        main_content = self._article()
        if self._chance(0.5):
            content_tags = ("main", "div id=content") if self._marks_content else ()
            main_content = self._wrap(main_content + after, "div", *content_tags)
            after = ""
        if self._marks_content:
            main_content = (
                self._some(0.2, self._aside)
                + main_content
                + self._some(0.25, self._aside)
            )
        body = self._wrap(before + main_content + after + footer, "", "", "div")
        return f"<html><body>{self._mislead(body, '', 'div class=has-sidebar')}</body></html>"

    def _article(self) -> str:
        self._inside = True
        paragraph_tag = self._random.choice(["p"] * 6 + ["div"])
        parts = [self._wrap(self._own(), paragraph_tag)]
        for _ in range(int(self._random.expovariate(1 / 6))):
            parts.append(
                self._inset()
                if self._chance(0.2)
                else self._wrap(self._own(), paragraph_tag)
            )
        while self._chance(0.4):
            build_boilerplate = self._random.choice(
                [self._advert, self._notice, self._menu, self._form]
            )
            parts.insert(self._random.randint(0, len(parts)), build_boilerplate())
        while self._chance(0.25):
            parts.insert(self._random.randint(0, len(parts)), self._section())
        headline = (
            self._wrap(self._own(10), "h1", "h1", "h1", "h2")
            if self._chance(0.85)
            else ""
        )
        content = self._wrap(
            self._mislead(headline, "", "", "div class=text-widget"), "", "header"
        )
        body = self._wrap("".join(parts), "", "", "", "div", "section")
        content += self._mislead(body, "div class=text-widget")
        content += self._some(0.12, self._comments, self._footer, self._sidebar)
        if not self._marks_content:
            return self._wrap(content, "div", "div", "div", "td")
        if self._chance(self._misleading / 2):
            return self._wrap(
                content, "article class=comments-open", "article class=social"
            )
        return self._wrap(
            content, *["article"] * 3, "main", "div class=post", "td class=story"
        )

    def _section(self) -> str:
        heading = self._wrap(self._own(6), "h2", "h3") if self._chance(0.7) else ""
        body = heading + self._several(1, 5, lambda: f"<p>{self._own()}</p>")
        return self._wrap(
            body, "section", *["section id=tree-search"] * 4 * bool(self._misleading)
        )

    def _inset(self) -> str:
        misleading_tags = (
            "h2 id=social-life",
            "h3 id=social-life",
            "h2 id=search",
        ) * bool(self._misleading)
        return self._random.choice(
            [
                *[
                    self._wrap(
                        self._own(6),
                        "h2",
                        "h3",
                        "h4",
                        *misleading_tags,
                        *misleading_tags,
                    )
                ]
                * 2,
                self._wrap(
                    self._several(2, 4, lambda: f"<li>{self._own()}</li>"), "ul", "ol"
                ),
                self._wrap(
                    self._wrap(self._own(), "", "p"), "blockquote", "pre", "figure"
                ),
                f"<table><tr><td>{self._own(4)}</td><td>{self._own(8)}</td></tr></table>",
                f"<p>{self._own()} {self._link()} {self._text(8)}</p>",
            ]
        )

    def _masthead(self) -> str:
        brand = self._wrap(
            self._random.choice([self._link(), self._text(3)]), "div", "h1", "p"
        )
        extras = self._some(0.5, self._menu, self._line)
        return self._chrome(brand + extras, "header", "div id=header")

    def _menu(self) -> str:
        link_list = self._wrap(
            self._several(2, 7, lambda: f"<li>{self._link()}</li>"), "ul"
        )
        inline_links = self._several(1, 7, lambda: f"{self._link()} ")
        entries = self._random.choice(
            [link_list, link_list, link_list, inline_links, inline_links, self._text(3)]
        )
        return self._chrome(entries, "nav", "div class=menu", "div class=site-menu")

    def _notice(self) -> str:
        button = self._wrap(self._text(2), "button", "a") if self._chance(0.5) else ""
        content = self._wrap(self._text(25), "", "p") + button
        return self._chrome(
            content, "div class=notice", "div id=cookie-bar", "div role=alert"
        )

    def _advert(self) -> str:
        if self._chance(0.3):
            return self._chrome(self._text(), "p class=ad", "div class=ad", "p hidden")
        content = self._wrap(self._text(15), "", "", "p", "a")
        return self._chrome(content, "div class=ad", "div class=ad-slot", "aside")

    def _form(self) -> str:
        fields = (
            f"<label>{self._text(3)}</label><input><button>{self._text(2)}</button>"
        )
        return self._wrap(self._some(0.5, self._line) + fields, "form")

    def _sidebar(self) -> str:
        content = (
            self._wrap(self._text(3), "h2", "h3", "h4")
            if self._chance(0.8)
            else self._line()
        )
        content += self._some(0.7, self._menu, self._line)
        return self._chrome(
            content, "aside", "div id=side-bar", "td id=side", "section id=promo"
        )

    def _aside(self) -> str:
        """Return prose that differs from the article only by being outside the marked content."""
        prose = self._several(1, 3, lambda: f"<p>{self._text()}</p>")
        return self._wrap(prose, "div", "div", "section", "section class=related-posts")

    def _comments(self) -> str:
        comment_tag = self._random.choice(
            ["div", "div", "li", *["article", "", ""] * self._marks_content]
        )
        text_tag = self._random.choice(["p", "p", "div"])
        author_tag = self._random.choice(["b", "a", "div", "h4", None, None])

        def build_comment() -> str:
            byline = self._wrap(self._text(3), author_tag) if author_tag else ""
            return self._wrap(
                byline + self._wrap(self._text(60), text_tag), comment_tag
            )

        title = self._wrap(self._text(2), "h2", "h3") if self._chance(0.6) else ""
        thread = title + self._several(1, 5, build_comment)
        if comment_tag == "article" and self._chance(0.6):
            return self._wrap(thread, "section", "div")
        return self._chrome(
            thread, "section id=comments", "div id=comments", "div id=comment-area"
        )

    def _footer(self) -> str:
        content = self._wrap(self._text(15), "", "p", "div") + self._some(
            0.3, self._menu, self._line
        )
        return self._chrome(
            content, "footer", "footer", "div class=footer", "div class=site-footer"
        )

    def _chrome(self, content: str, *start_tags: str) -> str:
        """Wrap content in either boilerplate markup or a neutral tag, chosen at random.

        Boilerplate inside an explicitly marked article always gets boilerplate markup.
        """
        if self._chance(
            1 if self._inside and self._marks_content else self._marked_chrome
        ):
            return self._wrap(content, *start_tags)
        tag = self._random.choice(start_tags).split()[0]
        return self._wrap(content, tag if tag in ("section", "td") else "div")

    def _mislead(self, content: str, *start_tags: str) -> str:
        return (
            self._wrap(content, *start_tags)
            if self._chance(self._misleading)
            else content
        )

    def _line(self) -> str:
        return f"<p>{self._text(30)}</p>"

    def _link(self) -> str:
        return f"<a>{self._text(3)}</a>"

    def _own(self, max_words: int | None = None) -> str:
        return _SENTINEL_CHAR + self._text(max_words)

    def _text(self, max_words: int | None = None) -> str:
        text = self._random.choice(self._texts).replace(_SENTINEL_CHAR, "?")
        if max_words:
            text = " ".join(
                text.split(maxsplit=max_words)[: self._random.randint(1, max_words)]
            )
        return escape(text)

    def _wrap(self, content: str, *start_tags: str) -> str:
        start_tag = self._random.choice(start_tags)
        return (
            f"<{start_tag}>{content}</{start_tag.split()[0]}>" if start_tag else content
        )

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
