"""Multi-pass iteration with a bounded in-memory cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

T = TypeVar("T")


class ReplayableIterable(Generic[T]):
    """Reusable iterable over ``factory()``: cached if it has at most ``limit`` items, else recomputed."""

    def __init__(self, factory: Callable[[], Iterable[T]], limit: int) -> None:
        self._produce, self._limit = factory, limit
        self._kept: list[T] | None = None

    def __iter__(self) -> Iterator[T]:
        return self._first_pass() if self._kept is None else iter(self._kept)

    def _first_pass(self) -> Iterator[T]:
        cache, count = [], 0
        for count, item in enumerate(self._produce(), 1):
            if count <= self._limit:
                cache.append(item)
            else:
                cache.clear()
            yield item
        if count <= self._limit:
            self._kept = cache
