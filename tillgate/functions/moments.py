"""Mergeable partial aggregates for mean and standard deviation (Chan, Golub and LeVeque 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Moments:
    """Row count, per-column mean and per-column sum of squared deviations from the mean."""

    count: int = 0
    mean: np.ndarray | float = 0.0
    squares: np.ndarray | float = 0.0

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        """Compute per-column moments. Requires at least one row."""
        mean = rows.mean(axis=0)
        return cls(len(rows), mean, ((rows - mean) ** 2).sum(axis=0))

    def __add__(self, other: Moments) -> Moments:
        """Merge two partial aggregates; the result is exact if both describe the same constant."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        sum_squares = self.squares + other.squares + delta * delta * self.count * weight
        return Moments(count, self.mean + delta * weight, sum_squares)

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation."""
        return np.sqrt(self.squares / self.count)
