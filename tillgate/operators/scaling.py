"""Standardisation of model inputs by mean and population standard deviation.

MLlib's scaler uses the sample standard deviation and works on vectors; this keeps named columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.functions.columns import quoted
from tillgate.functions.moments import Moments


def as_array(inputs: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.array(*(F.expr(f"double({quoted(name)})") for name in inputs))


def _measure(df: DataFrame, inputs: Sequence[str], *group_columns: str) -> DataFrame:
    """Return count, mean and population variance per group and input position."""
    # Merging partial moments introduces floating-point error, so detect constants by min == max.
    is_constant = F.min("value") == F.max("value")
    return (
        df.select(
            *group_columns, F.posexplode(as_array(inputs)).alias("position", "value")
        )
        .dropna()
        .groupBy(*group_columns, "position")
        .agg(
            F.count("*"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")),
            F.when(is_constant, 0.0).otherwise(F.var_pop("value")),
        )
    )


def compute_moments_by_group(
    df: DataFrame, inputs: Sequence[str], group_column: str
) -> dict[int, Moments]:
    """Compute moments in one pass for each of a small number of groups, such as folds.

    Rows must have no missing inputs. Adding the moments of any groups gives those of their union.
    """
    moments = {}
    for rows in batched(
        sorted(_measure(df, inputs, group_column).collect()), len(inputs)
    ):
        (group_key, *_), _, (count, *_), means, variances = zip(*rows, strict=True)
        moments[group_key] = Moments(
            count, np.array(means), count * np.array(variances)
        )
    return moments


@dataclass(frozen=True)
class Scaler:
    """Ordered input names with their fitted means and standard deviations (0 if constant)."""

    inputs: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str]) -> Scaler:
        """Compute the mean and standard deviation of every input in one pass."""
        means = [0.0] * len(inputs)
        deviations = [0.0] * len(inputs)
        for position, _, mean, variance in _measure(df, inputs).collect():
            means[position], deviations[position] = mean, math.sqrt(variance)
        return cls(list(inputs), means, deviations)

    @classmethod
    def of(cls, inputs: Sequence[str], moments: Moments) -> Scaler:
        """Create a scaler from precomputed moments."""
        return cls(list(inputs), moments.mean.tolist(), moments.deviation.tolist())

    def rounded(self, digits: int = 10) -> Scaler:
        """Round to ``digits`` significant digits so refits agree regardless of summation order."""
        means, deviations = (
            [float(f"{value:.{digits}g}") for value in values]
            for values in (self.means, self.deviations)
        )
        return Scaler(self.inputs, means, deviations)

    def scaled_inputs(self, df: DataFrame) -> dict[str, Column]:
        """Return the standardised inputs in order, matching columns by exact name.

        An input missing from ``df`` is treated as 0 before scaling.
        """
        columns = set(df.columns)
        expressions = (
            f"double({quoted(name) if name in columns else 0})" for name in self.inputs
        )
        return dict(zip(self.inputs, self._standardised(expressions), strict=True))

    def scaled_array(self, column: str) -> Column:
        """Standardise an array column that holds the inputs in order."""
        expressions = (
            f"{quoted(column)}[{position}]" for position in range(len(self.inputs))
        )
        return F.array(*self._standardised(expressions))

    def _standardised(self, expressions: Iterable[str]) -> Iterator[Column]:
        for expr, mean, deviation in zip(
            expressions, self.means, self.deviations, strict=True
        ):
            yield F.expr(f"({expr} - double('{mean}')) / double('{deviation or 1.0}')")

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise the input columns of ``df`` with the fitted parameters."""
        return df.withColumns(self.scaled_inputs(df))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters to a JSON file."""
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler written by ``save``."""
        params = storage.read_json(spark, path)
        if params is None:
            raise FileNotFoundError(f"There is no saved scaler at {path}")
        return cls(**params)
