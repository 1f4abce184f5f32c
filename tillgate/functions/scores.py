"""Column expressions over unordered arrays of ``(class_name, probability)`` entries.

An entry is valid if its class name is not null and its probability is neither null nor NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_valid_score(entry: Column) -> Column:
    probability = entry["probability"]
    return (
        entry["class_name"].isNotNull()
        & probability.isNotNull()
        & ~F.isnan(probability)
    )


def _rank_key(entry: Column) -> Column:
    key = F.struct(
        (-entry["probability"]).alias("negated"), entry["class_name"].alias("name")
    )
    return F.when(_is_valid_score(entry), key)


def with_top_class(
    df: DataFrame, scores_col: str, class_col: str, probability_col: str
) -> DataFrame:
    """Add the most probable class and its probability; both are null if no entry is valid.

    Ties are broken by class name, in ascending code point order.
    """
    return (
        df.withColumn("_top", F.array_min(F.transform(scores_col, _rank_key)))
        .withColumns(
            {class_col: F.col("_top.name"), probability_col: -F.col("_top.negated")}
        )
        .drop("_top")
    )


def get_class_probability(scores: Column, class_name: Column) -> Column:
    """Return the highest valid probability for a class, or 0 if there is none."""
    matches = F.filter(
        scores,
        lambda entry: _is_valid_score(entry) & (entry["class_name"] == class_name),
    )
    return F.coalesce(F.array_max(matches["probability"]), F.lit(0.0))
