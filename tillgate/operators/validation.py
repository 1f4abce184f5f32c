"""Data quality checks that count rule violations and can fail a job on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.errors import ValidationError


def aggregate_rules(
    df: DataFrame, row_count: Column, violation_counts: Mapping[str, Column]
) -> DataFrame:
    """Return ``rule``, ``checked_rows``, ``violations`` and ``passed`` from aggregates."""
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            row_count.alias("checked_rows"),
            n.alias("violations"),
        )
        for rule, n in violation_counts.items()
    ]
    return (
        df.agg(F.array(*results).alias("verdicts"))
        .select(F.inline("verdicts"))
        .withColumn("passed", F.col("violations") == 0)
    )


def check_rules(df: DataFrame, violation_conditions: Mapping[str, Column]) -> DataFrame:
    """Check every row against all rules in one pass."""
    violation_counts = {
        rule: F.count_if(cond) for rule, cond in violation_conditions.items()
    }
    return aggregate_rules(df, F.count("*"), violation_counts)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check the rule ``<column>_not_null`` for each column."""
    return check_rules(
        df, {f"{name}_not_null": F.col(name).isNull() for name in columns}
    )


def enforce(verdicts: DataFrame) -> None:
    """Raise a ``ValidationError`` listing the rules that failed in ``check_rules``, if any."""
    failures = [
        f"{row.rule} is violated by {row.violations} of {row.checked_rows} rows"
        for row in verdicts.collect()
        if not row.passed
    ]
    if failures:
        raise ValidationError("; ".join(failures))
