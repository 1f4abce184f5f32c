"""Ranks, running totals and exact quantiles for groups too large for one task.

A standard window processes each group in a single task. Here groups are range-partitioned instead:
each partition is ranked independently, and only the partition totals are combined in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.functions.columns import quoted

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _running_total_columns(
    group_by: Sequence[str], order_by: Sequence, weight: Column
) -> dict[str, Column]:
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        "rows_before": F.coalesce(F.sum(weight).over(preceding_window), F.lit(0)),
        "group_rows": F.sum(weight).over(group_window),
    }


def _running_total_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence, weight: Column
) -> DataFrame:
    # Spark samples the range boundaries, so materialize to give both uses the same partitions.
    partitioned = storage.materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*group_by))
    offset_exprs = _running_total_columns(["_group"], ["_range"], F.col("_weight"))
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("_weight"))
        .withColumns(
            {
                "_offset": offset_exprs["rows_before"],
                "group_rows": offset_exprs["group_rows"],
            }
        )
    )
    local_rows_before = _running_total_columns(["_group", "_range"], order_by, weight)[
        "rows_before"
    ]
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumn("rows_before", F.col("_offset") + local_rows_before)
        .select(*df.columns, "rows_before", "group_rows")
    )


def with_running_total(
    summary: DataFrame, group_by: Sequence[str], order_by: Sequence, weight: Column
) -> DataFrame:
    """Add the sum of ``weight`` over preceding rows (``rows_before``) and the group (``group_rows``).

    ``order_by`` must be unique within each group. A summary verified to be small uses a standard
    window; a larger one is range-partitioned.
    """
    snapshot = storage.snapshot(summary)
    if storage.is_in_memory(snapshot):
        return snapshot.coalesce(1).withColumns(
            _running_total_columns(group_by, order_by, weight)
        )
    return _running_total_by_range(snapshot, group_by, order_by, weight)


def with_row_number(
    summary: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence,
    output_column: str,
    start: int,
) -> DataFrame:
    """Add an integer row number within each group, sorted by ``order_by``, from ``start``."""
    return (
        with_running_total(summary, group_by, order_by, F.lit(1))
        .withColumn(output_column, (F.col("rows_before") + start).cast("int"))
        .drop("rows_before", "group_rows")
    )


def take_first_rows(
    df: DataFrame, order_by: Sequence, num_rows: int, output_column: str
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, with a leading 1-based row number."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by)
        .limit(num_rows)
        .select(row_number.alias(output_column), "*")
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, agg_func: Callable
) -> DataFrame:
    """Keep one row per key, selected by ``agg_func``.

    With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(selected_row)
        .select(*keys, "_row.*")
        .select(*map(quoted, df.columns))
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def least_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Keep the row with the lowest ``order_by`` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def interpolate_quantile(probability: float) -> Column:
    """Return a quantile aggregate over ``with_running_total`` output ordered by ``value``."""
    position = (F.col("group_rows") - 1) * probability

    def get_value_at(rank: Column) -> Column:
        return F.max(
            F.when(F.col("rows_before") <= rank, F.col("value").cast("double"))
        )

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def compute_exact_quantiles(
    value_counts: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and one column per named quantile.

    ``value_counts`` has one row per group and non-null ``value``, with its ``row_count``.
    Quantile p is interpolated linearly at position p(n - 1) of the sorted values.
    """
    quantiles = [
        interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    ]
    return (
        with_running_total(value_counts, group_by, ["value"], F.col("row_count"))
        .groupBy(*group_by)
        .agg(F.sum("row_count").alias("n"), *quantiles)
    )
