"""Data profiling statistics for any DataFrame.

Exact statistics are computed from a ``Tally``, a frequency table with one row per distinct value
and its ``row_count``, so no group is held in memory. Given a DataFrame, each function computes the
counts it needs. Pass a tally covering all of them to share a single scan of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillgate import schemas, storage
from tillgate.functions.columns import named, nan_to_null
from tillgate.operators import ranking
from tillgate.operators.tally import Tally
from tillgate.schemas import STRING
from tillgate.sources.tables import literal_table

WHISKER_IQR_MULTIPLIER = 1.5
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The theta sketch keeps 2^14 hashes: exact up to that cardinality, then within about 0.8%.
SKETCH_BITS = 14


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, dropping null and NaN values."""
    cast_df = df.select(*(named(name).cast(data_type).alias(name) for name in columns))
    return cast_df.unpivot([], None, "column_name", "value").dropna(subset=["value"])


def _include_empty_columns(statistics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with ``n`` = 0 for each column that has no values."""
    column_names_df = literal_table(
        statistics.sparkSession,
        [[name] for name in columns],
        schemas.table(column_name=STRING),
    )
    return column_names_df.join(statistics, "column_name", "left").fillna({"n": 0})


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``total_rows`` and ``null_rows`` for each column, counting NaN as null."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(named(name).isNull()).alias("null_rows"),
        )
        for name in df.columns
    ]
    return (
        nan_to_null(df).agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    )


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Count total, distinct and duplicate rows, treating null and NaN as equal."""
    row_counts = (
        nan_to_null(df)
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    return row_counts.agg(
        _sum_or_zero("_copies").alias("total_rows"), F.count("*").alias("distinct_rows")
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def describe(
    source: DataFrame | Tally, columns: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Results are rounded half to even.
    """
    tally = Tally.of(source, ([name] for name in columns))
    value = F.col("value")
    weight = F.col("row_count")
    group_by = ["column_name"]
    ranked = ranking.with_running_total(
        tally.values(columns, "double"), group_by, [value], weight
    )
    mean = F.col("total") / F.col("group_rows")
    statistics = {
        "mean": F.max(mean),
        "std": F.sqrt(
            F.try_divide(F.sum((value - mean) ** 2 * weight), F.sum(weight) - 1)
        ),
        "min": F.min(value),
        **{
            name: ranking.interpolate_quantile(p)
            for name, p in ranking.QUARTILES.items()
        },
        "max": F.max(value),
    }
    rounded = (
        F.bround(column, decimals).alias(name) for name, column in statistics.items()
    )
    summary = (
        tally.with_totals(ranked, group_by, {"total": F.sum(value * weight)})
        .groupBy(group_by)
        .agg(F.sum(weight).alias("n"), *rounded)
    )
    return _include_empty_columns(summary, columns)


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact count, min and max and approximate quartiles in one pass with bounded memory."""
    quartiles = F.percentile_approx(
        "value", list(ranking.QUARTILES.values()), QUANTILE_ACCURACY
    )
    statistics = (
        _unpivot_columns(df, columns, "double")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min"),
            *(quartiles[i].alias(name) for i, name in enumerate(ranking.QUARTILES)),
            F.max("value").alias("max"),
        )
    )
    return _include_empty_columns(statistics, columns)


def approx_distinct(column: str) -> Column:
    """Return an approximate distinct count aggregate that depends only on the set of values."""
    sketch = F.theta_sketch_agg(column, SKETCH_BITS)
    # A union trims the sketch to its smallest hashes, which removes the effect of row order.
    return F.theta_sketch_estimate(F.theta_union(sketch, sketch, SKETCH_BITS))


def value_counts(source: DataFrame | Tally, columns: Sequence[str]) -> DataFrame:
    """Return each non-null value's ``row_count``, ``percent`` and frequency rank (``position``)."""
    tally = Tally.of(source, ([name] for name in columns))
    order_by = [F.desc("row_count"), F.asc("value")]
    group_by = ["column_name"]
    ranked = ranking.with_row_number(
        tally.values(columns, "string"), group_by, order_by, "position", 1
    )
    percent = F.bround(F.col("row_count") * 100.0 / F.col("total"), 1)
    return tally.with_totals(ranked, group_by, {"total": F.sum("row_count")}).select(
        "column_name", "value", "row_count", percent.alias("percent"), "position"
    )


def histogram(source: DataFrame | Tally, column: str, num_bins: int = 20) -> DataFrame:
    """Count values in equal-width bins between the min and max, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column
    is centred in a range of width 1. Integers are binned using exact arithmetic.
    """
    tally = Tally.of(source, [[column]])
    values = (
        tally.by({"value": column}).dropna().withColumn("column_name", F.lit(column))
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    if isinstance(values.schema["value"].dataType, IntegralType):
        values = values.withColumn("value", value.cast("decimal(20,0)"))
        raw_index = F.call_function("div", (value - low) * num_bins, high - low)
    else:
        raw_index = F.floor((value - low) * num_bins / (high - low))
    bin_index = F.when(low == high, num_bins // 2).otherwise(
        F.least(raw_index, F.lit(num_bins - 1))
    )
    margin = F.when(low == high, 0.5).otherwise(0.0)

    def get_bin_edge(index: Column) -> Column:
        return low - margin + index * (high - low + 2 * margin) / num_bins

    return (
        tally.with_totals(
            values, ["column_name"], {"low": F.min(value), "high": F.max(value)}
        )
        .groupBy(low, high, bin_index.cast("int").alias("bin"))
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy(low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "row_count"))).alias(
                "counts"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .select(
            "bin",
            get_bin_edge(F.col("bin")).alias("lower_edge"),
            get_bin_edge(F.col("bin") + 1).alias("upper_edge"),
            F.zeroifnull(F.col("counts")[F.col("bin")]).alias("row_count"),
        )
    )


def box_stats(source: DataFrame | Tally, group_column: str, column: str) -> DataFrame:
    """Return box plot statistics per group: exact quartiles, whiskers and outlier counts.

    A whisker ends at the furthest value within 1.5 interquartile ranges of the box.
    """
    tally = Tally.of(source, [[group_column, column]])
    values = tally.by({group_column: group_column, "value": column}).dropna(
        subset=["value"]
    )
    quartiles = storage.prepare_lookup_table(
        ranking.compute_exact_quantiles(values, [group_column], ranking.QUARTILES)
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return (
        tally.gathered(values)
        .withColumnRenamed(group_column, "_group")
        .join(quartiles, F.col("_group").eqNullSafe(F.col(group_column)))
        .groupBy(*quartiles.columns)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(~is_high_outlier, value)), q3).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_low_outlier, F.col("row_count")).otherwise(0)).alias(
                "low_outliers"
            ),
            F.sum(F.when(is_high_outlier, F.col("row_count")).otherwise(0)).alias(
                "high_outliers"
            ),
        )
    )


def compute_correlations(
    source: DataFrame | Tally, columns: Sequence[str]
) -> DataFrame:
    """Return Pearson's ``r`` for every ordered column pair over its ``n`` pairwise-complete rows.

    ``r`` is null if either column is constant on those rows. A tally must include counts and sums
    for every column. A DataFrame needs no tally and is aggregated to a few moments per task.
    """
    correlate = _correlate_counts if isinstance(source, Tally) else _correlate_rows
    correlations = correlate(source, columns)
    column_pairs = literal_table(
        correlations.sparkSession,
        [(x, y, min(x, y), max(x, y)) for x, y in product(columns, repeat=2)],
        schemas.table(x=STRING, y=STRING, first=STRING, second=STRING),
    )
    should_clamp = (F.col("x") == F.col("y")) | (F.abs("r") > 1)
    clamped_r = F.when(should_clamp, F.signum("r")).otherwise(F.col("r"))
    matrix = column_pairs.join(correlations, ["first", "second"], "left").fillna(
        {"n": 0}
    )
    return matrix.select("x", "y", "n", clamped_r.alias("r"))


def _correlate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = list(combinations_with_replacement(sorted(columns), 2))
    stack_exprs = [
        expr
        for pair_index, (x, y) in enumerate(pairs)
        for expr in (
            F.lit(pair_index),
            named(x).cast("double"),
            named(y).cast("double"),
        )
    ]
    first, second = (
        F.lit(list(names))[F.col("pair")] for names in zip(*pairs, strict=True)
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    r = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        df.select(F.stack(F.lit(len(pairs)), *stack_exprs).alias("pair", "a", "b"))
        .dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("n"), F.when(has_variance, r).alias("r"))
        .withColumns({"first": first, "second": second})
    )


def _correlate_counts(tally: Tally, columns: Sequence[str]) -> DataFrame:
    """Compute correlations from a tally.

    The count and sum of y for each value of x give the variance of x and the pair's covariance.
    """
    pair_keys = ["column_name", "other"]
    value = F.col("value")
    n = F.col("n")
    value_sums = tally.values(columns, "double", with_sums=True).select(
        "*", F.inline("sums")
    )
    totals = {
        "rows": F.sum(n),
        "own_total": F.sum(value * n),
        "other_total": F.sum("total"),
    }
    x_centred = value - F.col("own_total") / F.col("rows")
    y_centred_sum = F.col("total") - n * F.col("other_total") / F.col("rows")
    moments = (
        tally.with_totals(value_sums.drop("sums").filter(n > 0), pair_keys, totals)
        .groupBy(pair_keys)
        .agg(
            F.sum(n).alias("n"),
            F.when(F.count("*") > 1, F.sqrt(F.sum(n * x_centred * x_centred)))
            .otherwise(0)
            .alias("spread"),
            F.sum(x_centred * y_centred_sum).alias("joint"),
        )
    )
    r = F.try_divide(F.avg("joint"), F.min("spread") * F.max("spread"))
    unordered_pairs = moments.groupBy(
        F.least(*pair_keys).alias("first"), F.greatest(*pair_keys).alias("second")
    )
    return unordered_pairs.agg(F.max(n).alias("n"), r.alias("r"))


def rank_group_means(
    source: DataFrame | Tally, group_column: str, column: str, mean_alias: str = "mean"
) -> DataFrame:
    """Return each non-null group's count ``n``, mean and rank by ascending mean (``position``)."""
    sums = Tally.of(source, [[group_column]], [column]).by(
        {group_column: group_column}, summed=column
    )
    means = sums.dropna(subset=[group_column]).select(
        group_column,
        "n",
        F.try_divide("total", "n").alias(mean_alias),
        F.lit(column).alias("_measure"),
    )
    order_by = [F.asc_nulls_last(mean_alias), F.asc(group_column)]
    return ranking.with_row_number(
        means, ["_measure"], order_by, "position", start=1
    ).drop("_measure")


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows and their ``position``, sorted ascending, nulls last."""
    sort_exprs = [named(name).asc_nulls_last() for name in order_by]
    return ranking.take_first_rows(nan_to_null(df), sort_exprs, num_rows, "position")
