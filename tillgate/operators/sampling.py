"""Deterministic random samples, splits and folds of exact size.

Randomness comes from a sample key (the ``ticket`` column), a seeded hash of a row's content rather
than its position in the input. Results are therefore independent of row order, partitioning and
task retries. Rows are shuffled once, to give duplicates distinct keys. Each class is then split by
looking up the keys at the boundary ranks, which avoids a full sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.functions.columns import quoted
from tillgate.operators import ranking

SEED = 42

# Maximum copies of a row to number without repartitioning, and to number in a single block.
DUPLICATE_SKEW_THRESHOLD = 64
COPIES_PER_BLOCK = 10_000


def _content_hash(df: DataFrame, seed: int | str) -> Column:
    """Hash the seed and all columns, including null flags because Spark's hash skips nulls."""
    columns = [quoted(name) for name in sorted(df.columns)]
    return F.xxhash64(F.lit(str(seed)), *columns, *map(F.isnull, columns))


def with_sample_keys(
    df: DataFrame, seed: int | str = SEED, keep: Sequence[str] = ()
) -> DataFrame:
    """Add ``ticket``, a deterministic random bigint key that differs even between duplicate rows.

    The key depends on all columns. If ``keep`` is given, only those are shuffled and returned.
    """
    row_hash = _content_hash(df, seed).alias("ticket")
    columns = [quoted(name) for name in keep or df.columns]
    counts = storage.materialize(
        df.groupBy(*columns, row_hash).agg(F.count("*").alias("_copies"))
    )
    block_start = F.col("_first")
    copy_indices = F.sequence(
        block_start, F.least(block_start + COPIES_PER_BLOCK, "_copies") - 1
    )
    return (
        _split_skewed_duplicates(counts)
        .withColumn("_copy", F.explode(copy_indices))
        .select(*columns, F.xxhash64("ticket", "_copy").alias("ticket"))
    )


def _split_skewed_duplicates(counts: DataFrame) -> DataFrame:
    """Repartition heavily duplicated rows in blocks to reduce skew; other rows are not shuffled."""
    unskewed = counts.filter(F.col("_copies") <= DUPLICATE_SKEW_THRESHOLD).selectExpr(
        "*", "0L AS _first"
    )
    skewed = counts.filter(F.col("_copies") > DUPLICATE_SKEW_THRESHOLD)
    if skewed.isEmpty():
        return unskewed
    block_starts = F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_PER_BLOCK))
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    blocks = skewed.withColumn("_first", F.explode(block_starts)).repartition(
        num_partitions, "ticket", "_first"
    )
    return unskewed.unionByName(blocks)


def _assign_stratified_parts(
    keyed_df: DataFrame,
    label: str,
    plan_fn: Callable[[DataFrame], DataFrame],
    name: str,
    parts: int,
) -> DataFrame:
    """Add column ``name`` with each row's split or fold, by sample key rank within its class.

    ``plan_fn`` maps the ``_size`` of each ``_class`` to each ``_part`` and its starting ``_rank``.
    If several parts start at the same rank, all but the one with the highest ``_order`` are
    empty.
    """
    # Keys are uniform, so their leading bits split a class into even buckets, many per partition.
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_id = F.shiftright("ticket", 64 - (8 * num_partitions).bit_length())
    bucketed_df = keyed_df.withColumns({"_class": F.struct(label), "_slice": bucket_id})
    bucket_sizes = storage.snapshot(
        bucketed_df.groupBy("_class", "_slice").agg(F.count("*").alias("_size"))
    )
    sizes = storage.snapshot(
        bucket_sizes.groupBy("_class").agg(F.sum("_size").alias("_size"))
    )
    offset = F.col("_rank") - F.col("rows_before")
    boundaries = storage.prepare_lookup_table(
        ranking.with_running_total(bucket_sizes, ["_class"], ["_slice"], F.col("_size"))
        .join(plan_fn(sizes), "_class")
        .filter((offset >= 0) & (offset < F.col("_size")))
        .select("_class", "_slice", "_order", "_part", offset.alias("_offset"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("_class", "_order").orderBy("ticket"))
        - 1
    )
    starts_desc = F.sort_array(
        F.collect_list(F.struct("ticket", "_order", "_part")), asc=False
    )
    start_keys = storage.prepare_lookup_table(
        bucketed_df.join(boundaries, ["_class", "_slice"])
        .withColumn("_place", row_index)
        .filter(F.col("_place") == F.col("_offset"))
        .groupBy("_class")
        .agg(starts_desc.alias("_starts"))
    )
    # Unrolled per part, since a lambda over the array would disable whole-stage codegen.
    starts = (F.get("_starts", i) for i in range(parts))
    candidates = [
        F.when(start["ticket"] <= F.col("ticket"), start["_part"]) for start in starts
    ]
    return bucketed_df.join(start_keys, "_class").select(
        *map(quoted, keyed_df.columns), F.coalesce(*candidates).alias(name)
    )


def _plan_split(sizes: DataFrame, test_share: float) -> DataFrame:
    """Allocate ceil(test_share * n) test rows across classes by the largest remainder method."""
    total = sizes.agg(F.sum("_size")).first()[0] or 1
    test_size = math.ceil(Fraction(str(test_share)) * total)
    numerator = F.col("_size").cast("decimal(19,0)") * test_size
    base_quotas = sizes.select(
        F.lit(0).alias("_all"),
        "_class",
        F.call_function("div", numerator, F.lit(total)).alias("_floor"),
        (numerator % total).cast("long").alias("_remainder"),
    )
    unallocated = test_size - (base_quotas.agg(F.sum("_floor")).first()[0] or 0)
    ranked = ranking.with_row_number(
        base_quotas, ["_all"], [F.desc("_remainder"), "_class"], "_place", 0
    )
    quota = f"_floor + int(_place < {unallocated})"
    return ranked.selectExpr(
        "_class",
        f"stack(2, 0, 'test', 0L, 1, 'train', {quota}) AS (_order, _part, _rank)",
    )


def _plan_folds(sizes: DataFrame, folds: int) -> DataFrame:
    """Allocate fold sizes round-robin, each class continuing where the previous one ended."""
    class_offsets = ranking.with_running_total(
        sizes.withColumn("_all", F.lit(0)), ["_all"], ["_class"], F.col("_size")
    )
    return class_offsets.selectExpr(
        "*", f"explode(sequence(0, {folds - 1})) AS _order"
    ).selectExpr(
        "_class",
        "_order",
        f"int((rows_before + _order) % {folds}) AS _part",
        f"_order * (_size div {folds}) + least(_order, _size % {folds}) AS _rank",
    )


def split_by_sample_key(
    keyed_df: DataFrame, label: str, test_share: float
) -> DataFrame:
    """Add ``split``, as in ``stratified_split``, to rows that already have sample keys."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return _assign_stratified_parts(
        keyed_df, label, partial(_plan_split, test_share=test_share), "split", 2
    )


def assign_folds_by_sample_key(
    keyed_df: DataFrame, label: str, folds: int
) -> DataFrame:
    """Add ``fold``, as in ``stratified_folds``, to rows that already have sample keys."""
    if folds < 1:
        raise ValueError(f"folds must be at least 1, not {folds}")
    return _assign_stratified_parts(
        keyed_df, label, partial(_plan_folds, folds=folds), "fold", folds
    )


def stratified_split(
    df: DataFrame, label: str, test_share: float, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split``: ``test`` for exactly ceil(test_share * n) rows, else ``train``.

    Rows are assigned individually, so duplicates may appear in both splits.
    """
    return split_by_sample_key(with_sample_keys(df, seed), label, test_share).drop(
        "ticket"
    )


def stratified_folds(
    df: DataFrame, label: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``; fold sizes differ by at most 1 both per class and overall."""
    return assign_folds_by_sample_key(
        with_sample_keys(df, f"folds:{seed}"), label, folds
    ).drop("ticket")


def _assign_by_group(
    df: DataFrame,
    group_column: str,
    label: str,
    assign_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign whole groups with ``assign_fn``, stratifying each group by its minimum label."""
    groups = df.groupBy(F.col(group_column).alias("_key")).agg(
        F.min(label).alias(label)
    )
    assignments = storage.materialize(assign_fn(groups).drop(label))
    return df.join(assignments, F.col(group_column).eqNullSafe(F.col("_key"))).drop(
        "_key"
    )


def grouped_split(
    df: DataFrame, group_column: str, label: str, test_share: float, seed: int = SEED
) -> DataFrame:
    """Like ``stratified_split``, but assign whole groups, so that related rows share a split."""
    return _assign_by_group(
        df,
        group_column,
        label,
        lambda groups: stratified_split(groups, label, test_share, seed),
    )


def grouped_folds(
    df: DataFrame, group_column: str, label: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Like ``stratified_folds``, but assign whole groups, so that related rows share a fold."""
    return _assign_by_group(
        df,
        group_column,
        label,
        lambda groups: stratified_folds(groups, label, folds, seed),
    )


def seeded_sample(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows without replacement, numbered by ``draw``.

    A smaller sample is a prefix of a larger one. Sampling runs on row hashes, so only the sampled
    rows are ever shuffled in full.
    """
    hashed_df = df.withColumn("_content", _content_hash(df, seed))
    keyed_df = with_sample_keys(hashed_df.select("_content"), f"sample:{seed}")
    sampled = storage.prepare_lookup_table(
        ranking.take_first_rows(keyed_df, ["ticket"], size, "draw")
    )
    return (
        hashed_df.join(sampled, "_content")
        .select("draw", *map(quoted, df.columns))
        .distinct()
    )
