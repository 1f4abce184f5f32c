"""Many-to-many join of purchases and profiles, with reports on fan-out and dropped rows.

A single customer can account for a large share of all purchases. These hot keys are joined without
shuffling their purchases. Any remaining skew is left to adaptive query execution (AQE), which can
split a partition only if no aggregation on the join key directly precedes or follows the join.
Each join here therefore either meets that condition or has one row per customer on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate import schemas, storage
from tillgate.operators import cleaning, validation
from tillgate.sources.tables import spread

REQUIRED_AFTER_MERGE = ("customer_id", "product_category")

# Purchase count at which a customer is treated as a hot key. Counts are estimated from a sample.
HOT_PURCHASES = 250_000
_SAMPLE_FRACTION = 0.01
_MAX_HOT_CUSTOMERS = 1000


def find_hot_customers(transactions: DataFrame) -> list[int]:
    """Estimate which customers have too many raw purchases for a single task.

    The estimate affects only the query plan, never the results.
    """
    if transactions.rdd.getNumPartitions() < 2:
        return []
    sample = (
        transactions.select("customer_id_legacy")
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
    )
    counts = sample.groupBy("customer_id_legacy").count()
    hot_customers = counts.filter(
        F.col("count") >= HOT_PURCHASES * _SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    return [row.customer_id_legacy for row in hot_customers.take(_MAX_HOT_CUSTOMERS)]


def pair(
    purchases: DataFrame, profiles: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Inner join parsed purchases to cleaned profiles on ``customer_id``.

    Profiles of customers in ``hot_keys`` are broadcast to avoid shuffling their purchases.
    """
    if not hot_keys:
        pairs = purchases.join(profiles, "customer_id")
        return pairs.select(*purchases.columns, *schemas.PROFILE.names)
    is_hot = F.col("customer_id").isin(*hot_keys)
    hot_pairs = pair(
        purchases.filter(is_hot), storage.prepare_lookup_table(profiles.filter(is_hot))
    )
    return pair(purchases.filter(~is_hot), profiles).unionByName(hot_pairs)


def join_distinct_profiles(
    transactions: DataFrame, distinct_profiles: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join raw purchases to deduplicated profiles, leaving missing ratings null."""
    purchases = cleaning.parse_transactions(spread(transactions), keep)
    profiles_with_id = cleaning.with_customer_id(distinct_profiles)
    return pair(purchases, profiles_with_id, find_hot_customers(transactions))


def clean_and_join(
    transactions: DataFrame, profiles: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean and join the raw tables, leaving missing ratings null.

    ``keep`` lists extra purchase columns to pass through.
    """
    return join_distinct_profiles(
        transactions, cleaning.distinct_profiles(profiles), keep
    )


def filter_labelled_pairs(pairs: DataFrame) -> DataFrame:
    """Return the merged rows: joined pairs with a non-null ``product_category`` label."""
    return pairs.filter(F.col("product_category").isNotNull())


def get_rejected_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs dropped by ``filter_labelled_pairs``, with a ``reason`` column."""
    unlabelled = pairs.filter(F.col("product_category").isNull())
    return unlabelled.withColumn("reason", F.lit("null_category"))


def clean_and_merge(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Clean and join the raw tables and keep the labelled rows, leaving missing ratings null."""
    return filter_labelled_pairs(clean_and_join(transactions, profiles))


def _count_rows_per_customer(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count each buyer's cleaned ``purchases``, ``labelled`` purchases and cleaned ``profiles``.

    Multiplying these counts gives the join's row count without running the many-to-many join.
    """
    purchase_counts = (
        cleaning.parse_transactions(transactions)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count("product_category").alias("labelled"),
        )
    )
    profile_counts = (
        cleaning.clean_profiles(profiles)
        .groupBy("customer_id")
        .agg(F.count("*").alias("profiles"))
    )
    return purchase_counts.join(profile_counts, "customer_id", "left").fillna(
        {"profiles": 0}
    )


def _count_pairs(purchase_count: Column) -> Column:
    return F.coalesce(F.sum(purchase_count * F.col("profiles")), F.lit(0))


def check_merge(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Check the raw tables for invalid IDs and dates, and their join for null required columns."""
    purchase_count = F.col("purchases")
    violations = {
        "customer_id_not_null": _count_pairs(
            F.when(F.col("customer_id").isNull(), purchase_count)
        ),
        "product_category_not_null": _count_pairs(purchase_count - F.col("labelled")),
    }
    counts = _count_rows_per_customer(transactions, profiles)
    return (
        cleaning.check_profile_ids(profiles)
        .unionByName(cleaning.check_purchase_dates(transactions))
        .unionByName(
            validation.aggregate_rules(counts, _count_pairs(purchase_count), violations)
        )
    )


def _get_distinct_customers(df: DataFrame) -> DataFrame:
    """Return distinct customer IDs, materialized so that AQE can split a skewed join on them."""
    return storage.materialize(df.select("customer_id").dropna().distinct())


def get_unmerged_transactions(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the raw purchases excluded from the merge, with the first applicable ``reason``."""
    profile_customers = _get_distinct_customers(cleaning.with_customer_id(profiles))
    reason = (
        F.when(cleaning.has_invalid_date(), "bad_date")
        .when(F.col("customer_id_legacy").isNull(), "null_customer")
        .when(F.col("customer_id").isNull(), "no_profile")
        .when(F.col("product_category").isNull(), "null_category")
    )
    return (
        transactions.join(
            profile_customers,
            F.col("customer_id_legacy") == F.col("customer_id"),
            "left",
        )
        .select(*transactions.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def get_unmerged_profiles(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the distinct profiles excluded from the merge, with a ``reason`` column."""
    labelled = cleaning.parse_transactions(transactions).dropna(
        subset=["product_category"]
    )
    buyers = _get_distinct_customers(labelled)
    reason = F.when(F.col("customer_id").isNull(), "bad_id").otherwise("no_transaction")
    return (
        cleaning.with_customer_id(cleaning.distinct_profiles(profiles))
        .join(buyers, "customer_id", "left_anti")
        .withColumn("reason", reason)
    )


def compute_join_fanout(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count purchases and buyers by number of matching ``profiles``, without the full join."""
    return (
        _count_rows_per_customer(transactions, profiles)
        .filter(F.col("labelled") > 0)
        .groupBy("profiles")
        .agg(
            F.sum("labelled").alias("transaction_rows"),
            F.count("customer_id").alias("customers"),
        )
        .withColumn("merged_rows", F.col("profiles") * F.col("transaction_rows"))
    )


class MergeTables(NamedTuple):
    """Intermediate tables written during a merge, which can be counted without a full scan."""

    distinct_profiles: DataFrame
    bad_ids: DataFrame
    bad_dates: DataFrame
    merged: DataFrame


def compute_stage_sizes(
    transactions: DataFrame,
    profiles: DataFrame,
    num_feature_columns: int,
    merge_tables: MergeTables | None = None,
) -> DataFrame:
    """Return ``row_count`` and ``column_count`` of each ``stage`` from raw tables to features.

    Pass ``merge_tables`` to avoid parsing, deduplicating and joining the data again.
    """

    def tag_rows(part: str, df: DataFrame, weight_expr: str = "1L") -> DataFrame:
        return df.select(F.lit(part).alias("part"), F.expr(weight_expr).alias("weight"))

    def count_rows(part: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("part") == part, F.col("weight"))), F.lit(0)
        )

    parts = [tag_rows("profiles", profiles), tag_rows("transactions", transactions)]
    if merge_tables:
        parts += [tag_rows(part, df) for part, df in merge_tables._asdict().items()]
    else:
        parts += [
            tag_rows("distinct_profiles", cleaning.distinct_profiles(profiles)),
            tag_rows("bad_ids", cleaning.get_rejected_profiles(profiles)),
            tag_rows("bad_dates", cleaning.get_rejected_transactions(transactions)),
            tag_rows(
                "merged",
                _count_rows_per_customer(transactions, profiles),
                "labelled * profiles",
            ),
        ]
    num_profile_columns = len(schemas.PROFILE)
    num_purchase_columns = len(schemas.PURCHASE)
    sizes = {
        "profiles_raw": (count_rows("profiles"), len(profiles.columns)),
        "profiles_distinct": (count_rows("distinct_profiles"), num_profile_columns),
        "profiles_clean": (
            count_rows("distinct_profiles") - count_rows("bad_ids"),
            num_profile_columns + 1,
        ),
        "transactions_raw": (count_rows("transactions"), len(transactions.columns)),
        "transactions_clean": (
            count_rows("transactions") - count_rows("bad_dates"),
            num_purchase_columns + 1,
        ),
        "merged": (
            count_rows("merged"),
            num_purchase_columns + 1 + num_profile_columns,
        ),
        "features": (count_rows("merged"), num_feature_columns),
    }
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            row_count.alias("row_count"),
            F.lit(column_count).alias("column_count"),
        )
        for stage, (row_count, column_count) in sizes.items()
    ]
    totals = reduce(DataFrame.unionByName, parts).agg(F.array(*stages).alias("stages"))
    return totals.select(F.inline("stages"))
