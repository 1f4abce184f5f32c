"""Data quality reports for the raw customer tables and the join between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.operators import features, merging, profiling, validation
from tillgate.plans.customers import read_raw_tables

__all__ = [
    "duplicate_count",
    "merge_fanout",
    "null_profile",
    "stage_counts",
    "unmerged_rows",
    "validate_merge",
]


def _union_source_tables(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    return transactions.select(
        F.lit("customer_transactions").alias("table_name"), "*"
    ).unionByName(profiles.select(F.lit("social_profiles").alias("table_name"), "*"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in every column of the raw transactions and profiles."""
    return _union_source_tables(
        *map(profiling.null_counts, read_raw_tables(spark, data_dir))
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the raw transactions and profiles, ignoring ``ingested_at``."""
    tables = (df.drop("ingested_at") for df in read_raw_tables(spark, data_dir))
    return _union_source_tables(*map(profiling.duplicate_counts, tables))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each customer pipeline stage, from raw data to features."""
    return merging.compute_stage_sizes(
        *read_raw_tables(spark, data_dir), len(features.FEATURE_TABLE_SCHEMA)
    )


def validate_merge(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count invalid IDs, invalid dates and joined rows with a null customer ID or category.

    With ``strict``, any violation fails the job with an error naming the violated rule.
    """
    results_df = merging.check_merge(*read_raw_tables(spark, data_dir))
    if strict:
        validation.enforce(results_df)
    return results_df


def unmerged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every transaction and distinct profile dropped by the merge, with the reason.

    ``raw_value`` holds the unparsed transaction date or profile ID for troubleshooting.
    """
    transactions, profiles = read_raw_tables(spark, data_dir)
    dropped_transactions = merging.get_unmerged_transactions(
        transactions, profiles
    ).select(
        F.lit("transactions").alias("source"),
        "reason",
        "transaction_id",
        F.col("customer_id_legacy").alias("customer_id"),
        F.col("purchase_date").alias("raw_value"),
    )
    dropped_profiles = merging.get_unmerged_profiles(transactions, profiles).select(
        F.lit("profiles").alias("source"),
        "reason",
        "customer_id",
        F.col("customer_id_new").alias("raw_value"),
    )
    return dropped_transactions.unionByName(dropped_profiles, allowMissingColumns=True)


def merge_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join fan-out: how many transactions match zero, one or multiple profiles."""
    return merging.compute_join_fanout(*read_raw_tables(spark, data_dir))
