"""Jobs that build the customer feature table from raw transactions and social profiles."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import schemas, storage
from tillgate.operators import cleaning, features, merging, validation
from tillgate.session import run_concurrently
from tillgate.sources.tables import literal_table, read_table
from tillgate.workspace import Workspace

__all__ = [
    "clean_profiles",
    "clean_transactions",
    "csv_round_trip",
    "customer_features",
    "merge_profiles",
]

logger = logging.getLogger(__name__)

FEATURE_TABLE_NAME = "customer_features"
_FEATURE_PARAMS_NAME = f"{FEATURE_TABLE_NAME}.fit"


def read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw transactions and profiles, validated against their declared schemas."""
    names = ("customer_transactions", "social_profiles")
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows before imputation and feature derivation, without storing them."""
    return merging.clean_and_merge(*read_raw_tables(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table without storing it."""
    return features.customer_features(*read_raw_tables(spark, data_dir))


def clean_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate social profiles and derive the numeric customer id.

    Profiles with an invalid id are quarantined or, with ``strict``, fail the job.
    """
    profiles = read_table(spark, data_dir, "social_profiles")
    if strict:
        validation.enforce(cleaning.check_profile_ids(profiles))
    Workspace.at(spark, output_dir).quarantine(
        "profiles", cleaning.get_rejected_profiles(profiles)
    )
    return cleaning.clean_profiles(profiles)


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Impute missing ratings with the median, parse the dates and add the customer id join key.

    Transactions with an invalid date are quarantined or, with ``strict``, fail the job. The median
    and the number of imputed ratings are reported.
    """
    transactions = read_table(spark, data_dir, "customer_transactions")
    if strict:
        validation.enforce(cleaning.check_purchase_dates(transactions))
    workspace = Workspace.at(spark, output_dir)
    parsed = cleaning.parse_transactions(transactions)
    rejected = cleaning.get_rejected_transactions(transactions)
    median, null_count, _ = run_concurrently(
        spark,
        [
            partial(cleaning.median_rating, transactions),
            parsed.filter(F.col("customer_rating").isNull()).count,
            partial(workspace.quarantine, "transactions", rejected),
        ],
    )
    logger.info(
        "Found %d missing ratings; their filler is the median %s.", null_count, median
    )
    metrics = [(median, 0 if median is None else null_count)]
    schema = schemas.table(median=schemas.DOUBLE, filled_ratings=schemas.LONG)
    workspace.report("rating_fill", literal_table(spark, metrics, schema))
    return cleaning.fill_ratings(parsed, median)


def _merge_and_validate(
    workspace: Workspace,
    transactions: DataFrame,
    profiles: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = storage.materialize,
) -> tuple[merging.MergeTables, float | None]:
    """Materialize and validate the join, and return its tables with the median rating.

    Rejected transactions, profiles and joined pairs are quarantined.
    """
    rejected_transactions = cleaning.get_rejected_transactions(transactions)
    distinct_profiles, bad_dates = run_concurrently(
        workspace.spark,
        [
            partial(materialize, cleaning.distinct_profiles(profiles)),
            partial(workspace.quarantine, "transactions", rejected_transactions),
        ],
    )
    pairs, bad_ids, median = run_concurrently(
        workspace.spark,
        [
            partial(
                materialize,
                merging.join_distinct_profiles(transactions, distinct_profiles),
            ),
            partial(
                workspace.quarantine,
                "profiles",
                cleaning.get_rejected_profiles(distinct_profiles),
            ),
            partial(cleaning.median_rating, transactions),
        ],
    )
    merged = merging.filter_labelled_pairs(pairs)
    check_results = validation.check_not_null(merged, merging.REQUIRED_AFTER_MERGE)
    run_concurrently(
        workspace.spark,
        [
            partial(validation.enforce, check_results),
            partial(workspace.quarantine, "pairs", merging.get_rejected_pairs(pairs)),
        ],
    )
    return merging.MergeTables(distinct_profiles, bad_ids, bad_dates, merged), median


def merge_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each clean transaction to every clean social profile of the same customer.

    Invalid ids, invalid dates and pairs without a category are quarantined. The result is
    validated to have no null customer ids or categories.
    """
    tables, median = _merge_and_validate(
        Workspace.at(spark, output_dir), *read_raw_tables(spark, data_dir)
    )
    return cleaning.fill_ratings(tables.merged, median)


def publish_features(
    workspace: Workspace, transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build, validate and publish the feature table, with its quarantine tables and reports.

    The join is materialized once and reused for fitting, validation and feature derivation.
    """
    with storage.scratch_tables() as materialize:
        tables, median = _merge_and_validate(
            workspace, transactions, profiles, materialize
        )
        params = features.FittedFeatureParams.from_summary(
            features.summarise_labels(tables.merged), median
        )
        features_df = features.apply_features(tables.merged, params)
        stage_sizes = merging.compute_stage_sizes(
            transactions, profiles, len(features_df.columns), tables
        )
        published, *_ = run_concurrently(
            workspace.spark,
            [
                partial(workspace.publish_features, FEATURE_TABLE_NAME, features_df),
                partial(workspace.report, "stage_counts", stage_sizes),
                partial(workspace.report, "label_codes", params.dictionary),
                partial(params.save, workspace.path("features", _FEATURE_PARAMS_NAME)),
            ],
        )
    return published


def load_feature_params(workspace: Workspace) -> features.FittedFeatureParams | None:
    """Load the median, latest date and label codes used to build the published table."""
    return features.FittedFeatureParams.load(
        workspace.spark, workspace.path("features", _FEATURE_PARAMS_NAME)
    )


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product model's 26-column feature table from raw transactions and social profiles.

    The table is validated and then published as CSV. Rejected rows are quarantined with a reason,
    and the size of each stage and the label codes are reported.
    """
    return publish_features(
        Workspace.at(spark, output_dir), *read_raw_tables(spark, data_dir)
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the social profiles to CSV and read them back."""
    workspace = Workspace.at(spark, output_dir)
    workspace.write_features(
        "social_profiles", read_table(spark, data_dir, "social_profiles")
    )
    return workspace.read_features("social_profiles", schemas.PROFILE)
