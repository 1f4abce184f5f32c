"""Clean transactions and social profiles, adding a numeric ``customer_id`` to both."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate import schemas
from tillgate.functions.columns import parse_customer_number, is_valid_date, nan_to_null
from tillgate.operators import ranking, validation


def has_invalid_date() -> Column:
    """Return a predicate matching raw transactions with a non-null but invalid date."""
    raw_date = F.col("purchase_date")
    return raw_date.isNotNull() & ~is_valid_date(raw_date)


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate on all profile columns, so a customer can still have several profiles."""
    return nan_to_null(profiles.select(*schemas.PROFILE.names)).distinct()


def with_customer_id(profiles: DataFrame) -> DataFrame:
    """Add a numeric ``customer_id`` parsed from ``customer_id_new``, null if the id is invalid."""
    return profiles.withColumn(
        "customer_id", parse_customer_number(F.col("customer_id_new"))
    )


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Return the distinct profiles that have a valid id, with their ``customer_id``."""
    return with_customer_id(distinct_profiles(profiles)).filter(
        F.col("customer_id").isNotNull()
    )


def get_rejected_profiles(profiles: DataFrame) -> DataFrame:
    """Return the distinct profiles rejected by ``clean_profiles``, with a ``reason``."""
    has_invalid_id = parse_customer_number(F.col("customer_id_new")).isNull()
    return (
        distinct_profiles(profiles)
        .filter(has_invalid_id)
        .withColumn("reason", F.lit("bad_id"))
    )


def check_profile_ids(profiles: DataFrame) -> DataFrame:
    """Count the distinct profiles with an invalid id."""
    parsed_profiles = with_customer_id(distinct_profiles(profiles))
    return validation.check_rules(
        parsed_profiles, {"valid_profile_id": F.col("customer_id").isNull()}
    )


def parse_transactions(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the transactions that have a valid or null date, and add ``customer_id``.

    Duplicates are retained. Missing ratings stay null until ``fill_ratings``: the median is global,
    so it can be imputed at any later step, or skipped if ratings are not needed. Columns outside
    the purchase schema are dropped unless listed in ``keep``.
    """
    valid_transactions = transactions.select(*schemas.PURCHASE.names, *keep).filter(
        ~has_invalid_date()
    )
    return nan_to_null(valid_transactions).withColumns(
        {
            "purchase_date": F.col("purchase_date").try_cast("date"),
            "customer_id": F.col("customer_id_legacy"),
        }
    )


def get_rejected_transactions(transactions: DataFrame) -> DataFrame:
    """Return the raw transactions rejected by ``parse_transactions``, with a ``reason``."""
    return transactions.filter(has_invalid_date()).withColumn(
        "reason", F.lit("bad_date")
    )


def check_purchase_dates(transactions: DataFrame) -> DataFrame:
    """Count the transactions with a non-null but invalid date."""
    return validation.check_rules(
        transactions, {"valid_purchase_date": has_invalid_date()}
    )


def count_ratings(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count transactions per ``by`` group and rating ``value``, null for missing ratings."""
    ratings = nan_to_null(
        transactions.select(*by, F.col("customer_rating").alias("value"))
    )
    return ratings.groupBy(*by, "value").agg(F.count("*").alias("row_count"))


def median_from_counts(rating_counts: DataFrame) -> float | None:
    """Return the exact median from ``count_ratings`` output, or None if there are no ratings."""
    non_null_counts = rating_counts.filter(F.col("value").isNotNull()).withColumn(
        "measure", F.lit("rating")
    )
    medians = ranking.compute_exact_quantiles(
        non_null_counts, ["measure"], {"median": 0.5}
    ).collect()
    return medians[0].median if medians else None


def median_rating(transactions: DataFrame) -> float | None:
    """Return the exact median of all non-missing ratings, including rejected transactions."""
    return median_from_counts(count_ratings(transactions))


def fill_ratings(transactions: DataFrame, median: float | None) -> DataFrame:
    """Impute null and NaN ratings with ``median``."""
    rating = F.col("customer_rating")
    fill_value = F.lit(median).cast("double")
    return transactions.withColumn(
        "customer_rating", F.nanvl(F.coalesce(rating, fill_value), fill_value)
    )


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Parse the transactions and impute missing ratings with the global median."""
    return fill_ratings(parse_transactions(transactions), median_rating(transactions))
