"""Build the customer feature table and select the product model's inputs from it."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import schemas, storage
from tillgate.functions.columns import quoted
from tillgate.operators import cleaning, encoding, merging, ranking
from tillgate.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING
from tillgate.session import run_concurrently
from tillgate.sources.tables import write_table

# Categories to one-hot encode. They are hard-coded so that an unexpected value cannot change the
# table's schema. Use ``with_observed_flags`` to infer the categories from the data instead.
PLATFORMS = ("Chattlo", "Fotonook", "Jobwick", "Loopzy", "Palgrove")
SENTIMENTS = ("Negative", "Neutral", "Positive")

ONE_HOT_COLUMNS = (
    *(f"platform_{p}" for p in PLATFORMS),
    *(f"sentiment_{s}" for s in SENTIMENTS),
)

ONE_HOT_PREFIXES = {
    "social_media_platform": "platform",
    "review_sentiment": "sentiment",
}
CODE_COLUMNS = {
    "social_media_platform": "platform_encoded",
    "review_sentiment": "sentiment_encoded",
    "product_category": "product_label",
}

FEATURE_TABLE_SCHEMA = schemas.table(
    customer_id_legacy=LONG,
    transaction_id=LONG,
    purchase_amount=LONG,
    purchase_date=DATE,
    product_category=STRING,
    customer_rating=DOUBLE,
    customer_id=LONG,
    customer_id_new=STRING,
    social_media_platform=STRING,
    engagement_score=LONG,
    purchase_interest_score=DOUBLE,
    review_sentiment=STRING,
    recency_days=INT,
    engagement_x_interest=DOUBLE,
    rating_x_amount=DOUBLE,
    platform_encoded=INT,
    sentiment_encoded=INT,
    **dict.fromkeys(ONE_HOT_COLUMNS, BOOLEAN),
    product_label=INT,
)

NUMERIC_INPUTS = (
    "engagement_score",
    "purchase_interest_score",
    "purchase_amount",
    "customer_rating",
    "recency_days",
    "engagement_x_interest",
    "rating_x_amount",
    "platform_encoded",
    "sentiment_encoded",
)
PRODUCT_INPUTS = (*NUMERIC_INPUTS, *ONE_HOT_COLUMNS)

PRODUCT_KEYS = ("transaction_id", "customer_id", "product_category", "product_label")

# Tie-breakers for rows with the same customer and date: purchase columns, then profile columns.
_PURCHASE_TIE_BREAKS = ("transaction_id", "purchase_amount", "customer_rating")
_PROFILE_TIE_BREAKS = (
    "engagement_score",
    "purchase_interest_score",
    "social_media_platform",
    "review_sentiment",
)


@dataclass(frozen=True)
class FittedFeatureParams:
    """Dataset-level parameters needed to compute the features of a single row."""

    rating_median: float | None
    latest_date: datetime.date | None
    dictionary: DataFrame

    @classmethod
    def from_summary(
        cls, summary: DataFrame, rating_median: float | None
    ) -> FittedFeatureParams:
        """Fit the parameters from ``summarise_labels`` output covering all merged rows."""
        summary = storage.snapshot(summary)
        latest_date, dictionary = run_concurrently(
            summary.sparkSession,
            [
                lambda: get_latest_purchase_date(summary),
                lambda: encoding.fit_dictionary(summary, list(CODE_COLUMNS)),
            ],
        )
        return cls(rating_median, latest_date, dictionary)

    def save(self, path: str) -> None:
        """Save the parameters to a directory so that new rows can be transformed consistently."""
        values = {
            "rating_median": self.rating_median,
            "latest_date": str(self.latest_date or ""),
        }
        write_table(self.dictionary, f"{path}/codes")
        storage.write_json(self.dictionary.sparkSession, f"{path}/values.json", values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedFeatureParams | None:
        """Load the parameters written by ``save``, or return None if there are none."""
        values = storage.read_json(spark, f"{path}/values.json")
        if values is None:
            return None
        latest_date = values["latest_date"] and datetime.date.fromisoformat(
            values["latest_date"]
        )
        dictionary = spark.read.schema(encoding.DICTIONARY_SCHEMA).parquet(
            f"{path}/codes"
        )
        return cls(values["rating_median"], latest_date or None, dictionary)


def summarise_labels(merged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``purchase_date``, grouped by ``by`` and the categorical columns."""
    return merged.groupBy(*by, *CODE_COLUMNS).agg(
        F.max("purchase_date").alias("purchase_date")
    )


def get_latest_purchase_date(merged: DataFrame) -> datetime.date | None:
    """Return the latest purchase date, which is the reference date for recency."""
    return merged.agg(F.max("purchase_date")).first()[0]


def summarise_labels_from_raw(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute ``summarise_labels`` from the raw tables without the full many-to-many join.

    Each side is reduced to its distinct labels per customer before the join.
    """
    purchase_labels = (
        cleaning.parse_transactions(transactions)
        .dropna(subset=["product_category"])
        .groupBy("customer_id", "product_category")
        .agg(F.max("purchase_date").alias("purchase_date"))
    )
    profile_labels = (
        cleaning.with_customer_id(profiles)
        .select("customer_id", *ONE_HOT_PREFIXES)
        .distinct()
    )
    return summarise_labels(purchase_labels.join(profile_labels, "customer_id"))


def fit_features(transactions: DataFrame, profiles: DataFrame) -> FittedFeatureParams:
    """Fit the median rating on raw purchases, and the latest date and encodings on merged rows."""
    summary, rating_median = run_concurrently(
        transactions.sparkSession,
        [
            lambda: storage.snapshot(summarise_labels_from_raw(transactions, profiles)),
            lambda: cleaning.median_rating(transactions),
        ],
    )
    return FittedFeatureParams.from_summary(summary, rating_median)


def with_recency(merged: DataFrame, latest_date: datetime.date | None) -> DataFrame:
    """Add ``recency_days``, the number of days from each purchase to ``latest_date``."""
    reference_date = F.lit(latest_date and latest_date.isoformat()).cast("date")
    return merged.withColumn(
        "recency_days", F.datediff(reference_date, "purchase_date")
    )


def with_interactions(merged: DataFrame) -> DataFrame:
    """Add the ``engagement_x_interest`` and ``rating_x_amount`` interaction features."""
    return merged.withColumns(
        {
            "engagement_x_interest": F.col("engagement_score")
            * F.col("purchase_interest_score"),
            "rating_x_amount": F.col("customer_rating") * F.col("purchase_amount"),
        }
    )


def with_numeric_features(
    merged: DataFrame, rating_median: float | None, latest_date: datetime.date | None
) -> DataFrame:
    """Impute missing ratings and add the recency and interaction features."""
    imputed = cleaning.fill_ratings(merged, rating_median)
    return with_interactions(with_recency(imputed, latest_date))


def build_numeric_features(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the feature table without categorical encodings, to avoid fitting a dictionary."""
    merged = merging.clean_and_merge(transactions, profiles)
    summary = summarise_labels_from_raw(transactions, profiles)
    rating_median, latest_date = run_concurrently(
        transactions.sparkSession,
        [
            lambda: cleaning.median_rating(transactions),
            lambda: get_latest_purchase_date(summary),
        ],
    )
    return with_numeric_features(merged, rating_median, latest_date)


def apply_features(
    merged: DataFrame, params: FittedFeatureParams, keep: Sequence[str] = ()
) -> DataFrame:
    """Transform merged rows into feature rows, with any ``keep`` columns first."""
    indicators = {
        **encoding.build_indicator_columns(
            "social_media_platform", "platform", PLATFORMS
        ),
        **encoding.build_indicator_columns("review_sentiment", "sentiment", SENTIMENTS),
    }
    encoded = encoding.encode(merged, params.dictionary, CODE_COLUMNS)
    features = with_numeric_features(encoded, params.rating_median, params.latest_date)
    return features.withColumns(indicators).select(*keep, *FEATURE_TABLE_SCHEMA.names)


def customer_features(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the feature table from the raw tables, with one row per purchase-profile pair."""
    merged = merging.clean_and_merge(transactions, profiles)
    return apply_features(merged, fit_features(transactions, profiles))


def with_observed_flags(features: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Replace the predefined one-hot columns with one column per category found in the data.

    Also returns the new column names per prefix, sorted by category in code point order.
    """
    dictionary = encoding.fit_dictionary(features, list(ONE_HOT_PREFIXES))
    df = features.drop(*ONE_HOT_COLUMNS)
    names_by_prefix = {}
    for column, prefix in ONE_HOT_PREFIXES.items():
        categories = encoding.get_vocabulary(dictionary, column)
        indicators = encoding.build_indicator_columns(
            column, prefix, categories, reserved=df.columns
        )
        df, names_by_prefix[prefix] = df.withColumns(indicators), list(indicators)
    return df, names_by_prefix


def align_inputs(
    df: DataFrame, inputs: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then ``inputs`` as doubles, matching exact names and using 0 if missing."""
    existing_columns = set(df.columns)
    input_exprs = (
        f"double({quoted(name) if name in existing_columns else 0}) {quoted(name)}"
        for name in inputs
    )
    return df.selectExpr(*map(quoted, keep), *input_exprs)


def select_product_examples(features: DataFrame) -> DataFrame:
    """Select the keys, label and ordered model inputs, dropping rows with missing inputs."""
    return align_inputs(
        features.dropna(subset=list(PRODUCT_INPUTS)), PRODUCT_INPUTS, PRODUCT_KEYS
    )


def get_latest_examples(
    features: DataFrame, inputs: Sequence[str] = PRODUCT_INPUTS
) -> DataFrame:
    """Return the model inputs from each customer's latest complete feature row."""
    tie_breaks = [
        CODE_COLUMNS.get(n, n) for n in (*_PURCHASE_TIE_BREAKS, *_PROFILE_TIE_BREAKS)
    ]
    complete_rows = features.dropna(subset=list(NUMERIC_INPUTS))
    examples = align_inputs(complete_rows, inputs, ["customer_id", "transaction_id"])
    return ranking.greatest_per_key(
        examples, ["customer_id"], [-F.col("recency_days"), *tie_breaks]
    )


def get_latest_examples_from_raw(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute ``get_latest_examples`` from the raw tables without the full many-to-many join.

    A customer's latest example combines their top-ranked purchase and top-ranked profile, so each
    side is deduplicated to one row per customer before the join.
    """

    def get_top_row_per_customer(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        complete_rows = df.dropna(subset=["customer_id", *order_by])
        return ranking.greatest_per_key(complete_rows, ["customer_id"], order_by)

    params = fit_features(transactions, profiles)
    labelled = cleaning.parse_transactions(transactions).dropna(
        subset=["product_category"]
    )
    purchases = cleaning.fill_ratings(labelled, params.rating_median)
    latest_pairs = merging.pair(
        get_top_row_per_customer(purchases, ("purchase_date", *_PURCHASE_TIE_BREAKS)),
        get_top_row_per_customer(
            cleaning.with_customer_id(profiles), _PROFILE_TIE_BREAKS
        ),
    )
    return align_inputs(
        apply_features(latest_pairs, params),
        PRODUCT_INPUTS,
        ["customer_id", "transaction_id"],
    )
