"""Exploratory data analysis (EDA) statistics for the merged customer table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillgate import schemas, storage
from tillgate.errors import SchemaError
from tillgate.operators import cleaning, features, merging, profiling, sampling
from tillgate.operators.tally import Tally
from tillgate.plans.customers import feature_rows, merged_rows, read_raw_tables
from tillgate.plans.spreadsheets import workbook_customer_features
from tillgate.session import run_concurrently
from tillgate.sources.csv_files import read_csv
from tillgate.sources.tables import read_table
from tillgate.workspace import Workspace

__all__ = [
    "approx_describe",
    "approx_distinct_counts",
    "box_stats",
    "corr_matrix",
    "customer_eda_report",
    "describe_numeric",
    "group_mean",
    "histogram",
    "preview_rows",
    "seeded_sample",
    "workbook_eda_report",
    "value_counts",
]

MAIN_NUMERIC_COLUMNS = (
    "engagement_score",
    "purchase_interest_score",
    "purchase_amount",
    "customer_rating",
    "recency_days",
)
CORRELATION_COLUMNS = (*MAIN_NUMERIC_COLUMNS, "engagement_x_interest")
ALL_NUMERIC_COLUMNS = (*CORRELATION_COLUMNS, "rating_x_amount")

_INGESTION_ORDER = (
    "ingested_at",
    "transaction_id",
    "customer_id_legacy",
    "purchase_amount",
    "purchase_date",
    "product_category",
    "customer_rating",
)
_VALUE_COUNT_COLUMNS = ("product_category", "social_media_platform")
_BOX_PLOT_COLUMNS = ("product_category", "purchase_amount")
_GROUP_MEAN_COLUMNS = ("review_sentiment", "purchase_amount")


@dataclass(frozen=True)
class _ReportSection:
    """A report table's key columns and the function that computes it from a DataFrame or Tally."""

    keys: tuple[str, ...]
    compute: Callable[[DataFrame | Tally], DataFrame]


_REPORT_SECTIONS = {
    "describe_numeric": _ReportSection(
        ("column_name",), lambda data: profiling.describe(data, MAIN_NUMERIC_COLUMNS)
    ),
    "value_counts": _ReportSection(
        ("column_name", "value"),
        lambda data: profiling.value_counts(data, _VALUE_COUNT_COLUMNS),
    ),
    "histogram": _ReportSection(
        ("bin",), lambda data: profiling.histogram(data, "engagement_score")
    ),
    "box_stats": _ReportSection(
        _BOX_PLOT_COLUMNS[:1],
        lambda data: profiling.box_stats(data, *_BOX_PLOT_COLUMNS),
    ),
    "corr_matrix": _ReportSection(
        ("x", "y"),
        lambda data: profiling.compute_correlations(data, CORRELATION_COLUMNS),
    ),
    "group_mean": _ReportSection(
        _GROUP_MEAN_COLUMNS[:1],
        lambda data: profiling.rank_group_means(
            data, *_GROUP_MEAN_COLUMNS, "mean_amount"
        ),
    ),
}


def compute_report_counts(features_df: DataFrame) -> Tally:
    """Compute all counts the report needs in a single pass over a customer feature table."""
    univariate_columns = (
        *CORRELATION_COLUMNS,
        *_VALUE_COUNT_COLUMNS,
        _GROUP_MEAN_COLUMNS[0],
    )
    return Tally.of(
        features_df,
        [*([name] for name in univariate_columns), _BOX_PLOT_COLUMNS],
        CORRELATION_COLUMNS,
    )


def publish_report(workspace: Workspace, counts: Tally) -> DataFrame:
    """Write each report section to its own table and return all statistics in long format.

    The result is keyed by ``section``, ``item`` (the row's colon-separated keys) and ``statistic``.
    """

    def publish_section(name: str, section: _ReportSection) -> DataFrame:
        section_df = workspace.report(name, section.compute(counts))
        stat_structs = [
            F.struct(
                F.lit(column).alias("statistic"),
                F.col(column).cast("double").alias("value"),
            )
            for column in section_df.drop(*section.keys).columns
        ]
        item_key = F.concat_ws(
            ":", *(F.col(key).cast("string") for key in section.keys)
        )
        return section_df.select(
            F.lit(name).alias("section"),
            item_key.alias("item"),
            F.inline(F.array(*stat_structs)),
        )

    write_tasks = [
        partial(publish_section, *entry) for entry in _REPORT_SECTIONS.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(workspace.spark, write_tasks))


def _load_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_numeric_features(*read_raw_tables(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the main numeric columns."""
    return _REPORT_SECTIONS["describe_numeric"].compute(
        _load_numeric_features(spark, data_dir)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and percentages for each product category and each platform."""
    return _REPORT_SECTIONS["value_counts"].compute(merged_rows(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of engagement scores with 20 equal-width bins."""
    return _REPORT_SECTIONS["histogram"].compute(merged_rows(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the purchase amount per category."""
    return _REPORT_SECTIONS["box_stats"].compute(merged_rows(spark, data_dir))


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of six numeric features."""
    return _REPORT_SECTIONS["corr_matrix"].compute(
        _load_numeric_features(spark, data_dir)
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank review sentiments by mean purchase amount in ascending order."""
    return _REPORT_SECTIONS["group_mean"].compute(merged_rows(spark, data_dir))


def customer_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all six EDA report tables from a single pass over the merged data."""
    transactions, profiles = read_raw_tables(spark, data_dir)
    merged_df, median_rating = run_concurrently(
        spark,
        [
            partial(merging.clean_and_merge, transactions, profiles),
            partial(cleaning.median_rating, transactions),
        ],
    )
    # Compute recency from an arbitrary date, then rebase it on the latest purchase in the counts.
    counts = compute_report_counts(
        features.with_numeric_features(merged_df, median_rating, date(2000, 1, 1))
    )
    recency_df = counts.gathered(counts.by({"days": "recency_days"}))
    min_recency = recency_df.agg(F.min("days")).first()[0] or 0
    return publish_report(
        Workspace.at(spark, output_dir), counts.shifted("recency_days", -min_recency)
    )


def workbook_eda_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build and write the feature table from the workbooks, then report on those same rows.

    ``tree`` is a directory of xlsx files to read instead of the uploads table. If ``table`` is set
    to the path of any Parquet or CSV customer feature table, skip the build and report on it.
    """
    workspace = Workspace.at(spark, output_dir)
    if table is None:
        features_df = workbook_customer_features(spark, data_dir, workspace.root, tree)
    else:
        features_df = _read_stored_features(spark, table)
    return publish_report(workspace, compute_report_counts(features_df))


def _read_stored_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the report's required columns by name, ignoring any extra columns."""
    file_names = storage.list_names(spark, path)
    if not file_names:
        raise SchemaError(f"There is no feature table at {path}")
    required_fields = [
        features.FEATURE_TABLE_SCHEMA[name]
        for name in (*CORRELATION_COLUMNS, *features.CODE_COLUMNS)
    ]
    if any(name.endswith(".csv") for name in file_names):
        df = read_csv(spark, path, line_end=None, as_text=True)
        present_fields = (
            field for field in required_fields if field.name in df.columns
        )
        df = df.withColumns(
            {
                field.name: F.col(field.name).cast(field.dataType)
                for field in present_fields
            }
        )
    else:
        df = spark.read.parquet(path)
    return schemas.enforce_schema(df, StructType(required_fields), path)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of all seven numeric features, for when exact ones are too costly."""
    return profiling.approx_describe(
        _load_numeric_features(spark, data_dir), ALL_NUMERIC_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer and transaction counts per category in the merged data."""
    return (
        merged_rows(spark, data_dir)
        .groupBy("product_category")
        .agg(
            F.count("*").alias("merged_rows"),
            profiling.approx_distinct("customer_id").alias("customers"),
            profiling.approx_distinct("transaction_id").alias("purchases"),
        )
    )


def preview_rows(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` raw transactions in ingestion order."""
    transactions = read_table(spark, data_dir, "customer_transactions")
    return profiling.preview(transactions, _INGESTION_ORDER, size)


def seeded_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = sampling.SEED
) -> DataFrame:
    """Draw a reproducible random sample of exact size from the customer feature table."""
    return sampling.seeded_sample(
        storage.materialize(feature_rows(spark, data_dir)), size, seed
    )
