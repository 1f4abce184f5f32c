"""Test the size, class balance and reproducibility of samples, splits and folds."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.tables import assert_same_rows
from tillgate import storage
from tillgate.operators import sampling
from tillgate.plans import customers, exploration, preparation


def compute_stratum_quotas(sizes, test_fraction):
    total = sum(sizes.values())
    test_size = math.ceil(Fraction(test_fraction) * total)
    base_quotas = Counter(
        {label: test_size * size // total for label, size in sizes.items()}
    )
    by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total), label)
    )
    return base_quotas + Counter(by_remainder[: test_size - base_quotas.total()])


def assert_matches_quotas(rows, label_col, test_fraction):
    actual = Counter(row[label_col] for row in rows if row.split == "test")
    assert actual == compute_stratum_quotas(
        Counter(row[label_col] for row in rows), test_fraction
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return imbalanced classes, some of equal size, with a third of the rows identical."""
    return spark.range(900).selectExpr(
        "greatest(id, 299) AS id",
        "CASE WHEN id < 700 THEN 'a' WHEN id < 894 THEN 'B' ELSE string(id) END AS label",
    )


@pytest.mark.parametrize("share", ["0", "0.07", "0.3", "1"])
def test_split_allocates_test_rows_by_largest_remainder(rows, share):
    split_rows = sampling.stratified_split(rows, "label", float(share)).collect()

    assert_matches_quotas(split_rows, "label", share)
    assert sorted(row[:2] for row in split_rows) == sorted(rows.collect())


def test_split_depends_only_on_seed(rows, monkeypatch):
    baseline = sampling.stratified_split(rows, "label", 0.25).toArrow()
    reseeded = sampling.stratified_split(rows, "label", 0.25, seed=1).toArrow()
    monkeypatch.setattr(sampling, "COPIES_PER_BLOCK", 7)
    monkeypatch.setattr(storage, "MAX_LOCAL_ROWS", 1)

    rerun_df = sampling.stratified_split(rows.repartition(5), "label", 0.25)

    assert_same_rows(rerun_df, baseline)
    with pytest.raises(AssertionError):
        assert_same_rows(reseeded, baseline)
    assert 50 < rerun_df.filter("id = 299 AND split = 'test'").count() < 100


def test_duplicate_rows_get_unique_sample_keys_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_BLOCK", 100)

    keyed_df = sampling.with_sample_keys(
        spark.range(10_000).select(F.lit("same").alias("value"))
    )

    assert keyed_df.distinct().count() == keyed_df.count() == 10_000
    assert (
        keyed_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 7000
    )


def test_product_split_is_random_and_stratified_by_category(spark, tiny_dir):
    split_rows = preparation.stratified_split(spark, tiny_dir).collect()

    assert_matches_quotas(split_rows, "product_category", "0.25")
    first_half = sorted(split_rows)[: len(split_rows) // 2]
    assert 0.2 < sum(row.split == "test" for row in first_half) / len(first_half) < 0.3


def test_folds_are_balanced_per_class_and_overall(spark, rows, tiny_dir):
    for fold_rows, label_col in (
        (sampling.stratified_folds(rows, "label").collect(), "label"),
        (preparation.stratified_folds(spark, tiny_dir).collect(), "product_category"),
    ):
        for label in {None, *(row[label_col] for row in fold_rows)}:
            counts = Counter(
                row.fold for row in fold_rows if label in (None, row[label_col])
            )
            sizes = [counts[fold] for fold in range(5)]
            assert sum(sizes) == counts.total()
            assert max(sizes) - min(sizes) <= 1


def test_image_variants_stay_in_same_split(spark, sample_dir):
    split_df = preparation.grouped_split(spark, sample_dir)

    variant_counts = split_df.groupBy("image_id", "member", "split").count().collect()

    assert {row["count"] for row in variant_counts} == {4}
    assert_matches_quotas(variant_counts, "member", "0.3")


def test_smaller_sample_is_prefix_and_oversized_sample_returns_all_rows(rows):
    full_sample = sorted(sampling.seeded_sample(rows, 5000).collect())

    assert [row.draw for row in full_sample] == list(range(1, 901))
    assert sorted(row[1:] for row in full_sample) == sorted(rows.collect())
    assert (
        sorted(sampling.seeded_sample(rows.repartition(3), 90).collect())
        == full_sample[:90]
    )
    assert (
        sorted(sampling.seeded_sample(rows, 90, seed=1).collect()) != full_sample[:90]
    )
    assert 15 < sum(row.id == 299 for row in full_sample[:90]) < 45


def test_feature_sample_is_subset_of_feature_rows(spark, tiny_dir):
    sample = exploration.seeded_sample(spark, tiny_dir).drop("draw").collect()

    assert len(sample) == 100
    assert Counter(sample) <= Counter(customers.feature_rows(spark, tiny_dir).collect())
