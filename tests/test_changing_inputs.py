"""Test that stored tables and pipeline runs pick up input changes and recompute only what is affected."""

import os
import threading
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_rows
from tests.tables import add_rows, assert_same_rows, run_sql
from tillgate import storage
from tillgate.plans import customers_sql, refresh
from tillgate.sources.tables import read_table

TRANSACTIONS_TABLE = "customer_transactions"


@pytest.fixture
def shop(data_dir):
    """Return an input directory with transactions split across three files."""
    add_rows(data_dir, "social_profiles", awkward_rows.PROFILES)
    for i in range(3):
        add_rows(
            data_dir,
            TRANSACTIONS_TABLE,
            awkward_rows.TRANSACTIONS[i::3],
            days_old=3 - i,
        )
    return data_dir


def list_parquet_files(data_dir, table_name):
    return sorted(Path(data_dir, f"{table_name}.parquet").glob("*.parquet"))


def overwrite(spark, data_dir, table_name, condition="true"):
    df = storage.materialize(
        read_table(spark, data_dir, table_name).filter(condition)
    ).coalesce(1)
    df.write.parquet(f"{data_dir}/{table_name}.parquet", mode="overwrite")


def test_refresh_matches_full_rebuild_after_input_files_change(spark, shop, output_dir):
    path = f"{output_dir}/tables/customer_features"

    def refresh_and_count_new_versions():
        versions_before = len(list(Path(path).glob("versions/*.json")))
        features_df = refresh.refresh_customer_features(spark, shop, output_dir)
        assert_same_rows(features_df, run_sql(customers_sql.CUSTOMER_FEATURES, shop))
        tracked_files_df = (
            refresh.CustomerFeatureStore(spark, path).ledger().select("path").distinct()
        )
        assert tracked_files_df.count() == len(
            list_parquet_files(shop, TRANSACTIONS_TABLE)
        )
        return len(list(Path(path).glob("versions/*.json"))) - versions_before

    assert refresh_and_count_new_versions() == 2
    list_parquet_files(shop, TRANSACTIONS_TABLE)[1].unlink()
    assert refresh_and_count_new_versions() == 1
    overwrite(spark, shop, TRANSACTIONS_TABLE)
    assert refresh_and_count_new_versions() == 1
    overwrite(spark, shop, "social_profiles", "social_media_platform != 'Chattlo'")
    assert refresh_and_count_new_versions() == 1
    assert refresh_and_count_new_versions() == 0


def test_incremental_load_skips_processed_transactions_and_raw_profiles(
    spark, shop, output_dir
):
    def corrupt_row_data(file):
        """Simulate corruption by zeroing a file's row data, preserving its footer, size and timestamps."""
        file_stat = file.stat()
        content = file.read_bytes()
        footer_size = 8 + pq.read_metadata(file).serialized_size
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    refresh.refresh_customer_features(spark, shop, output_dir, cutoffs=())
    processed_files = [
        *list_parquet_files(shop, TRANSACTIONS_TABLE),
        *list_parquet_files(shop, "social_profiles"),
    ]
    add_rows(shop, TRANSACTIONS_TABLE, awkward_rows.TRANSACTIONS[:5])
    expected = run_sql(customers_sql.CUSTOMER_FEATURES, shop)
    for file in processed_files:
        corrupt_row_data(file)

    features_df = refresh.refresh_customer_features(spark, shop, output_dir, cutoffs=())

    assert_same_rows(features_df, expected)
