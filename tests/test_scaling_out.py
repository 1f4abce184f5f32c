"""Test the physical plan properties that let jobs scale out."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.awkward_rows import START_TIME
from tests.tables import add_rows, assert_same_rows, run_sql, settings
from tillgate import schemas, storage, tasks
from tillgate.operators import merging
from tillgate.operators.enrolment import AUDIO_FEATURES, IMAGE_FEATURES
from tillgate.plans import customers, enrolment, exploration, preparation, quality
from tillgate.plans.customers_sql import CUSTOMER_FEATURES
from tillgate.sources.tables import read_table, spread

# Make Spark plan small test tables as it would plan large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot_customer(tmp_path_factory):
    """Write a skewed dataset in which customer 0 has half of all transactions."""
    input_dir = str(tmp_path_factory.mktemp("hot"))
    for start in range(0, 40_000, 10_000):
        transaction_ids = range(start, start + 10_000)
        rows = [
            (n % 2 * n, n, n, "2025-01-01", "Toys", 3.0, START_TIME)
            for n in transaction_ids
        ]
        add_rows(input_dir, "customer_transactions", rows)
    profiles = [(f"A{n // 2}", "Loopzy", n, 1.0, "Neutral") for n in range(4_000)]
    add_rows(input_dir, "social_profiles", profiles)
    return input_dir


@pytest.mark.parametrize("job", [customers.merged_rows, quality.unmerged_rows])
def test_skew_join_splits_hot_customer_partition(spark, hot_customer, capsys, job):
    with settings(spark, LARGE_SCALE_CONF):
        result_df = job(spark, hot_customer)
        result_df.toArrow()

        assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df, capsys)


@pytest.mark.parametrize("local_rows", [100, 0])
def test_joining_hot_keys_separately_preserves_results(
    spark, hot_customer, capsys, monkeypatch, local_rows
):
    monkeypatch.setattr(merging, "HOT_PURCHASES", 5_000)
    monkeypatch.setattr(storage, "MAX_LOCAL_ROWS", local_rows)
    assert merging.find_hot_customers(
        read_table(spark, hot_customer, "customer_transactions")
    ) == [0]

    with settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(customers.merged_rows(spark, hot_customer), capsys)
        actual = customers.feature_rows(spark, hot_customer).toArrow()

    assert ("BroadcastHashJoin [customer_id" in plan) == bool(local_rows)
    assert_same_rows(actual, run_sql(CUSTOMER_FEATURES, hot_customer))


@pytest.mark.parametrize(
    "job", [customers.feature_rows, preparation.latest_customer_features]
)
def test_no_broadcast_above_size_threshold(
    spark, hot_customer, capsys, monkeypatch, job
):
    monkeypatch.setattr(storage, "MAX_LOCAL_ROWS", 0)
    with settings(spark, LARGE_SCALE_CONF):
        assert not re.search(
            "Broadcast|Cartesian", get_physical_plan(job(spark, hot_customer), capsys)
        )


def test_rows_are_not_shuffled_by_class_label(spark, hot_customer, capsys):
    with settings(spark, LARGE_SCALE_CONF):
        features_plan = get_physical_plan(
            customers.feature_rows(spark, hot_customer), capsys
        )
        split_plan = get_physical_plan(
            preparation.stratified_split(spark, hot_customer), capsys
        )

    assert "hashpartitioning(product_category" not in features_plan
    assert not re.search(r"\bExchange", split_plan)


@pytest.mark.parametrize(
    "features", [IMAGE_FEATURES, AUDIO_FEATURES], ids=lambda f: f.name
)
def test_files_are_decoded_once_and_never_shuffled(spark, tiny_dir, capsys, features):
    extracted_df = features.measure(read_table(spark, tiny_dir, features.layout.table))

    plan = get_physical_plan(
        features.rows(extracted_df, read_table(spark, tiny_dir, "members")), capsys
    )

    assert plan.count("MapInArrow") == 1
    assert plan.count("tillgate_Picture") == (features is IMAGE_FEATURES)
    assert not re.search(r"\bExchange", plan)


def test_missing_media_does_not_read_file_bytes(spark, tiny_dir, capsys):
    assert "file_bytes" not in get_physical_plan(
        enrolment.missing_media(spark, tiny_dir), capsys
    )


def test_preview_avoids_global_sort(spark, tiny_dir, capsys):
    plan = get_physical_plan(exploration.preview_rows(spark, tiny_dir), capsys)

    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_scan_with_enough_splits_is_not_repartitioned(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)

    assert spread(df) is df


def test_large_task_output_is_batched_without_data_loss(spark):
    size = tasks.MAX_PENDING_BYTES // 8 // 2
    output_schema = schemas.table(values=ArrayType(schemas.LONG))

    expanded_df = tasks.flat_map_rows(
        spark.range(4, numPartitions=1),
        ["id"],
        lambda n: [(np.full(size, n),)] * n,
        output_schema,
    )

    actual = expanded_df.selectExpr("id", "values[0]", "size(values)").collect()
    assert actual == [(n, n, size) for n in range(4) for _ in range(n)]


def test_scratch_table_uses_shared_dir_and_can_be_deleted(spark):
    table = storage.ScratchTable(spark.range(10))
    [first_file, *_] = table.rows.inputFiles()

    table.discard()

    shared_root = storage.qualify_path(spark, storage.get_shared_root(spark))
    assert storage.qualify_path(spark, first_file).startswith(shared_root)
    assert not storage.exists(spark, first_file)


def test_code_archive_is_written_to_shared_dir_on_cluster(spark, monkeypatch):
    shared_root = storage.qualify_path(spark, storage.get_shared_root(spark))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    archive_path = storage.write_code_archive(spark, "code.zip", {"module.py": b""})

    assert archive_path.startswith(shared_root) and storage.exists(spark, archive_path)


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
