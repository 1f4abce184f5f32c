"""Test the sampling exponent against its definition and the mixture against token budgets."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_input_df,
    preserves_conflicting_columns,
    with_clashing_columns,
)
from tillgate.llm import jobs, mixing

SIZES = np.array([10, 300, 9000])
N_SOURCES = np.array([2, 3, 1])
TOTAL_TOKENS = int(SIZES @ N_SOURCES)


def entropy_and_epochs(exponent):
    sizes = np.repeat(SIZES, N_SOURCES)
    weights = sizes**exponent / (sizes**exponent).sum()
    return (
        -(weights @ np.log(weights)) / np.log(len(sizes)),
        (weights * TOTAL_TOKENS / sizes).max(),
    )


def reference_xxhash64(*parts):
    """Return Spark's xxhash64 of the seed 42 and the given byte strings, skipping null or empty ones."""
    value = 42
    for part in filter(None, [value.to_bytes(4, "little"), *parts]):
        value = xxh64_intdigest(part, value)
    return (value ^ 2**63) - 2**63


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["large"] * 1500 + ["medium"] * 300 + [None] * 60
    rows = [
        (n, "word " * (1 + n % 20), None, source, None)
        for n, source in enumerate(sources)
    ]
    return create_input_df(spark, "documents", rows)


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    unconstrained = mixing.choose_exponent(
        SIZES, N_SOURCES, TOTAL_TOKENS, 0.8, max_epochs=1000
    )
    constrained = mixing.choose_exponent(
        SIZES, N_SOURCES, TOTAL_TOKENS, 0.8, max_epochs=4
    )

    assert entropy_and_epochs(unconstrained)[0] == pytest.approx(0.8)
    assert entropy_and_epochs(constrained)[1] == pytest.approx(4)
    assert (
        unconstrained
        < constrained
        < mixing.choose_exponent(SIZES, N_SOURCES, TOTAL_TOKENS, 0.1)
        == 1
    )
    with pytest.raises(ValueError, match="epochs"):
        mixing.choose_exponent(SIZES, N_SOURCES, 5 * TOTAL_TOKENS, max_epochs=4)


def test_mix_matches_sequential_sampling(skewed):
    docs = skewed.collect()
    doc_counts = Counter(doc.source for doc in docs)
    token_counts = Counter()
    for doc in docs:
        token_counts[doc.source] += len(doc.text.split())
    exponent = mixing.choose_exponent(
        np.array([*token_counts.values()]), np.ones(3), 15_000
    )
    total = sum(size**exponent for size in token_counts.values())
    budgets = {
        source: round(15_000 * size**exponent / total)
        for source, size in token_counts.items()
    }

    def get_sort_key(doc, epoch):
        id_bytes = doc.doc_id.to_bytes(8, "little")
        epoch_bytes = epoch.to_bytes(4, "little")
        block = (
            reference_xxhash64(id_bytes) % -(-doc_counts[doc.source] // 16)
        ).to_bytes(8, "little")
        return (
            epoch,
            reference_xxhash64((doc.source or "").encode(), epoch_bytes, block),
            reference_xxhash64(epoch_bytes, id_bytes),
        )

    expected, tokens_used = set(), Counter()
    for doc, epoch in sorted(
        product(docs, range(5)), key=lambda pair: get_sort_key(*pair)
    ):
        if tokens_used[doc.source] < budgets[doc.source]:
            expected.add(
                (doc.doc_id, epoch, tokens_used[doc.source] / budgets[doc.source])
            )
            tokens_used[doc.source] += len(doc.text.split())

    mixed_df = mixing.mix(skewed, token_budget=15_000, block_documents=16)

    assert exponent < 1
    assert (
        set(map(tuple, mixed_df.select("doc_id", "epoch", "position").collect()))
        == expected
    )


def test_each_source_is_sampled_uniformly_up_to_its_token_budget(skewed):
    docs = skewed.collect()
    token_counts = Counter()
    for doc in docs:
        token_counts[doc.source] += len(doc.text.split())

    mixed_rows = mixing.mix(skewed, token_budget=15_000, block_documents=16).collect()

    weights = {row.source: row.source_weight for row in mixed_rows}
    assert sum(weights.values()) == pytest.approx(1)
    assert weights[None] * 15_000 / token_counts[None] == pytest.approx(
        mixing.MAX_EPOCHS
    )
    for source, weight in weights.items():
        source_rows = sorted(
            (row for row in mixed_rows if row.source == source),
            key=lambda row: row.position,
        )
        budget = round(weight * 15_000)
        offsets = np.cumsum([0, *(row.n_tokens for row in source_rows)])
        assert offsets[-2] < budget <= offsets[-1]
        assert [row.position for row in source_rows] == pytest.approx(
            offsets[:-1] / budget
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        sample_counts = Counter(row.doc_id for row in source_rows)
        assert (
            np.ptp([sample_counts[doc.doc_id] for doc in docs if doc.source == source])
            <= 1
        )
    sampled_ids = [row.doc_id for row in mixed_rows if row.source == "large"]
    assert (
        np.mean(sampled_ids) == pytest.approx(750, rel=0.1) and len(sampled_ids) < 1000
    )


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    with_tokens_df = skewed.selectExpr("*", "1 + doc_id % 20 AS tokens")

    def collect_mix(df, **options):
        return sorted(
            mixing.mix(df, **options).select("doc_id", "epoch", "position").collect()
        )

    assert (
        collect_mix(with_tokens_df.repartition(7), tokens_col="tokens")
        == collect_mix(skewed)
        != collect_mix(skewed, seed=1)
    )


def test_uniform_mix_preserves_sample_token_count(spark, sample_dir):
    docs = jobs.read(spark, sample_dir, "documents").collect()

    mixed_rows = jobs.mix_sources(spark, sample_dir, target_entropy=1.0).collect()

    assert [row.source_weight for row in mixed_rows] == pytest.approx(
        [1 / 20] * len(mixed_rows), abs=1e-5
    )
    assert (
        1
        <= sum(row.n_tokens for row in mixed_rows)
        / sum(len(d.text.split()) for d in docs)
        < 1.1
    )


def test_handles_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "d " * 500_000),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    docs_df = with_clashing_columns(create_input_df(spark, "documents", rows))

    result = mixing.mix(docs_df.selectExpr("*", "7 AS epoch")).collect()

    sample_counts = Counter((row.doc_id, row.n_tokens, row.epoch) for row in result)
    assert sample_counts == {(3, 2, 0): 2, (None, 1, 0): 1, (4, 500_000, 0): 1}
    assert preserves_conflicting_columns(result)
    assert mixing.mix(docs_df.limit(0)).collect() == []
