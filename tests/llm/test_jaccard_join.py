"""Tests for signature trees, the Jaccard join and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_matches_sql,
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_clashing_columns,
    words,
)
from tillgate.llm import jaccard_join, jobs, shingles
from tillgate.llm.components import connected_components, find_local_roots
from tillgate.llm.jaccard_join import SimilarityConfig
from tillgate.llm.jaccard_join_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tillgate.llm.signature_tree import TreeLevel, SignatureTree
from tillgate.session import ship_package


def reference_similar_pairs(sets, threshold_percent=75):
    return {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sorted(sets.items()), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingle_set(text):
    tokens = text.encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    )


def build_quadtree(sets):
    """Build a signature tree in which token t represents t % 3 + 1 elements."""
    tokens = [np.array(sorted(token_set)) for token_set in sets]
    weights = [token_ids % 3 + 1 for token_ids in tokens]
    sizes = np.array([token_weights.sum() for token_weights in weights])
    return SignatureTree(tokens, weights, sizes, np.arange(len(sets)))


@pytest.fixture(scope="module")
def crowded_texts():
    """Return duplicates, dense and sparse near-duplicate clusters, a chain, and templated texts."""
    rng = random.Random(0)

    def make_variant(base_words, n_edits):
        tokens = list(base_words)
        for position in rng.sample(range(len(tokens)), n_edits):
            tokens[position] = f"edit{rng.randrange(3)}"
        return tokens

    dense, sparse, chain, template = (
        words(n, seed) for seed, n in enumerate((120, 60, 400, 60))
    )
    texts = [make_variant(dense, rng.randint(0, 2)) for _ in range(120)]
    texts += [make_variant(sparse, 2) for _ in range(100)]
    texts += [chain[start : start + 80] for start in range(0, 320, 8)]
    texts += [template + words(rng.randint(5, 20), f"tail {n}") for n in range(80)]
    texts += [words(50, f"single {n}") + template[:20] for n in range(30)]
    rng.shuffle(texts)
    return {3 * i - 100: " ".join(tokens) for i, tokens in enumerate(texts)}


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.sampled_from([30, 75, 100]),
)
def test_signature_tree_pairs_match_brute_force(sets, threshold_percent):
    expanded_sets = {
        i: {(t, n) for t in token_set for n in range(t % 3 + 1)}
        for i, token_set in enumerate(sets)
    }

    actual = np.sort(
        build_quadtree(sets).similar_pairs(threshold_percent), axis=0
    ).T.tolist()

    assert sorted(map(tuple, actual)) == sorted(
        reference_similar_pairs(expanded_sets, threshold_percent)
    )


def test_inner_nodes_prune_most_pairs(monkeypatch):
    comparison_counts = []
    original_promising = TreeLevel.promising

    def count_comparisons(level, left, right, percent):
        comparison_counts.append(len(left))
        return original_promising(level, left, right, percent)

    monkeypatch.setattr(TreeLevel, "promising", count_comparisons)

    left, _ = build_quadtree(
        [range(n // 2 * 30, n // 2 * 30 + 30) for n in range(512)]
    ).similar_pairs(75)

    assert len(left) == 256
    assert sum(comparison_counts) < 512 * 511 / 2 / 50


def test_finds_components_of_long_chains_and_large_star(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(400), 400)
    edges = [(nodes[i], nodes[i + 1]) for i in range(150) if i % 50]
    edges += [(nodes[200], node) for node in nodes[201:]]
    expected = reference_connected_components(range(400), edges)
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "key long, root long"
    )

    actual = dict(connected_components(edges_df).rows.select("key", "root").collect())

    assert actual == {node: root for node, root in expected.items() if node != root}
    assert dict(enumerate(find_local_roots(400, *np.array(edges).T))) == expected


@pytest.mark.parametrize("tile_sets", [512, 8])
def test_components_match_brute_force_for_any_tile_size(
    spark, crowded_texts, tile_sets
):
    sets = {doc_id: shingle_set(text) for doc_id, text in crowded_texts.items()}
    expected = reference_connected_components(sets, reference_similar_pairs(sets))
    docs_df = documents(spark, crowded_texts).repartition(3)

    actual = collect_by_id(
        jaccard_join.find_components(docs_df, SimilarityConfig(tile_sets=tile_sets))
    )

    assert {doc_id: row[2:] for doc_id, row in actual.items()} == {
        doc_id: (len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in expected.items()
    }


def test_multi_level_routing_returns_same_tokens(spark, crowded_texts, monkeypatch):
    ship_package(spark)
    texts_df = documents(spark, crowded_texts).toDF("key", "text")

    def collect_tokens():
        return sorted(
            shingles.find_shared_tokens(
                texts_df, shingles.compute_shingle_stats(texts_df, 5), 5
            ).collect()
        )

    single_level_tokens = collect_tokens()
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 6)

    assert single_level_tokens and collect_tokens() == single_level_tokens


def test_returns_each_similar_pair_of_distinct_sets_once(spark, crowded_texts):
    sets = {doc_id: shingle_set(text) for doc_id, text in crowded_texts.items()}
    representative_ids = {
        doc_shingles: doc_id
        for doc_id, doc_shingles in sorted(sets.items(), reverse=True)
    }
    config = SimilarityConfig(percent=70, tile_sets=16)

    pairs_df, representatives_df = jaccard_join.find_similar_pairs(
        documents(spark, crowded_texts), config
    )

    expected = reference_similar_pairs(
        {doc_id: doc_shingles for doc_shingles, doc_id in representative_ids.items()},
        70,
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)
    assert all(
        row.representative_id == representative_ids[sets[row.doc_id]]
        for row in representatives_df.collect()
    )


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    components_df = jobs.group_near_duplicates(spark, sample_dir)

    assert_matches_sql(
        components_df, NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir, "documents"
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 0)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Two  words"), (5, "two\nWORDS")]
    rows += [(6, "two words É"), (7, "two words é"), (None, "two words")]
    rows += [(8, long_text), (9, f"new {long_text}")]
    # Three of four shingles are shared, which exactly meets the similarity threshold.
    rows += [
        (10, "a b c d e f g h"),
        (11, "a b c d e f g"),
        (12, "again"),
        (12, "again"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    actual = jaccard_join.find_components(docs_df).collect()

    duplicate_to_component = {
        row.doc_id: row.component_id for row in actual if row.doc_id != row.component_id
    }
    assert duplicate_to_component == {5: 4, None: 4, 9: 8, 11: 10}
    assert sorted(row.doc_id for row in actual if row.is_first) == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        12,
    ]
    assert sorted(row.doc_id for row in actual if row.n_shingles == 0) == [1, 2, 3]
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_components(documents(spark, [])).collect() == []
