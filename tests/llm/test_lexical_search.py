"""Tests for pipelined lexical search against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    create_input_df,
    generate_text,
    with_clashing_columns,
)
from tillgate import storage
from tillgate.llm import jobs, lexical_search, lexical_search_sql
from tillgate.llm.lexical_search import PartitionConfig

SMALL_PARTITION_CONFIG = PartitionConfig(
    stages=3, bundle_items=2, segment_bytes=2000, segment_documents=7
)

DOCS = [
    *((doc_id, generate_text(5 + doc_id * 7 % 90, doc_id)) for doc_id in range(60)),
    *((doc_id, "the very same words, ba de") for doc_id in range(130, 100, -1)),
    (200, None),
    (201, ""),
    (202, "?! ... --"),
    (203, "ÉCOLE école École R2D2 r2d2 snake_case a b 日本語。"),
    (203, "ÉCOLE école École R2D2 r2d2 snake_case a b 日本語。"),
    (None, "the very same words, ba de"),
    (-4, "only here"),
    (204, generate_text(30_000, "long") + " needle"),
]
QUERIES = [
    *((item_id, generate_text(12, f"item {item_id}")) for item_id in range(5)),
    (10, "SAME same words"),
    (11, "École r2D2 case 日本語。"),
    (12, None),
    (13, "unheard-of"),
    (14, "needle"),
    (14, "needle"),
    (15, "only"),
    (15, "here ba"),
    (None, "very"),
]


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(docs, queries, top_k):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    terms_by_query = defaultdict(list)
    for item_id, text in set(queries):
        terms_by_query[item_id] += terms(text)

    def score_term(term, term_freqs):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 25 + 75 * term_freqs.total() * n_docs // n_terms
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm)
        )

    rows = []
    for item_id, query_terms in terms_by_query.items():
        doc_scores = [
            (doc_id, sum(score_term(term, term_freqs) for term in query_terms))
            for doc_id, term_freqs in doc_term_freqs
        ]
        doc_scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        rows += [
            (item_id, rank, *pair)
            for rank, pair in enumerate(doc_scores[:top_k], 1)
            if pair[1] > 0
        ]
    return Counter(rows)


def run_search(spark, docs, queries, **options):
    input_dfs = documents(spark, docs).repartition(3), create_input_df(
        spark, "benchmark", queries
    )
    result_df = lexical_search.search(*map(with_clashing_columns, input_dfs), **options)
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    return Counter(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    ("top", "layout"),
    [(10, PartitionConfig()), (3, SMALL_PARTITION_CONFIG), (40, PartitionConfig(1))],
)
def test_edge_case_ranking_matches_reference_for_any_partitioning(spark, top, layout):
    assert run_search(spark, DOCS, QUERIES, top=top, layout=layout) == reference_search(
        DOCS, QUERIES, top
    )


def test_ranking_is_unchanged_when_queries_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(storage, "MAX_LOCAL_ROWS", 2)

    assert run_search(
        spark, DOCS, QUERIES, layout=SMALL_PARTITION_CONFIG
    ) == reference_search(DOCS, QUERIES, 10)


@pytest.mark.parametrize(
    ("docs", "items"), [([], QUERIES), (DOCS, []), ([(1, None)], QUERIES)]
)
def test_returns_no_results_without_documents_or_queries(spark, docs, items):
    assert not run_search(spark, docs, items)


@given(arrays(np.int64, (3, 2, 9), elements=st.integers(0, 4)), st.integers(1, 10))
def test_pruning_accumulators_between_stages_preserves_top_k(stage_scores, top_k):
    scores = np.zeros_like(stage_scores[0])
    for stage, contributions in enumerate(stage_scores):
        scores += contributions
        remaining_upper_bound = stage_scores[stage + 1 :].max(axis=2).sum(axis=0)
        scores *= lexical_search.mark_top_k_candidates(
            scores, remaining_upper_bound, top_k
        )

    for actual, totals in zip(scores, stage_scores.sum(axis=0), strict=True):
        expected = np.zeros_like(totals)
        top_indices = np.argsort(-totals, kind="stable")[:top_k]
        expected[top_indices] = totals[top_indices]
        assert actual.tolist() == expected.tolist()


def test_job_matches_sql_and_cogroups_once_per_stage(spark, sample_dir):
    result_df = jobs.search_documents(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()

    assert plan.count("FlatMapCoGroupsInArrow") == PartitionConfig().stages
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    sql = lexical_search_sql.TOP_DOCUMENTS_SQL
    assert_matches_sql(result_df, sql, sample_dir, "documents", "benchmark")
