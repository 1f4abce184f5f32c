"""Test the maximal segment search against a recursive reference and the model on unseen texts."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_clashing_columns,
    words,
)
from tillgate.llm import jobs, toxicity

# Synthetic placeholders for abusive words.
INSULTS = ["grumbok", "snarfle", "blatzig", "wrackly"]


def abusive(seed):
    rng = random.Random(seed)
    tokens = words(80, f"abusive {seed}")
    for index in rng.sample(range(80), 4):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


def create_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def reference_max_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not any(score > 0 for score in scores):
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    left = reference_max_segments(scores[:a], offset)
    right = reference_max_segments(scores[b:], offset + b)
    return [*left, (offset + a, offset + b - 1), *right]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(80, seed), 0) for seed in range(300)]
    rows += [(abusive(seed), 1) for seed in range(40)]
    near_duplicates = [(f"{abusive(0)} harmless bystander {i}", 1) for i in range(30)]
    return toxicity.fit(
        create_examples_df(
            spark, [*rows, *near_duplicates, (None, 0), ("", 1), ("a", None)]
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=16))
def test_find_maximal_segments_matches_reference(scores):
    prefix_sums = np.cumsum([0, *scores])
    positive_indices = np.flatnonzero(np.array(scores) > 0)

    segments = toxicity.find_maximal_segments(
        prefix_sums[positive_indices], prefix_sums[positive_indices + 1]
    )

    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == reference_max_segments(scores)


def test_classifies_unseen_texts(spark, model):
    texts = {
        seed: abusive(seed) if seed % 2 else generate_text(500, seed)
        for seed in range(1000, 1200)
    }
    texts[0] = "harmless bystander " * 3

    result = toxicity.score(documents(spark, texts), model).collect()

    assert all(row.predicted == row.doc_id % 2 == (row.score >= 0.7) for row in result)


def test_drops_only_verified_near_duplicates_before_training(spark):
    common_prefix = generate_text(60, "common line")
    original = generate_text(200, "original")
    related = [(f"{common_prefix} {generate_text(30, seed)}", 0) for seed in range(40)]
    near_duplicates = [(f"{original} {i % 15}", 1) for i in range(30)]

    deduplicated_df = toxicity.drop_near_duplicates(
        create_examples_df(spark, [*related, *near_duplicates, (original, 0)])
    )

    remaining = Counter(map(tuple, deduplicated_df.collect())) - Counter(
        [*related, (original, 0)]
    )
    assert (
        deduplicated_df.count() == 42
        and remaining.total() == 1
        and set(remaining) <= set(near_duplicates)
    )


def test_lexicon_retains_all_significant_terms(spark):
    toxic_terms = [f"q{i:x}" for i in range(140_000)]
    toxic_rows = [
        (" ".join(random.Random(seed).sample(toxic_terms, len(toxic_terms))), 1)
        for seed in range(2)
    ]
    clean_rows = [(" ".join(f"c{i:x}" for i in range(300_000)), 0)]

    model = toxicity.fit(
        create_examples_df(spark, toxic_rows + clean_rows),
        toxicity.EvidenceConfig(0.5, 1.0, 1.0),
    )

    assert np.count_nonzero(model.lexicon.log_odds()) == 2 * len(toxic_terms)


def test_scores_match_reference_computed_from_term_counts(spark):
    rows = [(generate_text(80, seed), 0) for seed in range(150)] + [
        (abusive(n), 1) for n in range(30)
    ]
    doc_freqs = [Counter(), Counter()]
    for text, label in rows:
        doc_freqs[label].update(
            {*text.split(), *(word.encode()[:7] for word in text.split())}
        )
    priors = [
        (freqs.total() + 1) / (doc_freqs[0].total() + doc_freqs[1].total() + 2)
        for freqs in doc_freqs
    ]

    def log_odds(feature):
        counts = [freqs[feature] for freqs in doc_freqs]
        weight = math.log((counts[1] / priors[1] + 0.5) / (counts[0] / priors[0] + 0.5))
        log_likelihood_ratio = sum(
            n * math.log(n / sum(counts) / p) for n, p in zip(counts, priors) if n
        )
        return weight if weight >= 2.5 and log_likelihood_ratio >= 6 else 0

    background_probs = [
        1
        - sum(n for feature, n in freqs.items() if log_odds(feature))
        / (freqs.total() + 1)
        for freqs in doc_freqs
    ]
    text = ["grumbok", "de", "snarfle", *["ba"] * 20, "wracklyish", "blatzig"]
    background_score = math.log(background_probs[1] / background_probs[0])
    scores = [
        max(log_odds(word), log_odds(word.encode()[:7])) or background_score
        for word in text
    ]
    segment_totals = [
        sum(scores[first : last + 1]) for first, last in reference_max_segments(scores)
    ]
    evidence = math.log1p(
        sum(math.log1p(math.exp(total) / len(text)) for total in segment_totals)
    )

    model = toxicity.fit(create_examples_df(spark, rows))
    [row] = toxicity.score(documents(spark, {1: " ".join(text)}), model).collect()

    assert [passage.log_odds for passage in row.passages] == pytest.approx(
        segment_totals
    )
    expected = model.slope * evidence + model.intercept
    assert -math.log(-math.log(row.score)) == pytest.approx(expected)


def test_calibration_recovers_true_slope_and_intercept():
    histogram = []
    for evidence in np.linspace(0, 3, 30):
        toxic_prob = math.exp(-math.exp(-(2.5 * evidence - 1.5)))
        histogram += [
            [evidence, 1, 10_000 * toxic_prob],
            [evidence, 0, 10_000 * (1 - toxic_prob)],
        ]

    assert toxicity._calibrate(np.array(histogram)) == pytest.approx(
        (2.5, -1.5), abs=0.01
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grumbok, you “SNARFLE” blatzig", "wrackly é wrackly snarfle grumbok"]
    text = f"{generate_text(50_000, 1)} {passages[0]}! {generate_text(50_000, 2)} {passages[1]}"

    [row] = toxicity.score(documents(spark, {1: text}), model).collect()

    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.predicted == 1 and all(
        passage.expected < 0.01 for passage in row.passages
    )


def test_predicts_held_out_sample_labels_without_leakage(spark, sample_dir, data_dir):
    labels_df = jobs.read(spark, sample_dir, "labels")
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", "quality", flip_expr).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    jobs.read(spark, sample_dir, "documents").write.parquet(
        f"{data_dir}/documents.parquet"
    )

    rows_by_id = collect_by_id(jobs.score_toxicity(spark, sample_dir))

    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        label for label in labels_df.collect() if rows_by_id[label.doc_id].held_out
    ]
    confusion = Counter(
        (label.toxic, rows_by_id[label.doc_id].predicted) for label in held_out
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )
    assert collect_by_id(jobs.score_toxicity(spark, data_dir)) == rows_by_id


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (None, abusive(1000)), (None, abusive(1000))]
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'high' AS score"
    )

    result = toxicity.score(docs_df, model).collect()
    untrained_result = toxicity.score(
        docs_df, toxicity.fit(create_examples_df(spark, []))
    ).collect()

    assert [row.predicted for row in result] == [0, 0, 1, 1]
    assert 0 <= result[0].score == result[1].score < 0.1 and result[2] == result[3]
    assert preserves_conflicting_columns(result)
    assert [row.predicted for row in untrained_result] == [0, 0, 0, 0]
    assert toxicity.score(docs_df.limit(0), model).collect() == []
