"""Detect toxic passages as maximal-scoring segments of token log-odds.

1. Score each term by its toxic-versus-clean log-odds under a Dirichlet prior (Monroe et al.
   2008). Terms without significant evidence are pooled and share one slightly negative score.
2. Find all maximal-scoring segments in one linear scan (Ruzzo and Tompa 1999).
3. A clean text of n terms is expected to contain at most n * exp(-S) segments of score S (Karlin
   and Altschul 1990). Report segments with an E-value below 1 as passages. Sum the scores in excess
   of chance and convert the sum to a probability with a Gumbel distribution fitted to the labels.

A short insult in a long text is therefore not diluted, and length alone causes no false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillgate import storage
from tillgate.llm import frames
from tillgate.llm.shingles import build_shingle_sets
from tillgate.llm.text import (
    Spans,
    TextBatch,
    combine_hashes,
    find,
    mix64,
    counts_to_offsets,
    find_run_starts,
    slices,
)
from tillgate.schemas import BOOLEAN, DOUBLE, INT, LONG, table
from tillgate.session import ship_package

THRESHOLD = 0.7
# Each term is also counted under a prefix of this length, so rare inflections share evidence.
STEM_BYTES = 7

TOXICITY_COLUMNS = table(
    score=DOUBLE,
    predicted=INT,
    passages=ArrayType(table(start=LONG, end=LONG, log_odds=DOUBLE, expected=DOUBLE)),
)

# Shingle size in words and Jaccard threshold in percent for deduplicating training texts.
_COPY_SHINGLE_WORDS, _COPY_PERCENT = 5, 75
_NUM_MINHASHES = 3
# Bin width of the evidence histogram used for calibration.
_EVIDENCE_BIN_WIDTH = 0.02


@dataclass(frozen=True)
class EvidenceConfig:
    """Prior and thresholds for classifying a term as toxic.

    ``prior`` is each term's Dirichlet pseudo-count, split in proportion to class size.
    The term's log-odds must reach ``min_log_odds``, and the log-likelihood ratio of its counts
    against equal rates in both classes must reach ``min_significance``.
    """

    prior: float = 0.5
    min_log_odds: float = 2.5
    min_significance: float = 6.0


@dataclass(frozen=True)
class Lexicon:
    """Sorted term and stem hashes with their clean and toxic document frequencies."""

    features: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    evidence: EvidenceConfig

    def log_odds(self, left_out: int | None = None) -> np.ndarray:
        """Return each feature's log-odds, or 0 if it is not significant.

        If ``left_out`` is set, first decrement every count for that class. This gives
        leave-one-out scores for a training text with that label.
        """
        counts = np.maximum(self.counts - (np.arange(2) == left_out), 0)
        class_priors = (self.totals + 1) / (self.totals.sum() + 2)
        rates = (counts + self.evidence.prior * class_priors) / class_priors
        scores = np.log(rates[:, 1] / rates[:, 0])
        expected = counts.sum(axis=1, keepdims=True) * class_priors
        llr = (counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))).sum(
            axis=1
        )
        is_significant = (scores >= self.evidence.min_log_odds) & (
            llr >= self.evidence.min_significance
        )
        return np.where(is_significant, scores, 0.0)

    def drift(self) -> float:
        """Return the score of non-significant terms: their pooled toxic-to-clean log ratio."""
        significant_counts = self.counts[self.log_odds() > 0].sum(axis=0)
        clean_remainder, toxic_remainder = 1 - significant_counts / (self.totals + 1)
        return float(np.log(toxic_remainder / clean_remainder))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the Gumbel calibration that maps a text's evidence to a probability."""

    lexicon: Lexicon
    slope: float
    intercept: float

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that a text with this evidence is toxic."""
        return _gumbel_cdf(self.slope * evidence + self.intercept)


def fit(
    examples: DataFrame, config: EvidenceConfig = EvidenceConfig()
) -> ToxicityModel:
    """Fit a model on ``text`` and ``label`` (1 toxic, 0 clean), ignoring any other labels.

    All texts are used, after removing verified near-duplicates within each label. The lexicon
    keeps every significant term, so its size is driven by the toxic examples alone; see
    ``frames.sample_labelled_texts`` to limit those. If either class is missing, no term is toxic.
    """
    ship_package(examples.sparkSession)
    with storage.scratch_tables() as materialize:
        deduplicated = drop_near_duplicates(
            examples.filter(F.col("label").isin(0, 1)), materialize
        )
        lexicon = _build_lexicon(materialize(_count_features(deduplicated)), config)
        return ToxicityModel(
            lexicon, *_calibrate(_build_evidence_histogram(deduplicated, lexicon))
        )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``TOXICITY_COLUMNS`` by scoring each row's full text independently, without a shuffle.

    ``score`` is the toxicity probability, and ``predicted`` is 1 at or above ``threshold``.
    ``passages`` gives each significant segment's code point range (end exclusive), its score, and
    ``expected``, an upper bound on the expected number of such segments in equally long clean text.

    Null and empty texts get no passages and the zero-evidence score. Duplicate rows get the same
    score, and ties between segments go to the shortest. Time and memory are linear in text length.
    Input columns with the same name as an output column are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, Sequence]:
        evidence, passages = _scan(texts, broadcast_model.value.lexicon)
        scores = broadcast_model.value.probability(evidence)
        predicted = (scores >= threshold).astype(np.int32)
        return {"score": scores, "predicted": predicted, "passages": passages}

    return frames.with_text_columns(docs, text_col, score_batch, TOXICITY_COLUMNS)


def find_maximal_segments(
    sum_before: Sequence[float], sum_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal-scoring segment, in linear time.

    Indices refer to the positive scores of a sequence. ``sum_before`` and ``sum_after`` hold the
    cumulative sum of all scores just before and just after each positive score.
    """
    # Each candidate links to the nearest earlier one that starts at a lower cumulative sum.
    candidates: list[tuple[int, int, int]] = []
    for last in range(len(sum_before)):
        first, predecessor = last, len(candidates) - 1
        while True:
            while (
                predecessor >= 0
                and sum_before[candidates[predecessor][0]] >= sum_before[first]
            ):
                predecessor = candidates[predecessor][2]
            if (
                predecessor < 0
                or sum_after[candidates[predecessor][1]] >= sum_after[last]
            ):
                break
            first, _, next_predecessor = candidates[predecessor]
            del candidates[predecessor:]
            predecessor = next_predecessor
        candidates.append((first, last, predecessor))
    return [(first, last) for first, last, _ in candidates]


def _extract_terms(texts: pa.Array) -> tuple[TextBatch, Spans, list[np.ndarray]]:
    """Return the lowercased texts, their term spans, and the term and stem hashes."""
    batch = TextBatch(pc.utf8_lower(texts))
    terms = batch.terms()
    stems = Spans(
        terms.starts, np.minimum(terms.ends, terms.starts + STEM_BYTES), terms.offsets
    )
    return batch, terms, [batch.hashes(terms), mix64(batch.hashes(stems))]


def _scan(
    texts: pa.Array, lexicon: Lexicon, left_out: int | None = None
) -> tuple[np.ndarray, list[list[tuple]]]:
    """Return the log-scaled evidence and toxic passages for each text."""
    batch, terms, feature_arrays = _extract_terms(texts)
    log_odds = lexicon.log_odds(left_out)
    drift = lexicon.drift()
    scores = np.zeros(len(terms.starts))
    for features in feature_arrays:
        term_indices, lexicon_indices = find(lexicon.features, features)
        scores[term_indices] = np.maximum(
            scores[term_indices], log_odds[lexicon_indices]
        )
    hits = np.flatnonzero(scores)
    total_excess = np.zeros(len(batch))
    passages = [[] for _ in range(len(batch))]
    for begin, end in pairwise([*find_run_starts(terms.owners[hits]), len(hits)]):
        text_hits = hits[begin:end]
        text_id = terms.owners[text_hits[0]]
        sum_after = np.cumsum(scores[text_hits]) + drift * (
            text_hits - text_hits[0] - np.arange(len(text_hits))
        )
        sum_before = sum_after - scores[text_hits]
        for first, last in find_maximal_segments(
            sum_before.tolist(), sum_after.tolist()
        ):
            segment_score = sum_after[last] - sum_before[first]
            excess_score = segment_score - np.log(terms.counts[text_id])
            total_excess[text_id] += np.logaddexp(0, excess_score)
            if excess_score > 0:
                bounds = np.array(
                    [terms.starts[text_hits[first]], terms.ends[text_hits[last]]]
                )
                start, stop = batch.char_positions(text_id, bounds).tolist()
                passages[text_id].append(
                    (start, stop, segment_score, np.exp(-excess_score))
                )
    return np.log1p(total_excess), passages


def drop_near_duplicates(
    examples: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = storage.materialize,
) -> DataFrame:
    """Drop verified near-duplicates within each label so repeated texts do not skew term counts.

    Sharing a MinHash value only makes a text a candidate. It is compared with the first text in
    that bucket and dropped if their exact Jaccard similarity meets the threshold.
    """
    texts = examples.select(frames.sanitize_utf8(F.col("text")).alias("text"), "label")
    key = F.struct(
        F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row")
    )
    with_minhashes = frames.with_text_columns(
        texts, "text", _compute_minhashes, table(sketches=ArrayType(LONG))
    )
    rows = materialize(with_minhashes.withColumn("key", key))
    buckets = rows.select("key", "label", F.explode("sketches").alias("sketch"))
    canonical_key = F.when(F.count("*") > 1, F.min("key")).alias("first")
    representatives = storage.prepare_lookup_table(
        buckets.groupBy("label", "sketch").agg(canonical_key).dropna()
    )
    pairs = (
        buckets.join(representatives, ["label", "sketch"])
        .select("key", "first")
        .distinct()
    )
    pairs = storage.prepare_lookup_table(pairs.filter(F.col("key") != F.col("first")))
    originals = rows.select(
        F.col("key").alias("first"), F.col("text").alias("original")
    )
    candidates = rows.join(pairs, "key").join(
        originals.join(pairs, "first", "left_semi"), "first"
    )
    is_duplicate = F.arrow_udf(_verify_duplicates, BOOLEAN).asNondeterministic()
    duplicates = candidates.withColumn(
        "is_copy", is_duplicate("text", "original")
    ).filter("is_copy")
    deduplicated = rows.join(
        storage.prepare_lookup_table(duplicates.select("key")), "key", "left_anti"
    )
    return deduplicated.select("text", "label")


def _compute_minhashes(texts: pa.Array) -> dict[str, Sequence]:
    shingles, sizes = build_shingle_sets(texts, _COPY_SHINGLE_WORDS)
    rehashed = combine_hashes(np.arange(_NUM_MINHASHES)[:, None], shingles).view(
        np.int64
    )
    hashes_by_text = np.split(rehashed, counts_to_offsets(sizes)[1:-1], axis=1)
    return {
        "sketches": [
            hashes.min(axis=1) if hashes.size else [] for hashes in hashes_by_text
        ]
    }


def _verify_duplicates(texts: pa.Array, originals: pa.Array) -> pa.Array:
    def is_near_duplicate(row: int) -> bool:
        pair = pa.concat_arrays([texts[row : row + 1], originals[row : row + 1]])
        shingles, _ = build_shingle_sets(pair, _COPY_SHINGLE_WORDS)
        union_size = len(np.unique(shingles))
        return 100 * (len(shingles) - union_size) >= _COPY_PERCENT * union_size

    return pa.array(
        [texts[i] == originals[i] or is_near_duplicate(i) for i in range(len(texts))],
        pa.bool_(),
    )


def _iter_labelled_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for text_slice in slices(texts):
                yield label, texts[text_slice]


def _count_features(examples: DataFrame) -> DataFrame:
    """Compute the clean and toxic document frequencies of each feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_labelled_slices(batches):
            _, terms, feature_arrays = _extract_terms(texts)
            for features in feature_arrays:
                _, first_indices = np.unique(
                    combine_hashes(terms.owners, features), return_index=True
                )
                unique_features, doc_counts = np.unique(
                    features[first_indices], return_counts=True
                )
                yield pa.record_batch(
                    [
                        unique_features.view(np.int64),
                        doc_counts * (1 - label),
                        doc_counts * label,
                    ],
                    ["feature", "clean", "toxic"],
                )

    return (
        examples.mapInArrow(
            count_partition, table(feature=LONG, clean=LONG, toxic=LONG)
        )
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _could_be_significant(totals: np.ndarray, config: EvidenceConfig) -> Column:
    """Build the most permissive form of the ``Lexicon.log_odds`` test: one clean text left out."""
    class_priors = ((totals + 1) / (totals.sum() + 2)).tolist()
    counts = F.greatest(F.col("clean") - 1, F.lit(0)), F.col("toxic")
    clean_rate, toxic_rate = (
        count / class_prior + config.prior
        for count, class_prior in zip(counts, class_priors)
    )
    llr = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (sum(counts) * class_prior))
        for count, class_prior in zip(counts, class_priors)
    )
    margin = F.least(
        F.log(toxic_rate / clean_rate) - config.min_log_odds,
        llr - config.min_significance,
    )
    return F.when(F.col("toxic") > 1, margin > -1e-9)


def _build_lexicon(counts: DataFrame, config: EvidenceConfig) -> Lexicon:
    totals = np.array(
        [total or 0 for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()]
    )
    candidates = counts.filter(_could_be_significant(totals, config)).toArrow()
    features = candidates["feature"].to_numpy().view(np.uint64)
    doc_counts = np.column_stack(
        [candidates["clean"].to_numpy(), candidates["toxic"].to_numpy()]
    )
    order = np.argsort(features)
    return Lexicon(features[order], doc_counts[order], totals, config)


def _build_evidence_histogram(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Return a histogram of leave-one-out evidence as (evidence, label, count) rows.

    Evidence is log-scaled, so there are at most a few thousand bins.
    """
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(lexicon)

    def bin_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_labelled_slices(batches):
            evidence, _ = _scan(texts, broadcast_lexicon.value, left_out=label)
            binned = np.round(evidence / _EVIDENCE_BIN_WIDTH) * _EVIDENCE_BIN_WIDTH
            yield pa.record_batch(
                {"evidence": binned, "label": np.full(len(texts), label)}
            )

    scored = examples.mapInArrow(bin_evidence, table(evidence=DOUBLE, label=LONG))
    bins = sorted(scored.groupBy("evidence", "label").count().collect())
    return np.array(bins, float).reshape(-1, 3)


def _gumbel_cdf(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.exp(-np.clip(values, -6, 30)))


def _calibrate(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by coarse-to-fine grid search on the penalised log-likelihood.

    Pseudo-observations (two clean with zero evidence, two toxic with strong evidence) stabilise
    the fit when there are few or no examples.
    """
    pseudo_observations = [[0.0, 0, 2], [3.0, 1, 2]]
    evidence, labels, weights = np.vstack([histogram, pseudo_observations]).T
    steps = np.linspace(-1, 1, 9)
    grid = np.stack(np.meshgrid(steps, steps), axis=-1).reshape(-1, 2)
    best, radius = np.array([1.0, -1.0]), 4.0
    for _ in range(30):
        candidates = np.maximum(best + radius * grid, [0.0, -np.inf])
        p_toxic = _gumbel_cdf(candidates[:, :1] * evidence + candidates[:, 1:])
        log_likelihood = (
            np.log(np.where(labels == 1, p_toxic, 1 - p_toxic) + 1e-12) @ weights
        )
        best = candidates[
            np.argmax(log_likelihood - 0.05 * (candidates**2).sum(axis=1))
        ]
        radius = 0.7 * radius
    return float(best[0]), float(best[1])
