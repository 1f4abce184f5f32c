"""Quality filtering with count-based heuristics and a likelihood ratio of hashed n-grams.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on
the whole raw corpus (as in Xie et al. 2023, "Data Selection for Language Models via Importance
Resampling"). A document's score is the mean of log P(trusted) - log P(raw) over its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm import frames
from tillgate.llm.text import (
    TextBatch,
    combine_hashes,
    find,
    hash_ngrams,
    slices,
    hash_windows,
)
from tillgate.schemas import BOOLEAN, DOUBLE, LONG, table
from tillgate.session import run_concurrently, ship_package

BUCKETS = 2**14
# In nats per n-gram. Text similar to the trusted set scores around zero or higher.
MIN_LOG_RATIO = -0.35
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

QUALITY_COLUMNS = table(
    n_words=LONG,
    word_chars=LONG,
    n_symbols=LONG,
    n_dup_lines=LONG,
    n_repeat_words=LONG,
    base_failed=BOOLEAN,
    kept=BOOLEAN,
    log_ratio=DOUBLE,
)


@dataclass(frozen=True)
class QualityModel:
    """The trusted-to-raw log-likelihood ratio of each hash bucket."""

    log_ratios: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log ratio per n-gram, or 0 if it has no n-grams."""
        bucket_ids, text_ids = _hash_ngrams(texts, len(self.log_ratios))
        totals = np.bincount(text_ids, self.log_ratios[bucket_ids], len(texts))
        return totals / np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)


def fit(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    n_buckets: int = BUCKETS,
    prior_per_bucket: float = 1.0,
    text_col: str = "text",
) -> QualityModel:
    """Fit per-bucket log ratios from the n-gram counts of all raw and trusted documents.

    The trusted multinomial is smoothed towards the raw one with ``prior_per_bucket * n_buckets``
    pseudocounts, so a small trusted set gives log ratios near zero and an empty one gives exactly
    zero. Each task emits at most ``n_buckets`` counts, regardless of its input size.
    """
    raw_counts, trusted_counts = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: _count_ngram_buckets(raw_df, text_col, n_buckets),
            lambda: _count_ngram_buckets(trusted_df, text_col, n_buckets),
        ],
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    prior = prior_per_bucket * n_buckets
    trusted_probs = (trusted_counts + prior * raw_probs) / (
        trusted_counts.sum() + prior
    )
    return QualityModel(np.log(trusted_probs / raw_probs))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Add ``QUALITY_COLUMNS`` to every row, computed from its full text without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in three-word windows that occur more than once.
    ``base_failed`` flags too few words or too many repeated ones. ``kept`` is true when the base
    rules pass and ``log_ratio`` is at least ``min_log_ratio``.

    Null and empty texts get zero for every metric and fail. Duplicate rows get the same result, and
    the threshold is inclusive. Time and memory are linear in text length. Input columns with the
    same name as an added column are overwritten.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        counts = _compute_base_counts(texts)
        n_words = counts["n_words"]
        log_ratio = model.score(texts)
        is_repetitive = 100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        base_failed = (n_words < min_words) | is_repetitive
        keep_mask = ~base_failed & (log_ratio >= min_log_ratio)
        return counts | {
            "base_failed": base_failed,
            "kept": keep_mask,
            "log_ratio": log_ratio,
        }

    return frames.with_text_columns(docs, text_col, compute_metrics, QUALITY_COLUMNS)


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket id and text index of each unigram and bigram of terms and punctuation."""
    batch = TextBatch(texts)
    tokens = batch.terms_and_marks()
    unigrams = batch.hashes(tokens)
    bigrams, bigram_text_ids = hash_ngrams(unigrams, tokens.owners, 2)
    high_bits = np.concatenate([unigrams, bigrams]) >> np.uint64(32)
    bucket_ids = high_bits * np.uint64(n_buckets) >> np.uint64(32)
    return bucket_ids.view(np.int64), np.concatenate([tokens.owners, bigram_text_ids])


def _count_ngram_buckets(docs: DataFrame, text_col: str, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for row_slice in slices(batch[0]):
                bucket_ids, _ = _hash_ngrams(batch[0][row_slice], n_buckets)
                counts += np.bincount(bucket_ids, minlength=n_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    ship_package(docs.sparkSession)
    totals = (
        docs.select(frames.sanitize_utf8(F.col(text_col)).alias("text"))
        .mapInArrow(count_partition, table(bucket=LONG, n=LONG))
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _compute_base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    batch = TextBatch(texts)
    words = batch.words()
    n_spaces = batch.count(batch.is_space) - 1
    is_symbol = np.logical_or.reduce([batch.data == symbol for symbol in SYMBOLS])
    is_repeated = _mark_repeated_windows(batch.hashes(words), words.owners)
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": batch.count(is_symbol),
        "n_dup_lines": [
            _count_duplicate_lines(text.as_py())
            for text in texts.cast(pa.large_binary())
        ],
        "n_repeat_words": np.bincount(words.owners[is_repeated], minlength=len(batch)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _mark_repeated_windows(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in windows that occur at least twice in the same text."""
    window_hashes = hash_windows(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_ids[: len(window_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
    )
    keys = combine_hashes(text_ids[starts], window_hashes[starts])
    sorted_keys = np.sort(keys)
    is_repeated, _ = find(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys)
    word_mask = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        word_mask[starts[is_repeated] + shift] = True
    return word_mask
