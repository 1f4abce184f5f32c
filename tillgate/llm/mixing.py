"""Source mixing with temperature sampling.

A source with a fraction p of all tokens gets a weight proportional to p raised to an exponent:
1 keeps the natural distribution and 0 makes it uniform. Bisection finds the exponent that reaches
the target entropy, subject to the epoch limit on the smallest source. Each source then fills its
share of the token budget with epochs over its documents, reshuffling the blocks for every epoch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.llm import frames
from tillgate.llm.text import TextBatch
from tillgate.operators.ranking import with_running_total
from tillgate.schemas import LONG, table

# Entropy of the source weights, as a fraction of the entropy of uniform weights.
TARGET_ENTROPY = 0.95
# Repeating data more than about four times has diminishing returns (Muennighoff et al. 2023).
MAX_EPOCHS = 4.0
BLOCK_DOCUMENTS = 256


def choose_exponent(
    sizes: np.ndarray,
    n_sources: np.ndarray,
    token_budget: int,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
) -> float:
    """Return the highest exponent that meets the target entropy, raised to respect ``max_epochs``.

    ``n_sources[i]`` sources have ``sizes[i]`` tokens each. Raises ``ValueError`` if the budget
    needs more than ``max_epochs`` even with the natural distribution.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -n_sources @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target_entropy * np.log(n_sources.sum()) - 1e-12

    def is_within_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) * token_budget / sizes).max() <= max_epochs

    if token_budget > max_epochs * (n_sources @ sizes):
        raise ValueError(
            f"A budget of {token_budget} tokens needs more than {max_epochs} epochs"
        )
    return (
        max(
            _bisect_exponent(is_below_target_entropy),
            _bisect_exponent(is_within_epoch_limit),
        )
        if len(sizes)
        else 1.0
    )


def compute_source_budgets(
    docs: DataFrame,
    token_budget: int | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Compute a ``weight`` and token ``budget`` per ``source``; ``n_tokens`` must be positive.

    Only a histogram of source sizes is collected for the bisection. T tokens allow at most
    sqrt(2T) distinct sizes, regardless of the number of sources.
    """
    source_stats_df = storage.snapshot(
        docs.groupBy("source").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    histogram = source_stats_df.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes = histogram["tokens"].to_numpy()
    n_sources = histogram["count"].to_numpy()
    budget = int(n_sources @ sizes) if token_budget is None else token_budget
    exponent = choose_exponent(sizes, n_sources, budget, target_entropy, max_epochs)
    weight = F.pow("tokens", F.lit(exponent)) / float(n_sources @ sizes**exponent)
    return source_stats_df.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def mix(
    docs: DataFrame,
    token_budget: int | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokens_col: str | None = None,
) -> DataFrame:
    """Sample a mix of ``token_budget`` tokens (default: all), with one row per document occurrence.

    Tokens are counted as words, unless ``tokens_col`` holds a tokenizer's counts. Adds
    ``n_tokens``, ``source_weight``, a zero-based ``epoch``, and a ``position`` from 0 to 1. Sorting
    by ``position`` interleaves the sources in the same proportions throughout the mix.

    Documents are never split, so a source exceeds its budget by less than one document, and sample
    counts within a source differ by at most one. Null is treated as a separate source. Rows without
    tokens, such as null and empty texts, have nothing to train on and are dropped. Every other row
    is a separate document, including duplicates. The result depends on the seed and the ids, not
    on the partitioning. Long texts count in full and are never truncated. Input columns with the
    same name as an added column are overwritten.

    Each source is processed in blocks of about ``block_documents``, never as one group, and the
    texts are shuffled once, by document.
    """
    keyed_df = frames.with_row_key(docs, id_col, [tokens_col or text_col, source_col])
    if tokens_col:
        n_tokens = frames.field(tokens_col).cast("long")
    else:
        count_words = frames.make_text_udf(
            docs.sparkSession, _count_words, table(n=LONG)
        )
        n_tokens = count_words(frames.field(text_col))["n"]
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(frames.field(source_col).alias("name")).alias("source")
    with storage.scratch_tables() as store:
        token_counts_df = store(
            keyed_df.select("key", source, n_tokens.alias("n_tokens")).filter(
                "n_tokens > 0"
            )
        )
        budgets_df = compute_source_budgets(
            token_counts_df, token_budget, target_entropy, max_epochs
        )
        sampled_df = storage.materialize(
            _sample_within_budgets(token_counts_df, budgets_df, block_documents, seed)
        )
    added_cols = ("n_tokens", "source_weight", "epoch", "position")
    return frames.unpack_rows(
        keyed_df.join(sampled_df, "key"), {name: F.col(name) for name in added_cols}
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent that satisfies ``predicate``; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    return {"n": TextBatch(texts).words().counts}


def _sample_within_budgets(
    token_counts_df: DataFrame, budgets_df: DataFrame, block_documents: int, seed: int
) -> DataFrame:
    """Permute each source's blocks per epoch and keep documents that start within its budget."""
    budgets_df = storage.prepare_lookup_table(budgets_df)
    n_blocks = F.ceil(F.col("documents") / block_documents)
    doc_blocks_df = token_counts_df.join(budgets_df, "source").select(
        *token_counts_df.columns,
        F.pmod(F.xxhash64(F.lit(seed), "key"), n_blocks).alias("block"),
    )
    last_epoch = F.floor(F.col("budget") / F.col("tokens")).cast("int")
    block_epochs_df = (
        doc_blocks_df.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(budgets_df, "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
    )
    sampled_blocks_df = (
        with_running_total(
            block_epochs_df,
            ["source"],
            ["epoch", "draw", "block"],
            F.col("block_tokens"),
        )
        .filter(F.col("rows_before") < F.col("budget"))
        .select("source", "block", "epoch", "weight", "budget", "rows_before")
    )
    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "key"), "key"
    )
    token_offset = (
        F.col("rows_before") + F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    )
    return (
        doc_blocks_df.join(sampled_blocks_df, ["source", "block"])
        .withColumn("position", token_offset / F.col("budget"))
        .filter(F.col("position") < 1)
        .select(
            "key",
            "n_tokens",
            F.col("weight").alias("source_weight"),
            "epoch",
            "position",
        )
    )
