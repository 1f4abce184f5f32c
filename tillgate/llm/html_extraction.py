"""Main content extraction with a recurrent block labeller (based on Leonhardt et al. 2020).

Each text block is encoded as a feature vector of its tag path, hashed words and a few ratios. A
bidirectional LSTM runs over the page's blocks and classifies each as article or boilerplate, so
every prediction uses the whole page as context.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tillgate import storage
from tillgate.llm import frames, html_training, lstm
from tillgate.llm.html_blocks import Page, parse
from tillgate.llm.html_features import FEATURES, features
from tillgate.llm.html_training import TrainingExample
from tillgate.llm.text import counts_to_offsets
from tillgate.schemas import BOOLEAN, LONG, STRING, table
from tillgate.tasks import flat_map_rows

# Limits on the training sample: the number of pages (of any length) and of blocks per page.
MAX_TRAINING_PAGES = 400
MAX_TRAINING_BLOCKS = 200
TRAINING_LAYOUTS = 3000
TRAINING_UPDATES = 700
HIDDEN_UNITS = 24

EXTRACTED_COLUMNS = table(text=STRING, n_chars=LONG, n_blocks=LONG, n_kept_blocks=LONG)

_TRAINING_EXAMPLE_SCHEMA = table(
    inputs=ArrayType(FloatType()), labels=ArrayType(BOOLEAN), texts=ArrayType(STRING)
)
_LAYOUT_TAG_PATTERN = (
    r"""<[a-zA-Z][a-zA-Z0-9]*+(?: (?:class|id|role)=["']?[a-zA-Z -]*+)?"""
)


def fit(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    seed: int = 42,
    html_col: str = "html",
) -> lstm.BiLstm:
    """Train the labeller on a bounded sample of pages, with labels derived from their markup.

    Pages are sampled round-robin across layouts so that a large site does not dominate the sample.
    Up to ``max_pages`` pages, of any length, are parsed on the executors, and each contributes at
    most ``max_blocks`` labelled blocks. If there is no text to train on, the resulting model keeps
    all blocks.
    """
    html = frames.sanitize_utf8(F.col(html_col))
    hashed_df = pages.select(
        html.alias("html"), F.xxhash64(F.lit(seed), html).alias("draw")
    )
    layout_tags = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LAYOUT_TAG_PATTERN), 0)
    )
    layout_hash = F.xxhash64(F.sort_array(layout_tags)).alias("layout")
    # Keep one page per hash bucket to bound each window partition, however common the layout is.
    bucket = F.pmod("draw", F.lit(max_pages))
    candidates_df = hashed_df.groupBy(layout_hash, bucket).agg(
        F.min("draw").alias("draw")
    )
    rank_in_layout = F.row_number().over(Window.partitionBy("layout").orderBy("draw"))
    sample_keys_df = (
        candidates_df.select("draw", rank_in_layout.alias("turn"))
        .orderBy("turn", "draw")
        .limit(max_pages)
    )
    sample_df = (
        hashed_df.join(storage.prepare_lookup_table(sample_keys_df), "draw", "semi")
        .select("html")
        .distinct()
    )
    examples_df = flat_map_rows(
        sample_df.withColumn("draw", F.xxhash64("html")),
        ["html"],
        lambda page: [html_training.build_training_example(page, max_blocks)],
        _TRAINING_EXAMPLE_SCHEMA,
        drop=["html"],
    )
    examples_table = examples_df.toArrow().sort_by("draw")
    inputs = (cell.values.to_numpy() for cell in examples_table["inputs"])
    labels = examples_table["labels"].to_pylist()
    texts = examples_table["texts"].to_pylist()
    return _train_labeller(list(map(TrainingExample, inputs, labels, texts)), seed)


def train(html_pages: Sequence[str], seed: int = 42) -> lstm.BiLstm:
    """Train the labeller on a small in-memory sample of HTML pages."""
    return _train_labeller(
        [
            html_training.build_training_example(page, MAX_TRAINING_BLOCKS)
            for page in html_pages
        ],
        seed,
    )


def _train_labeller(examples: Sequence[TrainingExample], seed: int) -> lstm.BiLstm:
    """Train on the examples plus ``TRAINING_LAYOUTS`` synthetic pages built from their texts."""
    texts = [text for example in examples for text in example.texts]
    sequences = [
        (np.reshape(example.inputs, (-1, FEATURES)), np.array(example.labels))
        for example in chain(
            examples,
            html_training.generate_synthetic_examples(texts, TRAINING_LAYOUTS, seed),
        )
        if len(example.labels)
    ]
    rng = np.random.default_rng(seed)
    network = lstm.BiLstm.initial(FEATURES, HIDDEN_UNITS, rng)
    lstm.train(sequences, network, rng, TRAINING_UPDATES)
    return network


def extract(
    pages: DataFrame, labeller: lstm.BiLstm, html_col: str = "html"
) -> DataFrame:
    """Add ``EXTRACTED_COLUMNS`` to every row, computed from the full page without a shuffle.

    ``text`` holds the blocks labelled as article, joined by spaces in page order, with character
    references decoded and whitespace collapsed. ``n_chars`` is its length in code points. Null or
    empty pages yield empty text, malformed markup is parsed on a best-effort basis, and duplicate
    rows get the same text. A block with a logit of exactly 0 is kept. Time and memory are linear
    in the page length. Input columns with the same name as an output column are overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, Sequence]:
        parsed_pages = [parse(html) for html in html_batch.to_pylist()]
        main_blocks = extract_main_blocks(parsed_pages, labeller)
        texts = [" ".join(blocks) for blocks in main_blocks]
        return {
            "text": texts,
            "n_chars": [len(text) for text in texts],
            "n_blocks": [len(page.blocks) for page in parsed_pages],
            "n_kept_blocks": [len(blocks) for blocks in main_blocks],
        }

    return frames.with_text_columns(pages, html_col, extract_batch, EXTRACTED_COLUMNS)


def extract_main_blocks(
    pages: Sequence[Page], labeller: lstm.BiLstm
) -> list[list[str]]:
    """Return, for each page, the texts of the blocks classified as article content."""
    block_counts = np.array([len(page.blocks) for page in pages])
    is_main = (labeller.logits(features(pages), block_counts) >= 0).tolist()
    return [
        [block.text for block in compress(page.blocks, is_main[start:end])]
        for page, (start, end) in zip(
            pages, pairwise(counts_to_offsets(block_counts)), strict=True
        )
    ]
