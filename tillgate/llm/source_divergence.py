"""Audit how far each source's term distribution diverges from other sources in its language.

Each language has a count matrix with one row per source and one column per vocabulary term. Terms
are ordered by frequency, so nonzero cells cluster on one side. The matrix is partitioned into
tiles, and each non-empty tile is stored as a k-squared quadtree.

Smoothing gives all zero cells in a row the same probability, the row's floor. Every term missing
from both of two sources therefore contributes the same divergence, so all-zero quadrants need only
a multiplication. Cells are compared only where the joint traversal of two trees reaches a leaf, and
their difference from that baseline is added as a correction. No task sees more than two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillgate import storage
from tillgate.functions.columns import named
from tillgate.llm import frames
from tillgate.llm.quadtree import LEAF_SIDE, Quadtree, TileShape
from tillgate.llm.text import (
    compile_byte_class,
    encode_terms,
    find_run_starts,
    rebatch_by_size,
)
from tillgate.operators.ranking import with_row_number, with_running_total
from tillgate.schemas import BINARY, LONG, STRING, table
from tillgate.session import ship_package

# ASCII letters and all non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Probabilities are fixed-point integers in billionths, with additive smoothing on every count.
PROBABILITY_UNIT = 10**9
SMOOTHING = 2

_TERM_BYTES = compile_byte_class(TERM_PATTERN)
_SEGMENT_BYTES, _SEGMENT_DOCUMENTS = 2**23, 2**16

_TERM_COUNTS_SCHEMA = table(
    matrix=LONG, row=LONG, term=STRING, count=LONG, holders=LONG
)
_TILE_SCHEMA = table(matrix=LONG, band=LONG, stripe=LONG, bits=BINARY, values=BINARY)
_CORRECTION_SCHEMA = table(matrix=LONG, row=LONG, other=LONG, surplus=LONG)


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    shape: TileShape = TileShape(),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source.

    Terms are the matches of ``TERM_PATTERN`` in the full text, with A to Z lowercased. A language's
    vocabulary is the V terms that occur in at least ``min_documents`` of its documents. For a source
    or whole language with N occurrences of vocabulary terms, a term with count c has probability
    ``p = 1 + 10^9 (c + 2) // (N + 2V)``. The divergence of two probabilities is the triangular
    discrimination, ``(p - q)^2 // (p + q)``. All arithmetic is exact.

    Part ``pair`` ranks all other sources in the language by that divergence, summed over the
    vocabulary. Part ``term`` ranks the source's ``top_terms`` most overrepresented terms relative to
    its language. Ranks are by descending value, with ties broken by the byte order of ``item``.

    A null text, language or source is treated as empty. Sources without terms are still compared,
    and all pairs are 0 if the vocabulary is empty. Duplicate rows are each counted, and empty input
    returns no rows. Very long texts are read in full, using memory proportional to their length.
    Other columns are ignored regardless of their names.
    """
    ship_package(docs.sparkSession)
    column_mapping = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(
        *(
            frames.sanitize_utf8(named(input_col)).alias(name)
            for name, input_col in column_mapping.items()
        )
    )
    groups = _index_groups(texts)
    with storage.scratch_tables() as store:
        term_counts = store(_count_terms(texts, groups))
        vocabulary = store(_build_vocabulary(term_counts, min_documents))
        cells = storage.materialize(
            term_counts.drop("holders").join(vocabulary, ["matrix", "term"])
        )
        groups = storage.snapshot(_with_smoothed_totals(groups, cells, vocabulary))
    p = _scaled_probability(F.col("count"), "mass")
    cells = cells.join(
        storage.prepare_lookup_table(groups), ["matrix", "row"]
    ).withColumn("p", p)
    ranked_pairs = _rank_items(
        _compute_pairwise_divergence(cells, groups, shape), "pair"
    )
    ranked_terms = _rank_items(_find_overrepresented_terms(cells), "term").where(
        F.col("rank") <= top_terms
    )
    return ranked_pairs.unionByName(ranked_terms)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _scaled_probability(count: Column, total_col: str) -> Column:
    """Return the scaled probability, using decimals as a count of 10^10 would overflow int64."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * PROBABILITY_UNIT
    return 1 + _integer_divide(scaled, F.greatest(total_col, F.lit(1)))


def _divergence_term(p: Column, q: Column) -> Column:
    return _integer_divide((p - q) * (p - q), p + q)


def _index_groups(texts: DataFrame) -> DataFrame:
    """Assign each language a ``matrix`` id and ``height``, and each of its sources a ``row``."""
    groups = storage.snapshot(texts.select("lang", "source").distinct())
    matrix_ids = with_row_number(
        groups.select("lang").distinct(), [], ["lang"], "matrix", 0
    )
    indexed_sources = with_running_total(groups, ["lang"], ["source"], F.lit(1))
    return storage.snapshot(
        indexed_sources.withColumnsRenamed(
            {"rows_before": "row", "group_rows": "height"}
        )
        .join(storage.prepare_lookup_table(matrix_ids), "lang")
        .withColumn("matrix", F.col("matrix").cast("long"))
    )


def _count_terms(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute term and document frequency (``holders``) per group, pre-aggregating by segment."""
    schema = to_arrow_schema(_TERM_COUNTS_SCHEMA)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in rebatch_by_size(batches, _SEGMENT_BYTES, _SEGMENT_DOCUMENTS):
            sorted_segment = segment.sort_by(
                [("matrix", "ascending"), ("row", "ascending")]
            )
            matrix_ids = sorted_segment["matrix"].to_numpy()
            rows = sorted_segment["row"].to_numpy()
            terms, term_ids, doc_lengths = encode_terms(
                sorted_segment["text"], _TERM_BYTES
            )
            postings = term_ids * len(doc_lengths) + np.repeat(
                np.arange(len(doc_lengths)), doc_lengths
            )
            postings, term_freqs = np.unique(postings, return_counts=True)
            term_ids, doc_indices = np.divmod(postings, len(doc_lengths))
            run_starts = find_run_starts(
                term_ids, matrix_ids[doc_indices], rows[doc_indices]
            )
            keys = (
                matrix_ids[doc_indices[run_starts]],
                rows[doc_indices[run_starts]],
                terms.take(term_ids[run_starts]),
            )
            counts = np.add.reduceat(term_freqs, run_starts), np.diff(
                run_starts, append=len(postings)
            )
            yield pa.record_batch([*keys, *counts], schema=schema)

    return (
        texts.join(storage.prepare_lookup_table(groups), ["lang", "source"])
        .select("matrix", "row", "text")
        .mapInArrow(count_partition_terms, _TERM_COUNTS_SCHEMA)
        .groupBy("matrix", "row", "term")
        .agg(F.sum("count").alias("count"), F.sum("holders").alias("holders"))
    )


def _build_vocabulary(term_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return vocabulary terms with ``lang_count`` and a ``column`` index, most frequent first."""
    frequent_terms = (
        term_counts.groupBy("matrix", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("holders").alias("holders"))
        .where(F.col("holders") >= min_documents)
    )
    indexed_terms = with_running_total(
        frequent_terms, ["matrix"], [F.desc("lang_count"), "term"], F.lit(1)
    )
    return indexed_terms.select(
        "matrix", "term", "lang_count", F.col("rows_before").alias("column")
    )


def _with_smoothed_totals(
    groups: DataFrame, cells: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Add smoothed totals (``mass``, ``lang_mass``), vocabulary size (``width``) and ``floor``."""
    group_totals = cells.groupBy("matrix", "row").agg(F.sum("count").alias("mass"))
    lang_totals = vocabulary.groupBy("matrix").agg(
        F.count("*").alias("width"), F.sum("lang_count").alias("lang_mass")
    )
    pseudocounts = SMOOTHING * F.col("width")
    return (
        groups.join(group_totals, ["matrix", "row"], "left")
        .join(storage.prepare_lookup_table(lang_totals), "matrix", "left")
        .fillna(0, ["mass", "width", "lang_mass"])
        .withColumns(
            {name: F.col(name) + pseudocounts for name in ("mass", "lang_mass")}
        )
        .withColumn("floor", _scaled_probability(F.lit(0), "mass"))
    )


def _find_overrepresented_terms(cells: DataFrame) -> DataFrame:
    p, q = F.col("p"), F.col("q")
    return (
        cells.withColumn("q", _scaled_probability(F.col("lang_count"), "lang_mass"))
        .where(p > q)
        .select(
            "lang",
            "source",
            F.col("term").alias("item"),
            _divergence_term(p, q).alias("value"),
        )
    )


def _rank_items(scores: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(window).alias("rank")
    return scores.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank
    )


def _compute_pairwise_divergence(
    cells: DataFrame, groups: DataFrame, shape: TileShape
) -> DataFrame:
    """Compute each source pair's divergence as the all-zero baseline plus its leaf corrections."""
    other_sources = storage.prepare_lookup_table(groups).select(
        "matrix",
        F.col("row").alias("other"),
        F.col("source").alias("item"),
        F.col("floor").alias("other_floor"),
    )
    corrections = _sum_leaf_corrections(
        _build_tiles(cells, shape), _build_bands(groups, shape), shape
    )
    baseline = F.col("width") * _divergence_term(F.col("floor"), F.col("other_floor"))
    return (
        groups.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("height") - 1)))
        .where(F.col("row") != F.col("other"))
        .join(other_sources, ["matrix", "other"])
        .join(corrections, ["matrix", "row", "other"], "left")
        .select(
            "lang",
            "source",
            "item",
            (baseline + F.zeroifnull("surplus")).alias("value"),
        )
    )


def _build_tiles(cells: DataFrame, shape: TileShape) -> DataFrame:
    """Pack the cells of each ``band`` of rows and ``stripe`` of columns into a quadtree."""

    def build_tile(key: tuple, tile_cells: pa.Table) -> pa.Table:
        tree = Quadtree.build(
            shape, *(tile_cells[name].to_numpy() for name in ("row", "column", "p"))
        )
        return pa.table(
            [[value] for value in (*key, *tree.packed())], names=_TILE_SCHEMA.names
        )

    row, column = F.col("row"), F.col("column")
    indexed_cells = cells.select(
        "matrix",
        _integer_divide(row, shape.rows).alias("band"),
        _integer_divide(column, shape.columns).alias("stripe"),
        (row % shape.rows).alias("row"),
        (column % shape.columns).alias("column"),
        "p",
    )
    return indexed_cells.groupBy("matrix", "band", "stripe").applyInArrow(
        build_tile, _TILE_SCHEMA
    )


def _build_bands(groups: DataFrame, shape: TileShape) -> DataFrame:
    """Return each band's ``floors`` in row order, and the ``last_band`` of its matrix."""
    return storage.prepare_lookup_table(
        groups.groupBy(
            "matrix", _integer_divide(F.col("row"), shape.rows).alias("band")
        ).agg(
            F.sort_array(F.collect_list(F.struct("row", "floor")))["floor"].alias(
                "floors"
            ),
            _integer_divide(F.max("height") - 1, shape.rows).alias("last_band"),
        )
    )


def _sum_leaf_corrections(
    tiles: DataFrame, bands: DataFrame, shape: TileShape
) -> DataFrame:
    """Pair each tile with every band's tile in its stripe, and sum corrections per source pair."""

    def select_floors(side: str) -> DataFrame:
        floors = F.col("floors").alias(f"{side}_floors")
        return bands.select("matrix", F.col("band").alias(side), floors)

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        first, *_ = tile_records = tile_pair.to_pylist()
        trees = {first[side]: Quadtree.empty(shape) for side in ("upper", "lower")}
        trees |= {
            tile["band"]: Quadtree.unpack(shape, tile["bits"], tile["values"])
            for tile in tile_records
        }
        upper, lower = first["upper"], first["lower"]
        corrections = compute_tile_corrections(
            trees[upper], first["upper_floors"], trees[lower], first["lower_floors"]
        )
        upper_rows, lower_rows = np.nonzero(
            np.triu(corrections, 1) if upper == lower else corrections
        )
        row_pairs = np.stack(
            [upper_rows + upper * shape.rows, lower_rows + lower * shape.rows]
        )
        symmetric_columns = [
            row_pairs.ravel(),
            row_pairs[::-1].ravel(),
            np.tile(corrections[upper_rows, lower_rows], 2),
        ]
        return pa.table(
            [np.full(row_pairs.size, first["matrix"]), *symmetric_columns],
            names=_CORRECTION_SCHEMA.names,
        )

    return (
        tiles.join(bands.drop("floors"), ["matrix", "band"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), "last_band")))
        .withColumns(
            {
                "upper": F.least("band", "partner"),
                "lower": F.greatest("band", "partner"),
            }
        )
        .join(select_floors("upper"), ["matrix", "upper"])
        .join(select_floors("lower"), ["matrix", "lower"])
        .groupBy("matrix", "upper", "lower", "stripe")
        .applyInArrow(compare_tiles, _CORRECTION_SCHEMA)
        .groupBy("matrix", "row", "other")
        .agg(F.sum("surplus").alias("surplus"))
    )


def compute_tile_corrections(
    left: Quadtree, left_floors: list[int], right: Quadtree, right_floors: list[int]
) -> np.ndarray:
    """Sum the leaf divergences minus the all-zero baseline for each pair of rows from two tiles.

    When a tree is paired with itself, only the sums above the diagonal are complete.
    """
    side_length = LEAF_SIDE << len(left.levels) - 1
    floors = [
        np.pad(tile_floors, (0, side_length - len(tile_floors)), "edge")
        for tile_floors in (left_floors, right_floors)
    ]
    baseline = (
        LEAF_SIDE * _divergence_terms_numpy(floors[0][:, None], floors[1]).ravel()
    )
    corrections = np.zeros(side_length * side_length, np.int64)
    for leaf_pairs in left.joint_leaves(right):
        left_rows = (leaf_pairs.left_rows[:, None] + np.arange(LEAF_SIDE))[:, :, None]
        right_rows = (leaf_pairs.right_rows[:, None] + np.arange(LEAF_SIDE))[:, :, None]
        p = np.where(leaf_pairs.left > 0, leaf_pairs.left, floors[0][left_rows])
        q = np.where(leaf_pairs.right > 0, leaf_pairs.right, floors[1][right_rows])
        divergences = (
            _divergence_terms_numpy(p[:, :, None], q[:, None]).sum(axis=-1).ravel()
        )
        flat_indices = (left_rows * side_length + right_rows.mT).ravel()
        np.add.at(corrections, flat_indices, divergences - baseline[flat_indices])
    return corrections.reshape(side_length, side_length)[
        : len(left_floors), : len(right_floors)
    ]


def _divergence_terms_numpy(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
