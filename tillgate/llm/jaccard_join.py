"""Exact n-gram Jaccard similarity self-join using signature trees.

A single tree over the whole corpus would have saturated bitmaps near the root and prune nothing.
The join therefore builds many trees, such that any two similar sets share at least one:

1. Identical sets are deduplicated to their first document and encoded as weighted tokens
   (``shingles``).
2. With tokens sorted by ascending frequency, two similar sets must share a prefix token (the
   prefix filter of Bayardo et al. 2007). All sets with a given prefix token are assigned to the
   *block* of the first set containing it. Each set belongs to few blocks, since most of its tokens
   first occur in the same set.
3. Each block is split into *tiles* of bounded size. A task builds a tile's tree and self-joins it
   (``signature_tree``). All edges are found by these traversals.
4. For multi-tile blocks, the tree levels above the tiles are DataFrames. Their nodes, *sides*,
   store a size range and an upper bound on overlap. Pairs of sides that cannot match or are
   already connected are pruned, and the tiles of the remaining pairs are compared pairwise.

Step 3 connects a cluster of near-duplicates of any size, so such clusters take linear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.llm import frames, shingles
from tillgate.llm.components import connected_components, find_local_roots
from tillgate.llm.signature_tree import SignatureTree, meets_jaccard_threshold
from tillgate.llm.text import counts_to_offsets
from tillgate.schemas import LONG, table
from tillgate.session import ship_package

MaterializeFn = Callable[[DataFrame], DataFrame]

_EDGE_SCHEMA = table(key=LONG, root=LONG)
_EDGES_PER_BATCH = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tile limits for the Jaccard join.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. ``tile_shingles`` and ``tile_sets`` are approximate per-tile limits
    that bound task memory and do not affect the result.
    """

    percent: int = 75
    width: int = 5
    tile_shingles: int = 2**19
    tile_sets: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.tile_shingles, self.tile_sets) < 1
        ):
            raise ValueError(
                "percent must lie between 1 and 100, and all sizes be positive"
            )

    def tile_share(self) -> Column:
        """Return the fraction of a tile a set occupies, capped so 16 of the largest sets fit."""
        fraction = F.greatest(
            F.col("size") / self.tile_shingles, F.lit(1 / self.tile_sets)
        )
        # Decimal sums are order-independent, so tile counts stay deterministic across task retries.
        return F.least(fraction, F.lit(max(1 / 16, 1 / self.tile_sets))).cast(
            "decimal(12, 9)"
        )


def find_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``is_first`` to each row.

    ``component_id`` is the minimum id in the row's connected component, and ``is_first`` flags
    exactly one row per component. Null texts and texts without words have an empty shingle set and
    match nothing. Each row is a separate document, so repeated rows are duplicates of each other;
    null ids sort last. The ``percent`` threshold is inclusive. Each text is processed as a single
    set, using memory proportional to its length. Input columns with the same name as an added
    column are overwritten.
    """
    rows = frames.with_row_key(docs, id_col, [text_col])
    with storage.scratch_tables() as materialize, ExitStack() as cleanup:

        def find_roots(edges: DataFrame) -> DataFrame:
            components = connected_components(edges)
            cleanup.callback(components.discard)
            return components.rows.select("key", "root")

        join_tables = _JoinTables.plant(rows, text_col, similarity, materialize)
        roots = find_roots(
            join_tables.links(join_tables.overlapping_tiles(), spanning=True)
        )
        multi_tile_members = join_tables.members.filter("load > 1")
        if multi_tile_members.count():
            assignments = join_tables.tile_pairs(multi_tile_members, roots, materialize)
            roots = find_roots(
                roots.union(join_tables.links(assignments, spanning=True))
            )
        labelled = join_tables.documents.join(
            roots.withColumnRenamed("key", "first"), "first", "left"
        )
        labelled = labelled.select(
            "key", "size", F.coalesce("root", "first").alias("root")
        )
        labelled = storage.materialize(
            _with_id(labelled, rows, id_col, "root", "component_id")
        )
    return frames.unpack_rows(
        rows.join(labelled, "key"),
        {
            "n_shingles": F.col("size"),
            "component_id": F.col("component_id"),
            "is_first": F.col("key") == F.col("root"),
        },
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    A set's representative is the first document with that set. The first DataFrame pairs each
    representative ``left_id`` with a later ``right_id``. The second is ``docs`` with
    ``representative_id`` added. Edge cases are handled as in ``find_components``. Prefer that
    function for deduplication, since m near-duplicates produce about m * m / 2 pairs.
    """
    rows = frames.with_row_key(docs, id_col, [text_col])
    with storage.scratch_tables() as materialize:
        join_tables = _JoinTables.plant(rows, text_col, similarity, materialize)
        empty_roots = docs.sparkSession.createDataFrame([], _EDGE_SCHEMA)
        assignments = join_tables.tile_pairs(
            join_tables.members, empty_roots, materialize
        )
        edges = join_tables.links(assignments, spanning=False).distinct()
        edges = _with_id(edges, rows, id_col, "root", "left_id")
        edges = _with_id(edges, rows, id_col, "key", "right_id")
        edges = storage.materialize(edges.select("left_id", "right_id"))
        representatives = storage.materialize(
            _with_id(join_tables.documents, rows, id_col, "first", "first_id")
        )
    joined = rows.join(representatives, "key")
    return edges, frames.unpack_rows(joined, {"representative_id": F.col("first_id")})


@dataclass(frozen=True)
class _JoinTables:
    """Materialized intermediate tables for one join.

    ``documents`` maps each ``key`` to its set's ``size`` and representative (``first``). ``sets``
    contains the ``tokens`` of sets with enough shared shingles to be match candidates. ``members``
    has one row per set and ``block``, with the block size in tiles (``load``), an upper bound on
    the set's overlap with a match found in that block (``reach``), and whether that bound allows
    it to be the smaller set of a matching pair (``leads``).
    """

    similarity: SimilarityConfig
    documents: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def plant(
        cls,
        rows: DataFrame,
        text_col: str,
        similarity: SimilarityConfig,
        materialize: MaterializeFn,
    ) -> _JoinTables:
        # Materialize aggregates over skewed keys before joining them back. Both sides of the join
        # are then plain shuffles, so adaptive query execution can split the skewed partitions.
        ship_package(rows.sparkSession)
        texts = rows.select(
            "key", frames.sanitize_utf8(frames.field(text_col)).alias("text")
        )
        shingle_stats = materialize(
            shingles.compute_shingle_stats(texts, similarity.width)
        )
        doc_stats = shingle_stats.filter(F.col("key").isNotNull())
        representatives = materialize(
            doc_stats.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("key").alias("first"))
        )
        documents = doc_stats.join(representatives, ["digest", "size"], "left").select(
            "key", "size", F.coalesce("first", "key").alias("first")
        )
        distinct_sets = representatives.select(F.col("first").alias("key"), "size")
        tokens = shingles.find_shared_tokens(texts, shingle_stats, similarity.width)
        sets = materialize(
            _build_candidate_sets(tokens, distinct_sets, similarity.percent)
        )
        return cls(
            similarity,
            documents,
            sets,
            _assign_sets_to_blocks(sets, similarity, materialize),
        )

    def overlapping_tiles(self) -> DataFrame:
        """Hash each member to two tiles of its block, so the overlap connects large clusters."""
        n_tiles = F.when(
            F.col("load") > 1, F.ceil(2 * F.col("load")).cast("long")
        ).otherwise(1)
        tile_ids = [
            F.pmod(F.xxhash64(F.lit(salt), "block", "key"), n_tiles)
            for salt in range(2)
        ]
        return self.members.select(
            "block",
            "key",
            F.explode(F.array_distinct(F.array(*tile_ids))).alias("tile"),
        ).select(
            F.xxhash64("block", "tile").alias("tree"),
            "key",
            F.col("key").alias("group"),
        )

    def tile_pairs(
        self, members: DataFrame, roots: DataFrame, materialize: MaterializeFn
    ) -> DataFrame:
        """Assign members to trees that cover all candidate pairs not yet connected in ``roots``."""
        tile_fraction = self.similarity.tile_share()
        threshold_percent = self.similarity.percent
        members = self._with_sides(members, roots, materialize)
        sides = materialize(
            members.groupBy("block", "side").agg(
                F.ceil(2 * F.sum(tile_fraction)).cast("long").alias("n_tiles"),
                F.min("size").alias("min_size"),
                F.max("reach").alias("max_reach"),
            )
        )
        other_sides = sides.select("block", F.struct("*").alias("other"))
        max_overlap = F.least("reach", "other.max_reach")
        is_candidate = (
            F.coalesce(
                F.col("side.component") != F.col("other.side.component"), F.lit(True)
            )
            & (F.col("side.leads") | F.col("other.side.leads"))
            & meets_jaccard_threshold(
                max_overlap,
                F.col("size"),
                F.greatest("other.min_size", max_overlap),
                threshold_percent,
            )
        )
        own_tile = F.xxhash64("side", F.pmod(F.xxhash64("key"), "n_tiles"))
        tile_pair = F.sort_array(
            F.array("own_tile", F.xxhash64("other.side", "other_tile"))
        )
        return (
            members.join(sides.select("block", "side", "n_tiles"), ["block", "side"])
            .withColumn("own_tile", own_tile)
            .join(other_sides, "block")
            .filter(is_candidate)
            .withColumn(
                "other_tile",
                F.explode(F.sequence(F.lit(0), F.col("other.n_tiles") - 1)),
            )
            .select(F.xxhash64("block", tile_pair).alias("tree"), "key", "group")
        )

    def _with_sides(
        self, members: DataFrame, roots: DataFrame, materialize: MaterializeFn
    ) -> DataFrame:
        """Add ``side``, separating components larger than a quarter tile and pooling the rest."""
        group = F.coalesce("root", "key").alias("group")
        members = materialize(
            members.join(roots, "key", "left").select(*members.columns, group)
        )
        large_components = (
            members.groupBy("block", "group")
            .agg(F.sum(self.similarity.tile_share()).alias("share"))
            .filter("share > 0.25")
            .select("block", "group", F.col("group").alias("component"))
        )
        side = F.struct("component", "leads").alias("side")
        joined = members.join(materialize(large_components), ["block", "group"], "left")
        return materialize(
            joined.select("block", side, "key", "group", "size", "reach")
        )

    def links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Self-join each ``tree`` and return its edges, or a spanning forest if ``spanning``."""
        threshold_percent = self.similarity.percent

        def find_partition_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            edge_buffer = [np.zeros((2, 0), np.int64)]
            count = 0
            for _, tree_rows in groupby(_iter_set_rows(batches), itemgetter(0)):
                edge_buffer.append(
                    _find_tree_edges(list(tree_rows), threshold_percent, spanning)
                )
                count += edge_buffer[-1].shape[1] + 1
                if count >= _EDGES_PER_BATCH:
                    yield pa.record_batch(
                        list(np.hstack(edge_buffer)), _EDGE_SCHEMA.names
                    )
                    edge_buffer, count = edge_buffer[:1], 0
            yield pa.record_batch(list(np.hstack(edge_buffer)), _EDGE_SCHEMA.names)

        return (
            assignments.join(self.sets.select("key", "size", "tokens"), "key")
            .repartition("tree")
            .sortWithinPartitions("tree", "key")
            .mapInArrow(find_partition_edges, _EDGE_SCHEMA)
        )


def _build_candidate_sets(
    tokens: DataFrame, distinct_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Collect each set's ``tokens`` and ``prefix``, dropping sets with an empty prefix.

    The prefix contains the tokens that could be the rarest one shared with a matching set. A
    token's ``reach`` is its weight plus the weights of all more frequent tokens: an upper bound on
    the overlap of two sets for which it is the rarest shared token.
    """
    frequency_window = Window.partitionBy("key").orderBy(F.desc("holders"), "token")
    max_overlap = F.col("reach")
    in_prefix = meets_jaccard_threshold(
        max_overlap, F.col("size"), max_overlap, threshold_percent
    )
    return (
        tokens.repartition("key")
        .groupBy("key", "token", "holders")
        .agg(F.sum("weight").alias("weight"))
        .join(distinct_sets, "key")
        .withColumn("reach", F.sum("weight").over(frequency_window))
        .groupBy("key", "size")
        .agg(
            F.collect_list(F.struct("token", "weight")).alias("tokens"),
            F.collect_list(F.when(in_prefix, F.struct("token", "reach"))).alias(
                "prefix"
            ),
        )
        .filter(F.size("prefix") > 0)
    )


def _assign_sets_to_blocks(
    sets: DataFrame, similarity: SimilarityConfig, materialize: MaterializeFn
) -> DataFrame:
    """Block sets by prefix token, keyed by the token's first set for which ``leads`` is true."""
    can_be_smaller_set = meets_jaccard_threshold(
        F.col("reach"), F.col("size"), F.col("size"), similarity.percent
    )
    prefixes = sets.select("key", "size", F.inline("prefix"))
    blocks = (
        prefixes.groupBy("token")
        .agg(
            F.min(F.when(can_be_smaller_set, F.col("key"))).alias("block"),
            F.count("*").alias("sets"),
        )
        .filter("sets > 1 AND block IS NOT NULL")
    )
    members = materialize(
        prefixes.join(materialize(blocks), "token")
        .groupBy("block", "key", "size")
        .agg(F.max("reach").alias("reach"))
        .withColumn("leads", can_be_smaller_set)
    )
    block_loads = members.groupBy("block").agg(
        F.sum(similarity.tile_share()).alias("load")
    )
    return materialize(
        members.join(materialize(block_loads.filter("load > 1")), "block", "left")
    )


def _iter_set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a ``(tree, key, group, size, tokens, weights)`` tuple for each row."""
    for batch in batches:
        split_offsets = counts_to_offsets(batch["tokens"].value_lengths().to_numpy())[
            1:-1
        ]
        list_columns = [
            np.split(field.to_numpy(), split_offsets)
            for field in batch["tokens"].flatten().flatten()
        ]
        scalar_columns = [
            batch[name].to_pylist() for name in ("tree", "key", "group", "size")
        ]
        yield from zip(*scalar_columns, *list_columns)


def _find_tree_edges(
    tree_rows: list[tuple], threshold_percent: int, spanning: bool
) -> np.ndarray:
    """Return one tree's edges as (larger keys, smaller keys). Rows must be sorted by key."""
    _, keys, groups, sizes, tokens, weights = zip(*tree_rows, strict=True)
    tree = SignatureTree(tokens, weights, np.array(sizes), np.array(groups))
    left, right = tree.similar_pairs(threshold_percent)
    if spanning:
        roots = find_local_roots(len(keys), left, right)
        left = np.flatnonzero(roots != np.arange(len(keys)))
        right = roots[left]
    return np.array(keys)[[np.maximum(left, right), np.minimum(left, right)]]


def _with_id(
    df: DataFrame, rows: DataFrame, id_col: str, key_col: str, output_col: str
) -> DataFrame:
    ids = rows.select(
        F.col("key").alias(key_col), frames.field(id_col).alias(output_col)
    )
    return df.join(ids, key_col)
