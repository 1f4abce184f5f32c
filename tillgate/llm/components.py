"""Connected components: distributed for graphs of any size, and in-memory within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate import storage


def connected_components(edges_df: DataFrame) -> storage.ScratchTable:
    """Map each key to its component's minimum, given edges from ``key`` to a smaller ``root``.

    The minimum key of a component has no output row. In each iteration, a key keeps only the edge
    to its smallest neighbour and reconnects its other neighbours to that node, and all edges advance
    one hop (small-star, Kiveris et al. 2014, with pointer jumping). The edge count never grows, and
    a component's members are never collected in one place. Each iteration is checkpointed to the
    shared directory, so losing an executor costs at most that iteration. The caller owns the
    returned table.
    """
    current = storage.ScratchTable(edges_df.select("key", "root"))
    while True:
        parents = storage.ScratchTable(
            current.rows.groupBy("key").agg(
                F.min("root").alias("root"),
                (F.min("root") < F.max("root")).alias("forked"),
            )
        )
        if _is_star_forest(parents.rows):
            current.discard()
            return parents
        previous = current
        current = storage.ScratchTable(_contract_edges(current.rows, parents.rows))
        previous.discard()
        parents.discard()


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _is_star_forest(parents_df: DataFrame) -> bool:
    """Check whether every key has exactly one root and no root has a parent."""
    roots_df = parents_df.select(
        F.col("root").alias("key"), F.lit(True).alias("is_root")
    ).distinct()
    return (
        parents_df.join(roots_df, "key", "left").filter("forked OR is_root").count()
        == 0
    )


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    key_parents_df = parents_df.select("key", F.col("root").alias("key_parent"))
    root_parents_df = parents_df.select(
        F.col("key").alias("root"), F.col("root").alias("root_parent")
    )
    src = F.when(F.col("root") == F.col("key_parent"), F.col("key")).otherwise(
        F.col("key_parent")
    )
    dst = F.coalesce("root_parent", "root")
    return (
        edges_df.join(key_parents_df, "key")
        .join(root_parents_df, "root", "left")
        .filter(src != dst)
        .select(F.greatest(src, dst).alias("key"), F.least(src, dst).alias("root"))
        .distinct()
    )
