"""Connected components of a link table, by repeated contraction to stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import cut_lineage


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each node's lowest neighbour, itself included.

    Stored before it is joined, so that both sides of the join are plain
    shuffles and a node with very many links can be split over tasks.
    """
    return cut_lineage(pairs.groupBy("node").agg(F.least(F.min("peer"), F.col("node")).alias("lowest")))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` -> ``(node, component)`` with the smallest node reachable.

    Only nodes with a link to another node appear, and the smallest node of a
    component does not: it is its own component. Null ends are ignored.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer"))
        .filter("a is not null and b is not null and a <> b")
        .distinct()
    )
    before = _fingerprint(edges)
    while before[0]:
        # Larger neighbours move to the lowest neighbour of the node they meet at.
        both = edges.unionByName(edges.select(F.col("peer").alias("node"), F.col("node").alias("peer")))
        large = both.join(_lowest(both), "node").filter("peer > node").select(F.col("peer").alias("node"), F.col("lowest").alias("peer"))
        large = cut_lineage(large.distinct())
        # Then each node's smaller neighbours, and the node itself, move to the lowest of them.
        lowest = _lowest(large)
        small = large.join(lowest, "node").select(F.col("peer").alias("node"), F.col("lowest").alias("peer"))
        small = small.unionByName(lowest.select("node", F.col("lowest").alias("peer"))).filter("node <> peer")
        edges = cut_lineage(small.distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("peer").alias("component"))


def lowest_linked(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The lowest row that each of ``count`` rows reaches over links; for the rows one task holds."""
    root = np.arange(count)
    for i, j in pairs:
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (deeper := root[root] != root).any():
                root[deeper] = root[root[deeper]]
    return root
