"""Link vectors of the same label whose cosine reaches a threshold, and group them.

For vectors of length one, a cosine threshold is a largest distance, epsilon.
Vectors are turned so that their leading axes carry the most variance, and
sorted by the grid cells of width epsilon that they fall into on these axes.
Runs of the sorted sequence then lie close together, so a run's box tells which
other runs can't hold a partner. Starting from whole labels, pairs of runs are
split again and again, and pairs of distant boxes are dropped, until runs of
``RUN`` vectors remain. Only those are compared, and a task splits them further
in the same way.

Equal vectors are compared as one, and a pair of runs reports for each vector
how many partners it has and one path to the others, so a large family of
copies or near copies costs no list of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.components import components, lowest_linked
from paylake.llm.ordering import numbered
from paylake.session import cut_lineage

#: Leading axes that place a vector in the grid.
AXES = 8
#: Vectors that the axes are fitted to; any axes give the same links.
FIT_ROWS = 4096
#: Vectors in a run that is compared with another, and in the parts a task cuts it into.
RUN, PART = 2048, 128
#: Runs that are split together.
SPLIT = 8
_SLACK = 1e-6


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no component is null or not finite, and one isn't zero."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~unusable & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fitted_axes(vectors: DataFrame) -> np.ndarray:
    """The leading principal axes of a bounded sample, one a column."""
    sample = vectors.orderBy(F.xxhash64("node")).limit(FIT_ROWS).select("vector").toArrow().column(0).combine_chunks()
    lengths = sample.value_lengths().to_numpy()
    if not len(lengths):
        return np.zeros((1, AXES))
    most = np.bincount(lengths).argmax()
    rows = _directions(sample.filter(pa.array(lengths == most)))
    _, _, axes = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    found = np.zeros((most, AXES))
    found[:, : min(AXES, len(axes))] = axes[:AXES].T
    return found


def _placed(vector: Column, axes: np.ndarray) -> Column:
    """A vector's coordinates on the axes. No two vectors are farther apart there than they are."""

    @F.arrow_udf("array<double>")
    def place(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        places = np.zeros((len(vectors), AXES))
        for length in np.unique(lengths):
            of_length = np.flatnonzero(lengths == length)
            # Vectors of another length than the axes' are cut or filled up with zeros.
            shared = min(length, len(axes))
            places[of_length] = _directions(vectors.take(pa.array(of_length)))[:, :shared] @ axes[:shared]
        return pa.FixedSizeListArray.from_arrays(places.ravel(), AXES).cast(pa.list_(pa.float64()))

    return place(vector)


def _boxes(rows: DataFrame, run: Column, low: str, high: str) -> DataFrame:
    """The box around each run: its lowest and highest coordinate on every axis."""
    lows = F.array(*(F.min(F.col(low)[i]) for i in range(AXES)))
    highs = F.array(*(F.max(F.col(high)[i]) for i in range(AXES)))
    return rows.groupBy("space", run.alias("run")).agg(lows.alias("low"), highs.alias("high"))


def _near(reach: float) -> Column:
    """Whether the boxes ``a`` and ``b`` come as close as ``reach``."""
    gaps = [F.greatest(F.col("a.low")[i] - F.col("b.high")[i], F.col("b.low")[i] - F.col("a.high")[i], F.lit(0.0)) for i in range(AXES)]
    return sum(gap * gap for gap in gaps) <= reach * reach


def _run_pairs(vectors: DataFrame, reach: float) -> DataFrame:
    """``(space, left, right)``: the pairs of runs, ``left <= right``, that may hold linked vectors."""
    levels = [cut_lineage(_boxes(vectors, F.col("run"), "at", "at"))]
    while not levels[-1].filter("run > 0").isEmpty():
        levels.append(cut_lineage(_boxes(levels[-1], F.floor(F.col("run") / SPLIT), "low", "high")))
    pairs = levels.pop().select("space", F.col("run").alias("left"), F.col("run").alias("right"))
    for boxes in reversed(levels):
        inner = boxes.select("space", F.floor(F.col("run") / SPLIT).alias("outer"), F.struct("run", "low", "high").alias("box"))
        a = inner.select("space", F.col("outer").alias("left"), F.col("box").alias("a"))
        b = inner.select("space", F.col("outer").alias("right"), F.col("box").alias("b"))
        split = pairs.join(a, ["space", "left"]).join(b, ["space", "right"]).filter((F.col("a.run") <= F.col("b.run")) & _near(reach))
        pairs = cut_lineage(split.select("space", F.col("a.run").alias("left"), F.col("b.run").alias("right")))
    return pairs


def _close_parts(left: np.ndarray, right: np.ndarray, same: bool, reach: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of parts of two runs whose boxes come close, found by halving the runs."""

    def box(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return places.min(axis=0), places.max(axis=0)

    waiting = [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        (low, high), (other_low, other_high) = box(left[a:b]), box(right[c:d])
        gap = np.maximum(0, np.maximum(low - other_high, other_low - high))
        if gap @ gap > reach * reach or (same and c < a):
            continue
        if max(b - a, d - c) <= PART:
            yield slice(a, b), slice(c, d)
            continue
        # Both sides are halved at the same places, so that a run meets itself in equal parts.
        halves = [[(s, e)] if e - s <= PART else [(s, s + -(-(e - s) // 2 // PART) * PART), (s + -(-(e - s) // 2 // PART) * PART, e)] for s, e in ((a, b), (c, d))]
        waiting += [(*one, *two) for one in halves[0] for two in halves[1]]


def _comparison(least: float, reach: float):
    """Compare two runs, or one with itself: each linked vector's partners, and the lowest node it reaches here."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("side", "ascending"), ("place", "ascending")])
        nodes, copies, side = (rows.column(c).to_numpy() for c in ("node", "copies", "side"))
        unit = _directions(rows.column("vector").combine_chunks())
        at = rows.column("at").combine_chunks().flatten().to_numpy().reshape(-1, AXES)
        second = int(np.searchsorted(side, 1))
        same = second == len(side)
        offset = 0 if same else second
        partners = np.zeros(len(nodes), np.int64)

        def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for one, two in _close_parts(at[:second], at[offset:], same, reach):
                two = slice(two.start + offset, two.stop + offset)
                linked = unit[one] @ unit[two].T >= least
                if one == two:
                    np.fill_diagonal(linked, True)
                partners[one] += linked @ copies[two]
                if one != two:
                    partners[two] += copies[one] @ linked
                i, j = np.nonzero(linked)
                yield i + one.start, j + two.start

        # Rows are numbered by node, so that the lowest row reached is the lowest node.
        order = np.argsort(nodes, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        lowest = lowest_linked(len(nodes), ((rank[i], rank[j]) for i, j in links()))
        hit = np.flatnonzero(partners)
        return pa.table({"node": nodes[hit], "partners": partners[hit], "peer": nodes[order[lowest[rank[hit]]]]})

    return compare


def linked_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label", least: float = 0.98) -> DataFrame:
    """Per row: ``key``, ``n_links`` (rows linked directly) and ``component_id`` (the smallest key reachable).

    Rows link when their labels are equal and their vectors have a cosine of
    at least ``least``, which must be above -1. A row whose label is null, or
    whose vector is null, zero or has a component that is null or not finite,
    links with nothing, and neither do vectors of different lengths. Rows that
    repeat link with each other. A row without a key takes part, and its
    component is null only if no linked row has a key. An empty table gives no
    rows.
    """
    reach = float(np.sqrt(2 - 2 * least)) + _SLACK
    known = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    known = known.withColumn("usable", F.col("label").isNotNull() & _usable(F.col("vector")))
    classes = known.filter("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # A vector without any key gets a node of its own above all keys.
    classes = cut_lineage(classes.withColumn("node", F.coalesce("id", F.lit(1 << 62) + F.monotonically_increasing_id())))

    at = _placed(F.col("vector"), _fitted_axes(classes))
    space = F.struct("label", F.size("vector").alias("length"))
    gridded = classes.select("node", "copies", "vector", space.alias("space"), at.alias("at"))
    gridded = gridded.withColumn("cell", F.transform("at", lambda x: F.floor(x / reach)))
    ordered = numbered(gridded, "space", "cell", "node").drop("cell", "group_size")
    ordered = cut_lineage(ordered.withColumn("run", F.floor(F.col("place") / RUN)))

    pairs = _run_pairs(ordered, reach)
    sides = pairs.select("space", "left", "right", F.lit(0).alias("side"), F.col("left").alias("run"))
    sides = sides.unionByName(pairs.filter("left < right").select("space", "left", "right", F.lit(1).alias("side"), F.col("right").alias("run")))
    met = sides.join(ordered, ["space", "run"]).select("space", "left", "right", "side", "place", "node", "copies", "vector", "at")
    found = met.groupBy("space", "left", "right").applyInArrow(_comparison(least, reach), "node bigint, partners bigint, peer bigint")
    found = cut_lineage(found)

    groups = components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    counts = found.groupBy("node").agg((F.sum("partners") - 1).alias("n_links"))
    component = F.coalesce("component", "node")
    totals = classes.join(counts, "node").join(groups, "node", "left").select(
        "label", "vector", "n_links", F.when(component < 1 << 62, component).alias("component_id")
    )
    linked = known.filter("usable").join(totals, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = known.filter("not usable").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", key)
