"""Prove that rows belong to a dataset that one digest stands for.

Rows are the leaves of hash trees, one for each value of a column. A node is
the digest of up to ``FANOUT`` nodes below it, and the trees' own roots are
the leaves of a last tree, whose root names the whole dataset. A row's proof
lists the digests beside its path, so anyone who holds the row, the proof and
the root can check the row without the dataset.

Proofs are made for a whole subtree of leaves at once. What its leaves lack
together are only the nodes beside the path above the subtree: those are
fetched once, the nodes inside it are derived from its own leaves, and each
leaf's proof is then put together in the task that holds them.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.llm.ordering import numbered
from paylake.session import cut_lineage

FANOUT = 8
#: Levels of the subtree whose leaves one task holds, and the leaves in it.
DEPTH = 4
SUBTREE = FANOUT**DEPTH
#: More levels than any count of rows can need.
_HIGHEST = 21
_DIGITS = 64
_FOREST = "*"

#: For each level, the digests left and right of the path.
PROOF = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value, a null as ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step.before, below, step.after), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf to the root and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """``(tree, place, size, digest)`` of each level, where ``size`` counts the tree's nodes on it."""
    levels = [leaves]
    while not (unfinished := levels[-1].filter("size > 1")).isEmpty():
        runs = unfinished.groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("parent"))
        runs = runs.agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"))
        size = F.ceil(F.col("size") / FANOUT).alias("size")
        levels.append(cut_lineage(runs.select("tree", F.col("parent").alias("place"), size, F.sha2(F.array_join("run.digest", ""), 256).alias("digest"))))
    return levels


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _roots(levels: list[DataFrame]) -> DataFrame:
    return _union([level.filter("size = 1") for level in levels]).select("tree", "digest")


def _leveled(levels: list[DataFrame], lowest: int) -> DataFrame:
    """The nodes from level ``lowest`` up, with their level."""
    return _union([nodes.select("tree", F.lit(i).alias("level"), "place", "digest") for i, nodes in enumerate(levels) if i >= min(lowest, len(levels) - 1)])


def _steps_above(subtrees: DataFrame, nodes: DataFrame, within: str, lowest: int) -> DataFrame:
    """The steps of a path from level ``lowest`` of a tree to its root.

    ``subtrees`` has the path's lowest node as ``node`` and the tree's leaf
    count as ``leaves``. A level without siblings is a step as well.
    """
    shift = F.expr(f"cast(3 * (level - {lowest}) as int)")
    own = F.call_function("shiftright", F.col("node"), shift)
    last = F.expr("shiftright(leaves - 1, cast(3 * level as int))")
    start = F.col("own") - F.col("own") % FANOUT
    beside = F.filter(F.sequence(start, F.least(start + FANOUT - 1, last)), lambda place: place != F.col("own"))
    wanted = (
        subtrees.withColumn("level", F.explode(F.sequence(F.lit(lowest), F.lit(_HIGHEST - 1))))
        .filter("shiftright(leaves - 1, cast(3 * level as int)) > 0")
        .withColumn("own", own)
        .select("tree", "part", F.lit(within).alias("scope") if within else F.col("tree").alias("scope"), "level", "own", F.explode_outer(beside).alias("place"))
    )
    fetched = wanted.join(nodes.withColumnRenamed("tree", "scope"), ["scope", "level", "place"], "left")

    def text(side: Column) -> Column:
        held = F.sort_array(F.collect_list(F.when(side, F.struct("place", "digest"))))
        return F.array_join(held["digest"], "")

    return fetched.groupBy("tree", "part", F.lit(bool(within)).alias("last"), "level").agg(
        text(F.col("place") < F.col("own")).alias("before"), text(F.col("place") > F.col("own")).alias("after")
    )


def _expand(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """The proofs of one subtree's leaves."""
    leaves = leaves.sort_by("place")
    count, shared = leaves.num_rows, above.column("steps")[0].as_py()
    digests, levels = leaves.column("leaf").to_pylist(), []
    tree_size = leaves.column("group_size")[0].as_py()
    while len(levels) < DEPTH and tree_size > FANOUT ** len(levels):
        text = "".join(digests)
        runs = [text[i : i + FANOUT * _DIGITS] for i in range(0, len(text), FANOUT * _DIGITS)]
        cuts = [i % FANOUT * _DIGITS for i in range(len(digests))]
        levels.append([(runs[i // FANOUT][:cut], runs[i // FANOUT][cut + _DIGITS :]) for i, cut in enumerate(cuts)])
        digests = [sha256(run.encode()).hexdigest() for run in runs]
    shared = [(step["before"], step["after"]) for step in shared]
    steps = [step for i in range(count) for step in [*(level[i // FANOUT**k] for k, level in enumerate(levels)), *shared]]
    sides = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
    each = len(levels) + len(shared)
    proofs = pa.ListArray.from_arrays(pa.array(range(0, each * count + 1, each) if each else [0] * (count + 1), pa.int32()), sides)
    subroot = pa.array([above.column("subroot")[0].as_py()] * count, pa.string())
    return leaves.drop_columns(["tree", "part", "place", "group_size"]).append_column("subroot", subroot).append_column("proof", proofs)


def inclusion_proofs(rows: DataFrame, group: str = "lang", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds a row's digest (see :func:`row_digest`). The rows of each
    value of ``group``, null among them, form one tree in the order of ``key``
    and, where keys tie, of the digest. Rows that repeat are leaves of their
    own. Other columns pass through. An empty table gives no rows.
    """
    columns = [F.col(c) for c in rows.columns if c != leaf]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.struct(*columns).alias("row"))
    placed = cut_lineage(numbered(packed, "tree", "key", "leaf").drop("key"))
    levels = _levels(placed.select("tree", "place", F.col("group_size").alias("size"), F.col("leaf").alias("digest")))
    subroots = cut_lineage(_roots(levels))
    tops = numbered(subroots.withColumn("forest", F.lit(_FOREST)), "forest", "tree").withColumnRenamed("tree", "name")
    tops = cut_lineage(tops)
    forest = _levels(tops.select(F.col("forest").alias("tree"), "place", F.col("group_size").alias("size"), "digest"))
    root = _roots(forest).first()

    placed = placed.withColumn("part", F.floor(F.col("place") / SUBTREE))
    subtrees = placed.groupBy("tree", "part").agg(F.first("group_size").alias("leaves"))
    in_forest = tops.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("place").alias("top"), F.col("group_size").alias("trees"))
    subtrees = cut_lineage(subtrees.join(in_forest, "tree"))
    own = _steps_above(subtrees.withColumn("node", F.col("part")), _leveled(levels, DEPTH), "", DEPTH)
    over = _steps_above(subtrees.withColumns({"node": F.col("top"), "leaves": F.col("trees")}), _leveled(forest, 0), _FOREST, 0)
    steps = own.unionByName(over).groupBy("tree", "part").agg(F.sort_array(F.collect_list(F.struct("last", "level", "before", "after"))).alias("steps"))
    above = subtrees.select("tree", "part", "subroot").join(steps, ["tree", "part"], "left")
    none = F.array().cast(steps.schema["steps"].dataType)
    # New names, so that Spark can tell the two sides apart.
    above = above.select(F.col("tree").alias("of_tree"), F.col("part").alias("of_part"), "subroot", F.coalesce("steps", none).alias("steps"))

    result = T.StructType([placed.schema["leaf"], placed.schema["row"], T.StructField("subroot", T.StringType())])
    result.add("proof", PROOF)
    proofs = placed.groupBy("tree", "part").cogroup(above.groupBy("of_tree", "of_part")).applyInArrow(_expand, result)
    return proofs.select("row.*", F.col("leaf").alias(leaf), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "proof")
