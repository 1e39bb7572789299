"""Group near-duplicate texts by 64-bit SimHash fingerprints.

Two fingerprints link when they differ in at most ``radius`` bits. Cutting the
64 bits into ``blocks`` parts, two such fingerprints agree in at least
``blocks - radius`` parts, so only fingerprints that agree in one such choice
of parts are compared, and none are missed.

Candidates of a choice are compared in vertical form: bit plane ``p`` holds
bit ``p`` of 64 fingerprints in one word, so one XOR compares a fingerprint
with 64 others, and carry-save counters add up 64 distances at once. A block
of 64 is abandoned as soon as every distance in it exceeds the radius.

Candidate sets are cut into chunks of about ``CHUNK`` fingerprints. The first
pass compares within chunks. The second compares across the chunks of large
sets, but only fingerprints that are not yet in the set's largest component
against the others, so a huge family of near copies stays cheap and no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.components import components, lowest_linked
from paylake.session import cut_lineage

BITS = 64
CHUNK = 1024
SEED = 42
_GATHER = 1 << 16  # rows compared in one go
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of one text.

    ASCII letters are lower-cased, words are what ASCII white space separates,
    and every occurrence of a shingle counts. A text with fewer words is one
    shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(digests), _GATHER):
        counts += np.unpackbits(digests[i : i + _GATHER], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(digests)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = 4) -> Column:
    """SimHash column of a text column."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), words_per_shingle) for t in texts.cast(pa.binary())], pa.int64())

    return simhash(text)


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    n = len(prints)
    lanes = -(-n // 64)
    padded = np.zeros(lanes * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(lanes, 64, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[..., 0]

    rows = np.flatnonzero(ends - np.arange(n) > 1)
    first, last = (rows + 1) // 64, (ends[rows] - 1) // 64
    owner = np.repeat(rows, last - first + 1)
    lane = np.arange(len(owner)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + np.repeat(first, last - first + 1)
    for at in range(0, len(owner), _GATHER):
        q, where = owner[at : at + _GATHER], lane[at : at + _GATHER]
        low = np.clip(q + 1 - where * 64, 0, 64).astype(np.uint64)
        high = np.clip(ends[q] - where * 64, 0, 64).astype(np.uint64)
        open_ = _below(high) & ~_below(low)  # candidates still within the radius
        counter = [np.zeros(len(q), np.uint64) for _ in range(int(radius + 1).bit_length())]
        for p in range(BITS):
            carry = planes[p][where] ^ np.where((prints[q] >> np.uint64(p)) & np.uint64(1), _ONES, np.uint64(0))
            for k, digit in enumerate(counter):
                counter[k], carry = digit ^ carry, digit & carry
            open_ &= ~_exceeds(counter, radius)
            if p % 8 == 7:
                alive = np.flatnonzero(open_)
                if len(alive) < len(q):
                    q, where, open_ = q[alive], where[alive], open_[alive]
                    counter = [digit[alive] for digit in counter]
                if not len(q):
                    break
        if len(q):
            row, bit = np.nonzero(np.unpackbits(open_.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield q[row], where[row] * 64 + bit


def _below(count: np.ndarray) -> np.ndarray:
    """Words whose lowest ``count`` bits are set."""
    return np.where(count >= 64, _ONES, (np.uint64(1) << (count & np.uint64(63))) - np.uint64(1))


def _exceeds(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Where a vertical counter reads ``radius + 1``; a count passes it on its way up."""
    hit = np.full(len(counter[0]), _ONES)
    for k, digit in enumerate(counter):
        hit &= digit if (radius + 1) >> k & 1 else ~digit
    return hit


def _link_sets(radius: int):
    """Compare the fingerprints of each candidate set; batches arrive sorted by set."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        sets, prints, nodes = (rows.column(c).to_numpy() for c in ("candidates", "fingerprint", "node"))
        starts = np.flatnonzero(np.r_[True, sets[1:] != sets[:-1]])
        ends = np.repeat(np.r_[starts[1:], len(sets)], np.diff(np.r_[starts, len(sets)]))
        root = lowest_linked(len(sets), close_pairs(prints.view(np.uint64), ends, radius))
        child = np.flatnonzero(root != np.arange(len(sets)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(nodes[root[child]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                count += batch.num_rows
                if count < _GATHER:
                    continue
            if not count:
                continue
            table = pa.Table.from_batches(waiting)
            sets = table.column("candidates").to_numpy()
            whole = count if batch is None else int(np.searchsorted(sets, sets[-1]))  # the last set may go on
            if whole:
                yield linked(table.slice(0, whole))
            waiting, count = table.slice(whole).to_batches(), count - whole

    return run


def _masks(blocks: int, radius: int) -> list[int]:
    """Bit masks of every choice of ``blocks - radius`` of the parts."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _blocks_for(count: int, radius: int) -> int:
    """Parts to cut into, so that sets of unrelated fingerprints stay below ``CHUNK`` on average."""
    blocks = radius + 1
    while count >> (BITS * (blocks - radius) // blocks) >= CHUNK:
        blocks += 1
    return blocks


def _compare(members: DataFrame, radius: int, *parts: str) -> DataFrame:
    """Links within the sets that ``parts`` name; a hash of the parts numbers the set."""
    rows = members.select(F.xxhash64(*parts).alias("candidates"), "fingerprint", "node")
    dealt = rows.repartition("candidates").sortWithinPartitions("candidates")
    return cut_lineage(dealt.mapInArrow(_link_sets(radius), "a bigint, b bigint"))


def _chunk(count: str) -> Column:
    """The chunk of a set of ``count`` fingerprints that a row falls into."""
    return F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col(count) / CHUNK))


def _every_chunk(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(count) / CHUNK) - 1))


def near_duplicate_groups(prints: DataFrame, radius: int = 4) -> DataFrame:
    """``prints(id, fingerprint)`` -> ``(fingerprint, component_id)``.

    ``component_id`` is the smallest id reachable over links, and fingerprints
    that no id carries have none. One row per distinct fingerprint.
    """
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    known = nodes.filter("node is not null")
    masks = F.array(*(F.lit(m).cast("bigint") for m in _masks(_blocks_for(known.count(), radius), radius)))
    members = known.select("*", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "node", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part")
    )
    key = ["choice", "part"]
    large = cut_lineage(members.groupBy(*key).count().filter(F.col("count") > CHUNK))
    dealt = members.join(large, key, "left").withColumn("chunk", F.coalesce(_chunk("count"), F.lit(0)))
    links = _compare(dealt, radius, *key, "chunk")
    found = components(links)
    if not large.isEmpty():
        grouped = cut_lineage(
            members.join(large, key).join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        )
        main = (
            grouped.groupBy(*key, "component").count()
            .groupBy(*key).agg(F.max_by("component", "count").alias("main"), (F.sum("count") - F.max("count")).alias("others"))
            .filter("others > 0")
        )
        split = grouped.join(cut_lineage(main), key).withColumn("other", F.col("component") != F.col("main"))
        as_target = split.select("*", _chunk("count").alias("target"), _every_chunk("others").alias("query"))
        as_query = split.filter("other").select("*", _every_chunk("count").alias("target"), _chunk("others").alias("query"))
        found = components(links.unionByName(_compare(as_target.unionByName(as_query), radius, *key, "target", "query")))
    return nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 4, radius: int = 4) -> DataFrame:
    """Per row of ``docs``: ``key``, ``fingerprint`` (bigint) and ``component_id``.

    A null text counts as empty; texts without words share fingerprint zero
    and link like any others. Rows with equal ids or equal texts simply
    repeat. A row without an id takes the component of its fingerprint, which
    is null when only such rows carry it. An empty table gives no rows.
    """
    prints = cut_lineage(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), words).alias("fingerprint")))
    groups = near_duplicate_groups(prints, radius)
    return prints.join(groups, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group; rows without an id stay.

    Another text under the id of a dropped row stays.
    """
    prints = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("hash"), fingerprint(F.col(text), words).alias("fingerprint"))
    prints = cut_lineage(prints.filter("id is not null"))
    # Fingerprints stand for themselves, as different texts under one id aren't near copies.
    groups = near_duplicate_groups(prints.select(F.col("fingerprint").alias("id"), "fingerprint"), radius)
    found = prints.join(groups, "fingerprint")
    smallest = found.groupBy("component_id").agg(F.min("id").alias("kept_id"))
    dropped = found.join(smallest, "component_id").filter(F.col("id") != F.col("kept_id"))
    dropped = dropped.select(F.col("id").alias("dropped_id"), F.col("hash").alias("dropped_hash")).distinct()
    return docs.join(dropped, (F.col(key) == F.col("dropped_id")) & (F.xxhash64(text) == F.col("dropped_hash")), "left_anti")
