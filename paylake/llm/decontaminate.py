"""Find benchmark passages inside training documents by winnowing.

A passage counts as shared when ``WINDOW`` consecutive words agree. Of the
hashes of ``GRAM`` consecutive words, both sides keep the smallest in every
sliding window of ``WINDOW - GRAM + 1``. Equal passages of ``WINDOW`` words
keep equal hashes, so joining the kept hashes misses none of them. Each match
is then extended to the full window and compared word by word. Items shorter
than ``WINDOW`` words are one window each and are found by the hash of all
their words.

Kept hashes of documents are first tested against a bitmap of fixed size made
from the benchmark's hashes. It only saves work: whatever passes is joined
exactly, and a benchmark too large for the bitmap lets more rows through to
that join.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.session import cut_lineage

WINDOW = 10
GRAM = 5
BITMAP_BITS = 1 << 22
#: Rows of the window table up to which it is sent to every executor whole (about 200 bytes a row).
MAX_BROADCAST_WINDOWS = 200_000

_REACH = WINDOW - GRAM
_MULTIPLIER = 0x9E3779B97F4A7C15
#: ASCII letters in lower case and digits stay, other ASCII characters become spaces.
_LETTERS = bytes(ord(c.lower()) if (c := chr(i)).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))
_HIT = "array<struct<gram:bigint,start:int,words:array<string>,at:int>>"
_HIT_TYPE = pa.list_(pa.struct([("gram", pa.int64()), ("start", pa.int32()), ("words", pa.list_(pa.string())), ("at", pa.int32())]))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


def _gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; the size is part of the hash."""
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_MULTIPLIER) + words[i : len(words) - size + 1 + i]
    out ^= out >> np.uint64(32)
    return out * np.uint64(_MULTIPLIER)


def _winnowed(grams: np.ndarray, window: int) -> np.ndarray:
    """Which hashes are the smallest of some ``window`` neighbours; equal ones all count."""
    full = len(grams) - window + 1
    lowest = np.minimum.reduce([grams[i : i + full] for i in range(window)])
    kept = np.zeros(len(grams), bool)
    for i in range(window):
        kept[i : i + full] |= grams[i : i + full] == lowest
    return kept


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words, repeat(0))), ">u8").astype(np.uint64)


def _bench_windows(text: Column) -> Column:
    """``(gram, ahead, words)`` for every window of an item and each kept hash in it."""

    @F.arrow_udf("array<struct<gram:bigint,ahead:int,words:array<string>>>")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()):
            words, found = words_of(text.as_py()), []
            if 0 < len(words) < WINDOW:
                found.append((_gram_hashes(_word_hashes(words), len(words))[0], 0, words))
            elif words:
                grams = _gram_hashes(_word_hashes(words), GRAM)
                for at in np.flatnonzero(_winnowed(grams, _REACH + 1)).tolist():
                    for first in range(max(0, at - _REACH), min(at, len(words) - WINDOW) + 1):
                        found.append((grams[at], at - first, words[first : first + WINDOW]))
            out.append([{"gram": int(g.view(np.int64)), "ahead": a, "words": w} for g, a, w in found])
        return pa.array(out, pa.list_(pa.struct([("gram", pa.int64()), ("ahead", pa.int32()), ("words", pa.list_(pa.string()))])))

    return windows(text)


def _doc_hits(text: Column, bitmap, short: list[int]) -> Column:
    """Word count of a document, and its kept hashes that the bitmap knows, with the words around them."""

    @F.arrow_udf(f"struct<n_words:bigint,hits:{_HIT}>")
    def hits(texts: pa.Array) -> pa.Array:
        known = bitmap.value
        counts, out = [], []
        for text in texts.cast(pa.binary()):
            words, found = words_of(text.as_py()), []
            hashed = _word_hashes(words)
            for size in sorted({n for n in short if n <= len(words)} | ({GRAM} if len(words) >= WINDOW else set())):
                grams = _gram_hashes(hashed, size)
                place = (grams >> np.uint64(20)).astype(np.int64) % BITMAP_BITS
                kept = (known[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                if kept.any():
                    if size not in short:  # whole short items can start anywhere
                        kept &= _winnowed(grams, _REACH + 1)
                    for at in np.flatnonzero(kept).tolist():
                        low = max(0, at - _REACH)
                        found.append({"gram": int(grams[at].view(np.int64)), "start": at, "words": words[low : at + WINDOW], "at": at - low})
            counts.append(len(words))
            out.append(found)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(out, _HIT_TYPE)], ["n_words", "hits"])

    return hits(text)


def _bitmap(grams: DataFrame) -> np.ndarray:
    """One bit for each hash value modulo ``BITMAP_BITS``; at most ``BITMAP_BITS / 64`` rows come back."""
    place = F.pmod(F.shiftrightunsigned("gram", 20), F.lit(BITMAP_BITS))
    rows = grams.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word"))
    rows = rows.agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow()
    words = np.zeros(BITMAP_BITS // 64, np.int64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return words.view(np.uint8)


def _covered(spans: Column) -> Column:
    """Number of words under ``(first, last)`` spans."""

    def add(done: Column, span: Column) -> Column:
        new = span.last - F.greatest(span.first - 1, done.last)
        return F.struct((done.words + F.greatest(F.lit(0), new)).alias("words"), F.greatest(done.last, span.last).alias("last"))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(-1).alias("last"))
    return F.aggregate(F.array_sort(spans), nothing, add, lambda done: done.words)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Per row of ``docs``: how much of it occurs in ``benchmark``.

    Columns: ``key``, ``n_words``, ``n_hit`` (words inside any shared window),
    ``n_items`` and ``items`` (sorted ids, as text, of the items a window of
    which occurs), ``contaminated``. Null texts have no words, on either side.
    Items that repeat an id count once; items without an id count in
    ``n_hit`` alone. Copies of a document are each reported. Without a
    benchmark nothing is contaminated.
    """
    windows = benchmark.select(F.col(item).cast("string").alias("item"), F.explode(_bench_windows(F.col(text))).alias("w"))
    windows = cut_lineage(windows.select("item", "w.*").distinct())
    short = [r[0] for r in windows.filter(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()]
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(windows))
    found = docs.select(F.col(key).alias("id"), _doc_hits(F.col(text), bitmap, short).alias("d")).select("id", "d.*")
    found = cut_lineage(found).withColumn("row", F.monotonically_increasing_id())
    if windows.count() <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    hit = found.filter(F.size("hits") > 0).select("row", F.explode("hits").alias("h")).select("row", "h.gram", "h.start", "h.at", F.col("h.words").alias("around"))
    same = F.expr("at >= ahead and slice(around, at - ahead + 1, size(words)) = words")
    first = F.col("start") - F.col("ahead")
    span = F.struct(first.alias("first"), (first + F.size("words") - 1).alias("last"))
    shared = hit.join(windows, "gram").filter(same).select("row", "item", span.alias("span"))
    shared = shared.groupBy("row").agg(F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    return found.join(shared, "row", "left").select(
        F.col("id").alias(key),
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that share a window with the benchmark; rows without an id stay."""
    row = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash")).alias("row")
    dropped = benchmark_overlap(docs.select(row, F.col(text).alias(text)), benchmark, text, "row").filter("contaminated")
    dropped = dropped.select(F.col("row.id").alias("dropped_id"), F.col("row.hash").alias("dropped_hash")).distinct()
    return docs.join(dropped, (F.col(key) == F.col("dropped_id")) & (F.xxhash64(text) == F.col("dropped_hash")), "left_anti")
