"""Store token ids of documents in files compressed by grammars.

Documents are tokenised in the order of their ids and packed into blocks of
about ``BLOCK_TOKENS`` ids. In each block, frequent pairs of neighbouring
symbols are replaced by new symbols, again and again (Re-Pair). A block stores
its rules, how many ids each rule expands to, and the remaining symbols, so any
run of ids can be decoded without expanding what lies before it.

The files are Parquet. One row is one block, with its integers packed as
little-endian unsigned 32-bit numbers.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylake.session import cut_lineage

BLOCK_TOKENS = 1 << 20
#: A pair is replaced when it occurs at least so often in its block.
FREQUENT = 16
#: Chunks of text whose ids a task remembers, and the length up to which it does.
REMEMBERED, LONGEST = 400_000, 40
#: Texts are encoded together up to about so many bytes.
PART_BYTES = 4 << 20
#: Rules of at most so many ids are expanded once for a whole block, which bounds the memory that takes.
SHORT_RULE = 64
END_ID = 0
#: Most blocks whose places are broadcast, at about 50 bytes each, so that the blocks aren't shuffled.
MAX_BROADCAST_BLOCKS = 1_000_000

BLOCK = pa.schema({
    "shard": pa.int32(), "block": pa.int32(), "first_id": pa.int64(), "n_tokens": pa.int64(),
    "doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64()), "doc_symbols": pa.list_(pa.int64()),
    "rules": pa.binary(), "lengths": pa.binary(), "symbols": pa.binary(), "terminals": pa.int32(),
})
_BLOCK_COLUMNS = (
    "shard int, block int, first_id bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "doc_symbols array<bigint>, rules binary, lengths binary, symbols binary, terminals int"
)

_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Byte-level BPE merges nothing across these parts: English endings, letters, digits, other characters, white space.
_CHUNKS = regex.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
#: The same parts of texts that hold nothing but ASCII characters, found in half the time.
_ASCII_CHUNKS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)

#: Every space begins a chunk, but for those between other white space, or between that and the end.
_INNER_SPACE = f"[{_WHITE}] ([{_WHITE}]|$)"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary of byte-level BPE."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (byte for byte in range(256) if byte not in shown)
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def _sizes(packed: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, packed), np.int64, len(packed)) // 4


def _split(text: str) -> list[str]:
    return (_ASCII_CHUNKS if text.isascii() else _CHUNKS).findall(text)


class _ChunkIds(dict[str, bytes]):
    """The packed ids of chunks. The library's model is asked for those of a new chunk."""

    def __init__(self, library: Tokenizer):
        super().__init__()
        self.model = library.model
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            letters = chunk.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        if len(chunk) <= LONGEST:
            self[chunk] = ids
        return ids

    def forget(self) -> None:
        """Drop the chunks that weren't met since the last call."""
        self.older = dict(self)
        self.clear()

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _split(text)))


def _copied(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``ids``, one after another."""
    ends = np.cumsum(sizes)
    return ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


class ByteEncoder:
    """Encodes texts like the tokenizer does, remembering the chunks it has met."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.library = Tokenizer.from_str(tokenizer)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.terminals = self.library.get_vocab_size()
        self.chunks = _ChunkIds(self.library)

    def _encode(self, text: str) -> bytes:
        if self.library.normalizer or any(special in text for special in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return self.chunks.of(text)

    def _undivided(self, texts: pa.Array) -> pa.Array:
        """Which texts can't be encoded word by word."""
        if self.library.normalizer:
            return pa.repeat(True, len(texts))
        found = pc.match_substring_regex(texts, _INNER_SPACE)
        for special in self.special:
            found = pc.or_(found, pc.match_substring(texts, special))
        return found

    def _word_ids(self, words: pa.Array) -> tuple[bytes, np.ndarray]:
        """The ids of words that follow a space and don't begin with white space, and how many each has."""
        if not len(words):
            return b"", np.zeros(0, np.int64)
        chunks = _split(" " + pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py())
        packed = [self.chunks[chunk] for chunk in chunks]
        begins = np.fromiter((chunk[0] == " " for chunk in chunks), bool, len(chunks))
        return b"".join(packed), np.add.reduceat(_sizes(packed), np.flatnonzero(begins))

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The packed ids of each text. A word that occurs in many places is looked up once."""
        if len(self.chunks) > REMEMBERED // 2:
            self.chunks.forget()
        if not len(texts):
            return []
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        undivided = self._undivided(texts)
        split = pc.split_pattern(pc.if_else(undivided, "", texts), " ")
        bounds = split.offsets.to_numpy()
        begins = pc.if_else(undivided, texts, split.values.take(pa.array(bounds[:-1])))  # no space stands before these
        coded = split.values.dictionary_encode()
        words = coded.dictionary

        white = pc.match_substring_regex(words, f"^([{_WHITE}]|$)").to_numpy(zero_copy_only=False)
        kinds = np.where(white, 2, ~pc.string_is_ascii(words).to_numpy(zero_copy_only=False))
        ascii_words, others, white_words = (words.filter(pa.array(kinds == kind)) for kind in range(3))
        single = [self.chunks.of(" " + word) for word in white_words.to_pylist()] + [self._encode(text) for text in begins.to_pylist()]
        packed, sizes = zip(self._word_ids(ascii_words), self._word_ids(others), (b"".join(single), _sizes(single)))
        sizes = np.concatenate(sizes)
        starts = np.cumsum(sizes) - sizes

        places = np.empty(len(words), np.int64)
        places[np.argsort(kinds, kind="stable")] = np.arange(len(words))
        used = places[coded.indices.to_numpy()]
        used[bounds[:-1]] = np.arange(len(words), len(sizes))
        ids = _copied(_numbers(b"".join(packed)), starts[used], sizes[used])
        ends = np.cumsum(sizes[used])[bounds[1:] - 1].tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> ByteEncoder:
    return ByteEncoder(tokenizer)


def _sorted_pairs(pairs: np.ndarray, places: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs as sorted numbers ``left * base + right``, and the place of each."""
    bits = int(places.max(initial=0)).bit_length()
    if (base * base).bit_length() + bits > 63:
        order = np.argsort(pairs, kind="stable")
        return pairs[order], places[order]
    both = np.sort(pairs << bits | places)  # one sort of plain numbers, much faster than one of places by pair
    return both >> bits, both & ((1 << bits) - 1)


def _taken(joined: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Which of the frequent pairs are replaced; ``joined`` tells whether each overlaps the next one.

    Those that overlap no more frequent pair; in a run of equal ones, every other is.
    """
    taken = np.ones(len(ranks), bool)
    taken[1:] = ~joined | (ranks[1:] <= ranks[:-1])
    taken[:-1] &= ~joined | (ranks[:-1] <= ranks[1:])
    repeats = np.flatnonzero(joined & (ranks[1:] == ranks[:-1])) + 1
    number = np.arange(len(repeats))
    first = np.maximum.accumulate(np.where(np.diff(repeats, prepend=-1) == 1, 0, number))
    taken[repeats[(number - first) % 2 == 0]] = False
    return taken


def compress(ids: np.ndarray, sizes: np.ndarray, terminals: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rules, their expansion lengths, symbols, and symbols per document.

    Rule ``i`` is the pair that symbol ``terminals + i`` stands for. No pair
    reaches over the end of a document. A pair that was rare once stays so, so
    after the first round only pairs with a new symbol are counted, and those
    that had to give way to others. Symbols keep their places until the end,
    linked to their neighbours, so that a round takes as long as it has pairs.
    """
    symbols, ends, none = ids.astype(np.int64), np.cumsum(sizes, dtype=np.int64), len(ids)
    after, before = np.arange(1, none + 2), np.arange(-1, none)
    after[ends[ends > 0] - 1] = before[ends] = before[0] = none
    rules = np.zeros((0, 2), np.int64)
    kept = np.ones(none, bool)
    begins = after <= none - 1  # where a pair begins that may be frequent
    while True:
        places = np.flatnonzero(begins)
        base = terminals + len(rules)
        pairs, places = _sorted_pairs(symbols[places] * base + symbols[after[places]], places, base)
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        counts = np.diff(starts, append=len(pairs))
        frequent = np.flatnonzero(counts >= FREQUENT)
        if not len(frequent):
            break
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
        ranks = np.repeat(np.arange(len(frequent)), counts[frequent])
        by_place = np.sort(_copied(places, starts[frequent], counts[frequent]) << 32 | ranks)
        places, ranks = by_place >> 32, by_place & 0xFFFFFFFF
        chosen = _taken(after[places[:-1]] == places[1:], ranks)
        taken, ranks = places[chosen], ranks[chosen]
        used = np.bincount(ranks, minlength=len(frequent)) > 0
        symbols[taken] = base + (np.cumsum(used) - 1)[ranks]
        made = pairs[starts[frequent[used]]]
        rules = np.concatenate([rules, np.stack([made // base, made % base], axis=1)])

        gone = after[taken]
        kept[gone] = False
        after[taken] = after[gone]
        before[after[taken]] = taken
        begins[:] = False
        begins[places] = begins[before[taken]] = True
        begins[gone] = begins[taken[after[taken] == none]] = begins[none] = False
    symbols, ends = symbols[kept], np.append(0, np.cumsum(kept))[ends]
    lengths = [1] * terminals
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    return rules, np.array(lengths[terminals:], np.int64), symbols, np.diff(ends, prepend=0)


def _replace(symbols: np.ndarray, made: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """``symbols`` with the pair of its rule in place of each one that is marked in ``made``."""
    at = np.cumsum(1 + made) - 1 - made
    out = np.empty(len(symbols) + made.sum(), np.int64)
    out[at[~made]] = symbols[~made]
    pairs = rules[symbols[made] - terminals]
    out[at[made]], out[at[made] + 1] = pairs[:, 0], pairs[:, 1]
    return out


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The ids that symbols stand for."""
    symbols = symbols.astype(np.int64)
    while (made := symbols >= terminals).any():
        symbols = _replace(symbols, made, rules, terminals)
    return symbols.astype(np.uint32)


def expand_all(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, terminals: int) -> np.ndarray:
    """Like :func:`expand`, for many symbols: each short rule is expanded once and copied to where it's used."""
    symbols = symbols.astype(np.int64)
    sizes = np.concatenate([np.ones(terminals, np.int64), lengths])
    while (long := sizes[symbols] > SHORT_RULE).any():
        symbols = _replace(symbols, long, rules, terminals)
    short = np.flatnonzero(sizes <= SHORT_RULE)
    ids = expand(short, rules, terminals)
    starts = np.zeros(len(sizes), np.int64)
    starts[short] = np.cumsum(sizes[short]) - sizes[short]
    return _copied(ids, starts[symbols], sizes[symbols])


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint32)


def ids_between(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that hold them."""
    symbols, rules = _numbers(block["symbols"]).astype(np.int64), _numbers(block["rules"]).reshape(-1, 2)
    lengths = np.concatenate([np.ones(block["terminals"], np.int64), _numbers(block["lengths"])])[symbols]
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    skipped = start - (ends[first] - lengths[first]) if start < stop else 0
    return expand(symbols[first : last + 1], rules, block["terminals"])[skipped : skipped + max(0, stop - start)]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``PART_BYTES`` of text, which bounds the memory that encoding them takes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _block(encoder: ByteEncoder, number: int, keys: list[int | None], docs: list[bytes]) -> pa.RecordBatch:
    tokens = np.array([len(x) // 4 for x in docs], np.int64)
    rules, lengths, symbols, sizes = compress(_numbers(b"".join(docs)), tokens, encoder.terminals)
    row = {"shard": TaskContext.get().partitionId(), "block": number, "first_id": keys[0], "n_tokens": int(tokens.sum())}
    row |= {"doc_ids": keys, "doc_tokens": tokens, "doc_symbols": sizes, "terminals": encoder.terminals}
    row |= {k: v.astype(np.uint32).tobytes() for k, v in (("rules", rules), ("lengths", lengths), ("symbols", symbols))}
    return pa.RecordBatch.from_pylist([row], BLOCK)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, text: str = "text", key: str = "doc_id") -> None:
    """Tokenise ``docs`` into files at ``path``; ``tokenizer`` is the content of its JSON file.

    Each document ends with ``END_ID``. A null text counts as empty, documents
    without an id come first, and those that share one follow by text.
    """
    end = np.array([END_ID], np.uint32).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, keys, packed, waiting = _encoder(tokenizer), 0, [], [], 0
        for batch in batches:
            for part in _parts(batch):
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    keys.append(doc)
                    packed.append(ids + end)
                    waiting += len(ids) // 4 + 1
                    if waiting >= BLOCK_TOKENS:
                        yield _block(encoder, number, keys, packed)
                        number, keys, packed, waiting = number + 1, [], [], 0
        if keys:
            yield _block(encoder, number, keys, packed)

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(pack, _BLOCK_COLUMNS).write.parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            rules = _numbers(block["rules"]).reshape(-1, 2).astype(np.int64)
            ids = expand_all(_numbers(block["symbols"]), rules, _numbers(block["lengths"]), block["terminals"])
            ends = np.cumsum(block["doc_tokens"])
            starts = ends - block["doc_tokens"]
            texts = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"], pa.int64()), pa.array(texts, pa.binary())],
                ["id", "start", "ids"],
            )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per stored document: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    Only the counts of blocks are summed up in order: shards one after
    another, and the blocks of each shard on their own.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("block_start")).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))
    starts = cut_lineage(starts)
    if starts.count() <= MAX_BROADCAST_BLOCKS:
        starts = F.broadcast(starts)
    located = blocks.join(starts, ["shard", "block"]).select("start", "doc_ids", "doc_tokens", "rules", "lengths", "symbols", "terminals")
    return located.mapInArrow(_unpack, "id bigint, start bigint, ids binary").withColumnRenamed("id", key)
