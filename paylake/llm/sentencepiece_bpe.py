"""Encode and decode texts with a SentencePiece BPE model.

BPE leaves exactly one possible last token for every prefix of a text. The
encoder finds it from left to right: an Aho-Corasick automaton names the
pieces that end at a position, and the one whose start fits onto the last
token found there is the answer. Whether two tokens can stand side by side
follows from undoing their merges. Reading the table backwards gives the ids.
This takes time in proportion to the length of a text, also without spaces.

Pieces never reach over the end of a word, and only runs of spaces join, so a
text is encoded word by word, and a task remembers the words it has met.
"""

from __future__ import annotations

import gc
import math
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
#: Words that a task remembers, and the length up to which it does.
REMEMBERED, LONGEST = 400_000, 40

_NORMAL = 1
#: Letters, other characters, spaces and line breaks: no piece has two of them, but for spaces in front.
_PARTS = re.compile(f"{SPACE}*(?:[^\\W\\d_²³¹]+|(?:(?![{SPACE}\n])[\\W\\d_²³¹])+)|{SPACE}+|\n")


class Encoder:
    """Encodes like the library does, from the model's bytes.

    For BPE models with byte fallback that leave texts as they are, apart
    from spaces, and put a space in front.
    """

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if trainer.model_type != trainer.BPE or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not (norm.add_dummy_prefix and trainer.byte_fallback):
            raise ValueError("only BPE models with byte fallback and plain normalisation are supported")
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.bytes_at = next(i for i, p in enumerate(proto.pieces) if p.piece == "<0x00>")
        if any(len(_PARTS.findall(piece)) > 1 or piece.strip(SPACE) and piece.startswith(SPACE * 2) for piece in self.ids):
            raise ValueError("the model has pieces that reach over the end of a word")
        if any(char not in self.ids or char == "\n" for piece in self.ids for char in piece):
            raise ValueError("the model has pieces of characters that it lacks")
        self.runs = {piece for piece in self.ids if not piece.strip(SPACE)}
        self._learn_merges({p.piece: p.score for p in proto.pieces if p.piece in self.ids and p.piece not in self.runs or p.piece == SPACE})
        self.packed = {piece: array("I", [i]).tobytes() for piece, i in self.ids.items()}
        self.known: dict[str, bytes] = {}

    def _learn_merges(self, scores: dict[str, float]) -> None:
        """When each piece is merged, from which two parts; pieces that no merge reaches are left out."""
        self.made = {piece: 0 for piece in scores if len(piece) == 1}
        self.parts: dict[str, tuple[str, str]] = {}
        order = sorted((piece for piece in scores if len(piece) > 1), key=lambda piece: -scores[piece])
        later = {piece: i + 1 for i, piece in enumerate(order)}
        self.when = later | self.made
        for piece in sorted(order, key=len):
            for i in range(1, len(piece)):
                left, right = piece[:i], piece[i:]
                if left in self.made and right in self.made and self._stay_apart(left, right, later[piece]):
                    self.parts[piece], self.made[piece] = (left, right), later[piece]
                    break
        self.automaton = ahocorasick.Automaton()
        for piece in self.made:
            self.automaton.add_word(piece, (len(piece), piece, {}))  # the last: which pieces it fits behind
        self.automaton.make_automaton()

    def _stay_apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Whether merging leaves these neighbours as they are before merge number ``until``.

        Undoes the merges that made them, latest first. At each step the two
        pieces at the border must not have merged before the next one was made.
        """
        while True:
            if self.when.get(left + right, math.inf) < until:
                return False
            a, b = self.made[left], self.made[right]
            if not a and not b:
                return True
            if a > b:
                until, left = a, self.parts[left][1]
            else:  # of equal merges the left one comes first, so one across the border would win
                until, right = b + 0.5, self.parts[right][0]

    def _pieces(self, word: str) -> list[str]:
        """The pieces of a text without runs of spaces; characters that the model lacks stand alone."""
        last: list[str | None] = [None] * (len(word) + 1)
        for end, (size, piece, fits) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is not None:
                    fit = fits.get(before)
                    if fit is None:
                        fit = fits[before] = self._stay_apart(before, piece)
                    if not fit:
                        continue
                last[end] = piece
        found, at = [], len(word)
        while at:
            piece = last[at] or word[at - 1]
            found.append(piece)
            at -= len(piece)
        found.reverse()
        return found

    def _spaces(self, count: int) -> list[str]:
        """Runs of spaces merge last, always the leftmost pair that the model has."""
        done: list[str] = []
        for _ in range(count):
            done.append(SPACE)
            while len(done) > 1 and done[-2] + done[-1] in self.runs:
                done[-2:] = [done[-2] + done[-1]]
        return done

    def _pack(self, pieces: Iterable[str]) -> bytes:
        return b"".join([self.packed.get(piece) or self._bytes(piece) for piece in pieces])

    def _bytes(self, char: str) -> bytes:
        """A character that the model lacks, as one id for each of its bytes."""
        return array("I", [self.bytes_at + byte for byte in char.encode()]).tobytes()

    def _part(self, part: str) -> bytes:
        packed = self.known.get(part)
        if packed is None:
            spaces = len(part) - len(part.lstrip(SPACE))
            pieces = self._pieces(part[max(0, spaces - 1) :]) if spaces < len(part) else []
            if pieces and pieces[0] == SPACE:
                pieces = self._spaces(spaces) + pieces[1:]
            elif spaces > 1 or not pieces:
                pieces = self._spaces(spaces - bool(pieces)) + pieces
            packed = self._pack(pieces)
            if len(part) <= LONGEST:
                self.known[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text with begin and end, as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        body = b""
        if text:
            body = b"".join(map(self._part, _PARTS.findall(SPACE + text.replace(" ", SPACE))))
        return array("I", [self.begin]).tobytes() + body + array("I", [self.end]).tobytes()


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """Built once in the life of a Python worker; its tables are no garbage to look through."""
    encoder = Encoder(model)
    gc.freeze()
    return encoder


@lru_cache(maxsize=1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode(text: Column, model: bytes) -> Column:
    """Binary column of packed ids; a null text counts as empty."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        return pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of a column of packed ids, by the library's own decoder; null stays null."""

    @F.arrow_udf("string")
    def text(packed: pa.Array) -> pa.Array:
        library = _library(model)
        return pa.array([None if x is None else library.decode(array("I", x).tolist()) for x in packed.to_pylist()], pa.string())

    return text(ids)


def read_model(path: str) -> bytes:
    """A model file as bytes; they travel with the tasks, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, ``ids`` (packed, with begin and end) and ``decoded``.

    A null text counts as empty and decodes to an empty one. Rows with equal
    ids or texts repeat, and an empty table gives no rows.
    """
    encoded = docs.select(F.col(key), encode(F.col(text), model).alias("ids"))
    return encoded.withColumn("decoded", decode(F.col("ids"), model))
