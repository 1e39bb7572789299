"""Rearrange documents so that a model learns to fill in their middle.

A document is cut into units (a word with the white space before it) at two
places drawn from its id. Prefix, middle and suffix are then written with
marks in the order ``<P> prefix <S> suffix <M> middle`` or
``<S> suffix <P> prefix <M> middle``; half of the documents stay as they are.

The cut parts travel as pieces of a bounded number of units, keyed by document
and place in the output. Sorting each task's rows by that key puts the outputs
together, and a task reads them as a stream: it holds one piece at a time, not
one document. Sorting the written pieces again, by their place in the original,
restores the text, for which no second shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
#: Percentage of documents that are rearranged, and of those, that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
UNITS = 4096
PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
#: A part's place in the original, by the mark before it.
_PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Rows and bytes of pieces that a task hands over at once.
_ROWS, _BYTES = 2048, 1 << 24

_DOCUMENT = {"row": pa.int64(), "id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
_PIECES = pa.schema(_DOCUMENT | {"place": pa.int32(), "piece": pa.binary()})
_WRITTEN = pa.schema(_DOCUMENT | {"part": pa.int32(), "place": pa.int32(), "piece": pa.binary(), "output_sha256": pa.string()})
_COLUMNS = "row bigint, id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where the units of a UTF-8 text end, by bytes; white space at its end is a unit of its own."""
    white = (text == 32) | ((text >= 9) & (text <= 13))
    last = ~white
    last[:-1] &= white[1:]
    last[-1:] = True
    return np.flatnonzero(last) + 1


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _draws(key: int | None, seed: int) -> list[int]:
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _rearranged(text: bytes, key: int | None, seed: int) -> tuple[tuple, list[bytes]]:
    """A document's ``n, form, prefix_chars, middle_chars`` and its pieces in the order of the output."""
    data = np.frombuffer(text, np.uint8)
    ends = np.concatenate([[0], unit_ends(data)])
    n = len(ends) - 1
    one, two, rearrange, order = _draws(key, seed)

    def pieces(first: int, last: int) -> list[bytes]:
        cuts = [*range(first, last, UNITS), last]
        return [text[ends[a] : ends[b]] for a, b in zip(cuts, cuts[1:])]

    if not n or any(mark in text for mark in _PLACES) or rearrange % 100 >= REARRANGED:
        return (n, "plain", None, None), pieces(0, n) or [b""]
    first, second = sorted((one % (n + 1), two % (n + 1)))
    prefix, suffix = [PREFIX, *pieces(0, first)], [SUFFIX, *pieces(second, n)]
    form, start = ("spm", suffix + prefix) if order % 100 < SUFFIX_FIRST else ("psm", prefix + suffix)
    chars = _characters(data[: ends[first]]), _characters(data[ends[first] : ends[second]])
    return (n, form, *chars), [*start, MIDDLE, *pieces(first, second)]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), schema)], schema=schema)


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting, size, piece = [], 0, schema.get_field_index("piece")
    for row in rows:
        waiting.append(row)
        size += len(row[piece] or b"")
        if len(waiting) == _ROWS or size > _BYTES:
            yield _batch(waiting, schema)
            waiting, size = [], 0
    if waiting:
        yield _batch(waiting, schema)


def rearranged_pieces(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """The documents' outputs as pieces, each document in one task and in order.

    Columns: ``row`` (a number for each row of ``docs``), ``id``, ``n`` (units),
    ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars``, ``middle_chars``
    (null if plain), ``place`` and ``piece`` (UTF-8). A null text counts as
    empty and gives one empty piece. Rows with equal ids are cut at the same
    draws and stay apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for row, name, content in zip(*(column.to_pylist() for column in batch.columns)):
                    about, pieces = _rearranged(content or b"", name, seed)
                    for place, piece in enumerate(pieces):
                        yield row, name, *about, place, piece

        return _batched(rows(), _PIECES)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(cut, f"{_COLUMNS}, place int, piece binary").repartition("row").sortWithinPartitions("row", "place")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output as its pieces pass, and give the pieces their place in the original by form and marks."""

    def rows() -> Iterator[tuple]:
        about, digest, part = None, None, 0
        for *now, place, piece in _documents(batches):
            if about is None or now[0] != about[0]:
                if about:
                    yield *about, -1, 0, None, digest.hexdigest()
                about, digest, part = now, sha256(), 0
            digest.update(piece)
            if now[3] != "plain" and piece in _PLACES:
                part = _PLACES[piece]
            else:
                yield *now, part, place, piece, None
        if about:
            yield *about, -1, 0, None, digest.hexdigest()

    return _batched(rows(), _WRITTEN)


_RESULT = pa.schema({**_DOCUMENT, "output_sha256": pa.string(), "restored_sha256": pa.string()})


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each original as its pieces pass; a document's first row brings the digest of its output."""
    done: list[tuple] = []
    about, output, digest = None, None, None
    for *now, part, _, piece, written in _documents(batches):
        if part < 0:
            if about:
                done.append((*about, output, digest.hexdigest()))
            about, output, digest = now, written, sha256()
        else:
            digest.update(piece)
        if len(done) == _ROWS:
            yield _batch(done, _RESULT)
            done = []
    if about:
        yield _batch([*done, (*about, output, digest.hexdigest())], _RESULT)


def round_trip(pieces: DataFrame) -> DataFrame:
    """Digests of each output and of the text restored from it, with the document's columns.

    ``pieces`` comes from :func:`rearranged_pieces`.
    """
    written = pieces.mapInArrow(_write, f"{_COLUMNS}, part int, place int, piece binary, output_sha256 string")
    # The rows of a document are in one task already, so this sorts without a shuffle.
    return written.sortWithinPartitions("row", "part", "place").mapInArrow(_restore, f"{_COLUMNS}, output_sha256 string, restored_sha256 string")


def training_texts(pieces: DataFrame) -> DataFrame:
    """The outputs as ``id, form, text``, one row for each document."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"id": pa.int64(), "form": pa.string(), "text": pa.string()})
        about, parts = None, []
        for now in _documents(batches):
            if about and now[0] != about[0]:
                yield _batch([(about[1], about[3], b"".join(parts).decode())], schema)
                parts = []
            about = now
            parts.append(now[-1])
        if about:
            yield _batch([(about[1], about[3], b"".join(parts).decode())], schema)

    return pieces.mapInArrow(join, "id bigint, form string, text string")

