"""Lines of gzip log files that arrive as whole files, refusing damaged ones.

Spark's text reader fails a whole job on one damaged archive and reads bytes
that are not UTF-8 as other characters. Here each file is judged on its own.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES = pa.schema({"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string(), "refused": pa.string()})
_BATCH_LINES = 10_000


def read_archives(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Files at or below ``location`` as ``path, content``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(location).select("path", "content")


def _lines(content: bytes) -> Iterator[str]:
    with io.TextIOWrapper(gzip.GzipFile(fileobj=io.BytesIO(content)), encoding="utf-8") as text:
        for line in text:
            yield line.removesuffix("\n")


def _refusal(content: bytes | None) -> str | None:
    if not content:
        return "empty"
    try:
        for _ in _lines(content):
            pass
    except UnicodeDecodeError:
        return "not_utf8"
    except (EOFError, OSError, zlib.error):
        return "not_gzip"
    return None


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            name, packed = path.as_py(), content.as_py()
            if reason := _refusal(packed):
                yield pa.RecordBatch.from_pylist([{"file_name": name, "refused": reason}], LINES)
                continue
            numbered = enumerate(_lines(packed), 1)
            while rows := [{"file_name": name, "line_no": n, "line": line} for n, line in islice(numbered, _BATCH_LINES)]:
                yield pa.RecordBatch.from_pylist(rows, LINES)


def archive_lines(files: DataFrame) -> DataFrame:
    """``path, content`` files as ``file_name, line_no, line, refused``, one row per line.

    LF, CR or CRLF ends a line. A file that is not complete gzip data or not
    UTF-8 gives one row that holds the reason in ``refused`` and no line. Each
    file is unpacked as a stream, first to judge it and then for its lines, so
    a task holds no more than its packed bytes.
    """
    return files.select(F.col("path"), F.col("content")).mapInArrow(
        _unpack, "file_name string, line_no bigint, line string, refused string"
    )
