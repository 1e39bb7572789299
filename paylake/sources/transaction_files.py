"""Records of CSV transaction files that arrive as whole files, refusing unusable ones.

Spark's CSV reader gives no record numbers and reads a file that is cut off
inside a quoted field as if it were complete. Here each file is judged on its
own, so that its records load all or not at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.landing import RAW_COLUMNS

LEAST_BYTES = 1024
RECORDS = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), *((c, pa.string()) for c in RAW_COLUMNS), ("refused", pa.string())])
_BATCH_RECORDS = 10_000
_FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"|([^",\r\n]*+))(,|\r?\n|\Z)')


def csv_records(text: str) -> Iterator[list[str | None]]:
    """Records of RFC 4180 text; an unquoted empty field is None and an empty line no record.

    Raises ``ValueError`` where the text breaks the format.
    """
    at, fields = 0, []
    while at < len(text) or fields:
        found = _FIELD.match(text, at)
        if not found:
            raise ValueError(f"no CSV field at character {at}")
        quoted, plain, end = found.groups()
        fields.append((plain or None) if quoted is None else quoted.replace('""', '"'))
        at = found.end()
        if end != ",":
            if fields != [None]:
                yield fields
            fields = []


def _rows(content: bytes | None, least_bytes: int) -> Iterator[dict]:
    """The file's records, or those before the fault and then the reason to refuse the file."""
    if len(content or b"") < least_bytes:
        yield {"refused": "too_small"}
        return
    try:
        records = csv_records(content.decode())
        header = next(records, [])
        if any(header.count(column) != 1 for column in RAW_COLUMNS):
            yield {"refused": "wrong_columns"}
            return
        places = {column: header.index(column) for column in RAW_COLUMNS}
        for number, fields in enumerate(records, 1):
            if len(fields) > len(header):
                yield {"refused": "long_record"}
                return
            yield {"line_no": number} | {column: fields[i] for column, i in places.items() if i < len(fields)}
    except ValueError:
        yield {"refused": "malformed"}


def file_records(files: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``path, content`` files as landed lines: ``file_name, line_no``, the five columns as text, ``refused``.

    ``line_no`` numbers a file's data records from 1. Columns are found by
    their names in the header, in any order. A file that is too small, not
    UTF-8, not complete CSV, has a record longer than its header or lacks or
    repeats a column has one row with the reason in ``refused``. A file with
    a header alone has no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name, rows = {"file_name": path.as_py()}, _rows(content.as_py(), least_bytes)
                while part := [name | row for row in islice(rows, _BATCH_RECORDS)]:
                    yield pa.RecordBatch.from_pylist(part, RECORDS)

    columns = ", ".join(f"{column} string" for column in RAW_COLUMNS)
    return files.select("path", F.col("content").cast("binary")).mapInArrow(
        parse, f"file_name string, line_no bigint, {columns}, refused string"
    )
