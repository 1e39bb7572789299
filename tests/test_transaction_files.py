"""Whole CSV files to the stored table; all files are made up for the tests."""

import csv
import io
from pathlib import Path

import pytest

from paylake.operators import ingest
from paylake.plans import catalog, jobs
from paylake.sources.log_archives import read_archives
from paylake.sources.tables import read_table
from paylake.sources.transaction_files import csv_records, file_records

HEADER = "order_id,user_id,amount,ts,status,note"
LONG_NOTE = "x" * 1100


def row(order: int | str, amount: str = "5.00", note: str = "") -> str:
    return f"{order},7,{amount},2026-05-01 10:00:00,failed,{note}"


def test_csv_records():
    text = 'a,"b ""c"", d",\r\n\n"line\r\n\nbreak","",\n\nlast,'
    assert list(csv_records(text)) == [["a", 'b "c", d', None], ["line\r\n\nbreak", "", None], ["last", None]]
    assert list(csv_records("")) == list(csv_records("\n\r\n")) == []
    assert list(csv_records('""\n')) == [[""]]


@pytest.mark.parametrize("text", ['a,"cut off\n', '"a"b,c', 'a"b', "a\rb", '"a""'])
def test_text_that_is_not_csv(text):
    with pytest.raises(ValueError):
        list(csv_records(text))


def write(folder: Path, **files: str) -> None:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())


def test_load_from_a_folder(spark, scratch_dir):
    source, table, outcomes = Path(scratch_dir, "landing"), scratch_dir + "/table", scratch_dir + "/outcomes"
    quoted = f'"{LONG_NOTE}\n{row(99)}\n"'
    write(
        source,
        a="\r\n".join([HEADER, "", row(1, note=quoted), "2,7,1.005,2026-05-01", row(1, "9.00")]),
        b=f"note,status,ts,amount,user_id,order_id\n{LONG_NOTE},,,3,8,3\n,failed,,4,8,2\n",
        cut="\n".join([HEADER, row(10), row(11, note=f'"{LONG_NOTE}')]),
        header_only=f"{HEADER},{LONG_NOTE}\n",
        invalid="\n".join([HEADER, row(12, note=LONG_NOTE), row(13, "2000.01")]),
        lacking=f"order_id,user_id,amount,ts\n13,1,1,2026-05-01\n{LONG_NOTE}",
        long="\n".join([HEADER, row(14, note=LONG_NOTE + ",")]),
        twice="\n".join([HEADER + ",status", row(15, note=LONG_NOTE)]),
        small="\n".join([HEADER, row(16)]),
    )
    assert jobs.load_transaction_files(spark, str(source), table, outcomes) == {"rows_inserted": 3, "batches_loaded": 2, "batches_refused": 7}
    stored = {r.order_id: (r.user_id, str(r.amount), r.status) for r in spark.read.parquet(table).collect()}
    assert stored == {1: (7, "5.00", "failed"), 2: (7, "1.01", None), 3: (8, "3.00", None)}
    reasons = {Path(r.path).stem: r.reason for r in spark.read.parquet(outcomes).collect()}
    assert reasons == {
        "a": None, "b": None, "cut": "malformed", "header_only": "no_rows", "invalid": "invalid_rows",
        "lacking": "wrong_columns", "long": "long_record", "twice": "wrong_columns", "small": "too_small",
    }
    assert jobs.load_transaction_files(spark, str(source), table, outcomes)["rows_inserted"] == 0
    assert spark.read.parquet(table).count() == 3


def test_no_files(spark):
    none = spark.createDataFrame([], "path string, content string")
    assert ingest.file_outcomes(none, file_records(none)).collect() == []


def test_records_equal_those_of_the_csv_module(spark, sf_small):
    """Files of the table folder that are read whole have the records that Python's reader finds."""
    files = read_table(spark, sf_small, "txn_files")
    found = file_records(files).toPandas()
    refused = set(found[found.refused.notna()].file_name)
    checked = 0
    for path, content in files.collect():
        if path not in refused:
            expected = [r for r in csv.DictReader(io.StringIO(content, newline="")) if any(r.values())]
            mine = found[found.file_name == path].sort_values("line_no")
            assert mine.line_no.tolist() == list(range(1, len(expected) + 1))
            for column in ("order_id", "user_id", "amount", "ts", "status"):
                assert [x or "" for x in mine[column]] == [r[column] or "" for r in expected]
            checked += len(expected)
    assert checked > 0


def test_loaded_rows_are_new(spark, sf_small):
    inserted = catalog.load_transaction_files(spark, sf_small)
    assert inserted.columns == ["order_id", "user_id", "amount", "ts", "status", "path", "record_no"]
    ids = [r.order_id for r in inserted.select("order_id").collect()]
    stored = {r.order_id for r in read_table(spark, sf_small, "txn_store").select("order_id").collect()}
    assert ids and len(ids) == len(set(ids)) and not stored & set(ids)


def test_flags_that_a_load_changes(spark, scratch_dir):
    source, table, changes = Path(scratch_dir, "landing"), scratch_dir + "/table", scratch_dir + "/changes"
    write(source, a="\n".join([HEADER, row(1, note=LONG_NOTE)]))
    jobs.load_transaction_files(spark, str(source), table)
    # Four more failures the next day: 4 of a mean of 2.5. The first day's own flag stays.
    later = [row(n, note=LONG_NOTE).replace("05-01", "05-02") for n in range(2, 6)]
    write(source, b="\n".join([HEADER, *later]))
    files = read_archives(spark, str(source))
    assert jobs.load_files_and_compare_flags(spark, files, table, changes)["rows_inserted"] == 4
    found = [(r.transaction_date.day, *tuple(r)[1:]) for r in spark.read.parquet(changes).collect()]
    assert found == [(2, "failed", 0, 4, "NORMAL", "HIGH_ANOMALY")]
    assert jobs.load_files_and_compare_flags(spark, files, table, changes)["rows_inserted"] == 0
    assert spark.read.parquet(changes).count() == 0
