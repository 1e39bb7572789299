"""Load-side reports against plain-Python versions on the small and odd tables."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from compare import as_bag, diff
from paylake.operators import ingest
from paylake.operators import landing as Lnd
from paylake.operators.transactions import daily_transaction_summary
from paylake.plans import catalog, tables
from test_landing import py_amount, py_int, py_rules, py_ts


@pytest.fixture(scope="module", params=["sf_tiny", "sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_lines(folder):
    lines = {}
    for r in rows_of(folder, "txn_landing"):
        lines.setdefault((r["file_name"], r["line_no"]), r)
    return lines


def check(got, expected):
    got = [tuple(r) for r in got]
    assert as_bag(got) == as_bag(expected), diff(expected, got)


def test_late_transactions(spark, folder):
    expected = []
    for (f, n), r in distinct_lines(folder).items():
        ts = py_ts(r["ts"])
        m = re.search(r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", f)
        if ts is None or not m:
            continue
        try:
            fd = dt.date.fromisoformat(m.group(1))
        except ValueError:
            continue
        late = (fd - ts.date()).days
        if late > 1:
            expected.append((f, n, ts, fd, late))
    check(Lnd.late_transactions(spark.read.parquet(f"{folder}/txn_landing.parquet")).collect(), expected)


def test_conflicting_redeliveries(spark, folder):
    stored = {r["order_id"]: r for r in rows_of(folder, "txn_store")}
    expected = []
    for (f, n), r in distinct_lines(folder).items():
        oid = py_int(r["order_id"])
        if oid is None or oid not in stored:
            continue
        s = stored[oid]
        cast = {"user_id": py_int(r["user_id"]), "amount": py_amount(r["amount"]), "ts": py_ts(r["ts"]), "status": r["status"]}
        differing = [
            c for c in ("user_id", "amount", "ts", "status") if (r[c] is not None and cast[c] is None) or cast[c] != s[c]
        ]
        if differing:
            expected.append((f, n, oid, differing))
    landing = spark.read.parquet(f"{folder}/txn_landing.parquet")
    store = spark.read.parquet(f"{folder}/txn_store.parquet")
    check(Lnd.conflicting_redeliveries(landing, store).collect(), expected)


def brute_outcomes(folder):
    min_kb = {}
    for m in rows_of(folder, "batch_manifest"):
        if m["kind"] == "transactions":
            min_kb[m["path"]] = min(min_kb.get(m["path"], m["min_size_kb"]), m["min_size_kb"])
    sizes = {r["path"]: r["size_bytes"] for r in rows_of(folder, "file_listing")}
    lines = distinct_lines(folder)
    by_file = {}
    for (f, n), r in lines.items():
        by_file.setdefault(f, []).append((n, r))
    outcomes = {}
    for path in sorted(min_kb):
        size, file_lines = sizes.get(path), by_file.get(path, [])
        if size is None or size == 0:
            reason = "file_missing_or_empty"
        elif size < min_kb[path] * 1024:
            reason = "file_too_small"
        elif not file_lines:
            reason = "no_rows"
        elif any(py_rules(r) for _, r in file_lines):
            reason = "invalid_rows"
        else:
            reason = None
        outcomes[path] = [len(file_lines), "refused" if reason else "loaded", reason, 0]
    stored = {r["order_id"] for r in rows_of(folder, "txn_store")}
    seen = set()
    for path in sorted(p for p, o in outcomes.items() if o[1] == "loaded"):
        for _, r in sorted(by_file[path], key=lambda x: x[0]):
            oid = py_int(r["order_id"])
            if oid in seen:
                continue
            seen.add(oid)
            if oid not in stored:
                outcomes[path][3] += 1
    return [(p, *o) for p, o in outcomes.items()]


def test_batch_load_outcomes(spark, folder):
    check(catalog.batch_load_outcomes(spark, folder).collect(), brute_outcomes(folder))
    inserted = sum(o[4] for o in brute_outcomes(folder))
    assert catalog.load_transactions(spark, folder).count() == inserted


def test_refreshed_summary_equals_summary_after_load(spark, folder):
    manifest, listing, landed, store = (
        spark.read.parquet(f"{folder}/{t}.parquet") for t in ("batch_manifest", "file_listing", "txn_landing", "txn_store")
    )
    after = store.unionByName(ingest.rows_to_insert(manifest, listing, landed, store).select(*tables.TXN_COLUMNS))
    expected = daily_transaction_summary(after).collect()
    got = catalog.refresh_daily_summary_after_load(spark, folder).collect()
    assert got == expected


def test_table_status(spark, folder, scratch_dir):
    got = catalog.transaction_table_status(spark, folder).collect()
    assert [tuple(r) for r in got] == [("populated", len(rows_of(folder, "txn_store")))]
    assert [tuple(r) for r in tables.table_status(spark, scratch_dir + "/none").collect()] == [("absent", None)]
    spark.read.parquet(f"{folder}/txn_store.parquet").limit(0).write.parquet(scratch_dir + "/empty")
    assert [tuple(r) for r in tables.table_status(spark, scratch_dir + "/empty").collect()] == [("empty", 0)]


def test_stored_ids_filtered_by_broadcast_candidates(spark, folder):
    manifest, listing, landed, store = (
        spark.read.parquet(f"{folder}/{t}.parquet") for t in ("batch_manifest", "file_listing", "txn_landing", "txn_store")
    )
    candidates = ingest.first_rows_of_accepted_batches(manifest, listing, landed)
    plain = ingest.exclude_stored(candidates, store).collect()
    filtered = ingest.exclude_stored(candidates, store, broadcast_ids=True)
    assert as_bag(filtered.collect()) == as_bag(plain)
    assert as_bag(plain) == as_bag(ingest.rows_to_insert(manifest, listing, landed, store).collect())
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [order_id" in plan and "LeftSemi" in plan
