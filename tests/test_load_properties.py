"""Properties of the load on generated batches: idempotent, unique keys, whole-batch refusal, partition-blind."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import as_bag
from paylake.operators import ingest
from paylake.plans.tables import TXN_COLUMNS, TXN_SCHEMA

LANDING = "file_name string, line_no bigint, order_id string, user_id string, amount string, ts string, status string, channel string"
MANIFEST = "batch_id bigint, path string, kind string, expected_at timestamp_ntz, min_size_kb bigint"
LISTING = "path string, size_bytes bigint, modified_at timestamp_ntz"

# Made-up field values: mostly valid, some that break a rule.
ids = st.sampled_from(["1", "2", "3", "4", "5", " 6", "x", None])
amounts = st.sampled_from(["10.00", "0", "2000", "5.005", "2000.01", "-1", "abc", None])
times = st.sampled_from(["2026-03-01 10:00:00", "2026-03-02T00:00:00Z", "2026-03-02", "bad", None])
statuses = st.sampled_from(["completed", "failed", "pending", "", None, "y" * 21])
line = st.tuples(ids, st.sampled_from(["7", "8", None, "z"]), amounts, times, statuses)
batch = st.lists(line, min_size=0, max_size=6)


def frames(spark, batches, sizes):
    landed, manifest, listing = [], [], []
    for b, lines in enumerate(batches):
        path = f"landing/transactions/dt=2026-03-0{b + 1}/batch-{b:07d}.csv"
        manifest.append((b, path, "transactions", dt.datetime(2026, 3, b + 1, 2), 1))
        if sizes[b] is not None:
            listing.append((path, sizes[b], dt.datetime(2026, 3, b + 1, 1)))
        for n, (oid, uid, amt, ts, status) in enumerate(lines):
            row = (path, n + 2, oid, uid, amt, ts, status, None)
            landed.append(row)
            if n % 3 == 0:
                landed.append(row)  # an exact copy of the line
    return (
        spark.createDataFrame(manifest, MANIFEST),
        spark.createDataFrame(listing, LISTING),
        spark.createDataFrame(landed, LANDING),
    )


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    batches=st.lists(batch, min_size=1, max_size=3),
    sizes=st.lists(st.sampled_from([None, 0, 100, 4096]), min_size=3, max_size=3),
    stored_ids=st.sets(st.integers(1, 6), max_size=3),
)
def test_load_properties(spark, batches, sizes, stored_ids):
    manifest, listing, landed = frames(spark, batches, sizes)
    store = spark.createDataFrame(
        [(i, 7, Decimal("1.00"), dt.datetime(2026, 1, 1), "completed") for i in sorted(stored_ids)], TXN_SCHEMA
    ).select(*TXN_COLUMNS)
    rows = ingest.rows_to_insert(manifest, listing, landed, store).collect()
    keys = [r.order_id for r in rows]
    # Keys stay unique, and none of them was stored already.
    assert len(keys) == len(set(keys)) and not set(keys) & stored_ids
    # Loading again after the first load inserts nothing.
    after = store.unionByName(spark.createDataFrame([tuple(r[c] for c in TXN_COLUMNS) for r in rows], TXN_SCHEMA))
    assert ingest.rows_to_insert(manifest, listing, landed, after).count() == 0
    # Refused batches contribute no rows; loaded batches contribute only valid lines.
    outcomes = {r.path: r for r in ingest.batch_outcomes(manifest, listing, landed).collect()}
    assert all(outcomes[r.file_name].outcome == "loaded" for r in rows)
    assert sum(o.lines for o in outcomes.values()) == landed.dropDuplicates(["file_name", "line_no"]).count()
    # The answer does not depend on how the input is partitioned.
    spread_rows = ingest.rows_to_insert(manifest, listing, landed.repartition(5), store.repartition(3)).collect()
    assert as_bag(spread_rows) == as_bag(rows)
