"""Inclusion proofs against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paylake.llm import merkle_manifest as manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def dataset_root(rows: list[tuple]) -> str:
    groups: dict = {}
    for key, group, text in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, digest(value(key), value(group), value(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    return tree_root([tree_root([leaf for *_, leaf in sorted(groups[g])]) for g in names])


def prove(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return manifest.inclusion_proofs(docs.withColumn("leaf", manifest.row_digest("doc_id", "lang", "text")))


ODD = [(3, "é", "x"), (1, None, None), (2, "", ""), (2, "", ""), (None, "a", "ü\n"), (9, "a", "long " * 50_000), (4, "*", "=")]
CASES = {
    "one row": [(7, "en", "only")],
    "full runs and one more": [(i, "en" if i % 5 else "de", f"text {i}") for i in range(0, 650, 2)],
    "over several subtrees": [(i * 3, "en" if i % 9 else None, str(i)) for i in range(9_500)],
    "odd rows": ODD,
    "many groups": [(i, f"g{i}", "same") for i in range(80)],
}


@pytest.mark.parametrize("name", CASES)
def test_every_row_leads_to_the_root(spark, name):
    rows = CASES[name]
    proofs = prove(spark, rows)
    found = proofs.select("root", manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == {(dataset_root(rows),) * 2}


def test_another_row_does_not_lead_to_the_root(spark):
    forged = manifest.folded(manifest.row_digest(F.lit(1), F.lit("en"), F.lit("forged")), F.col("proof"))
    proofs = prove(spark, [(i, "en", str(i)) for i in range(100)])
    assert proofs.filter(forged == F.col("root")).isEmpty()


def test_other_columns_pass_through_and_may_have_any_name(spark):
    rows = spark.createDataFrame([(1, "en", "a", 5, 6)], "doc_id long, lang string, leaf string, place int, tree int")
    assert manifest.inclusion_proofs(rows).select("place", "tree", "proof").first() == (5, 6, [])


def test_an_empty_table_gives_no_rows(spark):
    assert prove(spark, []).collect() == []
