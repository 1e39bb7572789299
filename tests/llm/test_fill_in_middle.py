"""Rearranged documents against a plain version that works on whole strings."""

from __future__ import annotations

import re
from hashlib import sha256

from cases import ODD_TEXTS, documents, small_documents

from paylake.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKED = ["has <P> inside", "ends with <", "S> starts and ends <", "a <S", "<M", "< P > is none", " white space first and last \t"]
LONG = [" ".join(map(str, range(30_000))), "x" * 300_000, "word  " * 9_000, " " * 10_000]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def rearranged(key, text):
    text = text or ""
    units = UNIT.findall(text)
    draws = digest(f"42:{'' if key is None else key}")
    h1, h2, h3, h4 = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return (key, n, "plain", None, None, text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return (key, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (key, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    pieces = fim.rearranged_pieces(docs)
    expected = [rearranged(*row) for row in rows]
    found = [tuple(r)[1:] for r in fim.round_trip(pieces).collect()]
    assert sorted(found, key=repr) == sorted(
        [(*out[:-1], digest(out[-1]), digest(text or "")) for out, (_, text) in zip(expected, rows)], key=repr
    )
    texts = [tuple(r) for r in fim.training_texts(pieces).collect()]
    assert sorted(texts, key=repr) == sorted([(out[0], out[2], out[5]) for out in expected], key=repr)
    return {out[2] for out in expected}


def test_given_documents(spark, sf_tiny):
    assert check(small_documents(spark, sf_tiny)) == {"plain", "spm", "psm"}


def test_odd_and_long_texts(spark):
    # Every text comes with many ids, so that it is cut in several ways.
    assert check(documents(spark, (ODD_TEXTS + MARKED + LONG) * 6)) == {"plain", "spm", "psm"}


def test_an_empty_table_gives_no_rows(spark):
    assert fim.round_trip(fim.rearranged_pieces(documents(spark, []))).collect() == []


def test_documents_are_shuffled_once(spark):
    plan = fim.round_trip(fim.rearranged_pieces(documents(spark)))._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("Exchange") == 1
