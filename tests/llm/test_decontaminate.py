import random
import re

import pytest

from cases import documents, small_documents
from paylake.llm import decontaminate


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = []
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.append((item, tuple(words[i : i + 10])))
    sizes = {len(w) for _, w in windows}
    out = {}
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        places = {}
        for size in sizes:
            for i in range(len(words) - size + 1):
                places.setdefault(tuple(words[i : i + size]), []).append(i)
        for item, window in windows:
            for i in places.get(window, []):
                hit |= {*range(i, i + len(window))}
                found.add(str(item))
        out[doc] = (len(words), len(hit), len(found), sorted(found), bool(hit))
    return out


def found(docs, items, spark):
    items = spark.createDataFrame(items, "item_id bigint, text string")
    return {r.doc_id: tuple(r)[1:] for r in decontaminate.benchmark_overlap(docs, items).collect()}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_given_tables_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = small_documents(spark, folder)
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert found(docs, items, spark) == expected([(r.doc_id, r.text) for r in docs.collect()], items)


def test_few_words_repeated_and_short_items(spark):
    """A vocabulary of three words makes ties, overlaps and repeats common."""
    rng = random.Random(5)

    def line(n):
        return " ".join(rng.choice(["Ab", "b2", "ç"]) for _ in range(n))

    items = [(i, line(n)) for i, n in enumerate([1, 2, 3, 5, 5, 7, 9, 10, 11, 14, 30])] + [(20, None), (21, ""), (22, "?!"), (3, line(12))]
    texts = [line(rng.randrange(60)) for _ in range(150)] + [None, "", "AB"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for chosen in (items, items[5:], items[7:], items[:1], []):
        assert found(docs, chosen, spark) == expected(enumerate(texts), chosen)


def test_a_full_bitmap_and_a_joined_benchmark_change_nothing(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    items = [(i, " ".join(texts[i].split()[i : i + 9 + i % 5])) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    monkeypatch.setattr(decontaminate, "BITMAP_BITS", 64)
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_WINDOWS", 0)
    assert found(docs, items, spark) == expected(enumerate(texts), items)


def test_odd_rows_and_kept_columns(spark):
    docs = documents(spark)
    items = spark.createDataFrame([(1, "the cat sat on the mat the cat sat on"), (None, "one two three")], "item_id bigint, text string")
    rows = decontaminate.benchmark_overlap(docs, items).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[6].n_hit, by_id[6].n_items, by_id[6].contaminated) == (3, 0, True)
    assert by_id[15].n_hit == 1798  # the last two words start no window
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {6, 15}.isdisjoint(r.doc_id for r in kept.collect()) and kept.count() == docs.count() - 2
    assert decontaminate.benchmark_overlap(documents(spark, []), items).count() == 0
