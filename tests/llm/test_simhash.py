import random

import numpy as np
import pytest
import xxhash

from cases import documents, small_documents
from paylake.llm import simhash
from paylake.llm.components import components


def plain_fingerprint(text, size=4):
    """Bit by bit, in plain Python."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c == " " or "\x09" <= c <= "\x0d":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=4):
    """id -> smallest id reachable, by comparing every pair."""
    ids = sorted(prints)
    group = {i: i for i in ids}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = top(i), top(j)
                group[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("source", ["made", "small"])
def test_fingerprints_and_groups_match_brute_force(spark, sf_small, source):
    docs = documents(spark) if source == "made" else small_documents(spark, sf_small)
    rows = docs.collect()
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows if r.doc_id is not None}
    groups = plain_groups(prints)
    for r in found:
        if r.doc_id is not None:
            assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], groups[r.doc_id])


def families(seed, count, family):
    """Random fingerprints, each with relatives a few bits away."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        base = rng.getrandbits(64)
        for _ in range(family):
            print_ = base
            for _ in range(rng.randrange(7)):
                print_ ^= 1 << rng.randrange(64)
            out.append(print_)
    return out


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_close_pairs_match_bit_counts(radius):
    prints = np.array(families(radius, 40, 6), np.uint64)
    ends = np.repeat([100, 101, 240], [100, 1, 139])
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, ends, radius) for i, j in zip(a, b)}
    want = {(i, j) for i in range(240) for j in range(i + 1, ends[i]) if int(prints[i] ^ prints[j]).bit_count() <= radius}
    assert found == want


def test_large_families_are_compared_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)
    prints = dict(enumerate(families(1, 3, 150) + families(2, 60, 3)))
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()]
    found = simhash.near_duplicate_groups(spark.createDataFrame(signed, "id bigint, fingerprint bigint")).collect()
    groups = plain_groups(prints)
    by_print = {r.fingerprint: r.component_id for r in found}
    assert {i: by_print[p] for i, p in signed} == groups


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {201: 200}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = simhash.drop_near_copies(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert 0 in ids and 1 not in ids and 2 not in ids and 7 in ids and 8 not in ids and 9 not in ids and None in ids


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
