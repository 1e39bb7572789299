"""Links and groups of vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paylake.llm import grid_order_join as join

SCHEMA = "vec_id long, embedding array<double>, label int, node int, at string"


def expected(rows, least=0.98):
    """``(vec_id, n_links, component_id)`` of each row, by comparing all pairs of rows."""

    def usable(vector, label):
        return label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    found = [(row[0], 0, row[0]) for row in rows if not usable(row[1], row[2])]
    rows = [row for row in rows if usable(row[1], row[2])]
    unit = [np.array(row[1]) / np.linalg.norm(row[1]) for row in rows]
    links = [
        [j for j, b in enumerate(rows) if i != j and a[2] == b[2] and len(a[1]) == len(b[1]) and unit[i] @ unit[j] >= least]
        for i, a in enumerate(rows)
    ]
    group: dict[int, int] = {}
    for start in sorted(range(len(rows)), key=lambda i: rows[i][0]):
        waiting = [start]
        while waiting:
            if (i := waiting.pop()) not in group:
                group[i] = rows[start][0]
                waiting += links[i]
    return sorted(found + [(row[0], len(links[i]), group[i]) for i, row in enumerate(rows)])


def found(spark, rows, **options):
    return sorted(tuple(r) for r in join.linked_vectors(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA), **options).collect())


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.0, 0.0], [-1.0, 0.0], [1.0, 0.15], [1.0, 0.3], [1.0]]
    rows = [(i, vector, 1) for i, vector in enumerate(vectors)]
    rows += [(100 + i, vector, None) for i, vector in enumerate(vectors)] + [(200, [1.0, 0.0], 2), (6, [1.0, 0.0], 1)]
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("least", [0.98, 0.8])
def test_runs_that_are_split_lose_no_link(spark, monkeypatch, least):
    monkeypatch.setattr(join, "RUN", 150)
    monkeypatch.setattr(join, "SPLIT", 2)
    random = np.random.default_rng(5)
    centres = random.normal(size=(300, 12))
    vectors = np.repeat(centres, 4, axis=0) + random.normal(size=(1200, 12)) * 0.12
    vectors[:200] = vectors[0] + random.normal(size=(200, 12)) * 0.15  # a large family
    vectors[200:240] = vectors[200]  # copies
    rows = [(int(i) * 3, vector.tolist(), int(i % 50 == 0)) for i, vector in zip(random.permutation(1200), vectors)]
    assert found(spark, rows, least=least) == expected(rows, least)


def test_an_empty_table_gives_no_rows(spark):
    assert found(spark, []) == []
