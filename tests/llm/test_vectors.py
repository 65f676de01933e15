"""Near-duplicate vectors against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from regimekit.llm import vectors
from regimekit.llm.vectors import near_duplicate_vectors

ROW = "vec_id long, embedding array<double>, component string"


def _all_pairs(rows):
    """The result for rows with an id and a usable vector of one length."""
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    ids = np.array([i for i, _ in rows])
    smallest = ids.copy()
    for _ in rows:
        smallest = np.array([smallest[row].min() for row in linked])
    return [(int(i), int(row.sum()) - 1, int(c), bool(i == c)) for i, row, c in zip(ids, linked, smallest)]


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)  # so that the large class takes several blocks
    rng = np.random.default_rng(8)
    base = rng.normal(size=(700, 32))
    base[:60] = base[0] + rng.normal(size=(60, 32)) * 0.15  # a class that no short list can hold
    base[60:90:2] = base[61:91:2] * 3 + rng.normal(size=(15, 32)) * 0.2
    base[100:140] = base[99]  # equal vectors
    rows = [(900 - i, v.tolist()) for i, v in enumerate(base)]
    got = near_duplicate_vectors(spark.createDataFrame([(*r, "clash") for r in rows], ROW)).collect()
    assert sorted(map(tuple, got)) == sorted(_all_pairs(rows))


def test_odd_vectors_link_with_nothing(spark):
    alone = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, math.nan]), (6, [math.inf, 1.0]), (None, [1.0, 0.0]), (7, [1.0, 0.0, 0.0])]
    linked = [(8, [1.0, 0.0]), (8, [1.0, 0.0]), (9, [2e200, 1e199]), (10, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, "") for r in alone + linked], ROW)
    got = sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str)
    want = [(i, 0, i, True) for i, _ in alone] + [(8, 2, 8, True), (8, 2, 8, True), (9, 2, 8, False), (10, 0, 10, True)]
    assert got == sorted(want, key=str)
    assert near_duplicate_vectors(table.limit(0)).count() == 0
