"""Exact top-k search and hard negatives against brute force, on small vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tekflow.llm import vectors as V
from tekflow.llm.hard_negatives import best_of, hard_negatives, multiply
from tekflow.llm.top_scores import highest_scores, products

SCHEMA = "vec_id long, embedding array<float>, label int, row string, vector int, score int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, many copies of one, and rows that can't take part."""
    random.seed(3)
    out = [(n, [random.gauss(0, 0.4) for _ in range(5)], n % 3) for n in range(90)]
    out += [(n, [0.5, 0.5, 0.0, 0.0, 0.25], n % 2) for n in range(90, 140)]
    out += [(140, [0.5, 0.25], 1), (141, [], 1), (142, None, 1), (143, [None, 1.0], 1), (144, [math.nan, 1.0], 0),
            (145, [math.inf, 1.0], 0), (None, [1.0, 1.0], 0), (146, [1e30, 0.0], 0), (150, [0.5, 0.5], None)]
    return out + [out[20]]  # One row is there twice.


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def usable(rows, scale):
    found = []
    for vec_id, vector, label in rows:
        if vec_id is not None and vector is not None and all(x is not None and abs(x) < 1e20 for x in vector):
            whole = [math.floor(float(np.float32(x)) * scale) for x in vector]
            found.append((vec_id, whole + [0] * (5 - len(whole)), label))
    return found


def ranked(found, at):
    """All other rows with their scores, best first."""
    score = lambda other: sum(a * b for a, b in zip(found[at][1], other[1]))
    return sorted(((r, score(r)) for n, r in enumerate(found) if n != at), key=lambda x: (-x[1], x[0][0]))


@pytest.mark.parametrize("k, scale", [(1, 64), (20, 64), (500, 64), (7, 1 << 22)])
def test_highest_scores_are_those_of_a_full_sort(spark, monkeypatch, rows, k, scale):
    monkeypatch.setattr(V.in_blocks, "__defaults__", (7,))  # Many blocks on both sides.
    found = usable(rows, scale)
    want = [(q[0], rank + 1, r[0], s) for n, q in enumerate(found) if q[0] % 20 == 0
            for rank, (r, s) in enumerate(ranked(found, n)[:k])]
    got = highest_scores(table(spark, rows).repartition(3), F.col("vec_id") % 20 == 0, k, scale).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_hard_negatives_are_those_of_a_full_sort(spark, monkeypatch, rows):
    monkeypatch.setattr(V.in_blocks, "__defaults__", (11,))
    found = [r for r in usable(rows, 256) if r[2] is not None]
    want = []
    for n, anchor in enumerate(found):
        if anchor[0] % 10 == 0:
            others = ranked(found, n)
            for positive, high in [x for x in others if x[0][2] == anchor[2]][:5]:
                fit = [x for x in others if x[0][2] != anchor[2] and 50 * high <= 100 * x[1] <= 95 * high]
                want += [(anchor[0], positive[0], rank + 1, r[0], high, s) for rank, (r, s) in enumerate(fit[:3])]
    got = hard_negatives(table(spark, rows).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_nothing_to_compare(spark, rows):
    for some in ([], rows[:1], rows[142:146]):
        assert not highest_scores(table(spark, some), F.lit(True), 3, 64).collect()
        assert not hard_negatives(table(spark, some), F.lit(True)).collect()


@pytest.mark.parametrize("sides", [(1, 1, 1), (33, 64, 70), (100, 130, 67), (5, 0, 3), (64, 64, 64)])
def test_products_are_exact(sides):
    made = np.random.default_rng(5)
    for most in (100, 1 << 28):
        left, right = made.integers(-most, most, sides[:2]), made.integers(-most, most, sides[1:])
        exact = left.astype(object) @ right.astype(object) if sides[1] else np.zeros((sides[0], sides[2]))
        assert (multiply(left, right, leaf=8) == exact).all()
        assert (products(left, right.T) == exact).all()


def test_best_of_prefers_the_leftmost_of_equal_scores():
    scores = np.array([[5, 7, 7, 7, 1], [0, 0, 0, 0, 0]])
    wanted = np.array([[True, True, False, True, True], [False, True, False, False, False]])
    assert [tuple(map(int, x)) for x in zip(*best_of(scores, wanted, 2))] == [(0, 1), (0, 3), (1, 1)]
