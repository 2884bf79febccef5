"""Spelling variants against brute force, on words made up for the tests."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tekflow.llm.spelling import Acceptor, near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    shorter = {b[:n] + b[n + 1 :] for n in range(len(b))}
    return a in shorter if len(a) < len(b) else a != b and bool({a[:n] + a[n + 1 :] + str(n) for n in range(len(a))} & {
        b[:n] + b[n + 1 :] + str(n) for n in range(len(b))})


@settings(deadline=None, max_examples=300)
@given(st.sets(st.text("abé", max_size=6), min_size=1, max_size=40))
def test_composed_acceptors_accept_each_pair_once(words):
    pairs = list(Acceptor(sorted(words)).one_edit_pairs(99))
    want = {frozenset(p) for p in itertools.combinations(words, 2) if one_edit(*p)}
    assert len(pairs) == len(want) and {frozenset(p) for p in pairs} == want


@pytest.mark.parametrize("part_words", [10_000, 3])
def test_near_words_whatever_the_parts(spark, part_words):
    words = {"".join(w) for n in (6, 7) for w in itertools.product("ab", repeat=n)} | {"abcdefgh", "abcdefg", "b" * 3000, "b" * 3001}
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string"), part_words).collect()
    want = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and a != b and one_edit(a, b)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_forms_and_roots(spark):
    texts = ["mountain " * 130 + "Mountan, MOUNTAN mountan mountan mountan", "montan " * 5, None, "", "  12 ", "éclairs Éclairs " * 5,
             "rivers " * 25 + "riverz " * 5 + "riverx " * 25, "seldom " * 4, "x" * 20_000]
    texts += ["mountan " * 20]
    docs = spark.createDataFrame([(1, t, "x", 1) for t in texts], SCHEMA)
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == {
        "mountain": (None, "mountain", 130, 1, None), "mountan": ("mountain", "mountain", 25, 2, 130),
        "montan": ("mountan", "mountain", 5, 1, 25), "éclairs": (None, "éclairs", 5, 1, None), "Éclairs": (None, "Éclairs", 5, 1, None),
        "rivers": (None, "rivers", 25, 2, None), "riverx": (None, "riverx", 25, 2, None), "riverz": ("rivers", "rivers", 5, 2, 25)}
    assert not spelling_variants(docs.limit(0)).collect()
