"""Periodic runs against a search of every period in plain Python."""

import random

import numpy as np
import pytest

from tickspark.llm import periodic


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def some_words(rng):
    """Words over a small alphabet, with repeated stretches put into one another."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        piece = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(0, 9))]
        for _ in range(rng.randrange(0, 3)):
            piece = piece * rng.randrange(1, 6) + [rng.choice("abcd") for _ in range(rng.randrange(0, 3))]
        words += piece
    return words[:400]


def test_all_runs_are_found():
    rng = random.Random(3)
    for _ in range(1500):
        words = some_words(rng)
        found = periodic.find_runs(np.array([ord(x) for x in words], np.int64))
        assert [tuple(x) for x in found.tolist()] == plain_runs(words), words


def test_wavelet_tree():
    rng = np.random.default_rng(1)
    values = rng.permutation(77)
    tree = periodic.WaveletTree(values)
    for _ in range(50):
        left, right = sorted(rng.integers(0, 78, 2))
        value = rng.integers(0, 78)
        inside = np.sort(values[left:right])
        ask = [np.array([left]), np.array([right])]
        assert tree.below(*ask, np.array([value]))[0] == (inside < value).sum()
        if len(inside):
            assert tree.nth(*ask, np.array([len(inside) // 2]))[0] == inside[len(inside) // 2]


def test_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(some_words(rng)) for _ in range(300)]
    # Texts that touch in a block must not run on into one another.
    texts += ["x y x y x y x", "y x y x y x", "", None, "  ", "é é\té\né é  é é ", "one two three", "a " * 5000, "b"]
    rows = periodic.periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(x) for x in row.runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed.encode() == b" ".join(x for i, x in enumerate(words) if i not in dropped)


@pytest.mark.parametrize(("text", "expected"), [("a b " * 4 + "c " * 9, (2, 8, 9, 1, 9000)), ("a " * 8 + "b c " * 8, (2, 0, 8, 1, 8000)), ("a b", (0, None, None, None, None))])
def test_most_repeated_run(spark, text, expected):
    row = periodic.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == expected
