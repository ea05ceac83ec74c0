"""Repetitive stretches against a plain scan of every lag."""

import hashlib
import random

import numpy as np

from clickflow.llm.periodic import collapse_runs, find_runs, summarise_runs


def brute_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    while len(words) < rng.randrange(120):
        stretch = [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randrange(1, 10))]
        words += (stretch * 8)[: rng.choice([len(stretch), rng.randrange(1, 7 * len(stretch) + 1)])]
    return words


def test_runs_equal_brute_force():
    rng, total = random.Random(1), 0
    for _ in range(1500):
        words = repetitive(rng)
        want = brute_runs(words)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == want
        total += len(want)
    assert total > 500


def test_long_periods_in_long_texts_are_found():
    words = np.tile(np.random.default_rng(0).integers(0, 3000, 40_000), 5)
    assert find_runs(words).tolist() == [[0, 200_000, 40_000]]


def test_collapsed_texts(spark):
    texts = ["a b " + "x y z " * 5 + "end", "no run here", None, "", " \t\n", "ha " * 7, "a b " + "x y z " * 5 + "end"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, runs string")
    found = collapse_runs(df)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == 8
    assert rows[0].collapsed == "a b x y z end" and [tuple(r) for r in rows[0].runs] == [(2, 15, 3)]
    assert rows[5].collapsed == "ha" and rows[1].collapsed == "no run here" and rows[2].collapsed == rows[4].collapsed == ""
    line = {r.doc_id: r for r in summarise_runs(found).collect()}
    assert line[0][1:6] == (1, 2, 15, 3, 5000) and line[0].runs_sha256 == hashlib.sha256(b"2,15,3\n").hexdigest()
    assert line[2][1:6] == (0, None, None, None, None) and line[2].runs_sha256 == line[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert collapse_runs(df.limit(0)).count() == 0
