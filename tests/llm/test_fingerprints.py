"""Fingerprints and their trie join against bit-by-bit brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from clickflow.llm import simhash
from clickflow.llm.components import components


def brute_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints, budget=3):
    """The smallest fingerprint that each distinct one is chained to."""
    values = np.array(sorted(set(prints)), np.uint64)
    group = np.arange(len(values))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= budget):
            low, high = sorted((group[i], group[j]))
            group[group == high] = low
    return {int(v): int(g) for v, g in zip(values, group, strict=True)}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_components_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(f"W{rng.randrange(300)}" for _ in range(rng.randrange(1, 200))) for _ in range(40)]
    texts += [t + " more" for t in texts] + texts[:9] + [None, "", " \t", "one", "Straße É A", "one"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "one", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in simhash.near_copies(df).collect())
    prints = [brute_fingerprint(t) for _, t, _ in rows]
    group, least = brute_groups(prints), {}
    for (doc_id, _, _), p in zip(rows, prints, strict=True):
        if doc_id is not None:
            least[group[p]] = min(least.get(group[p], doc_id), doc_id)
    assert got == sorted((d or -1, signed(p), least[group[p]]) for (d, _, _), p in zip(rows, prints, strict=True))
    assert simhash.near_copies(df.limit(0)).count() == 0


@pytest.mark.parametrize("node", [simhash.NODE, 60])
def test_dense_groups_are_joined_whole(spark, node):
    rng, prints = random.Random(3), []
    for _ in range(5):
        middle = rng.getrandbits(64)
        for _ in range(200):
            value = middle
            for _ in range(rng.randrange(0, 9)):
                value ^= 1 << rng.randrange(64)
            prints.append(value)
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    found = {r.node % (1 << 64): r.component for r in components(simhash.near_fingerprints(df, node=node)).collect()}
    want = brute_groups(prints)

    def classes(groups):
        sets = {}
        for value, group in groups.items():
            sets.setdefault(group, set()).add(value)
        return {frozenset(s) for s in sets.values() if len(s) > 1}

    assert classes(found) == classes(want)
