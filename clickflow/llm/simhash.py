"""Near copies by 64-bit fingerprints that differ in a few bits.

A fingerprint's bits are the majority of the bits of the text's word shingles.
All pairs of fingerprints within an error budget are found by a self-join of
their binary trie: two nodes of one depth are traversed together, the bits in
which their paths differ add up, and a pair of nodes is dropped once they
exceed the budget.

To spread the work, fingerprints are looked at in as many rotations as leave
one stretch of bits without an error (two that differ in three bits have one of
four quarters in common), and each rotation's trie is joined below that
stretch.  Subtries with many fingerprints are split into pairs of their own
subtries, which different tasks traverse.  Copies of a text share a fingerprint
and join once, and a task reports how its fingerprints hang together, not every
pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.shingles import text_buffers
from clickflow.workspace import checkpointed, ship_package

BITS = 64
#: Shingles whose bits are counted at once.
CHUNK = 1 << 14
#: Fingerprints that one task traverses together; pairs of nodes that it holds at a time.
NODE, FRONTIER = 1 << 14, 1 << 18
#: Levels by which a node with more fingerprints is split.
SPLIT = 4


def fingerprint(text: bytes, n: int = 3, seed: int = 42) -> int:
    """The fingerprint of a text's ``n``-word shingles, repeats included; a text
    with fewer words has one shingle, one without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    count = max(1, len(words) - n + 1)
    ends = (starts[n:] if len(words) >= n else starts[-1:]) - 1
    view, digest = memoryview(whole), xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for first in range(0, count, CHUNK):
        some = slice(first, min(count, first + CHUNK))
        hashes = np.array([digest(view[s:e], seed) for s, e in zip(starts[some].tolist(), ends[some].tolist(), strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _fingerprint_all(n: int):
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(text.tobytes(), n) for text in text_buffers(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, *, n: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every document.  Letters A to
    Z count as small ones, and ASCII white space separates words.  A null text
    counts as empty."""
    ship_package(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(_fingerprint_all(n), "doc_id long, fingerprint long")


class Forest:
    """How numbered things hang together; each points at the smallest of its tree."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def traverse(prints: np.ndarray, pairs: np.ndarray, depth: int, budget: int, forest: Forest) -> None:
    """Join subtries: ``prints`` are unsigned and sorted within each node, and
    every row of ``pairs`` is (start, end, start, end, errors so far) of two
    nodes at ``depth``.  Links all fingerprints within the budget."""
    stack = [(depth, pairs)]
    ones: dict[int, np.ndarray] = {}
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [(depth, half) for half in np.array_split(pairs, 2)]
            continue
        lo_a, hi_a, lo_b, hi_b, errors = pairs.T
        single = (hi_a - lo_a == 1) & (hi_b - lo_b == 1)
        if single.any():
            a, b = lo_a[single], lo_b[single]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= budget
            forest.link(a[near], b[near])
            lo_a, hi_a, lo_b, hi_b, errors = pairs[~single].T
        if not len(lo_a):
            continue
        # Within a node, fingerprints without the next bit come first.
        if depth not in ones:
            bit = (prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.append(0, np.cumsum(bit.astype(np.int64)))
        mid_a, mid_b = (hi - (ones[depth][hi] - ones[depth][lo]) for lo, hi in ((lo_a, hi_a), (lo_b, hi_b)))
        twice = (lo_a == lo_b) & (hi_a == hi_b)  # a node with itself: its halves meet once
        below = [
            np.stack((lo_a, mid_a, lo_b, mid_b, errors), 1),
            np.stack((mid_a, hi_a, mid_b, hi_b, errors), 1),
            np.stack((lo_a, mid_a, mid_b, hi_b, errors + 1), 1),
            np.stack((mid_a, hi_a, lo_b, mid_b, errors + 1), 1)[~twice],
        ]
        pairs = np.concatenate(below)
        itself = (pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        pairs = pairs[(pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2]) & (pairs[:, 4] <= budget) & ~itself]
        if len(pairs):
            stack.append((depth + 1, pairs))


def _join_nodes(budget: int):
    """Sorted rows of (turn, depth, a, b, second, turned, fingerprint) to links.
    Rows of one pair of nodes are neighbours; many pairs are joined at once."""

    def joined(table: pa.Table) -> pa.RecordBatch:
        turn, depth, a, b, second, turned = (table[c].to_numpy() for c in ("turn", "depth", "a", "b", "second", "turned"))
        prints = turned.view(np.uint64)
        new = lambda *columns: np.flatnonzero(np.any([np.diff(c, prepend=c[0] - 1) != 0 for c in columns], 0))
        starts = new(turn, depth, a, b)
        ends = np.append(starts[1:], len(a))
        before = np.append(0, np.cumsum(~second))
        middle = starts + before[ends] - before[starts]
        alone = a[starts] == b[starts]
        errors = np.bitwise_count((a ^ b)[starts])
        pairs = np.stack((starts, np.where(alone, ends, middle), np.where(alone, starts, middle), ends, errors), 1).astype(np.int64)
        forest = Forest(len(a))
        for d in np.unique(depth[starts]):
            these = pairs[depth[starts] == d]
            traverse(prints, these[(these[:, 1] > these[:, 0]) & (these[:, 3] > these[:, 2])], int(d), budget, forest)
        tied = np.flatnonzero(forest.root != np.arange(len(a)))
        own = table["fingerprint"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(own[forest.root[tied]]), pa.array(own[tied])], ["a", "b"])

    def run(batches):
        held, n = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            n += batch.num_rows
            if n >= 4 * NODE:
                # The last pair of nodes may go on in the next batch.
                table = pa.Table.from_batches(held).combine_chunks()
                keys = [table[c].to_numpy() for c in ("turn", "depth", "a", "b")]
                last = np.any([k != k[-1] for k in keys], 0)
                cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
                if cut:
                    yield joined(table.slice(0, cut))
                held, n = table.slice(cut).to_batches(), len(table) - cut
        if held:
            yield joined(pa.Table.from_batches(held).combine_chunks())

    return run


def _top(turned: Column, depth: Column) -> Column:
    """The path of a fingerprint's node at ``depth``."""
    return F.call_function("shiftrightunsigned", turned, (BITS - depth).cast("int"))


def _split(rows: DataFrame, budget: int) -> DataFrame:
    """Deal the fingerprints of each pair of nodes to the pairs of their
    subtries that are within the budget."""
    rows = rows.withColumn("depth", F.col("depth") + SPLIT)
    path = _top(F.col("turned"), F.col("depth"))
    other = F.when(F.col("second"), F.col("a")).otherwise(F.col("b"))
    near = F.transform(F.sequence(F.lit(0), F.lit((1 << SPLIT) - 1)), lambda k: F.shiftleft(other, SPLIT) + k)
    near = F.filter(near, lambda p: F.bit_count(p.bitwiseXOR(path)) <= budget)
    met = rows.select("turn", "turned", "fingerprint", "depth", (F.col("a") == F.col("b")).alias("alone"), "second", path.alias("path"), F.explode(near).alias("other"))
    # Within one node, the smaller path is the first of the pair.
    second = F.when(F.col("alone"), F.col("path") > F.col("other")).otherwise(F.col("second"))
    met = met.withColumn("second", second)
    a, b = F.when(F.col("second"), F.col("other")).otherwise(F.col("path")), F.when(F.col("second"), F.col("path")).otherwise(F.col("other"))
    return met.select("turn", "depth", a.alias("a"), b.alias("b"), "second", "turned", "fingerprint")


def near_fingerprints(prints: DataFrame, *, budget: int = 3, node: int = NODE) -> DataFrame:
    """``a, b``: links among the distinct values of the column ``fingerprint``
    that connect exactly those which chains of at most ``budget`` differing
    bits connect."""
    turns = budget + 1
    exact = BITS // turns
    ship_package(prints.sparkSession)
    value = F.col("fingerprint")
    turned = [value if not k else F.shiftleft(value, k * exact).bitwiseOR(F.shiftrightunsigned(value, BITS - k * exact)) for k in range(turns)]
    rows = prints.select(value).distinct().select(value, F.posexplode(F.array(*turned)).alias("turn", "turned"))
    path = _top(F.col("turned"), F.lit(exact))
    rows = checkpointed(rows.select("turn", F.lit(exact).alias("depth"), path.alias("a"), path.alias("b"), F.lit(False).alias("second"), "turned", "fingerprint"))
    pair, done = ["turn", "depth", "a", "b"], []
    while True:
        large = checkpointed(rows.groupBy(*pair).count().where((F.col("count") > node) & (F.col("depth") <= BITS - SPLIT)).select(*pair))
        if large.isEmpty():
            break
        done.append(rows.join(large, pair, "left_anti").select(*rows.columns))
        rows = checkpointed(_split(rows.join(large, pair, "left_semi").select(*rows.columns), budget))
    for part in done:
        rows = rows.unionByName(part)
    dealt = rows.repartition(*pair).sortWithinPartitions(*pair, "second", F.col("turned") < 0, "turned")
    return dealt.mapInArrow(_join_nodes(budget), "a long, b long")


def near_copies(docs: DataFrame, *, budget: int = 3, n: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document: the component is
    the smallest doc_id that can be reached over fingerprints that differ in at
    most ``budget`` bits, the document's own included.

    Texts without words have fingerprint zero and are linked like any others.
    Repeated rows stay.  A component in which every doc_id is null has none.
    """
    known = checkpointed(fingerprints(docs, n=n, doc_id=doc_id, text=text))
    first = checkpointed(known.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    group = components(near_fingerprints(first, budget=budget)).withColumnRenamed("node", "fingerprint")
    grouped = checkpointed(first.join(group, "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    moved = grouped.join(least, "component").select("fingerprint", "component_id")
    named = first.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return known.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
