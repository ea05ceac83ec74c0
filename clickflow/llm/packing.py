"""Packing tokenised documents into fixed-length training sequences.

Two pieces of equal length are interchangeable, so the packing is planned on
the histogram of lengths, which has at most ``capacity`` entries however many
documents there are.  The plan is exact for the whole corpus:

1. Dominance reduction (Martello and Toth): take the longest piece left.  If
   one partner fills its sequence at least as well as any other set that fits
   beside it, some optimal packing has that pair, so it is fixed for good.
2. Best fit, longest first, packs what the reduction leaves over.

The plan says which ranks of each length go to which sequences.  Pieces learn
their rank from per-bucket counts, so no length has to pass through one task,
and look their place up in the plan, whose size the capacity bounds.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tokens import load_encoder
from clickflow.workspace import checkpointed, ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Tasks that number the pieces of one length.
SPREAD = 256


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document: whole ones at the end, the
    rest, if any, at the beginning."""
    first = n_tokens % capacity or capacity
    return [(0, min(first, n_tokens)), *((s, capacity) for s in range(first, n_tokens, capacity))]


def _tokenise(tokenizer_dir: str, capacity: int, end_id: int):
    def run(batches):
        encode = load_encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                rows += [(doc_id, k, s, n, zlib.crc32(ids[s : s + n].tobytes())) for k, (s, n) in enumerate(cut(len(ids), capacity))]
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


class Plan:
    """Where the pieces of each length go, for a histogram of lengths.

    ``runs[length]`` lists (first rank, sequences, pieces per sequence, first
    sequence, offset): that many pieces lie end to end in each of a range of
    sequences, from the offset on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.n_sequences, self.n_fixed = capacity, 0, 0
        self.runs: dict[int, list[tuple[int, int, int, int, int]]] = defaultdict(list)
        self._left = {n: c for n, c in counts.items() if c}
        self._used: dict[int, int] = defaultdict(int)
        self._lengths = sorted(self._left)
        self._reduce()
        self._best_fit()

    def _take(self, length: int, sequences: int, each: int, first: int, offset: int) -> None:
        self.runs[length].append((self._used[length], sequences, each, first, offset))
        self._used[length] += sequences * each
        self._left[length] -= sequences * each
        if not self._left[length]:
            self._lengths.pop(bisect_left(self._lengths, length))

    def _fix(self, lengths: list[int], sequences: int) -> None:
        offset = 0
        for n in lengths:
            self._take(n, sequences, 1, self.n_sequences, offset)
            offset += n
        self.n_sequences += sequences
        self.n_fixed += sequences

    def _partner(self, length: int) -> int | None:
        """The longest length that fits beside one piece of ``length``."""
        k = bisect_right(self._lengths, self.capacity - length) - 1
        if k >= 0 and self._lengths[k] == length and self._left[length] < 2:
            k -= 1
        return self._lengths[k] if k >= 0 else None

    def _reduce(self) -> None:
        """Fix {piece, partner} where no other set beside the piece can weigh
        more than the partner: it fills the sequence, or no two pieces fit."""
        for length in reversed(self._lengths.copy()):
            while self._left[length]:
                partner = self._partner(length)
                if partner is None:
                    self._fix([length], self._left[length])
                    continue
                rest = self.capacity - length
                least = self._lengths[0]
                second = least if self._left[least] - (least == length) > 1 else self._lengths[1] if len(self._lengths) > 1 else rest
                if partner < rest and least + second <= rest:
                    break
                both = self._left[length] // 2 if partner == length else min(self._left[length], self._left[partner])
                self._fix([length, partner], both)

    def _best_fit(self) -> None:
        gaps: list[int] = []
        bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, how many)

        def put(gap: int, first: int, n: int) -> None:
            if gap and n:
                if not bins[gap]:
                    insort(gaps, gap)
                bins[gap].append((first, n))

        for length in reversed(self._lengths.copy()):
            while left := self._left[length]:
                k = bisect_left(gaps, length)
                if k == len(gaps):  # open the sequences that this length still needs
                    gap, each = self.capacity, self.capacity // length
                    first, n = self.n_sequences, -(-left // each)
                    self.n_sequences += n
                else:
                    gap = gaps[k]
                    each = gap // length
                    first, n = bins[gap].pop()
                    if not bins[gap]:
                        gaps.pop(k)
                full = min(n, left // each)
                if full:
                    self._take(length, full, each, first, self.capacity - gap)
                    put(gap - each * length, first, full)
                    first, n, left = first + full, n - full, left - full * each
                if n and left:
                    self._take(length, 1, left, first, self.capacity - gap)
                    put(gap - left * length, first, 1)
                    first, n = first + 1, n - 1
                if gap < self.capacity:
                    put(gap, first, n)

    def table(self) -> dict[int, np.ndarray]:
        return {n: np.array(runs, np.int64) for n, runs in self.runs.items()}


def _place(table: dict[int, np.ndarray]):
    def run(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                rows, runs = np.flatnonzero(length == n), table[int(n)]
                start, _, each, first, begin = runs[np.searchsorted(runs[:, 0], rank[rows], "right") - 1].T
                sequence[rows] = first + (rank[rows] - start) // each
                offset[rows] = begin + (rank[rows] - start) % each * n
            keep = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(sequence), pa.array(offset)], [*keep, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, *, capacity: int = 2048, end_id: int = 0, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.

    A document is its token ids and ``end_id``; only one longer than
    ``capacity`` is cut.  A null or empty text is the end id alone.  Repeated
    rows are packed each.  Sequences are filled from offset 0 without gaps.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = checkpointed(source.mapInArrow(_tokenise(folder, capacity, end_id), PIECES).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SPREAD)).cast("int")))
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = per_part.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")) - 1
    ranked = pieces.withColumn("within", within).join(before, ["length", "part"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within")).alias("rank"))
    return ranked.mapInArrow(_place(Plan(histogram, capacity).table()), PIECES + ", sequence_id long, offset long")
