"""Exact top-k search by inner product on a bit-sliced index.

Each component of the quantised vectors is stored as bit slices: one bitmap
over the rows for each binary digit.  A query's weights select slices, and
bitmap adders sum them into slices of the score, for all rows of a block at
once.  The best rows are then read off from the most significant slice
downward: rows with a set bit come before the others, until exactly k are
certain or the last slice leaves rows with equal scores, of which the smallest
ids are taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.workspace import ship_package

ROWS, QUERIES = 16384, 256


class SlicedBlock:
    """The bit slices of a block of integer vectors, rows in order of id."""

    def __init__(self, vectors: np.ndarray):
        self.rows, self.width = vectors.shape
        self.low = vectors.min(axis=0)
        above = (vectors - self.low).astype(np.uint64)
        self.bits = max(1, int(above.max()).bit_length())
        words = -(-self.rows // 64)
        bits = np.zeros((self.width, self.bits, words * 64), np.uint8)
        for b in range(self.bits):
            bits[:, b, : self.rows] = ((above >> np.uint64(b)) & np.uint64(1)).T
        slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64).reshape(self.width * self.bits, words)
        # Below zero, a weight adds the digits' complements, so every sum is of positive terms.
        self.slices = np.concatenate((slices, ~slices))
        self.all = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view(np.uint64)

    def score_slices(self, weights: np.ndarray) -> list[np.ndarray]:
        """The score of every row, less what is equal for all rows, as slices
        from the least significant up."""
        size = np.abs(weights)
        dims, shifts = np.nonzero((size[:, None] >> np.arange(max(1, int(size.max()).bit_length()))) & 1)
        first = (dims + np.where(weights[dims] < 0, self.width, 0)) * self.bits
        digits = np.arange(self.bits)
        which, at = (first[:, None] + digits).ravel(), (shifts[:, None] + digits).ravel()
        order = np.argsort(at, kind="stable")
        ends = np.searchsorted(at[order], np.arange(at.max() + 2 if len(at) else 1))
        out, carried, k = [], [], 0
        while k < len(ends) - 1 or carried:
            column = [self.slices[which[order[ends[k] : ends[k + 1]]]]] if k < len(ends) - 1 else []
            here = np.concatenate(column + carried)
            carried = []
            while len(here) > 1:
                if len(here) == 2:
                    carried.append(here[:1] & here[1:])
                    here = here[:1] ^ here[1:]
                else:
                    n = len(here) // 3
                    a, b, c = here[:n], here[n : 2 * n], here[2 * n : 3 * n]
                    odd = a ^ b
                    carried.append((a & b) | (odd & c))
                    here = np.concatenate((odd ^ c, here[3 * n :]))
            out.append(here[0] if len(here) else np.zeros_like(self.all))
            k += 1
        return out

    def best(self, weights: np.ndarray, k: int, left_out: np.ndarray) -> np.ndarray:
        """Rows with the k highest scores; among equals the first rows."""
        certain, open_ = np.zeros_like(self.all), self.all.copy()
        for row in left_out:
            open_[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        for digit in reversed(self.score_slices(weights)):
            higher = certain | (open_ & digit)
            n = int(np.bitwise_count(higher).sum())
            if n > k:
                open_ &= digit
            else:
                certain = higher
                open_ &= ~digit
                if n == k:
                    return _set_rows(certain)
        sure = _set_rows(certain)
        return np.concatenate((sure, _set_rows(open_)[: k - len(sure)]))


def _set_rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(column), -1)


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return schema.empty_table()
        rows = rows.sort_by("vec_id")
        ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["v"])
        block = SlicedBlock(vectors)
        found = []
        for query, weights in zip(queries["query_id"].to_pylist(), _matrix(queries["v"]), strict=True):
            best = block.best(weights, k, np.arange(*np.searchsorted(ids, [query, query + 1])))
            found.append((np.full(len(best), query), ids[best], vectors[best] @ weights))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], schema=schema)

    return run


def top_k(vectors: DataFrame, is_query: Column, *, k: int = 5, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The k best rows for each row that ``is_query`` selects: ``query_id,
    rank`` (from 1)``, vec_id, score``.

    Components are quantised to ``floor(scale * x)``; the score is their exact
    integer inner product, and equal scores rank by smaller id.  A row is never
    its own result.  Vectors that are null or empty, hold null or non-finite
    components take no part, nor do those so large that a score could exceed a
    long (in 32 dimensions, quantised components of over 2^28).  Vectors of
    different lengths are not compared.  Rows that repeat an id count once,
    with the smallest vector.

    Queries and rows are dealt into blocks, and each pair of blocks is one task
    that returns k rows a query.
    """
    ship_package(vectors.sparkSession)
    largest = F.sqrt(F.lit(2.0**62) / F.size(embedding))
    quantised = F.transform(F.col(embedding), lambda x: F.when(~F.isnan(x) & (F.abs(x.cast("double") * scale) < largest), F.floor(x.cast("double") * scale)))
    usable = (F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull())
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), quantised.alias("v"), is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & usable)
    rows = rows.groupBy("vec_id", "is_query").agg(F.min("v").alias("v")).withColumn("width", F.size("v"))
    n_rows, n_queries = vectors.select(F.count(F.lit(1)), F.count_if(is_query)).first()
    row_blocks, query_blocks = max(1, -(-n_rows // ROWS)), max(1, -(-n_queries // QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    pair = ["width", "row_block", "query_block"]
    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).select(*pair, "vec_id", "v")
    right = dealt(rows.where("is_query"), "query_block", query_blocks, "row_block", row_blocks).select(*pair, F.col("vec_id").alias("query_id"), "v")
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
