"""Similarity join of documents on their word n-grams.

Documents whose sets of n-word windows have a Jaccard similarity at or above a
threshold are linked.  MinHash bands find the candidates: the number of bands
and of rows in each follows from the recall asked for at the threshold.  Each
candidate pair is then verified on the full sets, so every link is a true one.

How it stays in bounds:

* Documents with equal sets form one class and enter the join once, so a text
  with millions of copies costs as much as a single one.
* Bands are first compared as narrow (hash, document) rows.  Only documents
  that share a band with another text are read again for verification.
* A band shared by many texts is cut into blocks, and each pair of blocks is a
  task of its own.  Pairs are verified and counted inside it; what leaves is
  one row per document, never a list of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.shingles import mix, shingle_set, text_buffers
from clickflow.workspace import checkpointed, ship_package

#: Texts of one band that are compared in one task, on average.
BLOCK = 256


def plan_bands(threshold: float, recall: float, most_hashes: int = 96) -> tuple[int, int]:
    """(bands, rows): the most rows a band, hence the fewest false candidates,
    with which ``most_hashes`` hashes still find a pair at the threshold with
    probability ``recall``."""
    best = None
    for rows in range(1, 17):
        chance = threshold**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall} at {threshold}")
    return best


def _band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 2048):
        np.minimum(least, (grams[i : i + 2048, None] * factors).min(axis=0), out=least)
    with_band = mix(least.reshape(bands, rows) + np.arange(rows, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return mix(with_band + np.arange(bands, dtype=np.uint64))


def _key(grams: np.ndarray) -> int:
    return int(mix(grams).sum(dtype=np.uint64).view(np.int64))


def _signatures(ngram: int, bands: int, rows: int):
    def run(batches):
        for batch in batches:
            ids, first, second, found = [], [], [], []
            for i, text in zip(batch["doc_id"], text_buffers(batch["text"]), strict=True):
                grams = shingle_set(text, ngram)
                if len(grams):
                    ids.append(i.as_py())
                    first.append(_key(grams))
                    second.append(_key(grams + np.uint64(len(grams))))
                    found.append(_band_hashes(grams, bands, rows).view(np.int64))
            if ids:
                flat = pa.array(np.concatenate(found))
                lists = pa.ListArray.from_arrays(np.arange(0, bands * len(ids) + 1, bands, dtype=np.int32), flat)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), lists], ["doc_id", "k1", "k2", "bands"])

    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common elements of each two sets."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[seen[column] > 1], column[seen[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0) if len(column) else column
    out = np.zeros((n, n), np.float32)
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - k * width] = 1
        out += part @ part.T
    return out


def _verify(ngram: int, threshold: float):
    """Links among the texts of one band, or between two blocks of them."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        one_block = table["left_block"][0] == table["right_block"][0]
        at = int(table["band"][0].as_py())
        sets = [shingle_set(t, ngram) for t in text_buffers(table["text"].chunk(0))]
        # Repeated rows of a document meet here too: keep one for each of its texts.
        own = {(i, k): n for n, (i, k, s) in enumerate(zip(table["rep"].to_pylist(), table["k1"].to_pylist(), sets, strict=True)) if _key(s) == k}
        rows = list(own.values())
        table, sets = table.take(rows), [sets[n] for n in rows]
        ids, block = table["rep"].to_numpy(), table["block"].to_numpy()
        bands = np.stack(table["bands"].to_numpy(zero_copy_only=False))
        size = np.array([len(s) for s in sets], np.float32)
        common = _overlaps(sets)
        linked = common >= np.float32(threshold) * (size[:, None] + size[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if not one_block:
            linked &= block[:, None] != block[None, :]
        # A pair that meets in several bands counts where it meets first.
        new = linked.copy()
        for k in range(at):
            new &= bands[:, None, k] != bands[None, :, k]
        label = ids.copy()
        while True:
            lower = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == label).all():
                break
            label = lower
        some = linked.any(axis=1)
        return pa.table({"rep": ids[some], "links": new.sum(axis=1)[some].astype(np.int64), "low": label[some]})

    return run


def near_documents(docs: DataFrame, *, ngram: int = 5, threshold: float = 0.8, recall: float = 0.999, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest
    doc_id that it is connected to through links, itself included), ``copy_of``
    (the smallest doc_id with the same set of n-grams) and ``n_links`` (how many
    other texts its text is linked with; copies count once).

    Texts are compared by white-space separated words, with case.  A text
    shorter than ``ngram`` words has one window of all its words.  A null text
    or one without words has no links and is a class of its own.  Repeated rows
    are listed each; different texts under one doc_id share their links.
    """
    ship_package(docs.sparkSession)
    bands, rows = plan_bands(threshold, recall)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = checkpointed(source.mapInArrow(_signatures(ngram, bands, rows), "doc_id long, k1 long, k2 long, bands array<long>"))
    texts = checkpointed(signed.groupBy("k1", "k2", "bands").agg(F.min("doc_id").alias("rep")))

    keys = texts.select("rep", F.posexplode("bands").alias("band", "key"))
    shared = checkpointed(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    meets = keys.join(shared, "key").select("rep", F.struct("key", "band", blocks.alias("blocks")).alias("meet"))
    wanted = checkpointed(meets.groupBy("rep").agg(F.collect_list("meet").alias("meets")))

    again = source.withColumnRenamed("doc_id", "rep").join(wanted, "rep").join(texts.select("rep", "k1", "bands"), "rep")
    block = F.pmod(F.xxhash64("rep", "meet.key"), F.col("meet.blocks")).cast("int")
    groups = (
        again.select("rep", "text", "k1", "bands", F.explode("meets").alias("meet"))
        .select("rep", "text", "k1", "bands", "meet.key", "meet.band", "meet.blocks", block.alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("rep", "text", "k1", "bands", "key", "band", "block", F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"))
    )
    found = checkpointed(groups.groupBy("key", "left_block", "right_block").applyInArrow(_verify(ngram, threshold), "rep long, links long, low long"))

    linked = found.groupBy("rep").agg(F.sum("links").alias("n_links"))
    grouped = components(found.select(F.col("rep").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "rep")
    classes = checkpointed(
        texts.join(linked, "rep", "left").join(grouped, "rep", "left").select("k1", "k2", F.col("rep").alias("copy_of"), F.coalesce("component", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    known = signed.select("doc_id", "k1", "k2").join(classes, ["k1", "k2"]).select("doc_id", "class_id", "copy_of", "n_links")
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    alone = source.where(wordless).select("doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("copy_of"), F.lit(0).cast("long").alias("n_links"))
    return known.unionByName(alone)
