"""Stretches of text that repeat the same few words over and over.

A run of period q holds at least four periods, so each of its words occurs at
least four times in it.  Words that are rarer than that within a stretch of
text can't be in a run there and split it; the pieces are split again by their
own counts until nothing changes.  Most text is gone by then.

The pieces that are left are scanned for lags: a run shows as neighbouring
windows of words that all come again after the same lag.  Windows of 1, 2, 4, …
words serve the periods up to their own length, so a long text takes time in
proportion to its length times the logarithm of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.workspace import ship_package

#: A run has so many periods and so many words at least.
PERIODS, WORDS = 4, 6


def _counts(ids: np.ndarray) -> np.ndarray:
    """How often each element's value occurs."""
    _, at, n = np.unique(ids, return_inverse=True, return_counts=True)
    return n[at]


def split_rare(ids: np.ndarray) -> np.ndarray:
    """The places that may be in a run: what is left after splitting at words
    that occur fewer than four times within their own piece.

    The scan is exact on any pieces, so splitting ends once a pass takes less
    than a hundredth of what is left.
    """
    places = np.arange(len(ids))
    while len(places):
        piece = np.cumsum(np.diff(places, prepend=places[0]) != 1)
        kept = places[(_counts(piece) >= WORDS) & (_counts(piece * (int(ids.max()) + 1) + ids[places]) >= PERIODS)]
        done = len(places) - len(kept) <= len(places) // 100
        places = kept
        if done:
            break
    return places


def find_runs(ids: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers: rows of (start, length, period)
    by start, then period.

    A run is a stretch in which words ``period`` apart are equal, with no
    smaller period, at least four periods and six words long, that its
    neighbours don't continue.
    """
    places = split_rare(ids)
    found = [np.empty((0, 3), np.int64)]
    if not len(places):
        return found[0]
    # Pieces lie end to end with a number of their own between them.
    gaps = np.flatnonzero(np.diff(places) != 1) + 1
    name = np.insert(ids[places], gaps, ids.max() + 1 + np.arange(len(gaps)))
    place = np.insert(places, gaps, -1)
    longest = int(np.diff(np.concatenate(([0], gaps, [len(places)]))).max())
    window = 1
    while True:
        # The next window with the same words, for each window.
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        lag = np.zeros(len(name), np.int64)
        lag[order[:-1][same]] = (order[1:] - order[:-1])[same]
        lag[(lag > window) | (lag <= window // 2)] = 0
        edges = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        starts, ends = edges[:-1], edges[1:]
        period = lag[starts] if len(starts) else starts
        length = ends - starts - 1 + window + period
        good = (period > 0) & (length >= np.maximum(WORDS, PERIODS * period))
        found.append(np.stack((place[starts[good]], length[good], period[good]), 1))
        if PERIODS * (window + 1) > longest or not same.any():
            break
        # Names of windows twice as long.
        pair = name[:-window] * (int(name.max()) + 1) + name[window:]
        name = np.unique(pair, return_inverse=True)[1]
        window *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_places(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words only repeat their run's first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def _scan(batches):
    for batch in batches:
        all_runs, texts = [], []
        for value in batch["text"]:
            words = (value.as_py() or "").encode().split()  # bytes split at ASCII white space alone
            numbers: dict[bytes, int] = {}
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
            runs = find_runs(ids)
            if len(runs):
                words = [w for w, again in zip(words, repeated_places(runs, len(ids)).tolist(), strict=True) if not again]
            all_runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()])
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(all_runs, pa.list_(_RUN)), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every document: its runs (start, length
    and period in words, by start, then period), and its words joined by one
    blank, each run cut down to its first period.

    Words are what ASCII white space separates.  Null and empty texts have no
    runs and collapse to the empty text; repeated rows are scanned each.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(_scan, f"doc_id long, runs {RUNS}, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line per document of ``collapse_runs``: the number of runs, the
    longest one (the first of equals; nulls without any) with its exponent in
    thousandths, and digests of all runs and of the collapsed text."""
    length = F.array_max(F.transform("runs", lambda r: r["length"]))
    longest = F.get(F.filter("runs", lambda r: r["length"] == F.col("most")), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = found.withColumn("most", length).withColumn("longest", longest)
    exponent = F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli")
    return best.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*", exponent, F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
