"""How two tokenizers cut the same text: groups of tokens that cover the same
bytes, and how often two tokens end together.

A text is cut into byte ranges.  The tokens that end in a range make a
fragment: an open prefix up to the first byte where tokens of both kinds end,
closed groups between such bytes, and an open suffix after the last one.  Two
neighbouring fragments combine into one of the same form, since the left one's
suffix and the right one's prefix close a group.  This is associative, so the
fragments of a very long document are made by many tasks and combined in a
tree.  A range is encoded with a little text around it, from one place where
both tokenizers surely start a token to the next.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tokens import SAFE_CUT, load_encoder, token_ranks
from clickflow.workspace import run_dir, ship_package

#: Characters of a text that one fragment covers.
RANGE = 1 << 15
#: How far around the end of a range to look for a place where tokens surely start.
REACH = 2000
#: Neighbouring fragments that one task combines.
FAN_IN = 16
#: Token pairs whose counts are sent to every executor; more are joined by a shuffle.
MOST_SENT = 1_000_000

_TEXTS = {name: pa.string() for name in ("prefix_a", "prefix_b", "closed", "suffix_a", "suffix_b")}
_LISTS = {"pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}
_FRAGMENT = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), **_TEXTS, "exact": pa.bool_(), **_LISTS}
FRAGMENT = "n_a long, n_b long, n_groups long, prefix_a string, prefix_b string, closed string, suffix_a string, suffix_b string, exact boolean, pairs array<long>, times array<long>"


def ranges(text: str, size: int = RANGE) -> Iterator[tuple[int, int, int, int]]:
    """Cut a text into (context start, start, end, context end), in characters.

    Tokens surely start at both ends of the context.  Where no such place is
    near the end of a range, the range goes on to the next one.
    """
    left = start = 0
    while start + size < len(text):
        end = start + size
        after = SAFE_CUT.search(text, end)
        if after is None:
            break
        near = [m.start() for m in SAFE_CUT.finditer(text, max(start + 1, end - REACH), end + 2) if m.start() <= end]
        if not near or after.start() > end + REACH:
            end = after.start()
            near = [end]
        yield left, start, end, after.start()
        left, start = near[-1], end
    yield left, start, len(text), len(text)


def listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


class Aligner:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, folder: str):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.encode_a = load_encoder(folder, control=False)
        self.encode_b = lambda text: pieces.encode(text, num_threads=1)
        spelled = sorted((rank, token) for token, rank in token_ranks(folder).items())
        self.bytes_a = [token for _, token in spelled]
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        # An id's text behind a comma, or behind the mark that opens its half of a group.
        n = max(len(self.bytes_a), len(names))
        self.n_ids, self.written = n, [f"{mark}{i}" for mark in ",;|" for i in range(n)]

    def fragment(self, context: str, first: bool, skip: int, take: int | None) -> tuple:
        """The fragment of the bytes after ``skip`` up to ``take`` (None: all) of
        a stretch of text.  The first stretch of a text gets a blank in front;
        any other begins with one."""
        whole = " " + context if first else context
        data = whole.encode()
        a, b = self.encode_a(whole), self.encode_b(whole[1:])
        if b"".join(map(self.bytes_b.__getitem__, b)) != data:  # the first kind always spells the text
            return 0, 0, 0, "", "", "", "", "", False, [], []
        kept = []
        for ids, sizes in zip((a, b), self.sizes, strict=True):
            ids = np.array(ids, np.int64)
            ends = np.cumsum(sizes[ids])
            low, high = np.searchsorted(ends, [skip, len(data) if take is None else take], "right")
            kept.append((ids[low:high], ends[low:high]))
        (a, ends_a), (b, ends_b) = kept
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        if not len(last_a):
            return len(a), len(b), 0, listed(a), listed(b), "", "", "", True, [], []
        pairs, times = np.unique((a[last_a] << 32) | b[last_b], return_counts=True)
        lo_a, lo_b, hi_a, hi_b = last_a[0] + 1, last_b[0] + 1, last_a[-1] + 1, last_b[-1] + 1
        closed = self._groups(a[lo_a:hi_a], b[lo_b:hi_b], last_a[1:] + 1 - lo_a, last_b[1:] + 1 - lo_b)
        return len(a), len(b), len(last_a), listed(a[:lo_a]), listed(b[:lo_b]), closed, listed(a[hi_a:]), listed(b[hi_b:]), True, pairs, times

    def _groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        """Closed groups as text; ``ends`` count the tokens up to each group's end."""
        if not len(ends_a):
            return ""
        starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
        code_a, code_b = a.copy(), b.copy()
        code_a[starts_a] += self.n_ids
        code_b[starts_b] += 2 * self.n_ids
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(starts_b, ends_a - starts_a)] = code_a
        order[np.arange(len(b)) + np.repeat(ends_a, ends_b - starts_b)] = code_b
        return "".join(map(self.written.__getitem__, order.tolist()))[1:]


_ALIGNERS: dict[str, Aligner] = {}


def _cut(size: int):
    """Long texts to the stretches that their fragments are made from."""

    def run(batches):
        for batch in batches:
            for key, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                for part, (left, start, end, right) in enumerate(ranges(text, size)):
                    skip, take = (len(text[left:at].encode()) + (left == 0) if at else 0 for at in (start, end))
                    row = {"row": key, "doc_id": doc_id, "part": part, "text": text[left:right], "skip": skip, "take": None if end == len(text) else take}
                    yield pa.RecordBatch.from_pylist([row], _STRETCH)

    return run


_STRETCH = pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "part": pa.int32(), "text": pa.string(), "skip": pa.int64(), "take": pa.int64()})


def _make_fragments(folder: str):
    def run(batches):
        if folder not in _ALIGNERS:
            _ALIGNERS[folder] = Aligner(folder)
        make = _ALIGNERS[folder].fragment
        for batch in batches:
            skips, takes, parts = (batch[c].to_pylist() for c in ("skip", "take", "part"))
            made = [make(text.as_py() or "", part == 0, skip, take) for text, part, skip, take in zip(batch["text"], parts, skips, takes, strict=True)]
            columns = zip(*made, strict=True) if made else [[]] * len(_FRAGMENT)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, _FRAGMENT.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["part"], *arrays], ["row", "doc_id", "part", *_FRAGMENT])

    return run


def _filled(*texts: Column, by: str) -> Column:
    return F.concat_ws(by, *[F.nullif(text, F.lit("")) for text in texts])


def combined(left: Column, right: Column) -> Column:
    """The fragment of two neighbouring byte ranges from those of each."""
    cut_left, cut_right = left["n_groups"] > 0, right["n_groups"] > 0
    between = {t: _filled(left[f"suffix_{t}"], right[f"prefix_{t}"], by=",") for t in "ab"}
    fields = {n: left[n] + right[n] for n in ("n_a", "n_b", "n_groups")}
    fields |= {f"prefix_{t}": F.when(cut_left, left[f"prefix_{t}"]).otherwise(_filled(left[f"prefix_{t}"], right[f"prefix_{t}"], by=",")) for t in "ab"}
    fields["closed"] = F.when(cut_left & cut_right, _filled(left["closed"], F.concat(between["a"], F.lit("|"), between["b"]), right["closed"], by=";")).otherwise(F.concat(left["closed"], right["closed"]))
    fields |= {f"suffix_{t}": F.when(cut_right, right[f"suffix_{t}"]).when(cut_left, between[t]).otherwise("") for t in "ab"}
    fields |= {"exact": left["exact"] & right["exact"]} | {n: F.concat(left[n], right[n]) for n in _LISTS}
    return F.struct(*[fields[n].alias(n) for n in _FRAGMENT])


def combine_fragments(parts: DataFrame) -> DataFrame:
    """One fragment per row key from the parts of its text, numbered from 0.
    Every task combines a few neighbours; then their results are combined."""
    most = parts.agg(F.max("part")).first()[0] or 0
    while most:
        own = F.struct("part", F.struct(*_FRAGMENT).alias("own"))
        near = F.transform(F.array_sort(F.collect_list(own)), lambda x: x["own"])
        grouped = parts.groupBy("row", "doc_id", F.floor(F.col("part") / FAN_IN).cast("int").alias("part")).agg(near.alias("near"))
        parts = grouped.select("row", "doc_id", "part", F.aggregate(F.slice("near", F.lit(2), F.size("near")), F.col("near")[0], combined).alias("x")).select("row", "doc_id", "part", "x.*")
        most //= FAN_IN
    return parts


def align_tokens(docs: DataFrame, *, tokenizer_dir: str | None = None, size: int = RANGE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``row`` (a key of this result), ``doc_id``, the
    numbers of tokens ``n_a, n_b`` and of groups ``n_groups``, the groups as
    text, ``a1,a2|b1;a3|b2,b3``, and the token pairs that end together,
    ``pairs`` (a * 2^32 + b) with their ``times``.

    Tokens are those of the text with a blank in front.  Null and empty texts,
    and texts that either tokenizer can't spell out again byte for byte, have
    none.  Repeated rows are aligned each.  Texts of over ``size`` characters are
    aligned in parts of that size by many tasks.  The result is written to the shared
    checkpoint folder, so texts are encoded once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    make = _make_fragments(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    # Odd keys are long texts, so each half may number its rows by itself.
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    short = keyed.where(~is_long).select(F.col("row") * 2, "doc_id", F.lit(0).alias("part"), "text", F.lit(0).cast("long").alias("skip"), F.lit(None).cast("long").alias("take"))
    long = keyed.where(is_long).select((F.col("row") * 2 + 1).alias("row"), "doc_id", "text").mapInArrow(_cut(size), "row long, doc_id long, part int, text string, skip long, take long").repartition("row", "part")
    folder, schema = run_dir(spark, "alignment"), "row long, doc_id long, part int, " + FRAGMENT
    short.toDF("row", "doc_id", "part", "text", "skip", "take").mapInArrow(make, schema).write.option("compression", "zstd").parquet(f"{folder}/short")
    long.mapInArrow(make, schema).write.option("compression", "zstd").parquet(f"{folder}/parts")
    combine_fragments(spark.read.schema(schema).parquet(f"{folder}/parts")).write.option("compression", "zstd").parquet(f"{folder}/long")
    found = spark.read.schema(schema).parquet(f"{folder}/short", f"{folder}/long")
    groups = _filled(F.concat("prefix_a", F.lit("|"), "prefix_b"), F.col("closed"), by=";")
    none = {"groups": F.lit("")} | {n: F.lit(0).cast("long") for n in ("n_a", "n_b", "n_groups")} | {n: F.array().cast("array<long>") for n in _LISTS}
    return found.select("row", "doc_id", *[F.when(F.col("exact"), groups if n == "groups" else F.col(n)).otherwise(value).alias(n) for n, value in none.items()])


def score_links(aligned: DataFrame) -> DataFrame:
    """How usual each document's token pairs are: ``row, n_links, n_best,
    count_sum``; documents without a pair have no row.

    A pair counts as often as the whole corpus has it.  ``n_best`` counts the
    pairs that are the most frequent ones of their second token.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    folder = run_dir(aligned.sparkSession, "token-pairs")
    links.groupBy("pair").agg(F.sum("times").alias("count")).write.parquet(folder)
    counts = aligned.sparkSession.read.parquet(folder).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    known = counts.join(best, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    if counts.count() <= MOST_SENT:
        known = F.broadcast(known)
    times = F.col("times")
    return links.join(known, "pair").groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("count")).alias("count_sum"))
