"""Personal data in texts, and the words around it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Removing them is not enough when a word beside them identifies
the same person.  How much a term reveals of a protected value follows from
the corpus: over all its texts, it is the pointwise mutual information of term
and value, as a share of the value's own information content.  1 means that the
term occurs with that value alone.  Terms at or over a disclosure threshold are
findings of the kind ``term`` wherever they stand in a text with the value.

Copies say nothing new, so each distinct text and context counts once.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.workspace import checkpointed, ship_package

KINDS = ("email", "ip", "card", "phone")
#: Words on each side of a protected value that make up its context.
AROUND = 5

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W\d_]{3,}")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def protected_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each protected value, by kind and then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


def _context(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Up to ``AROUND`` words on each side, the nearest whole words first."""
    before = [m for m in _WORD.finditer(text, max(0, start - 40 * AROUND), start)][-AROUND:]
    after = []
    for m in _WORD.finditer(text, end, end + 40 * AROUND):
        after.append(m)
        if len(after) == AROUND:
            break
    return [(m[0].lower(), *m.span()) for m in before + after]


def _words(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The words outside of the protected values."""
    parts, at = [], 0
    for a, b in sorted((a, b) for _, a, b in found):
        if b > at:
            parts += [text[at:a], " " * (b - max(a, at))]
            at = b
    return [(m[0].lower(), *m.span()) for m in _WORD.finditer("".join([*parts, text[at:]]))]


def _mark(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


_SPAN = pa.struct([("kind", pa.string()), ("from", pa.int64()), ("to", pa.int64())])
_NEAR = pa.struct([("value", pa.string()), ("context", pa.int64()), ("terms", pa.list_(pa.string()))])
SPANS = "array<struct<kind:string,`from`:long,`to`:long>>"
FOUND = f"doc_id long, mark long, spans {SPANS}, near array<struct<value:string,context:long,terms:array<string>>>, text string"


def _find(batches):
    for batch in batches:
        marks, spans, near, texts = [], [], [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            found = protected_spans(text)
            marks.append(_mark(text) if text else None)
            spans.append([{"kind": k, "from": a, "to": b} for k, a, b in found])
            around = []
            for _, a, b in found:
                terms = [t for t, x, y in _context(text, a, b) if not any(c < y and x < d for _, c, d in found)]
                around.append({"value": text[a:b].lower(), "context": _mark(" ".join(terms)), "terms": terms})
            near.append(around)
            texts.append(text if found else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.int64()), pa.array(spans, pa.list_(_SPAN)), pa.array(near, pa.list_(_NEAR)), pa.array(texts, pa.string())], ["doc_id", "mark", "spans", "near", "text"])


def _vocabulary(batches):
    """The distinct words of each text."""
    for batch in batches:
        texts = [t for t in batch["text"].to_pylist() if t]
        words = [list({w for w, *_ in _words(t, protected_spans(t))}) for t in texts]
        yield pa.RecordBatch.from_arrays([pa.array(map(_mark, texts), pa.int64()), pa.array(words, pa.list_(pa.string()))], ["mark", "terms"])


def _add_terms(batches):
    """Every place of a text's disclosing terms, after its other spans."""
    for batch in batches:
        spans = []
        for text, terms, own in zip(batch["text"].to_pylist(), batch["terms"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            if terms:
                telling = set(terms)
                own = own + [{"kind": "term", "from": a, "to": b} for w, a, b in _words(text, [(s["kind"], s["from"], s["to"]) for s in own]) if w in telling]
            spans.append(own)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(_SPAN))], ["doc_id", "spans"])


def _sized(table: DataFrame, most: int = 500_000) -> DataFrame:
    """The table, computed, and broadcast in joins if it is small."""
    table = checkpointed(table)
    return F.broadcast(table) if table.count() <= most else table


def disclosing_terms(near: DataFrame, texts: DataFrame, total: int, threshold: float, support: int) -> DataFrame:
    """(mark, term) for the terms that reveal a protected value of a text.

    ``near`` has a row per protected value in a text: mark, value, context,
    terms.  At least ``support`` distinct contexts must show the two together.
    How often terms occur is counted over all ``texts``, of which ``total`` are
    distinct.
    """
    contexts = near.groupBy("value", "context").agg(F.first("terms").alias("terms"))
    pairs = contexts.select("value", F.explode(F.array_distinct("terms")).alias("term"))
    often = checkpointed(pairs.groupBy("value", "term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support).select("value", "term"))
    words = texts.mapInArrow(_vocabulary, "mark long, terms array<string>").select("mark", F.explode("terms").alias("term"))
    places = checkpointed(words.join(_sized(often.select("term").distinct()), "term").distinct())
    holders = checkpointed(near.select("value", "mark").distinct())
    by_term = places.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    by_value = holders.groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))

    def disclosure(n_both: Column) -> Column:
        shared = F.log2(n_both * float(total) / (F.col("n_value") * F.col("n_term")))
        return shared / F.log2(F.lit(float(total)) / F.col("n_value"))

    # Terms that are too common to reveal the value, even if all its texts had them, go first.
    likely = often.join(by_value, "value").join(by_term, "term").where((F.col("n_value") < total) & (disclosure(F.least("n_value", "n_term")) >= threshold))
    both = checkpointed(_sized(likely).join(places, "term").join(holders, ["value", "mark"]))
    telling = both.groupBy("value", "term", "n_value", "n_term").agg(F.count(F.lit(1)).alias("n_both")).where(disclosure(F.col("n_both")) >= threshold)
    return both.join(_sized(telling.select("value", "term")), ["value", "term"]).select("mark", "term").distinct()


def find_disclosures(docs: DataFrame, *, threshold: float = 0.8, support: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (kind, from, to) in code points, end exclusive, by kind in the order email,
    ip, card, phone, term and then by place.  Null and empty texts have none.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = checkpointed(source.mapInArrow(_find, FOUND))
    near = found.where(F.size("near") > 0).select("mark", F.explode("near").alias("n")).select("mark", "n.*")
    total = found.where("mark is not null").select("mark").distinct().count()
    telling = disclosing_terms(near, source.select("text"), total, threshold, support)
    by_text = _sized(telling.groupBy("mark").agg(F.collect_set("term").alias("terms")))
    return found.join(by_text, "mark", "left").select("doc_id", "spans", "text", "terms").mapInArrow(_add_terms, f"doc_id long, spans {SPANS}")


def listed(spans: Column) -> Column:
    """``kind:from:to`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"].cast("string"), s["to"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each protected value generalised to its kind in brackets
    and each disclosing term removed.  Of findings that overlap, the first
    counts.  A null text stays null."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["from"].alias("from"), s["to"].alias("to"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(a: Column, s: Column) -> Column:
        between = F.substring(text, (a["at"] + 1).cast("int"), (s["from"] - a["at"]).cast("int"))
        put = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.when(s["from"] < a["at"], a).otherwise(F.struct(F.concat(a["done"], between, put).alias("done"), s["to"].alias("at")))

    return F.aggregate(ordered, start, step, lambda a: F.concat(a["done"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text))))
