"""Main text of web pages as a maximum-scoring subsequence.

A page is read as a row of words and tags.  Words score above zero where pages
usually keep their text and below it elsewhere; tags score below zero.  One
linear scan finds the contiguous region with the highest sum, and its words are
the text.  Tags within an element that the author marked as the article cost
nothing, as they can't tell where its text ends.  Parts that never belong to an article, such as menus, forms or
reader comments, are left out of the region.

The scores are log-odds counted over labelled pages: pages whose author marked
the text with an ``article`` or ``main`` element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.workspace import ship_package

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/](?![a-zA-Z])[^>]*(?:>|\Z)|<(?=/?[a-zA-Z])()", re.S)
#: For the rest of a page after a tag that never ends: quotes no longer count.
LOOSE_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
#: Elements that hold no article text by their meaning.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "button", "menu", "dialog", "input", "select"} | RAW
#: Words in a class, id or role that say the same of any element.
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "consent", "disclaimer", "disqus", "footer",
    "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promoted", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: ... unless the name is that of a wrapper, such as ``content with-sidebar``.
WRAPPER_NAMES = {"with", "has", "no", "without", "main", "content", "article", "post", "entry", "body", "page", "container", "wrap", "wrapper", "layout"}
#: Words that make a compound of the outside names, such as ``related-posts``.  Inside an article, other compounds are its own subjects.
COMPOUND = {"area", "articles", "bar", "block", "box", "button", "buttons", "form", "icons", "item", "items", "link", "links", "list", "posts", "section", "signup", "slot", "stories", "this", "unit"}
NAMES = re.compile(r"(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MAIN = {"article", "main"}


def _named_outside(name: str, attributes: str, marked: bool) -> bool:
    # The id of a heading is made from its text.
    values = [value for kind, value in NAMES.findall(attributes) if name not in HEADINGS or kind.lower() != "id"]
    parts = [set(re.split(r"[^a-z]+", word.lower())) - {""} for value in values for word in value.strip("\"'").split()]
    if marked:
        return any(p & OUTSIDE_NAMES and p <= OUTSIDE_NAMES | COMPOUND for p in parts)
    return any(p & OUTSIDE_NAMES and not p & WRAPPER_NAMES for p in parts)


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(kind, value, outside, marked) for each tag and stretch of text: kind is
    ``text``, ``block`` or ``inline``; ``outside`` is true in parts that are
    never article text, ``marked`` inside an article or main element."""
    open_: list[tuple[str, bool, bool]] = []
    held: Counter[str] = Counter()
    at, outside, marked, size, token = 0, False, False, len(page), TOKEN
    while at < size:
        found = token.search(page, at)
        if (end := found.start() if found else size) > at:
            yield "text", page[at:end], outside, marked
        if not found:
            return
        if token is TOKEN and found[4] is not None:
            at, token = found.start(), LOOSE_TOKEN
            continue
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        kind = "inline" if name in INLINE else "block"
        if found[1]:
            yield kind, name, outside, marked
            if held[name]:
                while True:
                    last, outside, marked = open_.pop()
                    held[last] -= 1
                    if last == name:
                        break
            continue
        # A header inside an article holds its headline.
        left_out = outside or name in OUTSIDE or (name == "header" and not marked) or (name not in ("body", "html", "main") and _named_outside(name, found[3], marked))
        yield kind, name, left_out, marked
        if name in RAW:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = closing.end() if closing else size
        elif name not in VOID and not found[3].endswith("/"):
            open_.append((name, outside, marked))
            held[name] += 1
            outside, marked = left_out, marked or name in MAIN


def count_labels(pages) -> Counter[tuple[str, bool]]:
    """How often each tag, and words, stand in and out of the marked text."""
    seen: Counter[tuple[str, bool]] = Counter()
    for page in pages:
        parts = list(tokens(page))
        if any(marked for *_, marked in parts):
            for kind, value, outside, marked in parts:
                inside = marked and not outside
                if kind == "text":
                    seen["", inside] += len(value.split())
                else:
                    seen[value, inside] += 1
    return seen


def weights(seen: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Scores from the counts: log-odds of standing in the text, between -1 and
    -0.05 for tags and at least 0.5 for words (the empty name)."""
    total = {inside: sum(n for (_, i), n in seen.items() if i == inside) + 1 for inside in (True, False)}

    def odds(name: str) -> float:
        return math.log((seen.get((name, True), 0) + 1) / total[True]) - math.log((seen.get((name, False), 0) + 1) / total[False])

    return {name: max(-1.0, min(-0.05, odds(name))) for name, _ in seen if name} | {"": max(0.5, odds(""))}


def main_text(page: str, score: dict[str, float]) -> str:
    """The words of the best region, blocks in order, one space between."""
    parts = list(tokens(page))
    labelled = any(marked and not outside for *_, outside, marked in parts)
    best, best_from, best_to, total, start = 0.0, 0, 0, 0.0, 0
    for k, (kind, value, outside, marked) in enumerate(parts):
        if outside:
            continue
        if kind != "text":
            # An article's own lists, links and tables don't end it.
            total += 0 if marked else score.get(value, -0.5)
        else:
            # Where the author marked the text, words elsewhere count against a region.
            total += (score[""] if marked or not labelled else -1) * len(value.split())
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, best_from, best_to = total, start, k + 1
    text = "".join((html.unescape(value) if kind == "text" else " " if kind == "block" else "") for kind, value, outside, _ in parts[best_from:best_to] if not outside or kind == "block")
    return " ".join(text.split())


def learn_weights(pages: DataFrame, html_column: str = "html") -> dict[str, float]:
    """Count all labelled pages where they lie; only one row per tag name that
    HTML defines, or that pages use at least 100 times, comes back."""
    ship_package(pages.sparkSession)

    def run(batches):
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            seen.update(count_labels(p.as_py() or "" for p in batch[0]))
        yield pa.RecordBatch.from_pydict({"name": pa.array([n[:20] for n, _ in seen], pa.string()), "inside": pa.array([i for _, i in seen], pa.bool_()), "n": pa.array(seen.values(), pa.int64())})

    counts = pages.select(html_column).mapInArrow(run, "name string, inside boolean, n long").groupBy("name", "inside").agg(F.sum("n").alias("n"))
    return weights({(r["name"], r["inside"]): r["n"] for r in counts.orderBy(F.desc("n"), "name").limit(500).collect()})


def extract_text(pages: DataFrame, score: dict[str, float], html_column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` without the markup column but with the main text as ``output``.

    A null or empty page, and one without a word outside of menus and the like,
    gives an empty text.  Repeated rows are read each.
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html_column, output)]
    schema = pages.select(*kept, F.lit("").alias(output)).schema

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(p.as_py() or "", score) for p in batch[html_column]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], [*kept, output])

    return pages.select(*kept, html_column).mapInArrow(run, schema)
