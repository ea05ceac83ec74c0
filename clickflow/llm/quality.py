"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one ``long`` with a bit for each rule the document fails.  A policy is a
named, versioned set of rules, that is, a mask: applying it, comparing two of
them or asking what a rule costs on its own are bitwise operations on the
ledger that never read a text again.

Everything here is DataFrame expressions: one scan, no shuffle for the ledger,
and one small aggregate for the reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.text import SPACE_CLASS, let, words

SYMBOLS = r"[#*$%&|<>]"

#: Rule name -> condition under which a document fails it, over the columns of
#: ``measurements``.  A rule's bit is its place in this list: append, never reorder.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "mean_word_too_short": "word_chars < 2 * n_words",
    "mean_word_too_long": "word_chars > 20 * n_words",
    "mostly_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_shouted > n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_passages"))
#: Repeated lines stay out: good texts with a refrain or table headings have them too.
STANDARD = Policy("standard", 1, tuple(rule for rule in RULES if rule != "repeated_lines"))


def _repeat_words(found: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are compared by 64-bit hash.  Sorting (hash, position) puts equal
    windows side by side; each repeated window then covers three words, less
    what the next one covers too.
    """

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.array_sort(F.transform(starts, lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        last = F.size(s) - 1
        return F.array_sort(
            F.transform(
                F.filter(
                    F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), ((k > 0) & (s[F.greatest(k - 1, F.lit(0))]["h"] == x["h"]) | (k < last) & (s[F.least(k + 1, last)]["h"] == x["h"])).alias("again"))),
                    lambda x: x["again"],
                ),
                lambda x: x["i"],
            )
        )

    def covered(p: Column) -> Column:
        last = F.size(p) - 1
        step = F.transform(p, lambda x, k: F.when(k < last, F.least(F.lit(3), p[F.least(k + 1, last)] - x)).otherwise(3))
        return F.aggregate(step, F.lit(0).cast("long"), lambda a, x: a + x)

    return F.when(F.size(found) < 4, F.lit(0).cast("long")).otherwise(let(let(windows(found), repeated), covered))


def _measure(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    text_part = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    word_part = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: (F.length(x) > 1) & (x == F.upper(x)) & (x != F.lower(x)))).cast("long").alias("n_shouted"),
        ),
    )
    symbols = (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")
    return F.struct(word_part.alias("w"), text_part.alias("t"), symbols.alias("n_symbols"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_shouted")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``quality_measures`` (a struct) and
    ``quality_failed`` (a bit per failed rule).

    A null text counts as empty, so it fails ``too_few_words``.  Rows are
    never merged or dropped: repeated rows each get their own entry.  Existing
    columns keep their names and values, but for earlier ledger columns,
    which are replaced.
    """
    measured = docs.withColumn("quality_measures", F.explode(F.array(_measure(F.coalesce(F.col(text), F.lit(""))))))
    m = F.col("quality_measures")
    measured = measured.withColumn("quality_measures", F.struct("quality_measures.w.*", "quality_measures.t.*", m["n_symbols"]))
    bits = [F.when(_on_measures(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("quality_failed", failed)


def _on_measures(rule: str) -> Column:
    """The rule's condition with each measurement read from the ledger's struct."""
    return F.expr(" ".join(f"quality_measures.{word}" if word in MEASURES else word for word in rule.split()))


def passes(policy: Policy) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("quality_failed").bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: one row per rule with the documents
    that fail it (``n_failed``), and those that only it rejects and that would
    come back without it (``n_only``).

    Documents are first counted by their failure bits, so the report works on
    at most one row per combination of rules.
    """
    names = list(RULES)
    masked = F.col("quality_failed").bitwiseAND(F.lit(policy.mask).cast("long"))
    combos = ledger_rows.groupBy(masked.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in policy.rules])
    hit = F.col("r.bit").bitwiseAND(F.col("failed")) != 0
    return (
        combos.withColumn("r", F.explode(rules))
        .groupBy(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"), F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"))
    )


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with the same columns."""
    return ledger(docs).where(passes(policy)).select(*docs.columns)
