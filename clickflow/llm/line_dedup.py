"""Removal of lines that repeat an earlier line, word for word or nearly so.

This is an exact set-similarity join.  A line is the set of its words, in one
fixed order from rare to common.  Two sets can only reach a Jaccard similarity
of t if they share one of their first ``size - ceil(t * size) + 1`` words, so
only these are joined.  A shared word counts if the sizes allow the similarity
(length filter) and enough words follow it in both sets (positional filter).
A sketch of 128 bits, in which each word flips one, then drops pairs whose
sketches differ in more bits than similar sets can differ in words.  What
remains is verified on the whole sets.

Lines with equal sets are one class and join once, so a line that a third of
all documents carry costs as much as a rare one.  Lines that differ a little
from a common one are first compared with the earliest line that shares two
neighbouring rare words; those that match it are settled.  The others are compared
with the earliest open line of any word that many of them share, and so on while
many get settled.  Settled lines look for no further match, so a large group of
them doesn't pair up with itself.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.text import SPACE_CLASS, unused
from clickflow.workspace import checkpointed

#: Words are counted by the last bits of their hash.
SLOT_BITS = 16
#: A line looks for its group's earliest line by neighbours among so many of its rarest words.
LEADING_WORDS = 4
#: Earliest lines are chosen anew while more than this share of the lines gets settled.
WORTHWHILE = 0.01
#: Only words shared by more lines than this are worth another look.
CROWD = 16
#: So many of these words, four bytes each, are sent to every task; more are joined.
MOST_SENT = 1_000_000


def _words(text: Column) -> Column:
    """Words of a text, its white space being ASCII.  Few texts need the slower pattern."""
    lines = F.replace(text, F.lit("\n"), F.lit(" "))
    return F.array_remove(F.when(lines.rlike(r"[\x09-\x0D]"), F.split(lines, SPACE_CLASS)).otherwise(F.split(lines, " ")), "")


def _slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit((1 << SLOT_BITS) - 1).cast("long")).cast("int")


def _rarity(docs: DataFrame, text: str) -> Column:
    """The place of each slot from the rarest to the most common, less half their
    number, as one array literal of 2^16 numbers, however large the
    corpus.  A rare word in a common word's slot costs speed, not matches: any
    fixed order of the words gives the same result."""
    word = docs.select(F.explode(_words(F.col(text))).alias("w")).select(_slot(F.xxhash64("w")).alias("slot"))
    counts = {r["slot"]: r["n"] for r in word.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, half = [0] * (1 << SLOT_BITS), 1 << (SLOT_BITS - 1)  # so that signed longs keep the order
    for place, slot in enumerate(sorted(range(len(places)), key=lambda s: (counts.get(s, 0), s))):
        places[slot] = place - half
    return F.split(F.lit(",".join(map(str, places))), ",").cast("array<int>")


def _sets(lines: DataFrame, rarity: Column) -> DataFrame:
    """Add ``words``: the line's distinct word hashes, rare ones first.  The
    slot's place takes the slot's bits, so no two hashes become equal."""

    def key(word: Column) -> Column:
        return F.shiftleft(rarity[_slot(word)].cast("long"), 64 - SLOT_BITS).bitwiseOR(F.shiftrightunsigned(word, SLOT_BITS))

    hashes = F.transform(_words(F.col("value")), lambda word: F.xxhash64(word))
    ordered = F.sort_array(F.array_distinct(F.transform(hashes, key)))
    return lines.withColumn("words", F.explode(F.array(ordered))).drop("value")


def _at_least(threshold: float, n: Column) -> Column:
    return F.ceil(n * threshold - 1e-6)


def _sketch(half: int) -> Column:
    """One half of 128 bits; each word flips the one that seven bits of its hash name."""

    def flip(bits: Column, word: Column) -> Column:
        mine = F.shiftright(word, 6).bitwiseXOR(F.lit(half).cast("long")).bitwiseAND(F.lit(1).cast("long"))
        return bits.bitwiseXOR(F.call_function("shiftleft", mine, word.bitwiseAND(F.lit(63).cast("long")).cast("int")))

    return F.aggregate("words", F.lit(0).cast("long"), flip)


def _may_match(threshold: float, n_a: Column, n_b: Column) -> Column:
    """Whether the sizes and sketches of lines a and b allow the similarity."""
    n = n_a + n_b
    most = n * ((1 - threshold) / (1 + threshold)) + 1e-6
    first, second = (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in ("sketch", "sketch2"))
    return (first + second <= most) & (F.least(n_a, n_b) >= F.greatest(n_a, n_b) * threshold - 1e-6)


def _side(rows: DataFrame, side: str, on: str) -> DataFrame:
    return rows.select(on, *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != on])


def _matches(pairs: DataFrame, classes: DataFrame, source: DataFrame, rarity: Column, threshold: float) -> DataFrame:
    """``set, match``: the later line of each pair that is alike on the whole
    sets, with the earliest line that it was compared with and matches."""
    pairs = checkpointed(pairs.select(F.least("set_a", "set_b").alias("set_a"), F.greatest("set_a", "set_b").alias("set_b")).distinct())
    wanted = pairs.select(F.explode(F.array("set_a", "set_b")).alias("set")).distinct().join(classes.select("set", "first"), "set")
    by_doc = wanted.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct("first", "set")).alias("at"))
    values = source.join(by_doc, "doc").select(F.split("text", "\n").alias("lines"), "at")
    again = values.select(F.explode(F.transform("at", lambda x: F.struct(x["set"].alias("set"), x["first"].alias("first"), F.get("lines", x["first"]["line"]).alias("value")))).alias("x")).select("x.*")
    # Another text under the same doc_id has other words there.
    whole = checkpointed(_sets(again, rarity).where(F.xxhash64("words") == F.col("set")).dropDuplicates(["set"]))
    sides = [whole.select(F.col("set").alias(f"set_{s}"), F.struct("first", "set").alias(f"at_{s}"), F.col("words").alias(f"words_{s}")) for s in "ab"]
    both = F.size(F.array_intersect("words_a", "words_b"))
    alike = both >= threshold * (F.size("words_a") + F.size("words_b") - both) - 1e-6
    found = pairs.join(sides[0], "set_a").join(sides[1], "set_b").where(alike).select(F.least("at_a", "at_b").alias("early"), F.greatest("at_a", "at_b").alias("late"))
    return checkpointed(found.groupBy("late.set").agg(F.min("early.first").alias("match")))


def _followers(classes: DataFrame, source: DataFrame, rarity: Column, threshold: float) -> DataFrame:
    """``set, match``: lines that match the earliest line of a group they belong to.

    First, groups share two neighbouring words of their rarest.  Lines that differ
    from their group in just these words are left over; they group by any word
    that many of them would be joined on."""
    rare = F.least(F.size("prefix"), F.lit(LEADING_WORDS)) - 1
    neighbours = F.zip_with(F.slice("prefix", F.lit(1), rare), F.slice("prefix", F.lit(2), rare), lambda v, w: F.hash(v, w))
    columns = ["set", "n", "sketch", "sketch2", "first"]
    found = new = _led(classes.select(*columns, F.explode(neighbours).alias("key")), classes, source, rarity, threshold)
    keyed = classes.join(new.select("set"), "set", "left_anti").select(*columns, F.explode("prefix").alias("key"))
    settled = True
    while settled:
        crowded = checkpointed(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > CROWD).select("key"))
        crowded = F.broadcast(crowded) if crowded.count() <= MOST_SENT else crowded
        keyed = checkpointed(keyed.join(crowded, "key", "left_semi"))
        new = _led(keyed, classes, source, rarity, threshold)
        found = found.unionByName(new)
        settled = new.count() > WORTHWHILE * keyed.select("set").distinct().count()
        keyed = keyed.join(new.select("set"), "set", "left_anti")
    return found


def _led(keyed: DataFrame, classes: DataFrame, source: DataFrame, rarity: Column, threshold: float) -> DataFrame:
    """The lines that match the earliest line with the same ``key``."""
    leaders = keyed.groupBy("key").agg(F.min(F.struct("first", "set", "n", "sketch", "sketch2")).alias("least")).select("key", "least.set", "least.n", "least.sketch", "least.sketch2")
    led = _side(leaders, "a", "key").join(_side(keyed.drop("first"), "b", "key"), "key").where((F.col("set_a") != F.col("set_b")) & _may_match(threshold, F.col("n_a"), F.col("n_b")))
    return _matches(led, classes, source, rarity, threshold)


def repeated_lines(docs: DataFrame, *, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines that match an earlier one: ``doc_id, line`` (from 0)``,
    first_doc_id, first_line``, an earlier line that it matches.

    Lines match if the Jaccard similarity of their word sets is at least
    ``threshold``; earlier means a smaller doc_id, then a smaller line number.
    A line counts as earlier even if it is itself a repeat.  Lines without a
    word, and null or empty texts, match nothing.  Rows that repeat a doc_id
    with the same text count as one.
    """
    rarity = _rarity(docs, text)
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    lines = source.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "value")).where(F.col("value").rlike(r"[^\x20\x09-\x0D]"))
    size = F.size("words")
    # Half of each hash will do to find candidates.
    prefix = F.transform(F.slice("words", F.lit(1), (size - _at_least(threshold, size) + 1).cast("int")), lambda w: F.shiftright(w, 32).cast("int"))
    known = checkpointed(_sets(lines, rarity).select("doc", "line", F.xxhash64("words").alias("set"), size.alias("n"), _sketch(0).alias("sketch"), _sketch(1).alias("sketch2"), prefix.alias("prefix")))
    classes = checkpointed(known.groupBy("set", "n", "sketch", "sketch2", "prefix").agg(F.min(F.struct("doc", "line")).alias("first")))

    followers = _followers(classes, source, rarity, threshold)

    # The rest are joined with all earlier lines.  A settled line has a negative
    # size, which no length filter lets through as the later one; so both sides
    # are the same rows, and Spark shuffles them once.
    settled = classes.join(followers, "set", "left").withColumn("n", F.when(F.col("match").isNull(), F.col("n")).otherwise(-F.col("n")))
    keyed = settled.select("set", F.col("first.doc").alias("doc"), "n", "sketch", "sketch2", F.posexplode("prefix").alias("at", "word"))
    n_a, n_b = F.abs("n_a"), F.col("n_b")
    enough_left = F.least(n_a - F.col("at_a"), n_b - F.col("at_b")) >= (n_a + n_b) * (threshold / (1 + threshold)) - 1e-6
    met = _side(keyed, "a", "word").join(_side(keyed, "b", "word"), "word").where((F.col("doc_a") <= F.col("doc_b")) & (F.col("set_a") != F.col("set_b")) & _may_match(threshold, n_a, n_b) & enough_left)
    others = _matches(met, classes, source, rarity, threshold)

    matched = followers.unionByName(others).groupBy("set").agg(F.min("match").alias("match"))
    origin = checkpointed(classes.join(matched, "set", "left").select("set", F.coalesce("match", "first").alias("origin")))
    found = known.select("doc", "line", "set").join(origin, "set").where((F.col("doc") != F.col("origin.doc")) | (F.col("line") != F.col("origin.line")))
    return found.select(F.col("doc").alias(doc_id), "line", F.col("origin.doc").alias(f"first_{doc_id}"), F.col("origin.line").alias("first_line"))


def drop_repeated_lines(docs: DataFrame, *, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of the text.  Documents keep
    their row even if no line is left; texts without repeats stay as they are."""
    lines = unused(docs, "gone")
    gone = checkpointed(repeated_lines(docs, threshold=threshold, doc_id=doc_id, text=text).groupBy(doc_id).agg(F.collect_set("line").alias(lines)))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains(lines, k)), "\n")
    return docs.join(gone, doc_id, "left").withColumn(text, F.when(F.col(lines).isNull(), F.col(text)).otherwise(kept)).select(*docs.columns)
