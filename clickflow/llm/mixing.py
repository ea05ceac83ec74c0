"""Mixing sources to target weights by hierarchical budgeting.

Sources form a tree: domain, language, source.  The token budget of the whole
mix runs down the tree in proportion to the weights.  Where a subtree holds
fewer tokens than its share, even when repeated for the allowed number of
epochs, its siblings take over what it can't use, by their weights; only what
all of them together can't use passes to the siblings of their parent.

Each leaf then fills its budget from seeded epochs: every epoch is the leaf's
documents in a new pseudo-random order, and the leaf's sample is a prefix of
the epochs laid end to end.  Whole epochs need no order at all, and of the last
one only the bucket in which the prefix ends is sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.text import words
from clickflow.workspace import checkpointed

LEVELS = ("domain", "language", "source")
#: Slices of an epoch's order whose tokens are added up before one is sorted.
BUCKETS = 4096


def share_out(nodes: DataFrame, parents: list[str], budget: Column) -> DataFrame:
    """Split each parent's budget among its children.

    ``nodes`` has the parents' columns, ``weight`` and ``room``; the result adds
    ``share``.  Children are taken in order of room over weight: one whose room
    is less than its part of what then remains is filled, and the others divide
    the rest by weight.
    """
    ratio = F.when(F.col("weight") > 0, F.col("room") / F.col("weight"))
    order = Window.partitionBy(*parents).orderBy(F.col("ratio").asc_nulls_last(), "room", "name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(*parents)
    full = (F.col("ratio") * F.col("weights_on") + F.col("room_before")) <= F.col("budget")
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(whole), F.lit(0.0))
    heavy = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    return (
        nodes.withColumns({"ratio": ratio, "budget": budget})
        .withColumns({"room_before": F.coalesce(F.sum("room").over(before), F.lit(0.0)), "weights_on": F.sum("weight").over(onward)})
        .withColumn("full", F.coalesce(full, F.lit(False)))
        .withColumn("share", F.when(F.col("full"), F.col("room")).when(heavy > 0, rest * F.col("weight") / heavy).otherwise(0.0))
        .drop("ratio", "budget", "room_before", "weights_on", "full")
    )
#: Leaves of a plan that is sent to every executor; a larger one is joined by a shuffle.
MOST_SENT = 50_000


def weigh(column: str, weights: dict[str | None, float] | None) -> Column:
    """A name's weight: as given; a name without a weight of its own has that of
    the entry ``None``, or else the least one over 0.  Without weights every name
    weighs the same."""
    if not weights:
        return F.lit(1.0)
    others = weights.get(None, min((w for w in weights.values() if w > 0), default=0))
    named = [(name, w) for name, w in weights.items() if name is not None]
    return reduce(lambda rest, item: F.when(F.col(column) == item[0], F.lit(float(item[1]))).otherwise(rest), named, F.lit(float(others)))


def leaf_budgets(leaves: DataFrame, weights: dict[str, dict[str | None, float]], total: Column, epochs: int) -> DataFrame:
    """``leaves(domain, language, source, tokens)`` with each one's ``share``."""
    # What a weight of 0 leaves out can't use any budget of the nodes above it.
    used = reduce(lambda a, b: a & b, [weigh(name, weights.get(name)) > 0 for name in LEVELS])
    room = F.when(used, F.col("tokens") * epochs).otherwise(0).cast("double")
    level = leaves.withColumn("room", room)
    trees = [level]
    for depth in (2, 1):
        trees.append(trees[-1].groupBy(*LEVELS[:depth]).agg(F.sum("room").alias("room")))
    budget, above = total, None
    for depth, tree in enumerate(reversed(trees)):
        name, parents = LEVELS[depth], list(LEVELS[:depth])
        nodes = tree.withColumns({"name": F.col(name), "weight": weigh(name, weights.get(name))})
        if above is not None:
            nodes = nodes.join(above, parents)
        above = share_out(nodes, parents, budget).select(*LEVELS[: depth + 1], F.col("share").alias("given"), *(["tokens"] if depth == 2 else []))
        budget = F.col("given")
        above = above if depth == 2 else above
    return above.withColumnRenamed("given", "share")


def mix_sources(
    docs: DataFrame,
    weights: dict[str, dict[str | None, float]],
    *,
    domain: Column,
    language: str = "lang",
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    keep: float = 1.0,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` that make up the mix, with ``epoch`` (from 0), which
    replaces a column of that name.

    ``weights`` gives the weights of names for ``domain``, ``language`` and
    ``source``, and under ``None`` that of each name not listed; only a weight of
    0 leaves a name out.  A level without weights splits evenly.  ``keep`` is the size of
    the mix as a share of all tokens (white-space separated words).  A document
    comes once for each epoch that it is chosen in, at most ``epochs`` times.
    Null names are a group like any other, under the name ''.  Documents
    without words have no tokens to give and are left out.  Equal rows may fall
    on either side of a leaf's end only together.
    """
    tokens = F.size(words(F.col(text))).cast("long")
    named = {"domain": domain, "language": F.col(language), "source": F.col(source)}
    key = [F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in named.items()]
    sized = checkpointed(docs.select(*key, F.col(doc_id).alias("id"), tokens.alias("tokens")).where("tokens > 0"))
    leaves = checkpointed(sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")))
    total, n_leaves = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count(F.lit(1))).first()
    # The plan has a row for each leaf; where that is small, no leaf's documents have to meet in one task.
    small = F.broadcast if n_leaves <= MOST_SENT else lambda df: df
    plan = leaf_budgets(leaves, weights, F.lit(float(total * keep)), epochs)
    whole = F.floor(F.col("share") / F.col("tokens")).cast("int")
    plan = checkpointed(plan.select(*LEVELS, whole.alias("whole"), (F.col("share") - whole * F.col("tokens")).alias("rest")))

    def order(epoch: Column, item: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, item)

    # The last, partial epoch: find the place in its order where the prefix ends.
    bucket = F.shiftrightunsigned("place", 64 - BUCKETS.bit_length() + 1).cast("int")
    placed = sized.join(small(plan), list(LEVELS)).where("rest > 0").withColumn("place", order(F.col("whole"), F.col("id"))).withColumn("bucket", bucket)
    sums = placed.groupBy(*LEVELS, "rest", "bucket").agg(F.sum("tokens").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("bucket"))
    last = checkpointed(sums.withColumn("upto", so_far).where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("n") < F.col("rest"))).select(*LEVELS, "bucket", (F.col("rest") - F.col("upto") + F.col("n")).alias("more")))
    inside = placed.join(small(last), [*LEVELS, "bucket"])
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))
    ends = inside.withColumn("upto", running).where("upto <= more").groupBy(*LEVELS).agg(F.max("place").alias("end"))
    cuts = checkpointed(plan.join(last.select(*LEVELS, "bucket"), list(LEVELS), "left").join(ends, list(LEVELS), "left").select(*LEVELS, "whole", F.col("bucket").alias("last_bucket"), "end"))

    # A document's own columns travel in one, clear of the plan's names.
    rows = docs.where(F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(*key, F.col(doc_id).alias("id"), F.struct(*[c for c in docs.columns if c.lower() != "epoch"]).alias("row"))
    place = order(F.col("whole"), F.col("id"))
    at = F.shiftrightunsigned(place, 64 - BUCKETS.bit_length() + 1).cast("int")
    chosen = (at < F.col("last_bucket")) | ((at == F.col("last_bucket")) & (place <= F.col("end")))
    times = F.col("whole") + F.when(chosen, 1).otherwise(0)
    mixed = rows.join(small(cuts), list(LEVELS)).withColumn("times", times).where("times > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")).select("row.*", "epoch")
