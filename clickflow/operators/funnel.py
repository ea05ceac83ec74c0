"""Ordered steps within groups of records, such as view, cart, purchase.

A group reaches step k when it holds records with labels 1 to k in this order;
other records may lie between.  Taking the earliest match for each step is a small
state machine: its state is the number of steps reached so far.

A stretch of records is summed up by where it leads from every state, and two
summaries in a row combine into one.  So a very long group is worked on in parts,
by many tasks, and only the short summaries come together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _advance(labels: Column, steps: Sequence[str]) -> Column:
    """For every state, the state after records with ``labels`` in order."""
    names = F.array(*[F.lit(s) for s in steps])
    start = F.array(*[F.lit(k) for k in range(len(steps) + 1)])
    # Past the last step there is no name, so the state stays.
    after = lambda state, label: F.when(F.get(names, state) == label, state + 1).otherwise(state)
    return F.aggregate(labels, start, lambda states, label: F.transform(states, lambda s: after(s, label)))


def steps_reached(df: DataFrame, group: Sequence[str], block: str, order: Sequence[str], label: str, steps: Sequence[str], *more: Column) -> DataFrame:
    """One row per group with ``reached``, the number of steps it gets to.

    ``block`` cuts a group's records into stretches that follow each other in
    ``order``.  ``more`` are named aggregates to carry along as a minimum, such
    as a group's first time.  A NULL label matches no step.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    place = F.when(F.col(label).isin(*steps), F.struct(*order, F.col(label).alias("_label")))
    parts = df.groupBy(*group, block).agg(F.sort_array(F.collect_list(place)).alias("_records"), *more)
    carried = [c for c in parts.columns if c not in (*group, block, "_records")]
    parts = parts.withColumn("_leads", _advance(F.col("_records._label"), steps))
    whole = parts.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(block).alias("_at"), "_leads"))).alias("_parts"), *[F.min(c).alias(c) for c in carried]
    )
    reached = F.aggregate("_parts", F.lit(0), lambda state, part: F.get(part["_leads"], state))
    return whole.select(*group, *carried, reached.alias("reached"))
