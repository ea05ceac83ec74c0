"""Routing click records to topics.

A rule is chosen at run time: split by a price threshold ``N`` into
``above-N-topic`` / ``below-N-topic``, or by gender into ``female-topic`` /
``male-topic``.  Routing is a pure projection: one ``when`` chain builds a
``topic`` column, so a single scan feeds every branch and no shuffle is
needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# \z, as $ would let a final line break pass.
THRESHOLD_SHAPE = r"^[+-]?[0-9]+\z"
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1

# Topics of the gender rule: exact gender text -> topic.
GENDER_TOPICS = {"F": "female-topic", "M": "male-topic"}

# Default ordered conditions of the generic branch operator.
def default_branches() -> list[tuple[Column, str]]:
    return [
        (F.col("price") >= 150000, "vip-topic"),
        (F.col("gender") == "F", "female-topic"),
        (F.col("label") == "purchase event", "purchase-topic"),
    ]


def parse_threshold(text: str) -> int:
    """Validate a price threshold given as text: optional sign and digits
    within 64 bits.  Raises ``ValueError`` before any data is read."""
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError(f"price threshold must be an optional sign and digits, got {text!r}")
    n = int(text)
    if not _LONG_MIN <= n <= _LONG_MAX:
        raise ValueError(f"price threshold {text!r} does not fit in 64 bits")
    return n


def price_topics(threshold_text: str) -> tuple[str, str]:
    return f"above-{threshold_text}-topic", f"below-{threshold_text}-topic"


def branch(df: DataFrame, conditions: Sequence[tuple[Column, str]], topic: str = "topic") -> DataFrame:
    """Send each row to the topic of the first condition it meets; drop rows
    meeting none.  A condition that evaluates to NULL is not met."""
    if not conditions:
        raise ValueError("branch needs at least one condition")
    expr = None
    for cond, name in conditions:
        met = F.coalesce(cond, F.lit(False))
        expr = F.when(met, F.lit(name)) if expr is None else expr.when(met, F.lit(name))
    return df.withColumn(topic, expr).where(F.col(topic).isNotNull())


def threshold_topic(price: Column, threshold_text: str) -> Column:
    n = parse_threshold(threshold_text)
    above, below = price_topics(threshold_text)
    return F.when(price >= F.lit(n).cast("bigint"), F.lit(above)).otherwise(F.lit(below))


def split_by_threshold(df: DataFrame, threshold_text: str = "100000", price: str = "price") -> DataFrame:
    """Every row gets exactly one topic: above-N-topic when price >= N."""
    return df.withColumn("topic", threshold_topic(F.col(price), threshold_text))


def category_topic(value: Column, mapping: dict[str, str] | None = None) -> Column:
    mapping = GENDER_TOPICS if mapping is None else mapping
    expr = None
    for k, t in mapping.items():
        expr = F.when(value == F.lit(k), F.lit(t)) if expr is None else expr.when(value == F.lit(k), F.lit(t))
    return expr


def split_by_category(df: DataFrame, mapping: dict[str, str] | None = None, column: str = "gender") -> DataFrame:
    """Rows whose value equals a mapping key exactly go to its topic; the
    rest are dropped."""
    return df.withColumn("topic", category_topic(F.col(column), mapping)).where(F.col("topic").isNotNull())


# ---------------------------------------------------------------- rule requests


def validate_requests(rules: DataFrame) -> DataFrame:
    """Check routing requests (request_id, requested_at, criterion,
    rule_value) and derive the rule each starts, or the error.

    Adds: valid, rule, threshold, topic_1, topic_2, error.
    """
    crit = F.col("criterion")
    value = F.col("rule_value")
    number = F.when(value.rlike(THRESHOLD_SHAPE), F.regexp_replace(value, r"^\+", "").try_cast("bigint"))
    is_price = crit == F.lit("price")
    is_gender = crit == F.lit("gender")
    price_ok = is_price & number.isNotNull()
    error = (
        F.when(F.coalesce(is_gender, F.lit(False)), F.lit(None).cast("string"))
        .when(F.coalesce(price_ok, F.lit(False)), F.lit(None).cast("string"))
        .when(F.coalesce(is_price, F.lit(False)), F.lit("bad_threshold"))
        .otherwise(F.lit("unknown_criterion"))
    )
    valid = error.isNull()
    return (
        rules.withColumn("error", error)
        .withColumn("valid", valid)
        .withColumn("rule", F.when(valid, crit))
        .withColumn("threshold", F.when(F.col("valid") & is_price, number))
        .withColumn(
            "topic_1",
            F.when(F.col("valid") & is_price, F.concat(F.lit("above-"), value, F.lit("-topic")))
            .when(F.col("valid"), F.lit("female-topic")),
        )
        .withColumn(
            "topic_2",
            F.when(F.col("valid") & is_price, F.concat(F.lit("below-"), value, F.lit("-topic")))
            .when(F.col("valid"), F.lit("male-topic")),
        )
    )


def rule_timeline(rules: DataFrame) -> DataFrame:
    """The broker-time interval [starts, ends) in which each request is the
    rule in force.  Requests are ordered by requested_at, then request_id.

    The request table is operator input (a handful of rows that does not
    grow with the click data), so one ordered window over it is cheap.
    """
    w = Window.orderBy("requested_at", "request_id")
    return validate_requests(rules).select(
        "*",
        F.col("requested_at").alias("starts"),
        F.lead("requested_at").over(w).alias("ends"),
    )


BROADCAST_RULES_LIMIT = 100_000


def assign_rules(messages: DataFrame, rules: DataFrame, time_col: str = "broker_time") -> DataFrame:
    """Attach to each message the request in force at its time (an as-of
    join): columns of :func:`rule_timeline` prefixed ``rule_``; NULL before
    the first request.

    Intervals are expanded to the UTC days they cover and joined on the day,
    so the join is an equi-join (hash or sort-merge) plus a range filter
    rather than a nested loop.  Messages after the last request's start day
    are matched on that day, where only the open-ended last interval and the
    intervals that day applies.  The interval table is broadcast only when
    its row count is under ``BROADCAST_RULES_LIMIT``.
    """
    timeline = rule_timeline(rules)
    spans = timeline.select(
        [F.col(c).alias("rule_" + c) for c in timeline.columns]
    ).withColumn(
        "day",
        F.explode(
            F.sequence(
                F.to_date("rule_starts"),
                F.to_date(F.coalesce(F.col("rule_ends"), F.col("rule_starts"))),
            )
        ),
    )
    # One small action on the request table: its size and last start day.
    stats = spans.agg(F.count(F.lit(1)).alias("n"), F.max("day").alias("last_day")).first()
    if stats["n"] <= BROADCAST_RULES_LIMIT:
        spans = F.broadcast(spans)
    t = F.col(time_col)
    msgs = messages.withColumn("day", F.least(F.to_date(t), F.lit(stats["last_day"]).cast("date")))
    joined = msgs.join(
        spans,
        (msgs["day"] == spans["day"])
        & (t >= spans["rule_starts"])
        & (spans["rule_ends"].isNull() | (t < spans["rule_ends"])),
        "left",
    )
    return joined.drop(msgs["day"]).drop(spans["day"])
