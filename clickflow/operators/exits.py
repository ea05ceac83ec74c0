"""Exit detection on tables.

The live detector holds each user's last record and, on a sweep every
``period_ms``, emits the users whose record is over ``timeout_s`` whole
seconds old (so idle for at least ``timeout_s + 1`` seconds), then forgets
them.  Replayed over a table this needs no loop and no state.  For each
record, in milliseconds:

    due   = max(arrival, evt + (timeout_s + 1) * 1000)
    sweep = the first multiple of period_ms at or after due
    exit  = the key's next record (arrival order) arrives after sweep, or
            there is none

A record arriving exactly on a sweep is applied before the sweep, so it
cancels the pending exit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators import sequence as S

ORDER = ["arrival", "partition_id", "msg_offset"]
TIMEOUT_S = 100
PERIOD_MS = 50_000


def sweep_at_or_after(t: Column, period_ms: int = PERIOD_MS) -> Column:
    """The first multiple of ``period_ms`` at or after ``t`` (exact integers)."""
    p = F.lit(period_ms).cast("bigint")
    return t + F.pmod(p - F.pmod(t, p), p)


def exit_sweep(arr_ms: Column, evt_ms: Column, timeout_s: int = TIMEOUT_S, period_ms: int = PERIOD_MS) -> Column:
    due = F.greatest(arr_ms, evt_ms + F.lit((timeout_s + 1) * 1000).cast("bigint"))
    return sweep_at_or_after(due, period_ms)


def exit_candidates(keyed: DataFrame, timeout_s: int = TIMEOUT_S, period_ms: int = PERIOD_MS) -> DataFrame:
    """Keyed records with an event time, with ``arrival_ms`` and the sweep
    ``exit_ms`` that would emit them if nothing else arrives."""
    return (
        keyed.where(F.col("uid").isNotNull() & F.col("evt_ms").isNotNull())
        .withColumn("arrival_ms", F.unix_millis("arrival"))
        .withColumn("exit_ms", exit_sweep(F.col("arrival_ms"), F.col("evt_ms"), timeout_s, period_ms))
    )


def leaves(next_arrival_ms: Column, exit_ms: Column) -> Column:
    """Whether a record is still its user's last when its sweep comes."""
    return next_arrival_ms.isNull() | (next_arrival_ms > exit_ms)


def with_next_arrival(cands: DataFrame, bucket_ms: int = S.DEFAULT_BUCKET_MS) -> DataFrame:
    return S.next_value(cands, "uid", ORDER, "arrival_ms", "next_arrival_ms", "arrival_ms", bucket_ms)


def detect_exits(
    keyed: DataFrame,
    timeout_s: int = TIMEOUT_S,
    period_ms: int = PERIOD_MS,
    horizon_ms: int | None = None,
    bucket_ms: int = S.DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Every exit of the replay: the records that are still a user's last
    record when their sweep comes.  Keeps all input columns and adds
    ``arrival_ms``, ``exit_ms`` and ``next_arrival_ms``."""
    marked = mark_exits(keyed, timeout_s, period_ms, horizon_ms, bucket_ms)
    return marked.where("is_exit").drop("is_exit")


def mark_exits(
    keyed: DataFrame,
    timeout_s: int = TIMEOUT_S,
    period_ms: int = PERIOD_MS,
    horizon_ms: int | None = None,
    bucket_ms: int = S.DEFAULT_BUCKET_MS,
) -> DataFrame:
    """All exit candidates with a boolean ``is_exit``."""
    nxt = with_next_arrival(exit_candidates(keyed, timeout_s, period_ms), bucket_ms)
    is_exit = leaves(F.col("next_arrival_ms"), F.col("exit_ms"))
    if horizon_ms is not None:
        is_exit = is_exit & (F.col("exit_ms") <= F.lit(horizon_ms))
    return nxt.withColumn("is_exit", is_exit)


def pending_at(keyed: DataFrame, stop_ms: int, timeout_s: int = TIMEOUT_S, period_ms: int = PERIOD_MS) -> DataFrame:
    """Users still pending when a detector that swept before ``stop_ms`` is
    stopped: each key's last record before the stop whose sweep is not yet
    due.  One row per pending key; a partial aggregation, so hot keys are
    combined map-side."""
    cands = exit_candidates(keyed, timeout_s, period_ms).where(F.col("arrival_ms") < F.lit(stop_ms))
    last = cands.groupBy("uid").agg(
        F.max_by(
            F.struct("partition_id", "msg_offset", "evt_ms", "exit_ms", "arrival_ms"),
            F.struct(*ORDER),
        ).alias("r")
    )
    return last.select("uid", "r.*").where(F.col("exit_ms") >= F.lit(stop_ms))
