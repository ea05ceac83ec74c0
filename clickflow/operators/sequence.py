"""Per-key sequence operations that stay balanced under hot keys.

Exit detection and several reports look at each user's records in arrival
order: the next record, the previous one, the greatest earlier value, the
next record that meets a condition.  A plain ``Window.partitionBy(user)``
would put every record of a hot user (a crawler can hold a large share of
all clicks) into one task.

Here each key's timeline is cut into time buckets.  The window runs per
``(key, bucket)``, so a hot key spreads over as many tasks as it has
buckets.  Only values that cross a bucket edge need more: a one-row-per-
bucket summary is windowed per key (a hot key contributes one row per
bucket, not per record) and joined back on ``(key, bucket)``; the big side
keeps the partitioning of its window, so it is not shuffled again.

A bucket that still holds more than ``BLOCK_ROWS`` rows of one key is cut at
quantiles of its rows' times, so blocks stay small however busy a key gets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import workspace

DEFAULT_BUCKET_MS = 3_600_000
#: A key's bucket with more rows than this is cut into up to ``CUTS`` + 1 blocks.
BLOCK_ROWS = 200_000
CUTS = 255
_B = "_seq_bucket"


def _order(order: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def _bucketed(df: DataFrame, key: str, time_ms: str, bucket_ms: int) -> DataFrame:
    """Put the rows into blocks of time, named by their start, and compute them once.

    The rows feed both the per-block window and the per-block summary;
    checkpointing them (to the shared checkpoint folder) keeps the upstream
    work, such as decoding JSON, from running once for each branch.
    """
    start = F.floor(F.col(time_ms) / F.lit(bucket_ms)).cast("bigint") * F.lit(bucket_ms)
    b = df.withColumn(_B, start)
    return b if b.isStreaming else _cut_busy(workspace.checkpointed(b), key, time_ms)


def _cut_busy(b: DataFrame, key: str, time_ms: str) -> DataFrame:
    """Cut the buckets in which one key has very many rows.

    Any cut gives the same results, so approximate quantiles do.  Rows of one
    key and one instant stay together.
    """
    counts = b.groupBy(key, _B).agg(F.count(F.lit(1)).alias("_seq_n")).where(F.col("_seq_n") > BLOCK_ROWS)
    busy = workspace.checkpointed(counts.select(F.col(key).alias("_seq_key"), F.col(_B).alias("_seq_start")))
    if busy.isEmpty():
        return b
    same = F.col(key).eqNullSafe(F.col("_seq_key")) & (F.col(_B) == F.col("_seq_start"))
    quantiles = F.percentile_approx(time_ms, [i / (CUTS + 1) for i in range(1, CUTS + 1)], 10_000)
    cuts = workspace.checkpointed(b.join(busy, same).groupBy("_seq_key", "_seq_start").agg(quantiles.alias("_seq_cuts")))
    # A row's block starts at the last cut not after it.
    cut = F.array_max(F.filter("_seq_cuts", lambda c: c <= F.col(time_ms)))
    return b.join(cuts, same, "left").withColumn(_B, F.coalesce(cut.cast("bigint"), F.col(_B))).drop("_seq_key", "_seq_start", "_seq_cuts")


def _bridge(
    df: DataFrame,
    key: str,
    summary: DataFrame,
    summary_col: str,
    window: Window,
    agg: Column,
    out: str,
) -> DataFrame:
    """Window the per-bucket summary per key and join the result back."""
    bridged = summary.select(key, _B, agg.over(window).alias(out))
    return df.join(bridged, [key, _B], "left")


def next_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    time_ms: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out`` = ``value`` of the key's next row in ``order`` (NULL for
    the last).  ``time_ms`` must be the leading order column, in ms."""
    b = _bucketed(df, key, time_ms, bucket_ms)
    w = Window.partitionBy(key, _B).orderBy(*_order(order))
    inner = b.withColumn("_seq_in", F.lead(value).over(w))
    summary = b.groupBy(key, _B).agg(F.min_by(F.col(value), F.struct(*order)).alias("_seq_first"))
    later = Window.partitionBy(key).orderBy(_B)
    joined = _bridge(inner, key, summary, "_seq_first", later, F.lead("_seq_first"), "_seq_next_bucket")
    return joined.withColumn(out, F.coalesce("_seq_in", "_seq_next_bucket")).drop(
        "_seq_in", "_seq_next_bucket", _B
    )


def prev_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    time_ms: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out`` = ``value`` of the key's previous row in ``order``."""
    b = _bucketed(df, key, time_ms, bucket_ms)
    w = Window.partitionBy(key, _B).orderBy(*_order(order))
    inner = b.withColumn("_seq_in", F.lag(value).over(w))
    summary = b.groupBy(key, _B).agg(F.max_by(F.col(value), F.struct(*order)).alias("_seq_last"))
    earlier = Window.partitionBy(key).orderBy(_B)
    joined = _bridge(inner, key, summary, "_seq_last", earlier, F.lag("_seq_last"), "_seq_prev_bucket")
    return joined.withColumn(out, F.coalesce("_seq_in", "_seq_prev_bucket")).drop(
        "_seq_in", "_seq_prev_bucket", _B
    )


def max_before(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    time_ms: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out`` = greatest ``value`` among the key's earlier rows (NULL
    for the first row)."""
    b = _bucketed(df, key, time_ms, bucket_ms)
    w = Window.partitionBy(key, _B).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_seq_in", F.max(value).over(w))
    summary = b.groupBy(key, _B).agg(F.max(value).alias("_seq_max"))
    earlier = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    joined = _bridge(inner, key, summary, "_seq_max", earlier, F.max("_seq_max"), "_seq_prev_max")
    return joined.withColumn(out, F.greatest("_seq_in", "_seq_prev_max")).drop(
        "_seq_in", "_seq_prev_max", _B
    )


def next_marked(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    time_ms: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    block: str | None = None,
) -> DataFrame:
    """Add ``out`` = the first non-NULL ``value`` at or after each row in the
    key's order (a backward fill).  ``block`` names a column that keeps the start
    of each row's block: a bounded stretch of its key's timeline."""
    b = _bucketed(df, key, time_ms, bucket_ms)
    # Backward order makes this a running frame, which Spark extends row by row.
    w = Window.partitionBy(key, _B).orderBy(*_order(order, descending=True)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_seq_in", F.last(value, ignorenulls=True).over(w))
    # min_by skips rows whose ordering is NULL: the first marked row per bucket.
    marked_order = F.when(F.col(value).isNotNull(), F.struct(*order))
    summary = b.groupBy(key, _B).agg(F.min_by(F.col(value), marked_order).alias("_seq_first"))
    later = Window.partitionBy(key).orderBy(F.desc(_B)).rowsBetween(Window.unboundedPreceding, -1)
    joined = _bridge(
        inner, key, summary, "_seq_first", later, F.last("_seq_first", ignorenulls=True), "_seq_next_mark"
    )
    filled = joined.withColumn(out, F.coalesce("_seq_in", "_seq_next_mark")).drop("_seq_in", "_seq_next_mark")
    return filled.withColumnRenamed(_B, block) if block else filled.drop(_B)


def number_rows(df: DataFrame, group: str, order: Sequence[str], out: str, folder: str) -> DataFrame:
    """Number each group's rows from 0 in ``order`` without gaps, as column ``out``.

    Rows are dealt out by ranges of equal size, however groups differ, and
    written in order to ``folder``, each with its place in its range.  A group's
    rows lie end to end within a range, so one count per group and range turns
    places into numbers; no group passes through one task.
    """
    place = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged.withColumn("_range", F.shiftright(place, 33)).withColumn("_place", place.bitwiseAND(F.lit((1 << 33) - 1))).write.parquet(folder)
    written = df.sparkSession.read.parquet(folder)
    spans = written.groupBy(group, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(group, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return written.join(starts, [group, "_range"]).withColumn(out, F.col("_start") + F.col("_place")).drop("_range", "_place", "_start")
