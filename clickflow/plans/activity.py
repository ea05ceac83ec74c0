"""User activity: keying, latest records, idle users, exits and the reports
built on them.

Per-user counts use partial aggregation; per-user sequences (next record,
greatest earlier event time, next exit) go through
:mod:`clickflow.operators.sequence`, so a hot user is spread over its time
buckets rather than loaded into one task.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.operators import exits as X
from clickflow.operators import funnel
from clickflow.operators import records as R
from clickflow.operators import sequence as S
from clickflow.plans.records import set_aside_unusable
from clickflow.sources import broker as B

DEFAULT_AS_OF = "2024-03-07 12:00:00"

# Reference SQL (DuckDB, tables as views) for texts sent more than once.
PRODUCER_RETRIES_SQL = """
WITH m AS (SELECT DISTINCT * FROM log_messages WHERE msg_value IS NOT NULL),
r AS (
  SELECT partition_id, msg_offset, broker_time,
         row_number() OVER (PARTITION BY msg_value ORDER BY broker_time, partition_id, msg_offset) AS rn,
         count(*) OVER (PARTITION BY msg_value) AS copies,
         max(broker_time) OVER (PARTITION BY msg_value) AS last_time
  FROM m
)
SELECT partition_id, msg_offset, copies,
       CAST(epoch_ms(last_time) - epoch_ms(broker_time) AS BIGINT) AS span_ms
FROM r
WHERE rn = 1 AND copies >= 2
"""


def _ms(ts) -> int:
    """Epoch milliseconds of a UTC time given as text or datetime."""
    if isinstance(ts, (int, float)):
        return int(ts)
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(round(ts.timestamp() * 1000))


def keyed(spark: SparkSession, data_dir: str, *extra: str, dedupe: bool = True) -> DataFrame:
    """Typed click records that carry a Uid, keyed by its text: identity,
    uid, arrival and evt_ms, plus the ``extra`` typed columns asked for.
    Aggregates that copies can't change pass ``dedupe=False`` and save a shuffle."""
    return R.keyed(B.load_table(spark, data_dir, "log_messages"), ["arrival", "evt_ms", *extra], dedupe)


def exits(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Exits of the replay with default timeout and sweep period."""
    return X.detect_exits(keyed(spark, data_dir, *extra))


# ------------------------------------------------------------------ keying


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed record with its key and the number of records sharing it.

    The per-key counts are written out before they are joined back, so both
    sides of the join are plain exchanges and adaptive execution can split a
    hot key's partition.  Messages without a user are set aside.
    """
    set_aside_unusable(spark, data_dir, "rekey", "Uid")
    recs = keyed(spark, data_dir).select("partition_id", "msg_offset", F.col("uid").alias("key"))
    counts = workspace.checkpointed(recs.groupBy("key").agg(F.count(F.lit(1)).alias("records")))
    return recs.join(counts, "key").select("partition_id", "msg_offset", "key", "records")


def user_topic_job(spark: SparkSession, data_dir: str, partitions: int = 24) -> DataFrame:
    """Publish the click topic anew, keyed and partitioned by user, with offsets
    in arrival order.  Messages without a user are set aside.  Gives where each
    message went; the new topic's text is in the job's folder."""
    set_aside_unusable(spark, data_dir, "user_topic_job", "Uid")
    recs = R.keyed(B.load_table(spark, data_dir, "log_messages"), ["arrival", "msg_value"])
    recs = recs.drop("topic").withColumn("new_partition", F.pmod(F.xxhash64("uid"), F.lit(partitions)).cast("int"))
    folder = f"{workspace.run_dir(spark, 'user_topic_job')}/user-topic"
    return S.number_rows(recs, "new_partition", X.ORDER, "new_offset", folder).select("partition_id", "msg_offset", "uid", "new_partition", "new_offset")


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last record to arrive, whatever its event time."""
    return latest_records(keyed(spark, data_dir, "msg_value", dedupe=False))


def latest_records(recs: DataFrame) -> DataFrame:
    last = recs.groupBy("uid").agg(
        F.max_by(F.struct("partition_id", "msg_offset", "arrival", "msg_value"), F.struct(*X.ORDER)).alias("r")
    )
    return last.select("uid", "r.partition_id", "r.msg_offset", "r.arrival", "r.msg_value")


def idle_users(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, timeout_s: int = X.TIMEOUT_S
) -> DataFrame:
    """One sweep at ``as_of``: users whose last record by then is more than
    ``timeout_s`` whole seconds old by its event time."""
    as_of_ms = _ms(as_of)
    recs = keyed(spark, data_dir, dedupe=False).where(F.unix_millis("arrival") <= F.lit(as_of_ms))
    last = recs.groupBy("uid").agg(
        F.max_by(F.struct("partition_id", "msg_offset", "evt_ms"), F.struct(*X.ORDER)).alias("r")
    )
    idle = F.lit(as_of_ms) - F.col("r.evt_ms")
    return last.where(F.col("r.evt_ms").isNotNull() & (idle >= F.lit((timeout_s + 1) * 1000))).select(
        "uid", "r.partition_id", "r.msg_offset", "r.evt_ms", idle.alias("idle_ms")
    )


# ------------------------------------------------------------------ exits


def detect_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of exit detection over the whole table.  Messages without a user
    or an event time are set aside."""
    set_aside_unusable(spark, data_dir, "detect_exits", "Uid", "evt_time")
    return exits(spark, data_dir).select("uid", "partition_id", "msg_offset", "evt_ms", "arrival_ms", "exit_ms")


def pending_users_at_stop(spark: SparkSession, data_dir: str, stop=DEFAULT_AS_OF) -> DataFrame:
    """Users a stop at ``stop`` leaves pending: the state a restart keeps."""
    return X.pending_at(keyed(spark, data_dir, dedupe=False), _ms(stop)).select(
        "uid", "partition_id", "msg_offset", "evt_ms", "exit_ms"
    )


def exit_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits and distinct exiting users per UTC hour of the exit sweep."""
    return (
        exits(spark, data_dir)
        .groupBy(F.date_trunc("hour", F.timestamp_millis("exit_ms")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("exits"), F.count_distinct("uid").alias("users"))
    )


def exit_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of the delay from arrival to exit."""
    latency = F.col("exit_ms") - F.col("arrival_ms")
    late = F.col("evt_ms") <= F.col("arrival_ms") - F.lit((X.TIMEOUT_S + 1) * 1000)
    return (
        exits(spark, data_dir)
        .groupBy(F.to_date(F.timestamp_millis("exit_ms")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("exits"),
            F.min(latency).alias("min_latency_ms"),
            F.max(latency).alias("max_latency_ms"),
            F.avg(latency).cast("double").alias("avg_latency_ms"),
            F.count_if(late).alias("late_exits"),
        )
    )


def _with_spells(recs: DataFrame, block: str | None = None) -> DataFrame:
    """Keyed records with their ``spell``, named by the exit that ends it."""
    marked = X.mark_exits(recs).withColumn("spell_end", F.when(F.col("is_exit"), F.struct("partition_id", "msg_offset", "exit_ms")))
    return S.next_marked(marked, "uid", X.ORDER, "spell_end", "spell", "arrival_ms", block=block)


def user_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity spells: each user's records up to and including an exiting
    record, with size, span and revenue."""
    return _with_spells(keyed(spark, data_dir, "price")).groupBy("uid", "spell").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue"),
    ).select(
        "uid",
        "spell.partition_id",
        "spell.msg_offset",
        "records",
        "first_arrival",
        "last_arrival",
        "spell.exit_ms",
        "revenue",
    )


SHOP_STEPS = ("view event", "cart event", "purchase event")


def spell_funnel(spark: SparkSession, data_dir: str, steps: Sequence[str] = SHOP_STEPS) -> DataFrame:
    """How many activity spells get from each step to the next before the user
    leaves, per day on which the spell began."""
    recs = _with_spells(keyed(spark, data_dir, "label"), block="stretch")
    spells = funnel.steps_reached(recs, ["uid", "spell"], "stretch", X.ORDER, "label", steps, F.min("arrival").alias("began"))
    days = spells.groupBy(F.to_date("began").alias("day")).agg(
        F.count(F.lit(1)).alias("spells"),
        F.array(*[F.struct(F.lit(k).alias("step"), F.lit(name).alias("label"), F.count_if(F.col("reached") >= k).alias("reached")) for k, name in enumerate(steps, 1)]).alias("steps"),
    )
    return days.select("day", "spells", F.inline("steps")).select("day", "step", "label", "spells", "reached", (F.col("reached") / F.col("spells")).alias("share"))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where users go from each page: to another page, or out of the shop (a
    NULL next page).  Pages count without their query string."""
    page = F.substring_index(F.coalesce("page", F.lit("")), "?", 1)
    recs = X.exit_candidates(keyed(spark, data_dir, "page").withColumn("page", page)).withColumn("visit", F.struct("arrival_ms", "page"))
    moves = S.next_value(recs, "uid", X.ORDER, "visit", "next_visit", "arrival_ms")
    stays = ~X.leaves(F.col("next_visit.arrival_ms"), F.col("exit_ms"))
    counts = workspace.checkpointed(moves.groupBy("page", F.when(stays, F.col("next_visit.page")).alias("next_page")).agg(F.count(F.lit(1)).alias("moves")))
    totals = counts.groupBy("page").agg(F.sum("moves").alias("total"))
    return counts.join(totals, "page").select("page", "next_page", "moves", (F.col("moves") / F.col("total")).alias("share"))


def related_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each page, the ``k`` pages that most often share an activity spell with
    it: the spells that visit both, as a share of those that visit either.

    Pages count without their query string, and once per spell.  A spell's pages
    are paired by a join, which adaptive execution can split, so a user who never
    pauses fills no single task.
    """
    page = F.substring_index("page", "?", 1)
    spells = _with_spells(keyed(spark, data_dir, "page")).where(F.col("page").isNotNull())
    # The exiting record names the spell.
    visits = workspace.checkpointed(spells.select("spell.partition_id", "spell.msg_offset", page.alias("page")).distinct())
    totals = workspace.checkpointed(visits.groupBy("page").agg(F.count(F.lit(1)).alias("spells")))
    others = visits.withColumnRenamed("page", "related_page")
    pairs = visits.join(others, ["partition_id", "msg_offset"]).where(F.col("page") < F.col("related_page"))
    both = pairs.groupBy("page", "related_page").agg(F.count(F.lit(1)).alias("both"))
    scored = both.join(totals, "page").join(totals.toDF("related_page", "related_spells"), "related_page")
    scored = workspace.checkpointed(scored.withColumn("score", F.col("both") / (F.col("spells") + F.col("related_spells") - F.col("both"))))
    turned = scored.select(F.col("related_page").alias("page"), F.col("page").alias("related_page"), "both", "score")
    rank = F.row_number().over(Window.partitionBy("page").orderBy(F.desc("score"), "related_page"))
    ranked = scored.select(turned.columns).unionByName(turned).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("page", "rank", "related_page", "both", "score")


TIMEOUTS_S = (30, 60, 100, 300, 900, 1800, 3600)


def exit_timeout_tuning(spark: SparkSession, data_dir: str, timeouts_s: Sequence[int] = TIMEOUTS_S, return_s: int = 1800) -> DataFrame:
    """What other idle timeouts would give: exits, and how many of them are
    premature, since the user is back within ``return_s`` seconds.

    One pass over the records serves all timeouts.  Each user's last record exits
    under any timeout, so these records count the users.
    """
    recs = X.with_next_arrival(X.exit_candidates(keyed(spark, data_dir)))
    following = F.col("next_arrival_ms")

    def figures(timeout_s: int):
        sweep = X.exit_sweep(F.col("arrival_ms"), F.col("evt_ms"), timeout_s)
        exits_now = X.leaves(following, sweep)
        return F.struct(
            F.lit(timeout_s).alias("timeout_s"),
            F.count_if(exits_now).alias("exits"),
            F.count_if(following.isNull()).alias("users"),
            F.count_if(exits_now & (following <= sweep + F.lit(return_s * 1000))).alias("premature"),
        )

    rows = recs.agg(F.array(*[figures(t) for t in sorted(set(timeouts_s))]).alias("rows")).select(F.inline("rows"))
    return rows.withColumn("premature_share", F.try_divide("premature", "exits"))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who exit more than once."""
    return (
        exits(spark, data_dir)
        .groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("exits"),
            F.min("exit_ms").alias("first_exit_ms"),
            F.max("exit_ms").alias("last_exit_ms"),
        )
        .where(F.col("exits") >= 2)
    )


def high_value_exits(spark: SparkSession, data_dir: str, threshold: int = 100000) -> DataFrame:
    """Exits whose last record carried a price of at least ``threshold``."""
    return (
        exits(spark, data_dir, "price", "label")
        .where(F.col("price") >= F.lit(threshold))
        .select("uid", "partition_id", "msg_offset", "price", "label", "exit_ms")
    )


def exits_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits and exiting users by the gender branch of the exiting record."""
    g = F.col("gender")
    branch = F.when(g == "F", "female-topic").when(g == "M", "male-topic").otherwise("dropped")
    return (
        exits(spark, data_dir, "gender")
        .groupBy(branch.alias("branch"))
        .agg(F.count(F.lit(1)).alias("exits"), F.count_distinct("uid").alias("users"))
    )


def pending_per_sweep(spark: SparkSession, data_dir: str, period_ms: int = X.PERIOD_MS) -> DataFrame:
    """For every sweep: exits it emits and users pending after it.

    A record governs the sweeps from its arrival until the key's next
    arrival, and keeps its key pending until its own sweep.  Each record
    adds +1 at the first sweep it keeps pending and -1 where that stops; the
    deltas are summed per sweep (partial aggregation) and running sums over
    blocks of the sweep grid give the pending count.  The grid has one row per sweep
    of the covered time span, independent of the number of records.
    """
    marked = X.mark_exits(keyed(spark, data_dir), period_ms=period_ms)
    end = F.least(F.coalesce("next_arrival_ms", "exit_ms"), F.col("exit_ms"))
    start_sweep = X.sweep_at_or_after(F.col("arrival_ms"), period_ms)
    end_sweep = X.sweep_at_or_after(end, period_ms)
    governs = start_sweep < end_sweep
    # One pass: every record yields its +1/-1 pending events and its exit.
    events = F.array(
        F.struct(start_sweep.alias("t"), F.when(governs, 1).otherwise(0).alias("d"), F.lit(0).alias("x"), F.lit(1).alias("s")),
        F.struct(end_sweep.alias("t"), F.when(governs, -1).otherwise(0).alias("d"), F.lit(0).alias("x"), F.lit(0).alias("s")),
        F.struct(F.col("exit_ms").alias("t"), F.lit(0).alias("d"), F.col("is_exit").cast("int").alias("x"), F.lit(0).alias("s")),
    )
    per_sweep = workspace.checkpointed(
        marked.select(F.explode(events).alias("e"))
        .groupBy(F.col("e.t").alias("sweep_ms"))
        .agg(
            F.sum("e.d").alias("delta"),
            F.sum("e.x").cast("bigint").alias("exits"),
            F.max("e.s").alias("starts"),
        )
    )
    lo, hi = per_sweep.agg(F.min(F.when(F.col("starts") == 1, F.col("sweep_ms"))), F.max(F.when(F.col("exits") > 0, F.col("sweep_ms")))).first()
    return _over_grid(per_sweep, lo, hi, period_ms)


#: Sweeps in a block; with the default period that is over two days.
SWEEPS = 4096


def _over_grid(per_sweep: DataFrame, lo: int | None, hi: int | None, period_ms: int) -> DataFrame:
    """Exits and pending users at every sweep from ``lo`` to ``hi``.

    The deltas are summed per block of sweeps, and each block then continues
    from the total before it.  Only blocks in which something happens need a
    running sum, so a far exit costs no more than the rows that lead to it.
    """
    spark = per_sweep.sparkSession
    width = SWEEPS * period_ms
    n_blocks = 0 if lo is None or hi is None else (hi - lo) // width + 1
    inside = per_sweep.where(F.col("sweep_ms").between(lo or 0, hi or 0))
    sums = inside.groupBy(F.expr(f"(sweep_ms - {lo or 0}L) div {width}L").alias("block")).agg(F.sum("delta").alias("change"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: small enough for one task even if the grid spans thousands of years.
    blocks = workspace.checkpointed(
        spark.range(n_blocks).withColumnRenamed("id", "block").join(sums, "block", "left").withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    )
    first = F.lit(lo or 0).cast("bigint") + F.col("block") * width
    last = F.least(first + (width - period_ms), F.lit(hi or 0).cast("bigint"))
    grid = (
        blocks.repartition(max(1, n_blocks // 256), "block")
        .select("block", "before", "change", F.explode(F.sequence(first, last, F.lit(period_ms).cast("bigint"))).alias("sweep_ms"))
    )
    running = Window.partitionBy("block").orderBy("sweep_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    busy = grid.where("change is not null").join(inside, "sweep_ms", "left").select(
        "sweep_ms",
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
        (F.col("before") + F.sum(F.coalesce("delta", F.lit(0))).over(running)).cast("bigint").alias("pending"),
    )
    quiet = grid.where("change is null").select("sweep_ms", F.lit(0).cast("bigint").alias("exits"), F.col("before").cast("bigint").alias("pending"))
    return busy.unionAll(quiet)


# ------------------------------------------------------------------ reports


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of late, very late, future-dated and unparseable event
    times measured against arrival."""
    recs = R.typed(B.load_table(spark, data_dir, "log_messages"), ["arrival", "evt_ms"]).where(
        F.col("evt_ms").isNotNull()
    )
    lag = F.unix_millis("arrival") - F.col("evt_ms")
    ok = F.col("evt_ms") != 0
    return recs.groupBy(F.date_trunc("hour", "arrival").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~ok).alias("unparseable"),
        F.count_if(ok & (lag > 60000) & (lag <= 86400000)).alias("late"),
        F.count_if(ok & (lag > 86400000)).alias("very_late"),
        F.count_if(ok & (lag < 0)).alias("future"),
        F.max(F.when(ok, lag)).alias("max_lag_ms"),
    )


def out_of_order_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose records arrive with event times out of order."""
    recs = keyed(spark, data_dir).where(F.col("evt_ms").isNotNull()).withColumn("arrival_ms", F.unix_millis("arrival"))
    with_max = S.max_before(recs, "uid", X.ORDER, "evt_ms", "max_before", "arrival_ms")
    per_user = with_max.groupBy("uid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("evt_ms") < F.col("max_before")).alias("out_of_order"),
        (F.max_by("evt_ms", F.struct(*X.ORDER)) >= F.max("evt_ms")).alias("last_is_latest"),
    )
    return per_user.where(F.col("out_of_order") > 0)


def _key_counts(spark, data_dir) -> DataFrame:
    return keyed(spark, data_dir).groupBy("uid").agg(F.count(F.lit(1)).alias("records"))


def hot_key_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all keyed records."""
    counts = _key_counts(spark, data_dir)
    total = counts.agg(F.sum("records")).scalar()
    share = (F.col("records") / total).cast("double")
    return counts.select("uid", "records", share.alias("share")).where(F.col("share") >= F.lit(min_share))


def approx_heavy_users(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users with at least ``min_share`` of all keyed records, from a summary of
    fixed size that tasks fill on their own and then merge."""
    return heavy_keys(keyed(spark, data_dir), "uid", min_share)


def heavy_keys(df: DataFrame, key: str, min_share: float, max_error: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with estimated counts.

    A frequent-items sketch keeps a fixed number of counters, whatever the number
    of keys.  Its counts are wrong by at most ``max_error`` of all rows, and by at
    most a quarter of the wanted share.  So a bar at three quarters of the share
    misses no heavy key and lets none in that has under half of it.
    """
    error = min(max_error, min_share / 4)
    # The sketch errs by at most 3.5 rows in as many as it has counters.
    counters, most = math.ceil(3.5 / error), math.ceil(2 / min_share)
    if counters > 1_000_000:
        raise ValueError("the sketch can't hold the counters that so small a share or error needs")
    top = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{key}`, {most}, {counters})").alias("top"))
    found = top.select("n", F.inline("top"))
    return found.where(F.col("count") >= F.col("n") * F.lit(0.75 * min_share)).select(F.col("item").alias(key), F.col("count").cast("double").alias("records_est"))


def top_users_by_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most records (ties by uid, code point order)."""
    top = _key_counts(spark, data_dir).orderBy(F.col("records").desc(), F.col("uid").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("uid").asc()))
    return top.select(rank.cast("int").alias("rank"), "uid", "records")


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct users per UTC day of arrival."""
    return (
        keyed(spark, data_dir)
        .groupBy(F.to_date("arrival").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("uid").alias("users"))
    )


def daily_user_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mergeable HLL sketch of distinct users per UTC day: the estimate
    for any set of days is ``hll_union_agg`` over their sketches."""
    return keyed(spark, data_dir).groupBy(F.to_date("arrival").alias("day")).agg(
        F.hll_sketch_agg("uid", 16).alias("sketch")
    )


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day from the per-day sketches."""
    return daily_user_sketches(spark, data_dir).select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("users_est")
    )


def key_uid_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose broker key is set but differs from their Uid text."""
    return (
        keyed(spark, data_dir, "msg_key")
        .where(F.col("msg_key").isNotNull() & (F.col("msg_key") != F.col("uid")))
        .select("partition_id", "msg_offset", "msg_key", "uid")
    )


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts sent more than once by producers (equal text at several offsets)."""
    msgs = B.unique_messages(B.load_table(spark, data_dir, "log_messages")).where(F.col("msg_value").isNotNull())
    groups = msgs.groupBy("msg_value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*B.ARRIVAL_ORDER)).alias("first"),
        F.max("broker_time").alias("last_time"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first.partition_id",
        "first.msg_offset",
        "copies",
        (F.unix_millis("last_time") - F.unix_millis("first.broker_time")).alias("span_ms"),
    )
