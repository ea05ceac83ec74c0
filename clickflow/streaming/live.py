"""Exit detection driven by the clock on the wall.

The replay in :mod:`clickflow.streaming.exits` takes time from the topic, so on
a quiet topic its last users stay pending.  Here every user has a timer of its
own: it fires at the first sweep at which the user has been idle for too long,
whether or not anything else arrives.
"""

from __future__ import annotations

from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from clickflow.operators import exits as X

PENDING = "partition_id int, msg_offset long, evt_ms long, arrival_ms long, msg_value string"
EXITS = "uid string, partition_id int, msg_offset long, evt_ms long, arrival_ms long, msg_value string, exit_ms long"
_COLUMNS = ["partition_id", "msg_offset", "evt_ms", "arrival_ms", "msg_value"]
#: The state store that timers need.
STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LiveExits(StatefulProcessor):
    """One pending record and one timer per user; both go when the user exits."""

    def __init__(self, timeout_s: int, period_ms: int):
        self.timeout_s, self.period_ms = timeout_s, period_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", PENDING)

    def handleInputRows(self, key, rows, timerValues):
        new = pd.concat(list(rows))[_COLUMNS]
        if self.pending.exists():
            new = pd.concat([pd.DataFrame([self.pending.get()], columns=_COLUMNS), new])
        last = new.sort_values(["arrival_ms", "partition_id", "msg_offset"]).iloc[-1]
        self.pending.update((int(last["partition_id"]), int(last["msg_offset"]), int(last["evt_ms"]), int(last["arrival_ms"]), last["msg_value"]))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        due = max(timerValues.getCurrentProcessingTimeInMs() + 1, int(last["evt_ms"]) + (self.timeout_s + 1) * 1000)
        self.handle.registerTimer(-(-due // self.period_ms) * self.period_ms)
        yield pd.DataFrame()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        pending = self.pending.get()
        self.pending.clear()
        found = pd.DataFrame([pending], columns=_COLUMNS)
        found.insert(0, "uid", key[0])
        found["exit_ms"] = expiredTimerInfo.getExpiryTimeInMs()
        yield found

    def close(self) -> None:
        pass


def detect_exits_live(keyed: DataFrame, timeout_s: int = X.TIMEOUT_S, period_ms: int = X.PERIOD_MS) -> DataFrame:
    """Exits of a stream of keyed records by wall-clock time: the record's
    columns and ``exit_ms``, the sweep that found its user idle for over
    ``timeout_s`` whole seconds.  Start the query within :func:`timer_store`."""
    rows = keyed.where(F.col("uid").isNotNull() & F.col("evt_ms").isNotNull()).withColumn("arrival_ms", F.unix_millis("arrival"))
    return rows.select("uid", *_COLUMNS).groupBy("uid").transformWithStateInPandas(LiveExits(timeout_s, period_ms), EXITS, "append", "processingTime")


@contextmanager
def timer_store(spark: SparkSession):
    """Queries started within keep their state where timers work."""
    before = spark.conf.get(STORE_CONF)
    spark.conf.set(STORE_CONF, STORE)
    try:
        yield
    finally:
        spark.conf.set(STORE_CONF, before)
