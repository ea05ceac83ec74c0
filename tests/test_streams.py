"""Streams keep every message, whatever order and batches it comes in."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from clickflow.operators import records, routing, sequence

NOON = dt.datetime(2024, 3, 5, 12)


def click(partition, offset, seconds, uid):
    """A made-up click record that arrives some seconds after noon."""
    at = NOON + dt.timedelta(seconds=seconds)
    text = json.dumps({"t": "view", "intag": "shop/a", "evt_time": f"{at:%Y-%m-%d %H:%M:%S}.000", "Uid": uid, "gender": "F", "total_price": "1000"})
    return (partition, offset, at, "web-log-topic", None, text)


def test_keys_repeated_inside_an_object_decode(spark):
    df = spark.createDataFrame([('{"a":{"x":1,"x":2}}',), ('{"a":[{"x":1,"x":2}]}',)], "msg_value string")
    assert [r["status"] for r in records.decode_messages(df).select("rec.status").collect()] == [None, None]


def test_thresholds_with_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("100000\n",), ("100000",)], "v string")
    assert [r[0] for r in df.select(F.col("v").rlike(routing.THRESHOLD_SHAPE)).collect()] == [False, True]


def test_backward_fill_of_a_busy_hour_is_linear(spark):
    n = 200_000
    df = spark.range(n).select(F.lit("u").alias("k"), F.col("id").alias("t"), F.when(F.col("id") % 50_000 == 49_999, F.col("id")).alias("mark"))
    began = time.time()
    got = sequence.next_marked(df, "k", ["t"], "mark", "next", "t").where(F.col("next") != F.floor(F.col("t") / 50_000) * 50_000 + 49_999).count()
    assert got == 0 and time.time() - began < 60
