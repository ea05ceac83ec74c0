"""Late publishing of missed messages against a plain count of equal payloads."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import brute
import pytest
from pyspark.sql import functions as F

from clickflow.plans import recovery


def payload(text):
    """The payload of an envelope as a comparable value, or None without one."""

    def frozen(v):
        if isinstance(v, dict):
            return "object", frozenset((k, frozen(x)) for k, x in v.items())
        if isinstance(v, list):
            return "array", tuple(map(frozen, v))
        return ("boolean", v) if isinstance(v, bool) else v

    try:
        root = json.loads(text or "", parse_int=Decimal, parse_float=Decimal)
    except ValueError:
        return None
    inner = root.get("payload") if isinstance(root, dict) else None
    return frozen(inner) if isinstance(inner, dict) else None


def left_over(expected, published):
    """Places of the expected messages that no published one covers."""
    groups = defaultdict(list)
    for r in expected:
        groups[r["topic"], payload(r["envelope"])].append((r["broker_time"], r["partition_id"], r["msg_offset"]))
    covers = Counter((r["topic"], payload(r["msg_value"])) for r in published)
    return {(topic, p, o) for (topic, value), rows in groups.items() for _, p, o in sorted(rows)[covers[topic, value] :]}


def places(df):
    rows = [(r["topic"], r["partition_id"], r["msg_offset"]) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_every_expected_message_is_published_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = recovery.expected_messages(spark, data_dir).cache()
    published = brute.unique(brute.load_rows(os.path.join(data_dir, "log_envelopes.parquet")))
    missed = recovery.publish_missed_job(spark, data_dir)
    assert places(missed) == left_over(expected.collect(), published) != set()

    # As if a service had published some of them, in a schema of its own, before it stopped.
    bare = F.concat(F.lit('{"payload":'), F.get_json_object("envelope", "$.payload"), F.lit("}"))
    some = expected.where("msg_offset % 3 = 0").select("topic", bare.alias("msg_value")).cache()
    want = left_over(expected.collect(), some.collect())
    assert places(recovery.missing_messages(expected, some)) == want and 0 < len(want) < expected.count()

    # Nothing is left to publish after the job.
    after = missed.select("topic", F.col("envelope").alias("msg_value"))
    before = spark.read.parquet(os.path.join(data_dir, "log_envelopes.parquet")).distinct().select("topic", "msg_value")
    assert recovery.missing_messages(expected, before.unionByName(after)).count() == 0


def test_equal_payloads_share_a_digest(spark):
    texts = [
        '{"a": 1000, "b": "x \\" 1.0"}',
        '{"b":"x \\" 1.0","a":1e3}',
        '{"a":7,"b":"x \\" 1.0","a":1000.00}',
        '{"a":"1000","b":"x \\" 1.0"}',
        '{"a":1000,"b":"x \\" 1"}',
        '{"a":10000000000,"c":[-0.5]}',
        '{"a":1e10,"c":[-5e-1]}',
    ]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    digests = {r["k"]: r["d"] for r in rows.select("k", recovery.same_json(F.parse_json("t")).alias("d")).collect()}
    assert digests[0] == digests[1] == digests[2] and digests[5] == digests[6]
    assert len({digests[k] for k in (0, 3, 4, 5)}) == 4
