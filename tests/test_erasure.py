"""Erasing users: what is found, and what stays."""

from __future__ import annotations

import os
import re

import brute
import pytest

from clickflow import workspace
from clickflow.operators import erasure
from clickflow.plans import envelopes
from clickflow.sources import broker, topics

COLUMNS = ["topic", "partition_id", "msg_offset", "broker_time", "msg_key", "msg_value"]


def naming(row, ids):
    texts = [t for t in (row["msg_key"], row["msg_value"]) if t is not None]
    return any(re.search(rf"(?<![0-9]){i}(?![0-9])", t) for i in ids for t in texts)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_erased_and_remaining_messages_add_up(spark, request, folder, monkeypatch, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(workspace, "run_dir", lambda spark, name: f"{scratch_dir}/{name}")
    rows = [r for name in ("log_messages", "log_envelopes") for r in brute.load_rows(os.path.join(data_dir, f"{name}.parquet"))]
    some = next(r["msg_key"] for r in rows if r["topic"] == "exit-event-topic" and (r["msg_key"] or "x").isdigit() and r["msg_key"] != "987654321")
    ids = ["987654321", some]
    erased = [tuple(r) for r in envelopes.erase_users_job(spark, data_dir, ids).collect()]
    want = {(r["topic"], r["partition_id"], r["msg_offset"]) for r in rows if naming(r, ids)}
    assert len(erased) == len(want) and set(erased) == want

    left = topics.read_topics(spark, f"{scratch_dir}/erase_users_job/topics").select(*COLUMNS)
    kept = [tuple(r[c] for c in COLUMNS) for r in rows if not naming(r, ids)]
    plain = lambda r: (*r[:3], brute.ms(r[3]), *r[4:])
    assert sorted(map(repr, map(plain, kept))) == sorted(map(repr, (plain(tuple(r)) for r in left.collect())))
    assert erasure.messages_naming(left, ids).isEmpty()


def test_ids_inside_longer_numbers_and_odd_texts(spark):
    """The texts are made up for the test."""
    texts = ['{"Uid":"123"}', '{"Uid":1234}', "x0123", " 123 ", "12 3", "{broken 123", "1.123e5", None, "", "٣123"]
    rows = [(0, n, None, "t", None, text) for n, text in enumerate(texts)] + [(0, 99, None, "t", "123", None)]
    messages = spark.createDataFrame(rows, broker.LOG_SCHEMA)
    found = lambda ids: sorted(r["msg_offset"] for r in erasure.messages_naming(messages, ids).collect())
    assert found(["123"]) == [0, 3, 5, 6, 9, 99]
    assert found(["123", "1234", "5"]) == [0, 1, 3, 5, 6, 9, 99]
    assert found([]) == []
    with pytest.raises(ValueError):
        erasure.messages_naming(messages, ["12a"])


def test_topics_are_written_by_as_many_tasks_as_they_need(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(erasure, "TASK_ROWS", 2)
    messages = spark.range(100).selectExpr("'a-topic' topic", "0 partition_id", "id msg_offset", "string(id) msg_value")
    erasure.write_without(messages, messages.where("msg_offset < 10").select(*broker.MESSAGE_ID), f"{scratch_dir}/topics")
    files = [f for f in os.listdir(f"{scratch_dir}/topics/topic=a-topic") if f.endswith(".parquet")]
    assert len(files) > 25 and spark.read.parquet(f"{scratch_dir}/topics").count() == 90
