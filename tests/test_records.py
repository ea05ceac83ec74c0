"""Record-level queries against a brute-force decoder, on the regular and
the odd tables (nulls, repeated rows, repeated keys, junk)."""

from __future__ import annotations

import json
import os

import brute
import pytest

from clickflow.plans import records as P

DIRS = ["sf_small", "odd_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def _messages(data_dir):
    return brute.unique(brute.load_rows(os.path.join(data_dir, "log_messages.parquet")))


def _decoded(data_dir):
    out = []
    for r in _messages(data_dir):
        status, fields = brute.decode(r["msg_value"])
        out.append((r, status, fields))
    return out


def test_decode_json(spark, data_dir):
    got = {
        (r.partition_id, r.msg_offset, r.pos): (r.field, r.kind, brute.parse_plain(r.value))
        for r in P.decode_json(spark, data_dir).collect()
    }
    want = {}
    for r, status, fields in _decoded(data_dir):
        if status is None:
            for i, (k, v) in enumerate(fields, 1):
                want[(r["partition_id"], r["msg_offset"], i)] = (k, brute.kind(v), brute.plain(v))
    assert got == want


def test_quarantine_reasons(spark, data_dir):
    got = {(r.partition_id, r.msg_offset): r.reason for r in P.quarantine_bad_records(spark, data_dir).collect()}
    want = {}
    for r in _messages(data_dir):
        reason = brute.first_failure(r["msg_value"])
        if reason:
            want[(r["partition_id"], r["msg_offset"])] = reason
    assert got == want


def test_encode_json_is_compact_and_ordered(spark, data_dir):
    rows = P.encode_json(spark, data_dir).collect()
    want = {(r["partition_id"], r["msg_offset"]): f for r, s, f in _decoded(data_dir) if s is None}
    assert len(rows) == len(want)
    for row in rows:
        fields = want[(row.partition_id, row.msg_offset)]
        parsed = json.loads(row.json, object_pairs_hook=brute.Obj)
        assert [k for k, _ in parsed] == [k for k, _ in fields]
        assert brute.plain(parsed) == brute.plain(brute.Obj(fields))
        assert row.json == json.dumps(json.loads(row.json, object_pairs_hook=_ordered), separators=(",", ":"), ensure_ascii=False)


def _ordered(pairs):
    from collections import OrderedDict

    return OrderedDict(pairs)


@pytest.mark.parametrize(
    "query,name,reader",
    [
        (P.extract_text, "gender", brute.text_of),
        (P.extract_text, "Uid", brute.text_of),
        (P.extract_long, "total_price", brute.long_of),
        (P.parse_event_time, "evt_time", brute.event_ms_of),
    ],
)
def test_field_reads(spark, data_dir, query, name, reader):
    got = {(r[0], r[1]): r[2] for r in query(spark, data_dir, name).collect()}
    want = {}
    for r, status, fields in _decoded(data_dir):
        if status is None:
            f = dict(fields)
            if name in f:
                want[(r["partition_id"], r["msg_offset"])] = reader(f[name])
    assert got == want


def test_wrap_envelope(spark, data_dir):
    want = {(r["partition_id"], r["msg_offset"]): (r["msg_key"], f) for r, s, f in _decoded(data_dir) if s is None}
    rows = P.wrap_envelope(spark, data_dir).collect()
    assert len(rows) == len(want)
    for row in rows:
        key, fields = want[(row.partition_id, row.msg_offset)]
        assert row.msg_key == key
        env = json.loads(row.envelope, object_pairs_hook=brute.Obj)
        assert [k for k, _ in env] == ["schema", "payload"]
        schema = dict(env)["schema"]
        assert [k for k, _ in schema] == ["type", "fields", "optional", "name"]
        s = dict(schema)
        assert (s["type"], s["optional"], s["name"]) == ("struct", False, "log_data")
        assert [list(d) for d in s["fields"]] == [
            [("type", brute.kind(v)), ("optional", True), ("field", k)] for k, v in fields
        ]
        assert brute.plain(dict(env)["payload"]) == brute.plain(brute.Obj(fields))
