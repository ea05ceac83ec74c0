"""Envelope queries against a brute-force envelope checker."""

from __future__ import annotations

import json
import os
from collections import Counter

import brute
import pytest

from clickflow.functions import json as J
from clickflow.operators import envelopes as E
from clickflow.plans import envelopes as P

COLUMN_TYPE = {"string": "string", "boolean": "boolean", "number": "double", "null": "string", "object": "string", "array": "string"}


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _descriptor_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(brute.plain(v) if not isinstance(v, brute.Obj) else dict(v), separators=(",", ":"))


def check(text):
    """(reason, descriptors, payload fields) of one envelope message."""
    status, fields = brute.decode(text)
    if status in ("null_value", "malformed_json"):
        return status, None, None
    if status:
        return "no_envelope", None, None
    top = dict(fields)
    schema, payload = top.get("schema"), top.get("payload")
    descs = None
    if isinstance(schema, brute.Obj):
        s = dict(schema)
        f = s.get("fields")
        if isinstance(f, list):
            descs = []
            for d in f:
                if isinstance(d, brute.Obj):
                    dd = dict(d)
                    descs.append((_descriptor_text(dd.get("field")), _descriptor_text(dd.get("type"))))
                else:
                    descs.append((None, None))
    if descs is None or not isinstance(payload, brute.Obj):
        return "no_envelope", descs, None
    order, last = [], {}
    for k, v in payload:
        if k not in last:
            order.append(k)
        last[k] = v
    pf = [(k, last[k]) for k in order]
    names = {d[0] for d in descs}
    pnames = {k for k, _ in pf}
    if any(k not in names for k, _ in pf):
        return "undescribed_field", descs, pf
    if any(d[0] is not None and d[0] not in pnames for d in descs):
        return "missing_field", descs, pf
    kinds = dict((k, brute.kind(v)) for k, v in pf)
    if any(d[0] in kinds and kinds[d[0]] != d[1] for d in descs):
        return "kind_mismatch", descs, pf
    return None, descs, pf


def _envelopes(data_dir):
    rows = brute.unique(brute.load_rows(os.path.join(data_dir, "log_envelopes.parquet")))
    return [(r, *check(r["msg_value"])) for r in rows]


def test_envelope_quarantine(spark, data_dir):
    got = {(r.topic, r.partition_id, r.msg_offset): r.reason for r in P.envelope_quarantine(spark, data_dir).collect()}
    want = {(r["topic"], r["partition_id"], r["msg_offset"]): reason for r, reason, _, _ in _envelopes(data_dir) if reason}
    assert got == want


def test_unwrap_envelope(spark, data_dir):
    got = {(r.topic, r.partition_id, r.msg_offset, r.field): (r.type, r.str_value, r.num_value, r.bool_value,
            None if r.json_value is None else brute.parse_plain(r.json_value))
           for r in P.unwrap_envelope(spark, data_dir).collect()}
    want = {}
    for r, reason, _, pf in _envelopes(data_dir):
        if reason:
            continue
        for k, v in pf:
            kd = brute.kind(v)
            typ = {"string": "string", "boolean": "boolean", "number": "double"}.get(kd, "json")
            want[(r["topic"], r["partition_id"], r["msg_offset"], k)] = (
                typ,
                v if kd == "string" else None,
                float(v) if kd == "number" else None,
                v if kd == "boolean" else None,
                brute.plain(v) if kd in ("object", "array") else None,
            )
    assert got == want


def test_sink_conflicts(spark, data_dir):
    catalog = brute.load_rows(os.path.join(data_dir, "sink_catalog.parquet"))
    by_table = {}
    for c in {(c["table_name"], c["column_name"], c["column_type"]) for c in catalog}:
        by_table.setdefault(c[0], []).append(c)
    want = Counter()
    for r, reason, _, pf in _envelopes(data_dir):
        if reason or r["topic"] not in by_table:
            continue
        for k, v in pf:
            kd = brute.kind(v)
            for _, col, ctype in by_table[r["topic"]]:
                if col == k and ctype != COLUMN_TYPE[kd]:
                    want[(r["topic"], k, kd, col, ctype, "type")] += 1
                elif col != k and col.lower() == k.lower():
                    want[(r["topic"], k, kd, col, ctype, "case")] += 1
    got = Counter({(r.table_name, r.field, r.kind, r.column_name, r.column_type, r.reason): r.messages
                   for r in P.sink_conflicts(spark, data_dir).collect()})
    assert got == want


def test_select_topics_matches_whole_name(spark, sf_small):
    topics = {r.topic for r in P.select_topics(spark, sf_small, "male-topic").collect()}
    assert topics == {"male-topic"}


def test_an_envelope_with_its_own_schema_skips_the_schema_parser(spark):
    """It reads the same as one with other spacing, whose schema is parsed."""
    payload = {"a": "x,\"payload\":{", "b": 1.5, "c": None, "d": {"z": 1, "y": [2]}, "e": True, "payload": "é"}
    kinds = {"a": "string", "b": "number", "c": "null", "d": "object", "e": "boolean", "payload": "string"}
    fields = [{"type": kinds[k], "optional": True, "field": k} for k in payload]
    whole = {"schema": {"type": "struct", "fields": fields, "optional": False, "name": "log_data"}, "payload": payload}
    wrong = {**whole, "schema": {**whole["schema"], "fields": fields[1:]}}
    texts = [json.dumps(whole, separators=(",", ":"), ensure_ascii=False), json.dumps(whole), json.dumps(wrong, separators=(",", ":"))]
    rows = E.parse(spark.createDataFrame(enumerate(texts), "n int, msg_value string")).selectExpr(
        "n", "env_reason", "schema_name", "to_json(descriptors) d", "to_json(payload) p"
    )
    own, spaced, undescribed = (r[1:] for r in rows.orderBy("n").collect())
    assert own == spaced and own[0] is None and own[1] == "log_data"
    assert undescribed[0] == "undescribed_field"
    assert E.own_schema(spark.createDataFrame(enumerate(texts), "n int, msg_value string"), "msg_value").where("_own is not null").count() == 1


def test_text_objects_are_wrapped_as_they_stand(spark):
    # Made-up records; the first three hold only text in compact form.
    plain = ['{"t":"view","Uid":"7"}', '{"a b":"\\"x\\",","c":""}', '{"t":"\u00e9:null"}']
    other = [
        '{"t": "view"}', '{"t":7}', '{"t":null}', '{"t":"x","t":"y"}', '{"t":{"u":"v"}}', '{"t":true}', '{"a,b":"x"}',
        '{"\u00e9":"x"}', "{}", '["t"]', '{"t":"x"}{', '{"t":"x"', "", None,
    ]
    rows = spark.createDataFrame(enumerate(plain + other), "n int, msg_value string")
    wrapped = {r["n"]: r for r in J.wrap_frame(rows).select("n", "texts", "envelope").collect()}
    decoded = J.decode_frame(rows).select("n", J.envelope("rec.fields").alias("envelope")).collect()
    assert {n for n, r in wrapped.items() if r["texts"] is not None} == set(range(len(plain)))
    assert {n: r["envelope"] for n, r in wrapped.items()} == {r["n"]: r["envelope"] for r in decoded}
    # Blanks and a repeated key are gone from the envelopes of two others.
    known = E.text_payload(J.wrap_frame(rows).select("n", "envelope"), "envelope").where("texts is not null")
    assert {r["n"] for r in known.collect()} == {0, 1, 2, 3, 6}
