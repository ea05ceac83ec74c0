"""Jobs that write topics and tables anew, against plain walks over the log."""

import datetime as dt
import json
import time
from collections import Counter

import brute
import pytest
from clickflow.plans import activity, envelopes


def walked_records(data_dir):
    """(table, partition, offset, time, fields) of every readable record."""
    for row in brute.unique(brute.load_rows(f"{data_dir}/log_envelopes.parquet")):
        status, fields = brute.decode(row["msg_value"])
        if status is None and "payload" in dict(fields):
            payload = dict(fields)["payload"]
            status, fields = brute.decode(json.dumps(payload, default=str)) if not isinstance(payload, brute.Obj) else (None, list(dict(payload).items()))
        if status is None:
            yield row["topic"], row["partition_id"], row["msg_offset"], row["broker_time"], fields


def compact(value):
    if isinstance(value, brute.Obj):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{compact(v)}" for k, v in value) + "}"
    return "[" + ",".join(map(compact, value)) + "]" if isinstance(value, list) else json.dumps(value, ensure_ascii=False)


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_rebuilt_tables_hold_every_readable_record(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    names, old_types, kinds = {}, {}, {}
    for c in sorted(brute.load_rows(f"{data_dir}/sink_catalog.parquet"), key=lambda c: c["position"]):
        names.setdefault((c["table_name"], c["column_name"].lower()), c["column_name"])
        old_types.setdefault((c["table_name"], c["column_name"].lower()), c["column_type"])
    records = sorted(walked_records(data_dir), key=lambda r: (r[3], r[1], r[2]))
    for table, *_, fields in records:
        last = {k.lower(): v for k, v in fields}
        for k, _ in fields:
            names.setdefault((table, k.lower()), k)
        for k, v in last.items():
            kinds.setdefault((table, k), set()).add(brute.kind(v))
    types = {}
    for key in names:
        found = kinds.get(key, set()) - {"null"}
        types[key] = {("boolean",): "boolean", ("number",): "double", (): old_types.get(key, "string")}.get(tuple(found), "string")
    want = {}
    for table, partition, offset, _, fields in records:
        last = {k.lower(): v for k, v in fields}
        for (t, k), name in names.items():
            if t == table:
                value = last.get(k)
                if value is not None and types[t, k] == "string" and not isinstance(value, str):
                    value = compact(value)
                want[table, partition, offset, name] = (types[t, k], value)
    got = {tuple(r)[:4]: (r["column_type"], None if r["value"] is None else json.loads(r["value"])) for r in envelopes.sink_rebuild_job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_user_topic_has_gapless_offsets_in_arrival_order(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    keyed = {(r["partition_id"], r["msg_offset"]): r for r in brute.typed(brute.load_rows(f"{data_dir}/log_messages.parquet")) if r["uid"] is not None}
    rows = activity.user_topic_job(spark, data_dir, 5).collect()
    assert {(r["partition_id"], r["msg_offset"]): r["uid"] for r in rows} == {k: r["uid"] for k, r in keyed.items()} and len(rows) == len(keyed)
    assert len({(r["uid"], r["new_partition"]) for r in rows}) == len({r["uid"] for r in rows})
    users = Counter(p for _, p in {(r["uid"], r["new_partition"]) for r in rows})
    assert len(users) == 5
    for partition in users:
        topic = sorted((r["new_offset"], r) for r in rows if r["new_partition"] == partition)
        assert [n for n, _ in topic] == list(range(len(topic)))
        arrivals = [(keyed[r["partition_id"], r["msg_offset"]]["arrival"], r["partition_id"], r["msg_offset"]) for _, r in topic]
        assert arrivals == sorted(arrivals)
